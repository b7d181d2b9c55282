"""Helpers for processing Arrow batches on executors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 3 << 20
# Limits the batches Spark sends to a Python worker, since both sides hold multiple copies.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 5 << 20
# Per-row overhead on top of the text, so that batches of empty strings are also bounded.
ROW_BYTES = 256
# Columns named ``token_ids`` are binary, and hold little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


class Ragged(NamedTuple):
    """Variable-length rows, where row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | str = "u1") -> Ragged:
        """View a string or binary column as rows of ``dtype``. It must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def to_binary(self, dtype: np.dtype | str = TOKEN_ID_DTYPE) -> pa.Array:
        """Serialize each row to a binary value, encoding its elements as ``dtype``."""
        values = np.ascontiguousarray(self.values, dtype)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans; empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = parts.offsets.to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def slice_by_bytes(values: pa.Array, limit: int = BATCH_BYTES) -> list[slice]:
    """Return slices of similar byte size, each exceeding ``limit`` by at most its last value."""
    starts = lengths_to_offsets(
        pc.binary_length(values).to_numpy().astype(np.int64) + ROW_BYTES
    )
    targets = np.linspace(0, starts[-1], math.ceil(starts[-1] / limit) + 1)
    return [
        slice(*span)
        for span in pairwise(np.unique(np.searchsorted(starts, targets)).tolist())
    ]


def batched_arrow_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, limit: int = BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``function`` to a non-null column in byte-limited batches.

    Sets ``TRANSFER_SETTING`` to ``TRANSFER_BYTES`` if unset, overriding Spark's large default.
    """
    conf = SparkSession.active().conf
    if conf.get(TRANSFER_SETTING, None) is None:
        conf.set(TRANSFER_SETTING, TRANSFER_BYTES)

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for batch_slice in slice_by_bytes(column, limit):
                yield function(column[batch_slice])
        # The worker is reused, and its next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    apply.__name__ = function.__name__
    return arrow_udf(apply, return_type)


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 512
) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples, materializing at most ``chunk_size`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            columns = batch.slice(start, chunk_size).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from the named arrays in ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
