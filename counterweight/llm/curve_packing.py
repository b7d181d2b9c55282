"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a vector and projected to a few dimensions.
Documents are sorted along a Hilbert curve through that space. Their token ids are concatenated
and split at multiples of the sequence length, so only the final sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from counterweight.llm.arrays import (
    TOKEN_ID_DTYPE,
    Ragged,
    slice_by_bytes,
    batched_arrow_udf,
    lengths_to_offsets,
    offsets_to_row_indices,
    make_struct_array,
)
from counterweight.llm.bpe import Encoder
from counterweight.llm.frames import sanitize_text
from counterweight.operators.ordered import running_sums
from counterweight.workspace import stage

FEATURE_BITS = 9
KEY_BITS = 60
# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B9)
PIECE_SCHEMA = (
    "curve_key long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


def pack_along_curve(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4_096,
    id_col: str = "doc_id",
    text_col: str = "text",
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Pack documents in Hilbert order, returning one row per document piece within a sequence.

    The output columns are ``id_col``, ``curve_key``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``token_ids`` as
    little-endian unsigned 32-bit integers. Every document ends with ``end_id``, so null or empty
    text yields one token. Long documents span consecutive sequences. Ties on the curve key are
    broken by document id, nulls first. Rows with duplicate ids are all packed, empty input
    produces no rows, and other columns are ignored.
    """
    if sequence_length < 1 or not 2 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions 2 to {KEY_BITS}"
        )
    encoder = Encoder(tokenizer_file)
    id_dtype = encoder.narrowest_id
    bits = KEY_BITS // dimensions
    # Balance the signs in each direction so that document length does not bias the projection.
    signs = np.tile([1, -1], (dimensions, 1 << FEATURE_BITS - 1))
    directions = np.random.default_rng(seed).permuted(signs, axis=1)

    def encode_with_curve_key(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts, end_id)
        keys = hilbert_keys(compute_grid_cells(ids, directions, bits), bits)
        return make_struct_array(
            curve_key=keys, doc_tokens=ids.lengths, ids=ids.to_binary(id_dtype)
        )

    def split_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["ids"]):
                yield _pieces(batch[batch_slice], id_dtype, sequence_length)

    encode_udf = batched_arrow_udf(
        encode_with_curve_key, "curve_key long, doc_tokens long, ids binary"
    )
    # Materialize the generated row ids so that they are stable across task retries.
    encoded = stage(
        docs.select(
            col(id_col).alias("id"), encode_udf(sanitize_text(text_col)).alias("doc")
        ).selectExpr(
            "id",
            "doc.*",
            "xxhash64(doc.ids) AS content",
            "monotonically_increasing_id() AS row",
        ),
        "encoded-documents",
    )
    # Sort only keys and lengths. Token ids are shuffled once, in the join with their positions.
    sort_cols = ["curve_key", "id", "content", "row"]
    cumulative = running_sums(
        encoded.select(*sort_cols, "doc_tokens"), (), sort_cols, "doc_tokens"
    )
    positions = cumulative.selectExpr(
        "row", "doc_tokens_so_far - doc_tokens AS position"
    )
    joined = encoded.join(positions.hint("shuffle_hash"), "row")
    schema = f"id {encoded.schema['id'].dataType.simpleString()}, {PIECE_SCHEMA}"
    pieces = joined.select("id", "curve_key", "position", "ids").mapInArrow(
        split_docs, schema
    )
    return pieces.withColumnRenamed("id", id_col)


def padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4_096
) -> DataFrame:
    """Return ``n_tokens`` and ``token_ids`` right-padded with ``pad_id``, per ``sequence_id``."""
    ordered = array_sort(collect_list(struct("offset", "token_ids")))
    ids = aggregate(ordered["token_ids"], lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding).alias(
            "token_ids"
        ),
    )


def compute_grid_cells(ids: Ragged, directions: np.ndarray, bits: int) -> np.ndarray:
    """Compute a ``bits``-bit grid coordinate per direction (rows) and document (columns)."""
    features = ids.values * GOLDEN_RATIO_MULTIPLIER >> 32 - FEATURE_BITS
    n_bins = len(ids.lengths) << FEATURE_BITS
    counts = np.bincount(
        offsets_to_row_indices(ids.offsets) << FEATURE_BITS | features, minlength=n_bins
    )
    # Use each count's bit length as its weight. This dampens frequent tokens and keeps all sums
    # integer-valued, so results do not depend on batching.
    _, bit_lengths = np.frexp(counts.astype(np.float32))
    weights = bit_lengths.astype(np.float32).reshape(len(ids.lengths), -1)
    projected = (directions.astype(np.float32) @ weights.T).astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", weights, weights).astype(np.float64))
    normalized = projected / (norms + np.abs(projected))
    return ((normalized + 1) * (1 << bits - 1)).astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each column of ``cells`` (based on Skilling, 2004)."""
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # If the bit is set, invert the first axis's low bits; else swap them with this axis's.
            bit_is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(bit_is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(bit_is_set, low_mask, swap_mask)
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the key's Gray code.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _pieces(
    docs: pa.RecordBatch, id_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    """Split each document at the sequence boundaries of the global token stream."""
    ids = Ragged.of_bytes(docs["ids"], id_dtype)
    doc_start = docs["position"].to_numpy()
    doc_end = doc_start + ids.lengths
    first_sequence = doc_start // sequence_length
    piece_offsets = lengths_to_offsets(
        (doc_end - 1) // sequence_length - first_sequence + 1
    )
    doc_idx = offsets_to_row_indices(piece_offsets)
    sequence_id = (
        first_sequence[doc_idx] + np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    )
    piece_start = np.maximum(doc_start[doc_idx], sequence_id * sequence_length)
    length = (
        np.minimum(doc_end[doc_idx], (sequence_id + 1) * sequence_length) - piece_start
    )
    return pa.record_batch(
        {
            "id": docs["id"].take(doc_idx),
            "curve_key": docs["curve_key"].take(doc_idx),
            "start": piece_start - doc_start[doc_idx],
            "length": length,
            "doc_tokens": ids.lengths[doc_idx],
            "sequence_id": sequence_id,
            "offset": piece_start % sequence_length,
            "token_ids": Ragged(ids.values, lengths_to_offsets(length)).to_binary(),
        }
    )
