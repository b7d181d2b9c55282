"""Shingle sets and their MinHash signatures (Broder, 1997), stored as one byte per minimum."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from counterweight.llm.arrays import (
    batched_arrow_udf,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
    make_struct_array,
)

# Takes a tile's payloads and returns a function: (probe index, candidate indices) -> match mask.
Comparer = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# 2^64 divided by the golden ratio. It is odd, so multiplication modulo 2^64 is invertible.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_DTYPE = np.dtype("<u8")
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with MinHash, using LSH banding to generate candidates.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shingle set holds the 64-bit hashes
    of a text's n-grams of ``shingle_words`` words; a shorter text becomes a single shingle. Two
    texts are near duplicates if the Jaccard similarity of their sets is at least ``threshold``.

    A pair at the threshold shares no band with probability (1 - threshold ** band_rows) ** bands,
    which is 3e-6 for the defaults and 7e-9 at 0.85. A lower threshold needs more or shorter bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    # Maximum false negative rate of the signature comparison for pairs at the threshold.
    signature_miss_rate: float = 1e-8
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the sizes must be positive, and the threshold above 0 and at most 1"
            )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's ``n_shingles``, 128-bit ``digest`` and ``signature``."""
        shape = (2, self.bands * self.band_rows, 1)
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 1 << 64, shape, np.uint64
        )

        def compute_signature(shingles: np.ndarray) -> bytes:
            # Multiply-add modulo 2^64 is a universal family for 32-bit keys (Dietzfelbinger, 1996).
            keys = shingles >> 32
            minima = np.full(len(multipliers), ~np.uint64(0))
            for start in range(0, len(keys), SHINGLES_PER_STEP):
                hashes = multipliers * keys[start : start + SHINGLES_PER_STEP]
                hashes += increments
                np.minimum(minima, hashes.min(axis=1), out=minima)
            return (minima * HASH_MULTIPLIER >> 56).astype(np.uint8).tobytes()

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            return make_struct_array(
                n_shingles=pa.array(map(len, sets)),
                digest=pa.array(map(xxhash.xxh3_128_digest, sets)),
                signature=pa.array(map(compute_signature, sets)),
            )

        return batched_arrow_udf(
            compute_sketches, "n_shingles long, digest binary, signature binary"
        )(text)

    def shingles(self, text: Column) -> Column:
        """Return the text's full shingle set as sorted hashes packed into a binary value."""

        def serialize_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    hashes.astype(SHINGLE_DTYPE).tobytes()
                    for hashes in self.shingle_sets(texts)
                ]
            )

        return batched_arrow_udf(serialize_shingles, "binary")(text)

    def buckets(self, signature_col: str) -> Column:
        """Return an array with the LSH bucket of ``signature_col`` in each band."""
        starts = range(1, self.bands * self.band_rows + 1, self.band_rows)
        return array(
            *(
                xxhash64(lit(start), substring(signature_col, start, self.band_rows))
                for start in starts
            )
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, offsets = split_words(pc.ascii_lower(texts))
        words = words.dictionary_encode()
        vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        # Zero-pad each text so shingles never span two texts and a short text still fills one.
        padding = self.shingle_words - 1
        stream = np.insert(
            word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], padding), 0
        )
        hashes = np.zeros(len(stream) - padding, np.uint64)
        for shift in range(self.shingle_words):
            hashes = (
                hashes ^ hashes >> 29 ^ stream[shift : shift + len(hashes)]
            ) * HASH_MULTIPLIER
        n_words = np.diff(offsets)
        starts = offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        return [
            _deduplicate_hashes(hashes[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    @cached_property
    def fewest_equal_minima(self) -> int:
        """Number of minima two signatures must share, from the binomial tail at the threshold."""
        # Build the PMF by convolution: binomial coefficients overflow a float for long signatures.
        pmf = np.ones(1)
        for _ in range(self.bands * self.band_rows):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
        return int(np.searchsorted(np.cumsum(pmf), self.signature_miss_rate))

    def compare_signatures(self, signatures: Sequence[bytes]):
        """Approximate :data:`Comparer` that filters candidate pairs by signature agreement."""
        minima = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        min_matches = self.fewest_equal_minima
        return (
            lambda probe, candidates: (minima[candidates] == minima[probe]).sum(axis=1)
            >= min_matches
        )

    def compare_sets(self, payloads: Sequence[bytes]):
        """Exact :data:`Comparer` that checks the Jaccard threshold using integer arithmetic.

        Each set is reduced to a *delta*, its symmetric difference from the tile's majority
        shingles. Two sets differ exactly where their deltas do. Near duplicates have small deltas,
        and an inverted index counts the overlap for all candidates at once.
        """
        sets = [np.frombuffer(payload, SHINGLE_DTYPE) for payload in payloads]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        majority_shingles = shingles[2 * counts > len(sets)]
        deltas = [
            np.setxor1d(hashes, majority_shingles, assume_unique=True)
            for hashes in sets
        ]
        set_sizes, delta_sizes = (
            np.array(list(map(len, arrays))) for arrays in (sets, deltas)
        )
        index = np.concatenate(deltas)
        order = np.argsort(index)
        index, set_ids = (
            index[order],
            offsets_to_row_indices(lengths_to_offsets(delta_sizes))[order],
        )
        threshold = Fraction(str(self.threshold)).limit_denominator()

        def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
            starts = index.searchsorted(deltas[probe])
            offsets = lengths_to_offsets(
                index.searchsorted(deltas[probe], "right") - starts
            )
            entries = (starts - offsets[:-1])[
                offsets_to_row_indices(offsets)
            ] + np.arange(offsets[-1])
            delta_overlap = np.bincount(set_ids[entries], minlength=len(sets))[
                candidates
            ]
            n_sym_diff = (
                delta_sizes[probe] + delta_sizes[candidates] - 2 * delta_overlap
            )
            n_intersection = (
                set_sizes[probe] + set_sizes[candidates] - n_sym_diff
            ) // 2
            return (
                n_intersection * threshold.denominator
                >= (n_intersection + n_sym_diff) * threshold.numerator
            )

        return is_similar


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
