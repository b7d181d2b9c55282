"""Quality filters for repetitive documents, based on a word-level suffix array.

Suffixes with a shared prefix are adjacent in the suffix array and form an interval whose longest
common prefix (LCP) is a repeated passage. The deepest LCP interval containing a suffix gives the
maximal repeat starting at that word. The rules limit the union of those spans and the longest one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from counterweight.llm.arrays import (
    Ragged,
    batched_arrow_udf,
    offsets_to_row_indices,
    row_sums,
    split_words,
    make_struct_array,
)
from counterweight.llm.frames import sanitize_text

SYMBOLS = b"#*$%&|<>"
# A suffix array uses about 20 times as much memory as its input text.
SUFFIX_BATCH_BYTES = 1 << 19
METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to be kept. All limits are inclusive."""

    min_words: int = 20
    # Minimum length in words for a passage that occurs twice in a document to count as a repeat.
    min_repeat_words: int = 8
    max_repeat_word_percent: int = 30
    max_covered_char_percent: int = 30
    max_longest_repeat: int = 400

    def base_failed(self, metrics: Column) -> Column:
        """Return whether the document has too few words or too high a share of them in repeats."""
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_word_percent * n_words
        )

    def kept(self, metrics: Column) -> Column:
        """Return whether the document passes the base, coverage and longest-repeat rules."""
        word_chars = metrics["word_chars"]
        repeat_chars = metrics["repeat_chars"]
        return (
            ~self.base_failed(metrics)
            & (100 * repeat_chars <= self.max_covered_char_percent * word_chars)
            & (metrics["longest_repeat"] <= self.max_longest_repeat)
        )


def measure_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id_col``, full-text metrics, ``base_failed`` and ``kept`` without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts characters in ``SYMBOLS``, and ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``repeat_spans`` is the union of all repeats, including first and overlapping
    occurrences, as half-open word ranges. It covers ``n_repeat_words`` words and ``repeat_chars``
    characters; ``covered_fraction`` is ``repeat_chars / word_chars``. ``longest_repeat`` is
    measured in words.

    A null or empty text scores 0 on every metric and is too short to be kept. Rows are evaluated
    independently, so ids may be null or duplicated. Empty input produces empty output, and other
    columns are ignored.
    """
    metrics = col("measures")
    covered_fraction = metrics["repeat_chars"] / greatest(metrics["word_chars"], lit(1))
    doc_metrics = docs.select(
        col(id_col).alias("id"), _repetition_metrics(text_col, rules).alias("measures")
    )
    return doc_metrics.select(
        col("id").alias(id_col),
        "measures.*",
        covered_fraction.alias("covered_fraction"),
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Filter to the rows :func:`measure_repetition` marks as kept, with all columns unchanged."""
    return docs.filter(rules.kept(_repetition_metrics(text_col, rules)))


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its successor.

    The last symbol must be unique. Ranks are refined by prefix doubling (Manber and Myers, 1993),
    re-sorting only the suffixes that are still tied.
    """
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks = [np.zeros(len(symbols), np.int32)]
    keys, prefix_len = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        keys = keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank = ranks[-1].copy()
        order[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_group_start
        )
        ranks.append(rank)
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + prefix_len]
        prefix_len *= 2

    # Equal ranks at level i imply 2^i matching symbols, so compute each LCP by binary lifting.
    matches = np.flatnonzero(symbols[order[:-1]] == symbols[order[1:]])
    left = order[matches]
    right = order[matches + 1]
    length = np.zeros(len(matches), np.int64)
    for level, rank in reversed(list(enumerate(ranks[1:-1]))):
        length += (rank[left + length] == rank[right + length]) * (1 << level)
    lcp = np.zeros(len(symbols), np.int64)
    lcp[matches] = length
    return order, lcp


def _repetition_metrics(text_col: str, rules: RepetitionRules) -> Column:
    def compute_metrics(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        word_lengths = pc.utf8_length(words).to_numpy()
        repeat_lengths = _longest_repeat_lengths(words, offsets)
        repeat_lengths[repeat_lengths < rules.min_repeat_words] = 0
        positions = np.arange(len(words))
        doc_idx = offsets_to_row_indices(offsets)
        covered = np.maximum.accumulate(positions + repeat_lengths) > positions
        longest_repeat = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_repeat, doc_idx[covered], repeat_lengths[covered])
        return make_struct_array(
            n_words=np.diff(offsets),
            word_chars=row_sums(word_lengths, offsets),
            n_symbols=_count_symbols(texts),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=row_sums(covered, offsets),
            repeat_chars=row_sums(word_lengths * covered, offsets),
            longest_repeat=longest_repeat,
            repeat_spans=_positions_to_spans(
                positions[covered], doc_idx[covered], offsets
            ),
        )

    return batched_arrow_udf(compute_metrics, METRICS_SCHEMA, SUFFIX_BATCH_BYTES)(
        sanitize_text(text_col)
    )


def _longest_repeat_lengths(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest within-document repeat starting at each word."""
    # Give each text a disjoint alphabet and a unique sentinel so one suffix array covers the batch.
    word_ids = (
        offsets_to_row_indices(offsets) << 32
        | words.dictionary_encode().indices.to_numpy()
    )
    symbols = np.insert(word_ids, offsets[1:], -np.arange(1, len(offsets)))
    order, lcp = suffix_array(symbols)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, 1))
    return repeat_lengths[symbols >= 0]


def _positions_to_spans(
    positions: np.ndarray, doc_idx: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Merge consecutive ``positions`` into half-open spans within each document."""
    is_start = np.diff(positions + doc_idx, prepend=-2) > 1
    local_pos = positions - offsets[doc_idx]
    spans = make_struct_array(
        start=local_pos[is_start], end=local_pos[np.roll(is_start, -1)] + 1
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_idx[is_start], np.arange(len(offsets))), spans
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = Ragged.of_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = (
        offsets_to_row_indices(doc_lines.offsets.to_numpy()) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
