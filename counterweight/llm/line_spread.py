"""Remove boilerplate lines that appear on many different sites.

Boilerplate is identified by distinct site count, however often a single site repeats a line. Site
counts are estimated with HyperLogLog sketches, which merge before the shuffle and stay small for
the most common lines. Exact counts are computed only for lines whose estimate is too close to the
threshold to be reliable. An article copied in full by many sites is not boilerplate, so its lines
are excluded from removal.

The boilerplate hashes are broadcast to avoid shuffling the documents. If there are too many to
broadcast, the lines are joined to the hashes and their positions joined back to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    arrow_udf,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    left,
    lit,
    posexplode_outer,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from counterweight.functions.columns import with_pushdown_barrier
from counterweight.llm.arrays import offsets_to_row_indices
from counterweight.llm.frames import LookupTable, with_row_key
from counterweight.operators.skew import lookup
from counterweight.workspace import stage

LINE_PADDING = " \t\v\f\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
ERROR_MARGIN_SIGMAS = 6
# 64 MB of hashes.
BROADCAST_LINES = 8_000_000
# About five words: long enough to distinguish articles, short enough to survive most edits.
HEAD_TAIL_CHARS = 32
# In a large group, tolerate one outlier per this many copies, as edits can make one look unrelated.
COPIES_PER_OUTLIER = 20


def remove_spread_lines(
    docs: DataFrame,
    min_sites: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove all occurrences of lines found on ``min_sites`` or more sites from ``docs``.

    Lines are split on line feeds, trimmed, and compared by 64-bit hash. Blank lines and null or
    empty texts are preserved. All rows are returned, including duplicates and rows with null ids,
    with their original columns plus ``n_removed_lines``, which overwrites any column of that name.
    Null sites do not count towards the threshold, but their documents are still cleaned. Empty
    input produces empty output.

    A document consisting only of common lines may be a copied article. Its lines are preserved,
    including in edited copies, unless they also appear in unrelated documents (e.g. a licence).
    """
    rows = with_row_key(docs, id_col, text_col)
    text = col("row")[text_col]
    site = col("row")[site_col]
    positions = col("places")
    lines = _line_hashes(text)
    occurrences = stage(
        rows.filter(site.isNotNull())
        # Project before exploding; a single select would copy the whole row for every line.
        .select(xxhash64(site).alias("site"), lines.alias("lines"))
        .select("site", explode_outer("lines").alias("line"))
        .filter("line IS NOT NULL"),
        "lines",
    )
    common_lines = stage(
        spread_lines(occurrences, min_sites, sketch_bits), "spread-lines"
    )
    with_positions = (
        _with_positions_by_search
        if common_lines.count() <= BROADCAST_LINES
        else _with_positions_by_join
    )
    copied_lines = _find_copied_lines(
        with_positions(rows, lines, common_lines), text, min_sites
    )
    rows = with_positions(
        rows,
        lines,
        stage(common_lines.join(copied_lines, "line", "left_anti"), "boilerplate"),
    )
    cleaned_row = (
        col("row")
        .withField(
            text_col,
            when(size(positions) == 0, text).otherwise(_remove_lines(text, positions)),
        )
        .withField("n_removed_lines", size(positions).cast("long"))
    )
    return rows.select(with_pushdown_barrier(cleaned_row).alias("row")).select("row.*")


def drop_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Apply :func:`remove_spread_lines`, returning only the input columns, whatever their names.

    Documents that contain only boilerplate are dropped. Documents that were already blank are
    kept, as are all copies of an article.
    """
    wrapped = docs.select(
        col(id_col).alias("doc_id"),
        col(text_col).alias("text"),
        col(site_col).alias("source"),
        struct("*").withField(text_col, lit("")).alias("rest"),
    )
    return (
        remove_spread_lines(wrapped, min_sites)
        .filter((col("n_removed_lines") == 0) | col("text").rlike(r"\S"))
        .select(col("rest").withField(text_col, col("text")).alias("row"))
        .select("row.*")
    )


def spread_lines(occurrences: DataFrame, min_sites: int, sketch_bits: int) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values."""
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = max(
        1.0, ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates = occurrences.groupBy("line").agg(approx_site_count.alias("sites"))
    candidates = stage(
        estimates.filter(col("sites") >= min_sites - margin), "line-estimates"
    )
    is_above_margin = col("sites") > min_sites + margin
    confirmed = (
        LookupTable(candidates.filter(~is_above_margin).select("line"), ["line"])
        .onto(occurrences, ["site"], "left_semi")
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).unionByName(confirmed).select("line")


def _find_copied_lines(rows: DataFrame, text: Column, min_sites: int) -> DataFrame:
    """Return each ``line`` at ``places`` in ``rows`` that is common only due to copied articles.

    A line qualifies if it appears in a document that cleaning would empty, and the number of
    unrelated documents containing it is below ``min_sites`` or the outlier tolerance. Documents
    are related if their longest lines share a prefix or suffix.
    """
    lines = _line_hashes(text)
    positions = col("places")
    remaining_text = _remove_lines(text, positions)
    # Don't fingerprint a mostly original document by a common line, even if that is its longest.
    body = when(
        F.length(remaining_text) > F.length(text) / 2, remaining_text
    ).otherwise(text)
    common_hashes = transform(
        array(lines), lambda hashes: transform(positions, lambda pos: hashes[pos])
    )[0]
    matched_docs = stage(
        rows.withColumn("places", with_pushdown_barrier(positions))
        .filter(size(positions) > 0)
        .select(
            "key.text_hash",
            _head_tail_hashes(body).alias("ends"),
            (size(positions) == size(array_compact(lines))).alias("is_emptied"),
            array_distinct(common_hashes).alias("lines"),
        ),
        "line-carriers",
    )
    # Each pair links a head to a tail, so heads + tails - pairs counts a text and its edits once.
    n_heads, n_tails, n_pairs = map(count_distinct, ("ends.head", "ends.tail", "ends"))
    threshold = greatest(
        lit(min_sites), count_distinct("text_hash") / COPIES_PER_OUTLIER
    )
    return (
        matched_docs.select(
            "text_hash", "ends", "is_emptied", explode("lines").alias("line")
        )
        .groupBy("line")
        .agg(
            (bool_or("is_emptied") & (n_heads + n_tails - n_pairs < threshold)).alias(
                "is_copied"
            )
        )
        .filter("is_copied")
        .select("line")
    )


def _head_tail_hashes(text: Column) -> Column:
    """Hash the ``head`` and ``tail`` of the longest line. Edits rarely change both."""

    def hash_head_tail(longest: Column) -> Column:
        line = longest["line"]
        length = lit(HEAD_TAIL_CHARS)
        head = xxhash64(left(line, length))
        tail = xxhash64(right(line, length))
        return struct(head.alias("head"), tail.alias("tail"))

    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(LINE_PADDING)))
    lines_with_length = transform(
        lines, lambda line: struct(F.length(line), line.alias("line"))
    )
    return transform(array(array_max(lines_with_length)), hash_head_tail)[0]


def _line_hashes(text: Column) -> Column:
    """Return the hash of each trimmed line, with null for blank lines."""

    def hash_line(line: Column) -> Column:
        return xxhash64(btrim(line, lit(LINE_PADDING)))

    hashes = transform(split(coalesce(text, lit("")), "\n"), hash_line)
    return transform(
        hashes, lambda line_hash: when(line_hash != hash_line(lit("")), line_hash)
    )


def _with_positions_by_search(
    rows: DataFrame, lines: Column, spread: DataFrame
) -> DataFrame:
    """Add the positions of the ``spread`` lines as ``places``, using a broadcast lookup.

    Only hashes are sent to Python, not the text.
    """
    broadcast_hashes = rows.sparkSession.sparkContext.broadcast(
        np.sort(spread.toArrow()["line"].to_numpy())
    )

    @arrow_udf("array<int>")
    def find_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes = batch.flatten()
            offsets = batch.offsets.to_numpy()
            values = hashes.fill_null(0).to_numpy()
            is_match = broadcast_hashes.value.searchsorted(
                values
            ) < broadcast_hashes.value.searchsorted(values, "right")
            match_indices = np.flatnonzero(
                is_match & hashes.is_valid().to_numpy(zero_copy_only=False)
            )
            positions = (
                match_indices - offsets[offsets_to_row_indices(offsets)[match_indices]]
            ).astype(np.int32)
            yield pa.ListArray.from_arrays(
                np.searchsorted(match_indices, offsets), positions
            )

    return rows.withColumn("places", find_positions(lines))


def _with_positions_by_join(
    rows: DataFrame, lines: Column, spread: DataFrame
) -> DataFrame:
    """Add the positions of the ``spread`` lines as ``places``, using joins to handle any size."""
    exploded = rows.select("key", posexplode_outer(lines).alias("place", "line"))
    exploded = stage(exploded.filter("line IS NOT NULL"), "placed-lines")
    matches = lookup(exploded, spread, ["line"], ["key", "place"], "left_semi")
    positions = matches.groupBy("key").agg(collect_set("place").alias("places"))
    return rows.join(positions, "key", "left").withColumn(
        "places", coalesce("places", array())
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions`` from ``text``, in time linear in the text length."""

    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining, lambda pos: lines[pos]), "\n")

    # Bind the split to a lambda argument so it is evaluated once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining)[0]
