"""Exact top-k maximum inner product search using a distributed M-tree.

The root page has a bounded number of entries and is serialized with each task. Each entry's rows
are split into as many subtrees as needed, stored as a table with one row per page. A query first
searches its home subtree, one of those under its nearest entry. It then searches only the subtrees
whose covering radius overlaps the search radius set by its k-th best match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    transform,
    when,
)

from counterweight.llm import mtree
from counterweight.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from counterweight.llm.frames import bounded_sample
from counterweight.llm.mtree import NO_ID, NO_SCORE, Page, VectorSpace
from counterweight.operators.frames import create_small_dataframe
from counterweight.operators.skew import SALT_COL, SideTable, salt_join_keys
from counterweight.workspace import stage

ROOT_ENTRIES = 2_048
PAGE_ENTRIES = 128
# Subtrees and query blocks are limited by both row count and total vector components.
SUBTREE_ROWS = 32_768
MIN_SUBTREE_ROWS = 4_096
QUERY_ROWS = 2_048
MAX_VECTOR_COMPONENTS = 1 << 21
RESULT_SCHEMA = "query_id long, rank int, id long, score long"
PAGE_SCHEMA = """
    subtree long, page long, is_leaf boolean, refs array<long>, vectors array<long>,
    radii array<double>, parent_distances array<double>
"""
VISIT_SCHEMA = "id long, vector array<long>, bar_score long, bar_id long, subtree long"


def quantized(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(``scale`` * x), or null if non-finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


class RootPage(NamedTuple):
    """M-tree root page. Entry i covers subtrees ``[first_subtrees[i], first_subtrees[i + 1])``."""

    space: VectorSpace
    pivots: np.ndarray
    radii: np.ndarray
    first_subtrees: np.ndarray

    def visits(
        self, queries: pa.RecordBatch, at_home: bool
    ) -> Iterator[pa.RecordBatch]:
        """Route queries to subtrees, adding a ``subtree`` column.

        With ``at_home``, each query goes to its home subtree. Otherwise it goes to every other
        subtree that could hold a match reaching its pruning threshold, ``bar_score``.
        """
        vectors = _to_padded_matrix(queries["vector"], self.space)
        subtree_counts = np.diff(self.first_subtrees)
        squared_norms = mtree.squared_lengths(vectors)
        scores = vectors @ self.pivots.T
        nearest = scores.argmax(axis=1)
        home_subtrees = (
            self.first_subtrees[nearest]
            + queries["id"].to_numpy() % subtree_counts[nearest]
        )
        if at_home:
            yield queries.append_column("subtree", pa.array(home_subtrees))
            return
        lower_bounds = (
            self.space.query_distances(squared_norms[:, None], scores) - self.radii
        )
        search_radii = self.space.search_radii(
            squared_norms, queries["bar_score"].to_numpy()
        )
        for subtree, entry in enumerate(offsets_to_row_indices(self.first_subtrees)):
            routed = queries.filter(
                (lower_bounds[:, entry] <= search_radii) & (home_subtrees != subtree)
            )
            if len(routed):
                yield routed.append_column(
                    "subtree", pa.array(np.full(len(routed), subtree))
                )


class InnerProductIndex:
    """Inner product search index over ``rows``, each with an integer id and an integer vector.

    Rows and queries are dropped if the id, the vector or any component is null, or if the vector's
    norm is 2^31 or more, which could overflow a score. Shorter or empty vectors are zero-padded.
    Duplicate rows are all indexed, and other columns are ignored. Pivots come from a sample of at
    most ``ROOT_ENTRIES`` rows and affect only performance.
    """

    def __init__(self, rows: DataFrame, id_col: str = "id", vector_col: str = "vector"):
        self.id_col, self.vector_col = id_col, vector_col
        rows = stage(self._usable(rows), "vectors")
        n_rows, width, max_squared_norm = rows.agg(
            count("*"), F.max(size("vector")), F.max(_squared_length("vector"))
        ).first()
        self.root = self.pages = None
        if n_rows:
            self.root, self.pages = _build_index(
                rows, n_rows, VectorSpace(max(width, 1), max_squared_norm)
            )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``id``, ``score``.

        ``queries`` uses the same columns as the indexed rows. Rows with the query's own id are
        excluded, and ties are broken by ascending id. Queries are deduplicated by id, keeping the
        vector that sorts first. The result is empty if the index or ``queries`` is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if self.root is None:
            return create_small_dataframe(queries.sparkSession, [], RESULT_SCHEMA)
        unique_queries = (
            self._usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
        )
        unique_queries = stage(unique_queries, "queries")
        unbounded_queries = unique_queries.withColumns(
            {"bar_score": lit(NO_SCORE), "bar_id": lit(NO_ID)}
        )
        home_matches = stage(
            self._visit(unbounded_queries, k, at_home=True), "first-matches"
        )
        thresholds = _rank_top_k(home_matches, k).filter(col("rank") == k)
        bounded_queries = unique_queries.join(
            thresholds.selectExpr("query_id AS id", "score", "id AS match"),
            "id",
            "left",
        ).select(
            *unique_queries.columns,
            coalesce("score", lit(NO_SCORE)).alias("bar_score"),
            coalesce("match", lit(NO_ID)).alias("bar_id"),
        )
        return _rank_top_k(
            home_matches.unionByName(self._visit(bounded_queries, k, at_home=False)), k
        )

    def _usable(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            col(self.id_col).cast("long").alias("id"),
            col(self.vector_col).cast("array<long>").alias("vector"),
        ).filter(col("id").isNotNull() & (_squared_length("vector") < 2.0**62))

    def _visit(self, queries: DataFrame, k: int, at_home: bool) -> DataFrame:
        """Return the matches from each visited subtree, salting hot subtrees across tasks."""
        root, space = self.root, self.root.space
        block_rows = _clamp_row_count(QUERY_ROWS, space)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _slice_batches(batches, block_rows):
                yield from root.visits(block, at_home)

        def search_subtree(query_block: pa.Table, pages: pa.Table) -> pa.Table:
            matches = np.empty((3, 0), np.int64)
            if len(query_block):
                ids = query_block["id"].to_numpy()
                vectors = _to_padded_matrix(query_block["vector"], space)
                thresholds = (
                    query_block["bar_score"].to_numpy(),
                    query_block["bar_id"].to_numpy(),
                )
                subtree = _read_pages(pages, space)
                matches = mtree.BestFirstSearch(
                    subtree, space, ids, vectors, thresholds, k
                ).run()
            return pa.table(list(matches), ["query_id", "score", "id"])

        visits = queries.mapInArrow(route_queries, VISIT_SCHEMA)
        salt_counts = visits.groupBy("subtree").agg(
            ceil(count("*") / block_rows).alias("_salts")
        )
        salted_queries, salted_pages = salt_join_keys(
            visits, self.pages, ["subtree"], ["id"], SideTable(salt_counts), "inner"
        )
        cogrouped = salted_queries.groupBy("subtree", SALT_COL).cogroup(
            salted_pages.groupBy("subtree", SALT_COL)
        )
        return cogrouped.applyInArrow(
            search_subtree, "query_id long, score long, id long"
        )


def _build_index(
    rows: DataFrame, n_rows: int, space: VectorSpace
) -> tuple[RootPage, DataFrame]:
    # A query is replicated for each subtree it visits, so only shrink subtrees to use all cores.
    rows_per_core = n_rows // rows.sparkSession.sparkContext.defaultParallelism
    subtree_rows = _clamp_row_count(
        min(SUBTREE_ROWS, max(MIN_SUBTREE_ROWS, rows_per_core)), space
    )
    n_pivots = min(math.ceil(2 * n_rows / subtree_rows), ROOT_ENTRIES)
    sample = bounded_sample(rows, "id", col("vector"), n_pivots).toArrow()["value"]
    pivots = (
        _to_padded_matrix(sample, space)
        if len(sample)
        else np.zeros((1, space.width), np.int64)
    )
    lifted_pivots = space.lifted(pivots)
    block_rows = _clamp_row_count(QUERY_ROWS, space)

    def assign_to_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _slice_batches(batches, block_rows):
            points = space.lifted(_to_padded_matrix(block["vector"], space))
            entries, distances = map(
                pa.array, mtree.nearest_pivots(points, lifted_pivots)
            )
            yield block.append_column("entry", entries).append_column(
                "distance", distances
            )

    def build_subtree(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group["id"].to_numpy()
        vectors = _to_padded_matrix(group["vector"], space)
        pages = mtree.bulk_load(ids, vectors, space, PAGE_ENTRIES)
        flat_pages = [page._replace(vectors=page.vectors.ravel()) for page in pages]
        page_keys = {
            "subtree": [group["subtree"][0]] * len(pages),
            "page": range(len(pages)),
        }
        return pa.table(
            page_keys
            | dict(zip(Page._fields, zip(*flat_pages, strict=True), strict=True))
        )

    assigned = rows.mapInArrow(
        assign_to_pivots, "id long, vector array<long>, entry long, distance double"
    )
    assigned = stage(
        assigned.withColumn("row", monotonically_increasing_id()), "routed-vectors"
    )
    entry_stats = assigned.groupBy("entry").agg(count("*"), F.max("distance")).toArrow()
    entries, sizes, radii = (
        column.to_numpy() for column in entry_stats.sort_by("entry").columns
    )
    subtree_counts = -(-sizes // subtree_rows)
    root = RootPage(space, pivots[entries], radii, lengths_to_offsets(subtree_counts))
    subtree_ranges = create_small_dataframe(
        rows.sparkSession,
        zip(entries, root.first_subtrees, subtree_counts),
        "entry long, first_subtree long, n_subtrees long",
    )
    bucketed = assigned.join(broadcast(subtree_ranges), "entry").selectExpr(
        "first_subtree + pmod(xxhash64(row), n_subtrees) AS subtree", "id", "vector"
    )
    return root, stage(
        bucketed.groupBy("subtree").applyInArrow(build_subtree, PAGE_SCHEMA),
        "mtree-pages",
    )


def _read_pages(pages: pa.Table, space: VectorSpace) -> list[Page]:
    columns = pages.sort_by("page").select(Page._fields).columns
    flat_pages = [
        Page(is_leaf.as_py(), *(field.values.to_numpy() for field in list_fields))
        for is_leaf, *list_fields in zip(*columns, strict=True)
    ]
    return [
        page._replace(vectors=page.vectors.reshape(-1, space.width))
        for page in flat_pages
    ]


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _squared_length(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _clamp_row_count(rows: int, space: VectorSpace) -> int:
    return max(1, min(rows, MAX_VECTOR_COMPONENTS // space.width))


def _slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, space: VectorSpace
) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to the index width."""
    resized = pc.list_slice(vectors, 0, space.width, return_fixed_size_list=True)
    return pc.list_flatten(resized).fill_null(0).to_numpy().reshape(-1, space.width)
