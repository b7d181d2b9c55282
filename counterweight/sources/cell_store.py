"""A persistent nearest-neighbour index that is updated incrementally with each batch.

Points are partitioned by cell and stored alongside the partitioning trees and per-cell statistics.
A batch reads only the cells near its own points, and splits only those it pushes over capacity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, size, zip_with

from counterweight.functions.vectors import distance
from counterweight.operators.frames import union_all
from counterweight.operators.neighbors import search
from counterweight.operators.neighbors.cells import (
    CELL_COL,
    PartitionLevel,
    cut_into_cells,
)
from counterweight.operators.neighbors.split_tree import (
    ROUNDING_TOLERANCE,
    UNDERFLOW_TOLERANCE,
)
from counterweight.operators.skew import SideTable, lookup
from counterweight.operators.tiles import Tiles
from counterweight.sources.parted_log import (
    PARTITION_COL,
    PartitionedLog,
    collect_partition_ids,
)
from counterweight.sources.stored import BatchTable
from counterweight.workspace import checkpoint

# Each batch that splits cells adds a tree level. At this limit, the next split rebuilds all cells.
MOST_LEVELS = 6
TREES_SCHEMA = f"level int, {CELL_COL} long, center binary, basis binary, nodes binary"
SUMMARY_SCHEMA = (
    f"{PARTITION_COL} long, n long, low array<double>, high array<double>, reach double"
)


class CellStore:
    """A cell-partitioned store of points.

    ``schema`` must include a unique ``id`` and finite ``features`` of length ``width``. ``reach``
    is the maximum distance at which a new point can affect a stored row; null means unbounded.
    Batches are written in order, and rewriting a batch overwrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        width: int,
        reach: Column | float = 0.0,
    ):
        self.log = PartitionedLog(spark, f"{path}/cells", schema, keys=["id"])
        self._trees = BatchTable(spark, f"{path}/trees", TREES_SCHEMA)
        self._summaries = BatchTable(spark, f"{path}/summaries", SUMMARY_SCHEMA)
        self._width = width
        self._reach = coalesce(lit(reach), lit(math.inf))
        self._cell_rows = search.max_rows_per_cell(width)
        self._loaded: tuple[list[int], list[PartitionLevel]] = [], []

    def search(
        self, queries: DataFrame, k: int, before: int, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Add each query's exact ``neighbors``, excluding itself, from batches < ``before``."""
        queries = checkpoint(queries)
        # Search each distinct vector once. Fetch k + 1 neighbours to allow for the self-match.
        distinct_vectors = queries.groupBy("features").agg(F.min("id").alias("id"))
        index = _StoredIndex(
            k + 1,
            carry,
            self._levels(before),
            lambda cell_ids: self.log.read(cell_ids, before),
        )
        without_self = F.filter(
            "neighbors", lambda neighbor: neighbor["id"] != col("id")
        )
        results = lookup(
            queries, index.search(distinct_vectors).drop("id"), ["features"], ["id"]
        )
        return results.withColumn("neighbors", F.slice(without_self, 1, k))

    def near(self, new_points_index: search.NeighborIndex, before: int) -> DataFrame:
        """Return the rows, with ``PARTITION_COL``, of every cell that a new point may affect."""
        centre = zip_with("low", "high", lambda low, high: low / 2 + high / 2)
        farthest_corner = expr(
            "transform(features, (x, at) -> if(x - low[at] > high[at] - x, low[at], high[at]))"
        )
        bounding_spheres = (
            self._summaries.latest(before)
            .withColumns({"id": col(PARTITION_COL), "features": centre})
            .withColumn("corner", farthest_corner)
        )
        radius = (distance("features", "corner") + col("reach")) * (
            1 + ROUNDING_TOLERANCE
        ) + UNDERFLOW_TOLERANCE
        affected_cells = new_points_index.search(
            bounding_spheres, within=radius
        ).filter(size("neighbors") > 0)
        return self.log.read(collect_partition_ids(affected_cells), before)

    def write(
        self, points: DataFrame, batch_no: int, updates: DataFrame | None = None
    ) -> None:
        """Insert new ``points`` and upsert ``updates``, the modified rows from :meth:`near`."""
        levels = self._levels(batch_no)
        points = points.withColumn(CELL_COL, search.root_cell())
        for level in levels:
            points = level.locate(points)
        upserts = points.withColumnRenamed(CELL_COL, PARTITION_COL)
        upserts = checkpoint(
            upserts if updates is None else upserts.unionByName(updates)
        )

        def read_merged(cell_ids: list[int] | None) -> DataFrame:
            unchanged = self.log.read(cell_ids, batch_no).join(
                upserts.select("id"), "id", "left_anti"
            )
            return unchanged.unionByName(upserts)

        new_summaries = checkpoint(
            self._summarize(read_merged(collect_partition_ids(upserts)))
        )
        unchanged_summaries = self._summaries.latest(batch_no).join(
            new_summaries, PARTITION_COL, "left_anti"
        )
        summaries = unchanged_summaries.unionByName(new_summaries)
        oversized = new_summaries.filter(col("n") > self._cell_rows)
        split_cell_ids = collect_partition_ids(oversized)
        if split_cell_ids:
            if len(levels) >= MOST_LEVELS:
                levels = []
                oversized = summaries
                split_cell_ids = collect_partition_ids(summaries)
            cells_to_split = SideTable(oversized.select(PARTITION_COL)).for_join()
            rows_to_split = read_merged(split_cell_ids).join(
                cells_to_split, PARTITION_COL, "left_semi"
            )
            rows_to_split = rows_to_split.withColumn(
                CELL_COL, col(PARTITION_COL) if levels else search.root_cell()
            )
            # New cells are at most half full, so they can double in size before the next split.
            reassigned, new_levels = cut_into_cells(
                checkpoint(rows_to_split.drop(PARTITION_COL)), self._cell_rows // 2
            )
            reassigned = reassigned.withColumnRenamed(CELL_COL, PARTITION_COL)
            upserts = upserts.join(
                cells_to_split, PARTITION_COL, "left_anti"
            ).unionByName(reassigned)
            summaries = summaries.join(
                cells_to_split, PARTITION_COL, "left_anti"
            ).unionByName(self._summarize(reassigned))
            self._store_levels([*levels, *new_levels], batch_no)
        self._summaries.write(summaries, batch_no)
        self.log.write(upserts, batch_no, split_cell_ids)

    def _summarize(self, rows: DataFrame) -> DataFrame:
        feature_cols = [col("features")[i] for i in range(self._width)]
        return rows.groupBy(PARTITION_COL).agg(
            count("*").alias("n"),
            array(*map(F.min, feature_cols)).alias("low"),
            array(*map(F.max, feature_cols)).alias("high"),
            F.max(self._reach).alias("reach"),
        )

    def _store_levels(self, levels: list[PartitionLevel], batch_no: int) -> None:
        level_dfs = (
            level.trees.withColumn("level", lit(i)) for i, level in enumerate(levels)
        )
        self._trees.write(union_all(level_dfs), batch_no)
        self._loaded = [batch_no], levels

    def _levels(self, before: int) -> list[PartitionLevel]:
        """Return the tree levels prior to batch ``before``, reloading only on a version change."""
        version = self._trees.batch_numbers(before)[-1:]
        if version != self._loaded[0]:
            trees = self._trees.latest(before)
            depth = trees.select("level").distinct().count()
            level_dfs = (
                trees.filter(col("level") == i).drop("level") for i in range(depth)
            )
            self._loaded = version, [
                PartitionLevel(df, self._cell_rows) for df in level_dfs
            ]
        return self._loaded[1]


class _StoredIndex(search.CellIndex):
    """A cell index that loads a cell only when a query needs it."""

    def __init__(
        self,
        k: int,
        carry: Sequence[str],
        levels: list[PartitionLevel],
        read_cells: Callable[[list[int]], DataFrame],
    ):
        super().__init__(k, carry=carry)
        self._levels, self._read = levels, read_cells

    def _tiles(self, queries: DataFrame, few_probes: bool) -> Tiles:
        queries = checkpoint(queries)
        stored = self._read(
            collect_partition_ids(queries.select(col(CELL_COL).alias(PARTITION_COL)))
        )
        columns = dict.fromkeys(["id", "features", *self._carry])
        targets = stored.select(*columns, col(PARTITION_COL).alias(CELL_COL))
        return Tiles.cut(queries, targets, CELL_COL, self._tile_rows)
