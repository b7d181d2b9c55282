"""k-nearest-neighbor join on unscaled Euclidean distance, with ties broken by lowest id.

1. Cap heavily duplicated points at their k + 1 lowest ids, since only those can be returned as
   neighbors. The other duplicates still get neighbor lists of their own.
2. Partition the points into cells of bounded size.
3. Search the home cell of each probe (query point), which is the cell that contains it. The k-th
   distance there is an upper bound on the true one.
4. Search other cells only for probes with a cell boundary within that bound, and merge the results.

Steps 3 and 4 each shuffle the points. If the probes are a small subset of the points, the bound can
come from a search among the probes instead, and a single pass covers all cells within it.

Each task processes one cell and one bounded tile of probes, regardless of data skew.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    least,
    lit,
    row_number,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from counterweight.functions.vectors import all_finite
from counterweight.operators.neighbors.cell_search import nearest_in_cell
from counterweight.operators.neighbors.cells import (
    CELL_COL,
    MARGIN_COL,
    PartitionLevel,
    cut_into_cells,
)
from counterweight.operators.skew import find_hot_keys, task_count
from counterweight.operators.tiles import (
    MIN_ROWS_PER_TASK,
    Tiles,
    to_matrix,
    to_list_array,
)
from counterweight.workspace import checkpoint

CELL_ROWS = 65_536
TILE_ROWS = 10_000
# High-dimensional vectors or a large k reduce cell and tile sizes to keep each within 128 MB.
VALUES_PER_TASK = 16_000_000
# A single-pass search saves one shuffle of the points but adds about six shuffles of the probes.
MIN_POINTS_PER_SPARSE_PROBE = 8


@dataclass(frozen=True)
class _PartitioningStats:
    """Statistics that determine how points are partitioned across tasks."""

    size: int
    largest_group: int
    largest_k: int
    width: int

    @classmethod
    def of(cls, points: DataFrame, by: Sequence[str], k: Column) -> _PartitioningStats:
        group_stats = points.groupBy(*by).agg(
            count_distinct(when(all_finite("features"), col("id"))).alias("sound"),
            count("*").alias("n"),
            F.max(k).alias("k"),
            F.max(F.size("features")).alias("width"),
        )
        totals = group_stats.selectExpr(
            "sum(sound)", "sum(n)", "max(n)", "max(least(k, n))", "max(width)"
        )
        valid_count, total_count, *other_stats = (
            total or 0 for total in totals.first()
        )
        if valid_count != total_count:
            raise ValueError(
                f"{total_count - valid_count} points lack a unique id or finite features"
            )
        return cls(total_count, *other_stats)

    def tile_rows(self, num_cores: int) -> int:
        """Return the number of probes per tile.

        Each tile gets a copy of its cell, so within the size limits tiles shrink only to keep all
        cores busy.
        """
        max_rows_in_memory = (
            VALUES_PER_TASK // ((self.largest_k + 1) * (self.width + 2)) + 1
        )
        return min(
            max(self.size // num_cores, TILE_ROWS), CELL_ROWS, max_rows_in_memory
        )


class CellIndex(ABC):
    """Base class for cell-based k-NN search. Subclasses supply the levels and the cells' points."""

    def __init__(
        self,
        k: int | str,
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
        stretch: float = 1.0,
    ):
        if isinstance(k, int) and k < 1:
            raise ValueError(f"the neighbour count must be at least 1, not {k}")
        if not 1 <= stretch < math.inf:
            raise ValueError(f"the stretch must be at least 1, not {stretch}")
        self._k = (col(k) if isinstance(k, str) else lit(k)).cast("int")
        self._by = list(by)
        self._carry = list(carry)
        self._stretch = float(stretch)
        self._first_cell = root_cell(by)
        self._levels: list[PartitionLevel] = []
        self._tile_rows = TILE_ROWS

    def search(
        self, probes: DataFrame, within: Column | None = None, skip_own_id: bool = False
    ) -> DataFrame:
        """Find the nearest points for each probe, optionally limited to the radius ``within``.

        Probes have the same schema as points. The added ``neighbors`` column is an array of
        ``struct<distance, id, ...>``, nearest first, and is shorter than k if too few points match.
        """
        radius = coalesce(lit(within), lit(math.inf))
        return self._search(
            self._in_first_cells(probes), radius, skip_own_id, few_probes=False
        )

    @abstractmethod
    def _tiles(self, probes: DataFrame, few_probes: bool) -> Tiles:
        """Split ``probes`` into bounded tiles, each paired with the points of its assigned cell."""

    def _in_first_cells(self, rows: DataFrame) -> DataFrame:
        """Assign each row to its root cell.

        The result is checkpointed because a constant cell id would turn joins on it into cross
        joins.
        """
        return checkpoint(rows.withColumn(CELL_COL, self._first_cell))

    def _search(
        self, probes: DataFrame, radius: Column, skip_own_id: bool, few_probes: bool
    ) -> DataFrame:
        output_cols = [
            *(name for name in probes.columns if name != CELL_COL),
            "neighbors",
        ]
        probes = probes.withColumns(
            {MARGIN_COL: lit(math.inf), "_k": self._k, "_radius": radius}
        )
        if not self._levels:
            return self._scan(probes, skip_own_id, few_probes).select(*output_cols)

        for level in self._levels:
            probes = level.locate(probes)
        home_results = checkpoint(
            self._scan(checkpoint(probes), skip_own_id).withColumn(
                "_radius", least("_radius", kth_distance("neighbors", col("_k")))
            )
        )
        is_complete = col("_radius") / self._stretch < col(MARGIN_COL)
        boundary_probes = home_results.filter(~is_complete)
        candidates = self._search_other_cells(boundary_probes, skip_own_id)
        merged = boundary_probes.join(candidates, [CELL_COL, "id"], "left").withColumn(
            "neighbors", merge_neighbor_lists("neighbors", "_finds", col("_k"))
        )
        return (
            home_results.filter(is_complete)
            .select(*output_cols)
            .unionByName(merged.select(*output_cols))
        )

    def _search_other_cells(self, probes: DataFrame, skip_own_id: bool) -> DataFrame:
        """Return each probe's top-k candidates within its radius but outside its home cell.

        Candidates are collected in ``_finds``. Probes without any are omitted.
        """
        routed_probes = probes.select(
            *self._by,
            "id",
            "features",
            "_k",
            "_radius",
            col(CELL_COL).alias("_home"),
            self._first_cell.alias(CELL_COL),
        )
        for level in self._levels:
            routed_probes = level.reach(routed_probes, col("_radius") / self._stretch)
        routed_probes = routed_probes.filter(col(CELL_COL) != col("_home"))
        rank_window = Window.partitionBy("_home", "id").orderBy(
            "_find.distance", "_find.id"
        )
        return (
            self._scan(routed_probes, skip_own_id)
            .select("_home", "id", "_k", explode("neighbors").alias("_find"))
            .withColumn("_rank", row_number().over(rank_window))
            .filter("_rank <= _k")
            .groupBy(col("_home").alias(CELL_COL), "id")
            .agg(collect_list("_find").alias("_finds"))
        )

    def _scan(
        self, probes: DataFrame, skip_own_id: bool, few_probes: bool = False
    ) -> DataFrame:
        """Add ``neighbors`` to each probe row by searching only its assigned cell."""
        tiles = self._tiles(probes, few_probes)
        fields = [
            StructField(name, tiles.right.schema[name].dataType)
            for name in ["id", *self._carry]
        ]
        neighbor_type = StructType([StructField("distance", DoubleType()), *fields])
        schema = StructType(
            [*probes.schema, StructField("neighbors", ArrayType(neighbor_type))]
        )
        carry, stretch = self._carry, self._stretch

        def scan_tile(tile: pa.Table, points: pa.Table) -> pa.Table:
            neighbor_lists = _lists(tile, points, carry, skip_own_id, stretch)
            return tile.append_column("neighbors", neighbor_lists)

        return tiles.apply(scan_tile, schema)


class NeighborIndex(CellIndex):
    """Reusable k-NN index over a DataFrame of points.

    ``points`` must have finite ``features`` and a non-null ``id`` that is unique within its group.
    ``k`` is an integer or the name of a column that is constant within each group. The point
    columns listed in ``carry`` are returned with every neighbor, which avoids a join whose keys
    would be skewed by duplicate points.

    A ``stretch`` above 1 makes the search approximate: it prunes regions that could only reduce
    the k-th distance by less than that factor. Each neighbor's distance is then at most
    ``stretch`` times that of the true neighbor at the same rank.
    """

    def __init__(
        self,
        points: DataFrame,
        k: int | str = 3,
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
        stretch: float = 1.0,
    ):
        super().__init__(k, by, carry, stretch)
        self._given_k = k
        self._own_probes = self._in_first_cells(points)
        self.points = self._own_probes.drop(CELL_COL)
        stats = _PartitioningStats.of(self.points, by, self._k)
        self.size = stats.size
        self._tile_rows = stats.tile_rows(
            points.sparkSession.sparkContext.defaultParallelism
        )
        self._groups_fit_tiles = stats.largest_group <= self._tile_rows

        columns = dict.fromkeys([*by, "id", "features", *carry])
        self._targets = self._own_probes.select(*columns, CELL_COL)
        if stats.largest_group > max_rows_per_cell(stats.width):
            capped_points = _cap_duplicate_points(self._targets, by, stats)
            self._targets, self._levels = cut_into_cells(
                capped_points, max_rows_per_cell(stats.width)
            )

    def among_points(
        self, condition: Column | None = None, sparse: bool = False
    ) -> DataFrame:
        """Find the nearest other points for each point, or each point matching ``condition``.

        ``sparse`` hints that ``condition`` is highly selective. If a count confirms this, an exact
        search shuffles the points once instead of twice.
        """
        probes = (
            self._own_probes
            if condition is None
            else self._own_probes.filter(condition)
        )
        if sparse and self._levels and self._stretch == 1:
            probes = checkpoint(probes)
            if probes.count() * MIN_POINTS_PER_SPARSE_PROBE <= self.size:
                return self._search_in_one_round(probes)
        radius = lit(math.inf)
        return self._search(
            probes, radius, skip_own_id=True, few_probes=self._groups_fit_tiles
        )

    def _search_in_one_round(self, probes: DataFrame) -> DataFrame:
        """Search in a single pass, using the k-th distance among the probes as the radius.

        The probes are a subset of the points, so this is an upper bound on the true k-th distance.
        """
        columns = probes.drop(CELL_COL).columns
        radius = coalesce(kth_distance("neighbors", self._k), lit(math.inf))
        # No cell has been searched yet, so use a placeholder home cell that only separates groups.
        bounded_probes = nearest_neighbors(
            probes.drop(CELL_COL), self._given_k, self._by
        ).withColumns(
            {"_k": self._k, "_radius": radius, CELL_COL: bitwise_not(self._first_cell)}
        )
        candidates = self._search_other_cells(bounded_probes, skip_own_id=True)
        return (
            probes.withColumn(CELL_COL, bitwise_not(CELL_COL))
            .join(candidates, [CELL_COL, "id"], "left")
            .select(
                *columns, coalesce(sort_array("_finds"), array()).alias("neighbors")
            )
        )

    def _tiles(self, probes: DataFrame, few_probes: bool) -> Tiles:
        if few_probes:
            num_tasks = task_count(
                probes.sparkSession, self.size, MIN_ROWS_PER_TASK, CELL_ROWS
            )
            return Tiles(probes, self._targets, [*self._by, CELL_COL], num_tasks)
        return Tiles.cut(probes, self._targets, CELL_COL, self._tile_rows, self._by)


def root_cell(by: Sequence[str] = ()) -> Column:
    """Return the id of the cell that holds a row's entire group before any splits."""
    return xxhash64(lit("cell"), *by)


def max_rows_per_cell(width: int) -> int:
    """Return the maximum number of points per cell for vectors with ``width`` features."""
    return min(CELL_ROWS, VALUES_PER_TASK // (width + 1))


def nearest_neighbors(
    points: DataFrame,
    k: int | str = 3,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    stretch: float = 1.0,
) -> DataFrame:
    """Add each point's k nearest other points as ``neighbors``. See :class:`NeighborIndex`."""
    return NeighborIndex(points, k, by, carry, stretch).among_points()


def neighbor_pairs(neighbor_lists: DataFrame) -> DataFrame:
    """Explode neighbor lists into one row per neighbor.

    Each row has ``neighbor_rank``, ``neighbor_id``, ``distance`` and any ``carry`` columns.
    """
    carry_cols = neighbor_lists.schema["neighbors"].dataType.elementType.names[2:]
    return neighbor_lists.selectExpr(
        "*", "posexplode(neighbors) AS (_at, _neighbor)"
    ).selectExpr(
        *(name for name in neighbor_lists.columns if name != "neighbors"),
        "_at + 1 AS neighbor_rank",
        "_neighbor.id AS neighbor_id",
        "_neighbor.distance AS distance",
        *(f"_neighbor.{name} AS neighbor_{name}" for name in carry_cols),
    )


def kth_distance(neighbors: str, k: Column | int) -> Column:
    """Return the distance to the k-th neighbor, or null if there are fewer than k."""
    return try_element_at(col(neighbors)["distance"], lit(k))


def merge_neighbor_lists(neighbors: str, candidates: str, k: Column | int) -> Column:
    """Merge two disjoint neighbor lists and keep the k nearest. ``candidates`` may be null."""
    merged = F.slice(sort_array(concat(neighbors, candidates)), 1, k)
    return coalesce(merged, col(neighbors))


def _cap_duplicate_points(
    points: DataFrame, by: Sequence[str], stats: _PartitioningStats
) -> DataFrame:
    """Keep only the k + 1 lowest ids of each set of duplicates large enough to skew a cell.

    Spark also applies the window limit before the shuffle, so no task receives all of a hot key.
    """
    hashed = points.withColumn("_clump", xxhash64(CELL_COL, "features"))
    hot_keys = find_hot_keys(
        hashed,
        ["_clump"],
        max_rows_per_cell(stats.width) // 8,
        drawn_by=[CELL_COL, "id"],
    )
    if not hot_keys.rows:
        return points
    duplicate_window = Window.partitionBy("_clump", *by, "features").orderBy("id")
    capped_points = (
        hashed.join(hot_keys.for_join(), "_clump", "left_semi")
        .withColumn("_copy", row_number().over(duplicate_window))
        .filter(col("_copy") <= stats.largest_k + 1)
    )
    unskewed_points = hashed.join(hot_keys.for_join(), "_clump", "left_anti")
    return checkpoint(
        unskewed_points.select(*points.columns).union(
            capped_points.select(*points.columns)
        )
    )


def _lists(
    probes: pa.Table,
    points: pa.Table,
    carry: Sequence[str],
    skip_own_id: bool,
    stretch: float,
) -> pa.ListArray:
    """Compute each probe's neighbor list from the points of a single cell."""
    points = points.sort_by("id")
    indices = np.empty((probes.num_rows, 0), dtype=int)
    distances = np.empty(indices.shape)
    if points.num_rows:
        own_indices = np.full(probes.num_rows, -1)
        if skip_own_id:
            own_indices = (
                pc.index_in(probes["id"], points["id"]).fill_null(-1).to_numpy()
            )
        indices, distances = nearest_in_cell(
            to_matrix(probes["features"]),
            to_matrix(points["features"]),
            k=probes["_k"][0].as_py(),
            radii=probes["_radius"].to_numpy(),
            own=own_indices,
            stretch=stretch,
        )
    is_valid = indices < points.num_rows
    matches = points.select(["id", *carry]).take(indices[is_valid])
    fields = [
        pa.array(distances[is_valid]),
        *(column.combine_chunks() for column in matches.columns),
    ]
    neighbors = pa.StructArray.from_arrays(fields, ["distance", "id", *carry])
    return to_list_array(is_valid.sum(axis=1), neighbors)
