"""Spatial partitioning of points into cells of bounded size, and routing of rows to those cells.

Every group starts as one cell. Each oversized cell is split by a tree that one task builds from a
bounded sample of its points. The trees from one pass form a level. Levels are added until all
cells fit the size limit, and each multiplies the number of cells by up to about a thousand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, least, length, lit
from pyspark.sql.types import StructType

from counterweight.functions.draws import uniform
from counterweight.operators.neighbors.split_tree import (
    ForestTraversal,
    Forest,
    SplitTree,
    grow_tree,
)
from counterweight.operators.skew import SideTable
from counterweight.operators.tiles import Tiles, to_matrix, to_list_array
from counterweight.workspace import checkpoint

CELL_COL = "_cell"
MARGIN_COL = "_margin"
# Sentinel leaf for rows whose cell has no tree. The cell keeps its id, which may be a storage key.
UNSPLIT_LEAF = -1

SAMPLED_ROWS_PER_LEAF = 200
# Maximum sample size per tree, as a multiple of the cell size. This caps the number of leaves.
SAMPLED_CELLS = 3
MIN_LEAVES = 4
# Target a leaf size below the limit so that sampling error rarely forces another level.
TARGET_FILL_FACTOR = 0.75
BROADCAST_BYTES = 64 * 1024 * 1024

# Sorted ids of the cells that have a tree, followed by the fields of their forest. These are plain
# arrays because a broadcast, unlike a function, does not ship its class definitions to executors.
Trees = tuple[np.ndarray, ...]


class PartitionLevel:
    """One level of split trees, stored as a DataFrame with one row per oversized cell.

    A level of at most ``BROADCAST_BYTES`` is broadcast. For a larger one, the rows are shuffled to
    their trees instead, in tiles of ``tile_rows``.
    """

    def __init__(self, trees: DataFrame, tile_rows: int):
        self.trees = checkpoint(trees)
        self._tile_rows = tile_rows
        self._broadcast = None
        total_bytes = F.sum(sum(map(length, SplitTree._fields)))
        if self.trees.agg(total_bytes).first()[0] <= BROADCAST_BYTES:
            sc = trees.sparkSession.sparkContext
            self._broadcast = sc.broadcast(_decode_trees(self.trees.toArrow()))

    def locate(self, rows: DataFrame) -> DataFrame:
        """Assign each row to the child cell that contains it.

        If ``MARGIN_COL`` is present, cap it at the distance to that cell's boundary.
        """
        routed = self._route(rows, _find_home_leaves, "_leaf int, _gap double")
        if MARGIN_COL in rows.columns:
            routed = routed.withColumn(MARGIN_COL, least(MARGIN_COL, "_gap"))
        return _assign_leaf_cells(routed).select(*rows.columns)

    def reach(self, rows: DataFrame, radius: Column) -> DataFrame:
        """Replicate each row to every child cell within ``radius`` of it."""
        routed = self._route(
            rows.withColumn("_reach", radius),
            _find_reachable_leaves,
            "_leaf array<int>",
        )
        # The exploded rows are counted before the shuffle, so checkpoint to traverse only once.
        routed = checkpoint(routed)
        return _assign_leaf_cells(routed.withColumn("_leaf", explode("_leaf"))).select(
            *rows.columns
        )

    def _route(
        self,
        rows: DataFrame,
        find_leaves: Callable[[pa.Table, Trees], pa.Table],
        added: str,
    ) -> DataFrame:
        """Apply ``find_leaves`` to the rows and their trees, appending the ``added`` columns."""
        rows = rows.withColumn("_lot", _lot())
        schema = StructType([*rows.schema, *StructType.fromDDL(added)])
        broadcast = self._broadcast

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from find_leaves(pa.table(batch), broadcast.value).to_batches()

        if broadcast:
            return rows.mapInArrow(route_batches, schema)
        tiles = Tiles.cut(checkpoint(rows), self.trees, CELL_COL, self._tile_rows)
        return tiles.apply(
            lambda tile, trees: find_leaves(tile, _decode_trees(trees)), schema
        )


def cut_into_cells(
    points: DataFrame, max_cell_rows: int
) -> tuple[DataFrame, list[PartitionLevel]]:
    """Partition ``points`` into cells of at most ``max_cell_rows`` rows.

    Return the checkpointed points and the levels that route rows to those cells.
    """
    levels: list[PartitionLevel] = []
    while True:
        cell_sizes = points.groupBy(CELL_COL).agg(count("*").alias("_rows"))
        oversized_cells = SideTable(cell_sizes.filter(col("_rows") > max_cell_rows))
        if not oversized_cells.rows:
            return points, levels
        levels.append(
            PartitionLevel(
                _build_split_trees(points, oversized_cells, max_cell_rows),
                max_cell_rows,
            )
        )
        points = checkpoint(levels[-1].locate(points))


def _build_split_trees(
    points: DataFrame, oversized_cells: SideTable, max_cell_rows: int
) -> DataFrame:
    def build_cell_tree(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("_lot")
        rows_per_leaf = sample.num_rows / sample["_leaves"][0].as_py()
        tree = grow_tree(
            to_matrix(sample["features"]), sample["_lot"].to_numpy(), rows_per_leaf
        )
        return pa.Table.from_pylist(
            [{CELL_COL: sample[CELL_COL][0].as_py(), **tree.to_bytes()}]
        )

    max_leaves = max(MIN_LEAVES, SAMPLED_CELLS * max_cell_rows // SAMPLED_ROWS_PER_LEAF)
    num_leaves = least(
        col("_rows") / (TARGET_FILL_FACTOR * max_cell_rows), lit(max_leaves)
    )
    sample_fraction = num_leaves * SAMPLED_ROWS_PER_LEAF / col("_rows")
    return (
        points.join(oversized_cells.for_join(), CELL_COL)
        .filter(uniform(0, "cell sample", CELL_COL, "id") < sample_fraction)
        .select(CELL_COL, "features", num_leaves.alias("_leaves"), _lot().alias("_lot"))
        .groupBy(CELL_COL)
        .applyInArrow(
            build_cell_tree,
            f"{CELL_COL} long, center binary, basis binary, nodes binary",
        )
    )


def _lot() -> Column:
    return uniform(0, "lot", "id")


def _assign_leaf_cells(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        CELL_COL,
        expr(f"if(_leaf = {UNSPLIT_LEAF}, {CELL_COL}, xxhash64({CELL_COL}, _leaf))"),
    )


def _decode_trees(trees: pa.Table) -> Trees:
    trees = trees.sort_by(CELL_COL)
    decoded = [
        SplitTree.from_bytes(**row)
        for row in trees.select(SplitTree._fields).to_pylist()
    ]
    return trees[CELL_COL].to_numpy(), *(Forest.of(decoded) if decoded else ())


def _start(rows: pa.Table, trees: Trees) -> tuple[np.ndarray, ForestTraversal | None]:
    """Return a mask of the rows whose cell has a tree, and a traversal for those rows, if any."""
    split_cell_ids, *forest_fields = trees
    cell_ids = rows[CELL_COL].to_numpy()
    is_split = np.isin(cell_ids, split_cell_ids)
    if not is_split.any():
        return is_split, None
    tree_indices = np.searchsorted(split_cell_ids, cell_ids[is_split])
    vectors = to_matrix(rows["features"])[is_split]
    tiebreak_values = rows["_lot"].to_numpy()[is_split]
    return is_split, ForestTraversal(
        Forest(*forest_fields), tree_indices, vectors, tiebreak_values
    )


def _find_home_leaves(rows: pa.Table, trees: Trees) -> pa.Table:
    is_split, traversal = _start(rows, trees)
    leaves = np.full(rows.num_rows, UNSPLIT_LEAF, np.int32)
    margins = np.full(rows.num_rows, np.inf)
    if traversal:
        leaves[is_split], margins[is_split] = traversal.home()
    return rows.append_column("_leaf", pa.array(leaves)).append_column(
        "_gap", pa.array(margins)
    )


def _find_reachable_leaves(rows: pa.Table, trees: Trees) -> pa.Table:
    is_split, traversal = _start(rows, trees)
    row_indices = np.flatnonzero(~is_split)
    leaves = np.full(len(row_indices), UNSPLIT_LEAF, np.int32)
    if traversal:
        traversal_indices, reachable_leaves = traversal.reach(
            rows["_reach"].to_numpy()[is_split]
        )
        row_indices = np.concatenate(
            [row_indices, np.flatnonzero(is_split)[traversal_indices]]
        )
        leaves = np.concatenate([leaves, reachable_leaves])
    leaves_by_row = pa.array(leaves[np.argsort(row_indices, kind="stable")], pa.int32())
    return rows.append_column(
        "_leaf", to_list_array(np.bincount(row_indices), leaves_by_row)
    )
