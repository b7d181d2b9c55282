"""Cogroup two tables into bounded-size tiles and pass them to NumPy via Arrow."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterweight.operators.skew import (
    MAX_TASKS,
    SALT_COL,
    SideTable,
    salt_join_keys,
    spread,
    task_count,
)

MIN_ROWS_PER_TASK = 4_000


@dataclass(frozen=True)
class Tiles:
    """Two tables to cogroup on ``keys``, where each cogroup (a tile) fits in memory.

    ``tasks`` is set explicitly because Spark sizes tasks by bytes rather than by compute cost.
    """

    left: DataFrame
    right: DataFrame
    keys: Sequence[str]
    tasks: int

    @classmethod
    def cut(
        cls,
        left: DataFrame,
        right: DataFrame,
        key: str,
        tile_rows: int,
        by: Sequence[str] = (),
    ) -> Tiles:
        """Hash each key's ``left`` rows by ``id`` into tiles of up to roughly ``tile_rows`` rows.

        All ``right`` rows for a key are replicated to each of its tiles, so the caller must bound
        their count. Keys missing from ``left`` are never shuffled. ``by`` columns subdivide tiles.
        """
        counts = left.groupBy(key).agg(count("*").alias("_rows"))
        salt_counts = SideTable(
            counts.withColumn("_salts", ceil(col("_rows") / tile_rows))
        )
        n_rows, n_tiles = salt_counts.frame.selectExpr(
            "nvl(sum(_rows), 0)", "nvl(sum(_salts), 1)"
        ).first()
        min_tasks = min(
            n_tiles, task_count(left.sparkSession, n_rows, MIN_ROWS_PER_TASK, tile_rows)
        )
        # Tiles are hash-partitioned, so overprovision tasks to reduce collisions.
        n_tasks = min(3 * min_tasks - 2, MAX_TASKS)
        return cls(
            *salt_join_keys(left, right, [key], ["id"], salt_counts, "inner"),
            [*by, key, SALT_COL],
            n_tasks,
        )

    def apply(
        self, function: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType
    ) -> DataFrame:
        """Call ``function`` with both sides of each tile, skipping tiles with no left rows."""
        arrow_schema = to_arrow_schema(schema)

        def apply_to_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
            if not left_rows.num_rows:
                return arrow_schema.empty_table()
            return (
                function(left_rows, right_rows)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        # Re-alias the columns to avoid ambiguous references when both sides derive from one table.
        left, right = (
            spread(df.toDF(*df.columns), self.tasks, *self.keys).groupBy(*self.keys)
            for df in (self.left, self.right)
        )
        return left.cogroup(right).applyInArrow(apply_to_tile, schema)


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    list_array = vectors.combine_chunks()
    if len(list_array.value_lengths().unique()) > 1:
        raise ValueError("all feature vectors must have the same length")
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.astype(float, copy=False).reshape(len(list_array), -1)


def to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
