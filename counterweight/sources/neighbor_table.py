"""A persistent nearest-neighbour table with incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterweight.operators.neighbors import nearest_neighbors
from counterweight.operators.neighbors.refresh import refresh_neighbor_lists
from counterweight.sources.stored import BatchTable
from counterweight.workspace import checkpoint

SCHEMA = "id long, features array<double>, neighbors array<struct<distance: double, id: long>>"
POINT_COLUMNS = ["id", "features"]


class NeighborTable:
    """A changelog of each point's ``k`` nearest neighbours, read as the latest list per point."""

    def __init__(self, spark: SparkSession, path: str, k: int):
        self.log = BatchTable(spark, path, SCHEMA)
        self._k = k

    def lists(self, before: int | None = None) -> DataFrame:
        """Return each point's latest neighbour list, excluding tombstones (null lists)."""
        return self.log.current(["id"], before).filter("neighbors IS NOT NULL")

    def rebuild(self, points: DataFrame) -> None:
        """Replace the table's contents with a full neighbour search over ``points``."""
        neighbor_lists = nearest_neighbors(points.select(*POINT_COLUMNS), self._k)
        tombstones = self.lists().select("id").join(points, "id", "left_anti")
        self.log.append(
            neighbor_lists.unionByName(tombstones, allowMissingColumns=True)
        )

    def refresh(self, points: DataFrame) -> None:
        """Sync the table with ``points``, treating changed features as a delete plus an insert."""
        existing = checkpoint(self.lists())
        points = checkpoint(points.select(*POINT_COLUMNS))
        stale_ids = checkpoint(
            existing.join(points, POINT_COLUMNS, "left_anti").select("id")
        )
        upserts = refresh_neighbor_lists(
            existing,
            points.join(existing, POINT_COLUMNS, "left_anti"),
            stale_ids,
            self._k,
        )
        tombstones = stale_ids.join(points, "id", "left_anti")
        self.log.append(upserts.unionByName(tombstones, allowMissingColumns=True))
