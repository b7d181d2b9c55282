"""Incremental refresh of neighbor lists after inserts and deletes, avoiding a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from counterweight.operators.neighbors.search import (
    NeighborIndex,
    kth_distance,
    merge_neighbor_lists,
)
from counterweight.operators.skew import lookup
from counterweight.workspace import checkpoint


def refresh_neighbor_lists(
    neighbor_lists: DataFrame, inserted: DataFrame, deleted: DataFrame, k: int
) -> DataFrame:
    """Return the neighbor lists that are new or changed after points are inserted and deleted.

    ``neighbor_lists`` has ``id``, ``features`` and ``neighbors`` for all existing points.
    ``inserted`` has ``id`` and ``features`` for points not already present, and ``deleted`` has the
    ``id`` of existing points to remove.

    Only new points and points with a deleted neighbor need a full search. Any other list can change
    only if a new point lies within its k-th distance.
    """
    inserted_index = NeighborIndex(inserted.select("id", "features"), k)
    neighbor_lists = checkpoint(
        neighbor_lists.select("id", "features", "neighbors").join(
            deleted, "id", "left_anti"
        )
    )
    edges = neighbor_lists.select("id", explode("neighbors.id").alias("listed"))
    stale_edges = checkpoint(
        lookup(edges, deleted.selectExpr("id AS listed"), ["listed"], ["id"])
    )
    remaining_points = neighbor_lists.drop("neighbors")
    probes = inserted_index.points.unionByName(
        remaining_points.join(stale_edges, "id", "left_semi")
    )
    full_index = NeighborIndex(remaining_points.unionByName(inserted_index.points), k)
    updated_lists = insert_new_neighbors(
        neighbor_lists.join(stale_edges, "id", "left_anti"), inserted_index, k
    )
    return full_index.search(probes, skip_own_id=True).unionByName(updated_lists)


def insert_new_neighbors(
    neighbor_lists: DataFrame, inserted_index: NeighborIndex, k: int
) -> DataFrame:
    """Merge points from ``inserted_index`` into ``neighbors`` and return only the changed rows."""
    with_candidates = inserted_index.search(
        neighbor_lists.withColumnRenamed("neighbors", "before"),
        within=kth_distance("before", k),
    )
    merged = with_candidates.withColumn(
        "neighbors", merge_neighbor_lists("before", "neighbors", k)
    )
    return merged.filter("neighbors != before").drop("before")


def diff_neighbor_lists(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the neighbor entries that differ from ``before`` for each id in ``after``.

    A null list in ``after`` marks a deleted point. The result has ``id``,
    ``neighbor_rank``, ``old_neighbor_id``, ``new_neighbor_id``, ``new_distance`` and
    ``change_type``, which is 'insert', 'update' or 'delete'.
    """
    joined = after.selectExpr("id", "neighbors AS new").join(
        before.selectExpr("id", "neighbors AS old"), "id", "left"
    )
    return (
        joined.selectExpr(
            "id", "coalesce(old, array()) AS old", "coalesce(new, array()) AS new"
        )
        .selectExpr("id", "posexplode(arrays_zip(old, new)) AS (at, entry)")
        .filter("NOT entry.old.id <=> entry.new.id")
        .select(
            "id",
            (col("at") + 1).alias("neighbor_rank"),
            col("entry.old.id").alias("old_neighbor_id"),
            col("entry.new.id").alias("new_neighbor_id"),
            col("entry.new.distance").alias("new_distance"),
            when(col("entry.old").isNull(), "insert")
            .when(col("entry.new").isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
        )
    )
