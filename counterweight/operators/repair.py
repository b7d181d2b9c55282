"""Reconcile stored synthetic rows with real rows whose labels have changed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, when

from counterweight.functions.vectors import interpolate
from counterweight.operators.balance import ClassBalance, class_counts, minority_points
from counterweight.operators.neighbors import NeighborIndex
from counterweight.operators.ordered import with_row_number, running_sums
from counterweight.operators.skew import lookup
from counterweight.operators.synthesis import expand_seeds
from counterweight.recipe import Recipe
from counterweight.workspace import checkpoint


@dataclass(frozen=True)
class RepairResult:
    """The synthetic rows that a repair kept, deleted (with a ``reason`` column) and added."""

    kept: DataFrame
    deleted: DataFrame
    added: DataFrame


def repair_synthetic_rows(
    synthetic_df: DataFrame, real_df: DataFrame, n_features: int, recipe: Recipe
) -> RepairResult:
    """Rebalance the classes of ``real_df`` with the fewest changes to ``synthetic_df``.

    A row is stale if its seed or neighbour is no longer a minority point, or if their features
    changed so that it no longer matches the interpolation. Valid rows are deleted only if they
    exceed the class deficit, highest ``round_no`` first.
    """
    index = NeighborIndex(
        minority_points(real_df), recipe.k, carry=["features"], stretch=recipe.stretch
    )
    n_target = (
        ClassBalance.of(class_counts(real_df), recipe.threshold).deficit
        if index.size > 1
        else 0
    )

    flagged = checkpoint(_with_stale_reason(synthetic_df, index.points, n_features))
    kept = flagged.filter("reason IS NULL")
    deleted = flagged.filter("reason IS NOT NULL")
    n_missing = n_target - kept.count()
    if n_missing < 0:
        ranked = with_row_number(kept, ["round_no", "id"], "place")
        surplus = ranked.filter(col("place") > n_target).withColumn(
            "reason", lit("surplus")
        )
        kept = ranked.filter(col("place") <= n_target)
        deleted = deleted.unionByName(surplus.drop("place"))
    kept = kept.select(*synthetic_df.columns)
    if n_missing <= 0:
        return RepairResult(kept, deleted, kept.limit(0))

    seeds = _allocate_missing_rows(
        n_missing, index.points, kept, fair_share=-(-n_target // index.size)
    )
    # Key the random draws on each seed's last round number so new rows don't duplicate kept ones.
    added = expand_seeds(
        index.search(seeds, skip_own_id=True),
        n_features,
        recipe,
        n_missing,
        by=["last_no"],
    )
    added = added.withColumn("round_no", col("last_no") + col("round_no"))
    return RepairResult(kept, deleted, added.select(*synthetic_df.columns))


def _with_stale_reason(
    synthetic_df: DataFrame, points: DataFrame, n_features: int
) -> DataFrame:
    joined = synthetic_df
    for join_key, vector_col in (("id", "_seed"), ("neighbor_id", "_neighbor")):
        endpoints = points.selectExpr(f"id AS {join_key}", f"features AS {vector_col}")
        joined = lookup(joined, endpoints, [join_key], ["id", "round_no"], "left")
    reason = (
        when(isnull("_seed"), "seed_left")
        .when(isnull("_neighbor"), "neighbor_left")
        .when(
            col("features") != interpolate("_seed", "_neighbor", "along", n_features),
            "end_moved",
        )
    )
    return joined.select(*synthetic_df.columns, reason.alias("reason"))


def _allocate_missing_rows(
    n_missing: int, points: DataFrame, kept: DataFrame, fair_share: int
) -> DataFrame:
    """Allocate ``n_missing`` rows in proportion to each point's shortfall from ``fair_share``."""
    seed_stats = kept.groupBy("id").agg(
        count("*").alias("held"), F.max("round_no").alias("last_no")
    )
    shortfalls = (
        points.join(seed_stats, "id", "left")
        .fillna(0, ["held", "last_no"])
        .withColumn("lack", greatest(fair_share - col("held"), lit(0)))
    )
    # Round the cumulative allocation rather than each point's, so quotas sum exactly to n_missing.
    scale_expr = f"* {n_missing}BD div lack_total"
    quota_expr = f"lack_so_far {scale_expr} - (lack_so_far - lack) {scale_expr}"
    cumulative = running_sums(shortfalls, (), ["id"], "lack")
    return cumulative.selectExpr(
        *points.columns, "last_no", f"{quota_expr} AS quota"
    ).filter("quota > 0")
