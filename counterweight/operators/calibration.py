"""Probability calibration using isotonic regression, for groups of any size.

MLlib's isotonic regression does not support groups and runs its final pass in a single task,
however much data remains. This module runs the pool adjacent violators algorithm (PAVA) on bounded
ranges of sorted scores, then merges the resulting pools over progressively wider ranges. Pools
have distinct means, so few remain regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit, struct, when

from counterweight.operators.ordered import running_minima, running_sums
from counterweight.workspace import checkpoint

SCORES_PER_STRETCH = 200_000
STRETCHES_PER_MERGE = 64


def fit_isotonic_calibration(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing function per group and return its knots (``score``, ``probability``).

    The fit minimizes squared error against ``is_positive``. Scores must be finite.
    """

    def pool_adjacent_violators(table: pa.Table) -> pa.Table:
        pools: list[dict] = []
        for current in table.sort_by("low").to_pylist():
            while (
                pools
                and pools[-1]["hits"] * current["n"] >= current["hits"] * pools[-1]["n"]
            ):
                previous = pools.pop()
                current |= {
                    name: previous[name] + current[name] for name in ("n", "hits")
                }
                current["low"] = previous["low"]
            pools.append(current)
        return pa.Table.from_pylist(pools, table.schema)

    counts = scored.groupBy(*by, "score").agg(
        count("*").alias("n"),
        count_if("is_positive").alias("hits"),
        lit(1).alias("scores"),
    )
    pools = running_sums(counts, by, ["score"], "scores").selectExpr(
        *by,
        f"(scores_so_far - 1) div {SCORES_PER_STRETCH} AS stretch",
        "score AS low",
        "score AS high",
        "n",
        "hits",
    )
    while True:
        pools = checkpoint(
            pools.groupBy(*by, "stretch").applyInArrow(
                pool_adjacent_violators, pools.schema
            )
        )
        if pools.filter("stretch > 0").isEmpty():
            endpoints_expr = "explode(array_distinct(array(low, high))) AS score"
            return pools.selectExpr(*by, endpoints_expr, "hits / n AS probability")
        pools = pools.withColumn("stretch", expr(f"stretch div {STRETCHES_PER_MERGE}"))


def apply_calibration(
    scored: DataFrame, knots: DataFrame, by: Sequence[str], ids: Sequence[str]
) -> DataFrame:
    """Add ``probability`` by linear interpolation between knots.

    Out-of-range scores take the nearest knot's probability, and groups with no knots get null.
    Scores and knots are merged in sort order, so nothing is broadcast. ``ids`` are tie-breakers
    that spread equal scores across partitions.
    """
    sentinel_knots = knots.groupBy(*by).agg(
        lit(math.inf).alias("score"), F.max("probability").alias("probability")
    )
    knot = struct("score", "probability")
    previous_knot = lag(knot).over(Window.partitionBy(*by).orderBy("score"))
    segments = knots.unionByName(sentinel_knots).select(
        *by,
        "score",
        struct(knot.alias("high"), previous_knot.alias("low")).alias("_segment"),
    )
    merged = scored.withColumn("_is_row", lit(True)).unionByName(segments, True)
    # In descending score order, the running minimum is the segment containing the row's score.
    with_segment = running_minima(
        merged, by, [-col("score"), "_is_row", *ids], "_segment"
    )
    low = col("_segment.low")
    high = col("_segment.high")
    score = col("score")
    delta = high["probability"] - low["probability"]
    interpolated = low["probability"] + delta * (score - low["score"]) / (
        high["score"] - low["score"]
    )
    needs_interpolation = (delta > 0) & (score < high["score"])
    probability = when(needs_interpolation, interpolated).otherwise(high["probability"])
    return with_segment.filter("_is_row").select(
        *scored.columns, probability.alias("probability")
    )
