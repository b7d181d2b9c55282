"""Neighbour graph diagnostics that show, before a run, where synthetic rows would be generated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from counterweight.functions.columns import with_pushdown_barrier
from counterweight.functions.vectors import midpoint, squared_differences, total
from counterweight.operators.balance import (
    filter_finite_rows,
    is_minority,
    minority_points,
)
from counterweight.operators.components import connected_components
from counterweight.operators.frames import create_small_dataframe
from counterweight.operators.neighbors import (
    NeighborIndex,
    kth_distance,
    nearest_neighbors,
    neighbor_pairs,
)
from counterweight.operators.ordered import value_at_rank, value_ranks
from counterweight.operators.skew import lookup
from counterweight.workspace import checkpoint


def distances_of_distinct_points(points: DataFrame, k: int) -> DataFrame:
    """Return ``n_copies`` and the k-NN ``distances`` per distinct vector, counting duplicates."""
    distinct_df = points.groupBy("features").agg(count("*").alias("n_copies"))
    # The ids only distinguish vectors during the search, whose checkpoint keeps them stable.
    knn_df = nearest_neighbors(
        distinct_df.withColumn("id", monotonically_increasing_id()),
        k,
        carry=["n_copies"],
    )
    duplicate_dists = f"array_repeat(0D, int(least(n_copies - 1, {k})))"
    repeated_neighbor_dist = f"array_repeat(n.distance, int(least(n.n_copies, {k})))"
    neighbor_dists = f"flatten(transform(neighbors, n -> {repeated_neighbor_dist}))"
    return knn_df.selectExpr(
        "features",
        "n_copies",
        f"slice({duplicate_dists} || {neighbor_dists}, 1, {k}) AS distances",
    )


def distances_by_rank(points: DataFrame, max_k: int) -> DataFrame:
    """For each ``k``, count the points with a k-th neighbour and summarize the distances to it."""
    knn_df = nearest_neighbors(points, max_k)
    pairs = neighbor_pairs(knn_df).withColumnRenamed("neighbor_rank", "k")
    lower_median = value_at_rank("distance", expr("(n_total + 1) div 2"))
    upper_median = value_at_rank("distance", expr("n_total div 2 + 1"))
    return (
        value_ranks(pairs, ["k"], "distance")
        .groupBy("k")
        .agg(
            expr("sum(n) AS n_points"),
            expr("sum(if(distance = 0, n, 0)) AS n_zero"),
            expr("sum(distance * n) / sum(n) AS mean_distance"),
            ((lower_median + upper_median) / 2).alias("median_distance"),
            expr("max(distance) AS max_distance"),
        )
    )


def reverse_neighbor_counts(points: DataFrame, k: int) -> DataFrame:
    """Count each point's reverse (``n_listed_by``) and mutual (``n_mutual``) nearest neighbours."""
    # An isolated point has no neighbours. Its edge to null becomes a self-loop with zero counts.
    directed_edges = nearest_neighbors(points, k).select(
        "id", explode_outer("neighbors.id").alias("listed")
    )
    endpoints = least("id", "listed").alias("a"), greatest("id", "listed").alias("b")
    edges = directed_edges.groupBy(*endpoints).agg(
        expr("count_if(listed < id) AS a_listed"),
        expr("count_if(listed > id) AS b_listed"),
    )
    return (
        edges.selectExpr(
            "stack(2, a, a_listed, b, b_listed) AS (id, listed)",
            "a_listed * b_listed AS mutual",
        )
        .groupBy("id")
        .agg(F.sum("listed").alias("n_listed_by"), F.sum("mutual").alias("n_mutual"))
    )


def islands(points: DataFrame, k: int) -> DataFrame:
    """Return the lowest id (``island_no``) and size of each point's k-NN connected component."""
    index = NeighborIndex(points.select("id", "features"), k)
    edges = index.among_points().selectExpr("id AS a", "explode(neighbors.id) AS b")
    members = checkpoint(
        index.points.join(
            connected_components(edges).toDF("id", "component"), "id", "left"
        ).selectExpr("id", "coalesce(component, id) AS component")
    )
    component_stats = members.groupBy("component").agg(
        F.min("id").alias("island_no"), count("*").alias("island_size")
    )
    return lookup(members, component_stats, ["component"], ["id"]).drop("component")


def feature_distance_contributions(
    points: DataFrame, k: int, names: Sequence[str]
) -> DataFrame:
    """Return the ``mean_share`` of each ``feature`` in the nonzero squared neighbour distances.

    ``n_largest`` counts the pairs in which that feature differs most. Ties go to the first feature.
    """
    n_features = len(names)
    squared_diffs = squared_differences("features", "neighbor_features", n_features)
    pairs = (
        neighbor_pairs(nearest_neighbors(points, k, carry=["features"]))
        .filter("distance > 0")
        .select(with_pushdown_barrier(squared_diffs).alias("terms"))
        .select(
            "terms",
            total("terms", n_features).alias("total"),
            expr("array_position(terms, array_max(terms)) - 1 AS largest"),
        )
    )
    summary_df = pairs.agg(
        array(*(expr(f"avg(terms[{i}] / total)") for i in range(n_features))).alias(
            "mean_share"
        ),
        array(*(expr(f"count_if(largest = {i})") for i in range(n_features))).alias(
            "n_largest"
        ),
    )
    return _explode_features(summary_df, names)


def feature_profile(
    real_df: DataFrame, synthetic_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return per-feature count, mean, population stddev and range for real and synthetic rows."""
    agg_funcs = {
        "count": "count",
        "mean": "avg",
        "stddev": "stddev_pop",
        "min": "min",
        "max": "max",
    }
    df = real_df.selectExpr("'real' AS kind", "features").union(
        synthetic_df.selectExpr("'added'", "features")
    )
    profile = (
        df.selectExpr("kind", "posexplode(features) AS (at, value)")
        .groupBy("at")
        .pivot("kind", ["real", "added"])
        .agg(*(expr(f"{func}(value)").alias(name) for name, func in agg_funcs.items()))
    )
    features = create_small_dataframe(
        real_df.sparkSession, enumerate(names), "at int, feature string"
    )
    return (
        features.join(profile, "at", "left")
        .drop("at")
        .fillna(0, ["real_count", "added_count"])
    )


def novelty_counts(
    real_df: DataFrame, synthetic_df: DataFrame, decimals: int
) -> DataFrame:
    """Count novel and duplicate synthetic rows after rounding to ``decimals`` places.

    Returns one row that splits ``n_added`` into ``n_copying_real`` (duplicates of real rows),
    ``n_new`` (distinct new vectors) and ``n_repeating`` (duplicates of those new vectors).
    """
    rounded = f"transform(features, value -> rint(value * 1E{decimals})) AS vector"
    df = real_df.selectExpr(rounded, "true AS is_real").union(
        synthetic_df.selectExpr(rounded, "false")
    )
    vector_counts = df.groupBy("vector").agg(
        expr("bool_or(is_real) AS is_known"), expr("count_if(NOT is_real) AS n")
    )
    return vector_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_added",
        "coalesce(sum(if(is_known, n, 0)), 0) AS n_copying_real",
        "coalesce(sum(if(is_known, 0, n - 1)), 0) AS n_repeating",
        "count_if(NOT is_known) AS n_new",
    )


def neighborhood_class_counts(df: DataFrame, k: int) -> DataFrame:
    """Return each minority point's k-NN class counts and maximum neighbour distance (``reach``)."""
    valid_df = filter_finite_rows(df).select(
        "id", "features", is_minority().alias("rare")
    )
    knn_df = NeighborIndex(valid_df, k, carry=["rare"]).among_points(
        col("rare"), sparse=True
    )
    return knn_df.selectExpr(
        "id",
        "size(filter(neighbors, n -> n.rare)) AS n_minority",
        "size(filter(neighbors, n -> NOT n.rare)) AS n_other",
        "array_max(neighbors.distance) AS reach",
    )


def segment_clearances(df: DataFrame, k: int, n_features: int) -> DataFrame:
    """Return each minority k-NN edge's length and its midpoint's distance to the other classes."""
    pairs = neighbor_pairs(
        nearest_neighbors(minority_points(df), k, carry=["features"])
    )
    midpoints = pairs.select(
        struct(col("id").alias("point"), col("neighbor_id").alias("neighbor")).alias(
            "id"
        ),
        col("distance").alias("segment_length"),
        midpoint("features", "neighbor_features", n_features).alias("features"),
    )
    non_minority_df = filter_finite_rows(df.filter(~is_minority())).select(
        "id", "features"
    )
    return (
        NeighborIndex(non_minority_df, k=1)
        .search(midpoints)
        .select(
            col("id.point").alias("id"),
            col("id.neighbor").alias("neighbor_id"),
            "segment_length",
            kth_distance("neighbors", 1).alias("other_distance"),
        )
    )


def _explode_features(summary_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode a single row of feature-indexed arrays into one row per feature."""
    named_df = summary_df.select(lit(list(names)).alias("feature"), "*")
    return named_df.select(inline(arrays_zip(*named_df.columns)))
