"""Minority class diagnostics for tuning oversampling and validating synthetic rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from counterweight.operators import diagnostics
from counterweight.operators.balance import (
    class_counts,
    minority_points,
    with_oversampling_targets,
)
from counterweight.operators.distances import distance_profile, distance_quantiles
from counterweight.operators.frames import union_all
from counterweight.operators.synthesis import synthesize, synthesize_per_recipe
from counterweight.plans.inputs import (
    DEFAULT_K,
    read_contact_points,
    read_customer_points,
    read_customer_rows,
)
from counterweight.recipe import BALANCED, CONVERGING, EVEN, Recipe
from counterweight.sources.tables import CUSTOMER_FEATURES, CUSTOMER_WIDTH
from counterweight.workspace import checkpoint

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def minority_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each minority customer's distances to all the others to identify outliers."""
    profile = distance_profile(read_customer_points(spark, data_dir))
    return profile.withColumnRenamed("id", "cust_no")


def approx_distance_quantiles(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.005,
    count_type: str = "bigint",
) -> DataFrame:
    """Estimate quantiles of the pairwise distances between minority contacts.

    The quantiles are a baseline for neighbour distances. The job fails if ``n_pairs`` overflows
    ``count_type``, which for ``bigint`` happens above about 4.3 billion points.
    """
    points = read_contact_points(spark, data_dir)
    error_suffix = f" pairs do not fit a {count_type}; pass count_type='decimal(38)'"
    overflow_error = raise_error(
        concat(col("n_pairs").cast("string"), lit(error_suffix))
    )
    n_pairs = coalesce(col("n_pairs").try_cast(count_type), overflow_error)
    return distance_quantiles(points, QUANTILE_PERCENTS, rank_error).withColumn(
        "n_pairs", n_pairs
    )


def neighbor_count_sweep(
    spark: SparkSession, data_dir: str, largest_k: int = 10
) -> DataFrame:
    """Summarize minority contact distances by neighbour rank to help choose k."""
    return diagnostics.distances_by_rank(
        read_contact_points(spark, data_dir), largest_k
    )


def neighbor_usage(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Count each minority customer's reverse nearest neighbours.

    Shows which customers are frequent interpolation targets and which are never used as one.
    """
    counts = diagnostics.reverse_neighbor_counts(
        read_customer_points(spark, data_dir), k
    )
    return counts.withColumnRenamed("id", "cust_no")


def neighbor_graph_components(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find the connected components of the minority customers' k-NN graph.

    Synthetic rows are never interpolated between different components.
    """
    components = diagnostics.islands(read_customer_points(spark, data_dir), k)
    return components.withColumnRenamed("id", "cust_no")


def feature_distance_share(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute each unscaled customer feature's contribution to neighbour distances."""
    return diagnostics.feature_distance_contributions(
        read_customer_points(spark, data_dir), k, CUSTOMER_FEATURES
    )


def minority_neighborhood_mix(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Count the minority and non-minority neighbours of each minority customer."""
    counts = diagnostics.neighborhood_class_counts(
        read_customer_rows(spark, data_dir), k
    )
    return counts.withColumnRenamed("id", "cust_no")


def synthetic_overlap_audit(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Measure the distance from each segment's midpoint to the nearest non-minority customer.

    A small distance means the segment's synthetic rows may overlap with other classes.
    """
    segments = diagnostics.segment_clearances(
        read_customer_rows(spark, data_dir), k, CUSTOMER_WIDTH
    )
    return segments.withColumnsRenamed({"id": "cust_no", "neighbor_id": "neighbor_no"})


def synthetic_feature_profile(
    spark: SparkSession, data_dir: str, recipe: Recipe = EVEN
) -> DataFrame:
    """Compare per-feature summary statistics of synthetic and real minority customers."""
    rows = read_customer_rows(spark, data_dir)
    real_points = checkpoint(minority_points(rows))
    points = with_oversampling_targets(
        real_points, class_counts(rows), threshold=recipe.threshold
    )
    synthetic = synthesize(points, CUSTOMER_WIDTH, recipe).rows
    return diagnostics.feature_profile(real_points, synthetic, CUSTOMER_FEATURES)


def synthetic_novelty_report(
    spark: SparkSession, data_dir: str, decimals: int = 2
) -> DataFrame:
    """Count the novel and duplicate synthetic customers for each standard recipe.

    Rows that converge on a neighbour, or are interpolated between identical points, give a model
    no more information than exact duplicates would.
    """
    recipes = {"balanced": BALANCED, "even": EVEN, "converging": CONVERGING}
    rows = read_customer_rows(spark, data_dir)
    real_points = minority_points(rows)
    results = synthesize_per_recipe(rows, CUSTOMER_WIDTH, list(recipes.values()))
    return union_all(
        diagnostics.novelty_counts(real_points, result.rows, decimals).select(
            lit(name).alias("recipe"), "*"
        )
        for name, result in zip(recipes, results)
    )
