"""Nearest-neighbour tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from counterweight.functions.vectors import as_columns, as_vector
from counterweight.operators.balance import (
    filter_finite_rows,
    is_minority,
    minority_points,
)
from counterweight.operators.diagnostics import distances_of_distinct_points
from counterweight.operators.neighbors import (
    NeighborIndex,
    nearest_neighbors,
    neighbor_pairs,
)
from counterweight.operators.synthesis import sample_neighbor_rank
from counterweight.plans.inputs import (
    DEFAULT_K,
    read_contact_points,
    read_customer_points,
    read_customer_rows,
    read_wide_points,
    to_vector_points,
    with_campaign_settings,
)
from counterweight.sources.tables import FLOWER_MEASURES, LABEL, read_table

CUSTOMER_PAIR_COLUMNS = (
    "id AS cust_no",
    "neighbor_rank",
    "neighbor_id AS neighbor_no",
    "distance",
)


def minority_knn(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Find the exact k nearest minority neighbours of each minority customer."""
    neighbors = nearest_neighbors(read_customer_points(spark, data_dir), k)
    return neighbor_pairs(neighbors).selectExpr(*CUSTOMER_PAIR_COLUMNS)


def knn_lookalikes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Find the k nearest known positives for each unlabelled customer."""
    rows = read_customer_rows(spark, data_dir)
    unlabelled = filter_finite_rows(rows.filter("label IS NULL"))
    neighbors = NeighborIndex(minority_points(rows), k).search(unlabelled)
    return neighbor_pairs(neighbors).selectExpr(*CUSTOMER_PAIR_COLUMNS)


def knn_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority contact's exact neighbours within its campaign, using the campaign's k."""
    points = read_contact_points(spark, data_dir, "campaign_id").filter(
        "campaign_id IS NOT NULL"
    )
    points = with_campaign_settings(points, read_table(spark, data_dir, "campaigns"))
    return neighbor_pairs(
        nearest_neighbors(points, "k", by=["campaign_id"])
    ).selectExpr(
        "id AS contact_id", "neighbor_rank", "campaign_id", "neighbor_id", "distance"
    )


def knn_wide_vectors(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find the exact k nearest neighbours among the minority rows of the wide training file."""
    neighbors = nearest_neighbors(read_wide_points(spark, data_dir), k)
    return neighbor_pairs(neighbors).selectExpr(
        "id AS line_id", "neighbor_rank", "neighbor_id", "distance"
    )


def knn_keyless_distances(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute the neighbour distances of each distinct minority specimen.

    Interpolating towards a neighbour at distance 0 only produces duplicates.
    """
    minority = read_table(spark, data_dir, "flower_measures").filter(is_minority(LABEL))
    points = filter_finite_rows(
        minority.select(as_vector(FLOWER_MEASURES).alias("features"))
    )
    return distances_of_distinct_points(points, k).select(
        *as_columns("features", FLOWER_MEASURES),
        "n_copies",
        *(get("distances", i).alias(f"distance_{i + 1}") for i in range(k)),
    )


def seed_neighbor_pairs(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = 1
) -> DataFrame:
    """Pair each minority customer with one random neighbour, including both feature vectors."""
    neighbors = nearest_neighbors(
        read_customer_points(spark, data_dir), k, carry=["features"]
    )
    pairs = neighbor_pairs(
        neighbors.withColumn("drawn", sample_neighbor_rank(seed, "id"))
    )
    return pairs.filter("neighbor_rank = drawn").selectExpr(
        "id AS cust_no",
        "features",
        "neighbor_id AS neighbor_no",
        "neighbor_rank",
        "distance",
        "neighbor_features",
    )


def approx_knn_vectors(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, stretch: float = 2.0
) -> DataFrame:
    """Run approximate k-NN on behaviour embeddings of customers who adopted the same product."""
    points = to_vector_points(read_table(spark, data_dir, "cust_vectors")).filter(
        "class_code != 0"
    )
    neighbors = nearest_neighbors(points, k, by=["class_code"], stretch=stretch)
    return neighbor_pairs(neighbors).selectExpr(
        "id AS cust_no",
        "neighbor_rank",
        "class_code",
        "neighbor_id AS neighbor_no",
        "distance",
    )
