"""Grouped oversampling in one run, with per-group imbalance checks, targets and neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from counterweight.operators.balance import (
    class_counts,
    minority_points,
    with_oversampling_targets,
)
from counterweight.operators.experiments import synthetic_rows_per_fold
from counterweight.operators.synthesis import synthesize
from counterweight.plans.inputs import (
    SYNTHETIC_CONTACT_COLUMNS,
    SYNTHETIC_CUSTOMER_COLUMNS,
    read_contact_rows,
    read_customer_rows,
    to_vector_points,
    with_campaign_settings,
)
from counterweight.recipe import EVEN
from counterweight.sources.tables import (
    CONTACT_WIDTH,
    CUSTOMER_WIDTH,
    EMBEDDING_WIDTH,
    read_table,
)


def oversample_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic contacts for each imbalanced campaign using that campaign's k."""
    group_cols = ["campaign_id"]
    rows = read_contact_rows(spark, data_dir, *group_cols)
    points = with_oversampling_targets(
        minority_points(rows), class_counts(rows, group_cols), group_cols
    )
    points = with_campaign_settings(points, read_table(spark, data_dir, "campaigns"))
    synthetic = synthesize(points, CONTACT_WIDTH, EVEN.but(k="k"), group_cols).rows
    return synthetic.selectExpr(
        "id AS contact_id", "round_no", "campaign_id", *SYNTHETIC_CONTACT_COLUMNS
    )


def oversample_each_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic behaviour embeddings for each underrepresented class (one-vs-rest)."""
    group_cols = ["class_code"]
    vectors = read_table(spark, data_dir, "cust_vectors")
    counts = vectors.groupBy(*group_cols).agg(
        count("*").alias("n_minority"), (vectors.count() - count("*")).alias("n_other")
    )
    points = with_oversampling_targets(to_vector_points(vectors), counts, group_cols)
    synthetic = synthesize(points, EMBEDDING_WIDTH, EVEN, group_cols).rows
    return synthetic.selectExpr(
        "id AS cust_no", "round_no", "class_code", *SYNTHETIC_CUSTOMER_COLUMNS
    )


def oversample_within_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic customers for five-fold cross-validation without leaking held-out rows."""
    synthetic = synthetic_rows_per_fold(
        read_customer_rows(spark, data_dir), CUSTOMER_WIDTH, EVEN
    )
    return synthetic.selectExpr(
        "held_out_fold", "id AS cust_no", "round_no", *SYNTHETIC_CUSTOMER_COLUMNS
    )
