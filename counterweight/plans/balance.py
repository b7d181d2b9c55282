"""Class imbalance checks, oversampling targets and seed row sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from counterweight.operators.balance import (
    class_counts,
    count_points,
    with_imbalance_check,
)
from counterweight.operators.synthesis import is_seed
from counterweight.plans.inputs import (
    read_contact_points,
    read_contact_rows,
    read_customer_rows,
    with_campaign_settings,
)
from counterweight.sources.tables import read_table


def class_balance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the customer class counts, imbalance check and oversampling target."""
    counts = class_counts(read_customer_rows(spark, data_dir))
    return with_imbalance_check(counts).selectExpr(
        "n_minority + n_other AS n_rows", "*"
    )


def campaign_oversampling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's oversampling status and the number of rows a run would add.

    Includes campaigns that have contacts but are missing from the ``campaigns`` table.
    """
    contacts = read_contact_rows(spark, data_dir, "campaign_id").filter(
        "campaign_id IS NOT NULL"
    )
    counts = class_counts(contacts, ["campaign_id"], count_points())
    titles = read_table(spark, data_dir, "campaigns").select("campaign_id", "title")
    campaigns = titles.join(counts, "campaign_id", "full").fillna(0)
    status = (
        when(~col("gate_open"), "closed")
        .when(col("n_points") < 2, "too_few")
        .otherwise("ready")
    )
    return (
        with_imbalance_check(campaigns)
        .withColumn("status", status)
        .selectExpr(
            *campaigns.columns,
            "ratio",
            "status",
            "if(status = 'ready', creation_factor, 0) AS creation_factor",
        )
        .withColumn("n_to_add", col("n_points") * col("creation_factor"))
    )


def seed_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Sample seed rows from the minority contacts using each campaign's sampling fraction."""
    points = with_campaign_settings(
        read_contact_points(spark, data_dir, "campaign_id"),
        read_table(spark, data_dir, "campaigns"),
    )
    return points.filter(is_seed(col("fraction"), seed)).selectExpr(
        "id AS contact_id", "campaign_id", "fraction"
    )
