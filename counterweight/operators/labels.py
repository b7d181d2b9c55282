"""Merge late-arriving outcomes and corrections into the customer table's labels.

Updates have the columns ``update_id``, ``cust_no``, ``is_target`` and ``observed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from counterweight.operators.balance import is_minority


def with_label_history(customers: DataFrame) -> DataFrame:
    """Add ``original_label``, plus null columns for the last applied update's timestamp and id."""
    return customers.selectExpr(
        "*",
        "is_target AS original_label",
        "cast(NULL AS TIMESTAMP_LTZ) AS label_observed_at",
        "cast(NULL AS BIGINT) AS label_update_id",
    )


def apply_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each customer's latest observed label, breaking ties by highest ``update_id``.

    ``customers`` must have the label history columns. An update applies only if it is newer than
    the recorded one, so the merge is idempotent and independent of batching and arrival order.
    """
    latest_updates = updates.groupBy("cust_no").agg(
        expr("max(struct(observed_at, update_id, is_target)) AS winner")
    )
    is_newer = expr(
        "winner IS NOT NULL AND (label_update_id IS NULL OR"
        " (winner.observed_at, winner.update_id) > (label_observed_at, label_update_id))"
    )
    column_mapping = {
        "is_target": "is_target",
        "label_observed_at": "observed_at",
        "label_update_id": "update_id",
    }
    merged_cols = {
        target_col: when(is_newer, col("winner")[source_field]).otherwise(
            col(target_col)
        )
        for target_col, source_field in column_mapping.items()
    }
    return (
        customers.join(latest_updates, "cust_no", "left")
        .withColumns(merged_cols)
        .drop("winner")
    )


def applied_updates(customers: DataFrame) -> DataFrame:
    """Return the last update applied to each customer, read from the label history columns."""
    return customers.filter("label_update_id IS NOT NULL").selectExpr(
        "label_update_id AS update_id",
        "cust_no",
        "is_target",
        "label_observed_at AS observed_at",
    )


def label_transitions(customers: DataFrame) -> DataFrame:
    """Return each customer's old and new labels, applied update and minority class transition."""
    was_minority = is_minority("original_label")
    now_minority = is_minority("is_target")
    return customers.select(
        "cust_no",
        col("original_label").alias("old_label"),
        col("is_target").alias("new_label"),
        col("label_update_id").alias("update_id"),
        when(now_minority & ~was_minority, "joined")
        .when(was_minority & ~now_minority, "left")
        .otherwise("same")
        .alias("movement"),
    )
