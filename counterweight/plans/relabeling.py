"""Jobs that apply late-arriving labels to the training table, neighbour table and synthetic rows.

Each table is stored in numbered batches. A run reads the last committed state and appends one
batch, so an interrupted run leaves that state unchanged and is safe to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from counterweight.operators.balance import ClassBalance, class_counts, minority_points
from counterweight.operators.labels import (
    applied_updates,
    apply_updates,
    label_transitions,
    with_label_history,
)
from counterweight.operators.neighbors.refresh import diff_neighbor_lists
from counterweight.operators.repair import repair_synthetic_rows
from counterweight.operators.skew import lookup
from counterweight.operators.synthesis import generate_synthetic_rows, union_real_rows
from counterweight.plans.inputs import (
    DEFAULT_K,
    to_customer_rows,
    read_customer_points,
    read_customer_rows,
)
from counterweight.recipe import BALANCED
from counterweight.sources.files import read_json, write_json, write_report
from counterweight.sources.neighbor_table import NeighborTable
from counterweight.sources.stored import BatchTable, checksum
from counterweight.sources.tables import CUSTOMER_WIDTH, LABEL, read_table
from counterweight.workspace import checkpoint, make_unique_path

BASELINE_FILE = "_BASELINE.json"
REBALANCED_SCHEMA = """
    id long, round_no int, neighbor_id long, along double, label int, features array<double>,
    origin string
"""


def merge_label_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge label updates into a stored customer snapshot and return the label transitions.

    Customers are reread on every run. Only updates carry over from earlier runs, including those
    deferred because they matched no customer, so the feed can be incremental.
    """
    output = output or make_unique_path(spark, "merged-labels")
    customers = with_label_history(read_table(spark, data_dir, "cust_features"))
    incoming_updates = read_table(spark, data_dir, "label_updates")
    snapshot_table = BatchTable(spark, f"{output}/customers", customers.schema)
    unmatched_table = BatchTable(spark, f"{output}/unlisted", incoming_updates.schema)
    deferred_updates = unmatched_table.rows().drop("batch_no")
    updates = incoming_updates.unionByName(
        applied_updates(snapshot_table.latest()), allowMissingColumns=True
    )

    agg_exprs = (
        F.max(name).alias(name)
        for name in incoming_updates.columns
        if name != "update_id"
    )
    deduped_updates = checkpoint(updates.groupBy("update_id").agg(*agg_exprs))
    unmatched_updates = lookup(
        deduped_updates,
        customers.select("cust_no"),
        ["cust_no"],
        ["update_id"],
        "left_anti",
    )
    unmatched_table.append(
        unmatched_updates.join(deferred_updates, "update_id", "left_anti")
    )
    merged_df = snapshot_table.append(
        apply_updates(customers, deduped_updates.unionByName(deferred_updates))
    )
    ratios = {
        name: ClassBalance.of(
            class_counts(merged_df.select(col(label_col).alias("label")))
        ).ratio
        for name, label_col in (
            ("ratio_before", "original_label"),
            ("ratio_after", LABEL),
        )
    }
    write_report(spark, output, ratios)
    return label_transitions(merged_df)


def knn_refresh_after_relabel(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Update the stored neighbour table for the new labels, and return the entries that changed.

    The baseline table for the original labels is rebuilt if its points or ``k`` have changed.
    """
    output = output or make_unique_path(spark, "neighbor-table")
    table = NeighborTable(spark, output, k)
    original_points = read_customer_points(spark, data_dir)
    fingerprint = {
        "k": k,
        **original_points.withColumn("label", lit(1)).agg(checksum()).first().asDict(),
    }
    baseline = read_json(spark, f"{output}/{BASELINE_FILE}")
    if baseline is None or baseline["stamp"] != fingerprint:
        write_json(spark, f"{output}/{BASELINE_FILE}", {"stamp": None})
        table.rebuild(original_points)
        baseline = {"stamp": fingerprint, "batch_no": table.log.batch_numbers()[-1]}
        write_json(spark, f"{output}/{BASELINE_FILE}", baseline)
    table.refresh(minority_points(_read_relabelled_rows(spark, data_dir)))
    baseline_neighbors = table.lists(before=baseline["batch_no"] + 1)
    return diff_neighbor_lists(
        baseline_neighbors, table.log.current(["id"])
    ).withColumnsRenamed(
        {
            "id": "cust_no",
            "old_neighbor_id": "old_neighbor_no",
            "new_neighbor_id": "new_neighbor_no",
        }
    )


def synthetic_refresh_after_relabel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the stored, exactly balanced customer table for the new labels, and return it.

    ``origin`` marks each row as 'real', 'kept' or newly 'added'. Deleted synthetic rows are stored
    alongside the table with the deletion reason. Each stored row is validated against the current
    customers, so customers may be inserted, updated or deleted between runs.
    """
    output = output or make_unique_path(spark, "repaired-table")
    snapshot_table = BatchTable(spark, f"{output}/table", REBALANCED_SCHEMA)
    if not snapshot_table.batch_numbers():
        original_df = read_customer_rows(spark, data_dir)
        added_df = generate_synthetic_rows(original_df, CUSTOMER_WIDTH, BALANCED)
        snapshot_table.append(
            union_real_rows(
                _with_origin("added", added_df), _with_origin("real", original_df)
            )
        )

    relabelled_df = checkpoint(_read_relabelled_rows(spark, data_dir))
    synthetic_df = snapshot_table.latest().filter("round_no > 0").drop("origin")
    repair = repair_synthetic_rows(
        synthetic_df, relabelled_df, CUSTOMER_WIDTH, BALANCED
    )
    next_batch_no = snapshot_table.batch_numbers()[-1] + 1
    BatchTable(spark, f"{output}/deleted", repair.deleted.schema).write(
        repair.deleted, next_batch_no
    )
    synthetic_df = _with_origin("kept", repair.kept).unionByName(
        _with_origin("added", repair.added)
    )
    repaired_df = snapshot_table.write(
        union_real_rows(synthetic_df, _with_origin("real", relabelled_df)),
        next_batch_no,
    )
    return repaired_df.withColumnsRenamed(
        {"id": "cust_no", "neighbor_id": "neighbor_no", "label": LABEL}
    )


def _read_relabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = with_label_history(read_table(spark, data_dir, "cust_features"))
    return to_customer_rows(
        apply_updates(customers, read_table(spark, data_dir, "label_updates"))
    )


def _with_origin(origin: str, df: DataFrame) -> DataFrame:
    return df.withColumn("origin", lit(origin))
