"""Jobs that load minority points and rebalance training sets stored as delimited text files."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from counterweight.operators.balance import ClassBalance, class_counts, minority_points
from counterweight.operators.keys import with_ids
from counterweight.operators.prepare import TrainingTable
from counterweight.operators.rebalance import rebalance
from counterweight.operators.synthesis import synthesize, union_real_rows
from counterweight.operators.text_columns import with_inferred_types
from counterweight.recipe import CONVERGING, Recipe
from counterweight.sources.csv_files import (
    naming_wrong_headers,
    read_records,
    write_csv,
)
from counterweight.sources.delimited_text import (
    select_invalid_lines,
    parse_lines,
    read_lines,
    select_valid_rows,
    write_lines,
)
from counterweight.sources.files import require_disjoint_paths, write_report
from counterweight.sources.stored import write_table
from counterweight.sources.tables import (
    EXPORT_COLUMNS,
    LABEL,
    WIDE_LINE_WIDTH,
    table_path,
)
from counterweight.workspace import checkpoint, make_unique_path, stage

log = logging.getLogger(__name__)

ID_COLUMNS = ("cust_no",)


def rebalance_csv(
    spark: SparkSession,
    input_path: str,
    output: str,
    fraction: float = 1.0,
    k: int = 3,
    delimiter: str = ",",
    *,
    label_col: str = LABEL,
    drop_cols: Sequence[str] = ID_COLUMNS,
    columns: Sequence[str] | None = None,
    recipe: Recipe = CONVERGING,
    single_file: bool = False,
    partitions: int | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Rebalance CSV with a header into all-numeric CSV at ``output``, and return the written rows.

    ``fraction`` and ``k`` override the values in ``recipe``. Minority records with invalid features
    are written to both ``quarantine`` and the output. The report is written last and serves as a
    success marker; rerunning after an interruption overwrites any partial output.
    """
    start_time = time.monotonic()
    recipe = recipe.but(fraction=fraction, k=k)
    require_disjoint_paths(spark, input_path, output, quarantine)
    with naming_wrong_headers():
        raw_df = stage(read_records(spark, input_path, delimiter, columns), "records")
    training_table = _build_training_table(
        with_inferred_types(raw_df), label_col, drop_cols
    )
    result = rebalance(training_table, recipe, partitions=partitions)
    metrics = result.figures(
        _quarantine_rows(result.unusable(), quarantine, "unusable minority records")
    )
    written_df = write_csv(result.table(), output, delimiter, single_file)
    write_report(
        spark, output, {**metrics, "seconds": round(time.monotonic() - start_time, 1)}
    )
    return written_df


def read_csv_points(
    spark: SparkSession,
    input_path: str,
    delimiter: str = ",",
    *,
    label_col: str = LABEL,
    drop_cols: Sequence[str] = ID_COLUMNS,
    columns: Sequence[str] | None = None,
    partitions: int | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read minority records from CSV with a header as ``id``, ``label`` and ``features``.

    Records with a non-numeric feature are written to ``quarantine`` instead.
    """
    require_disjoint_paths(spark, input_path, quarantine)
    records = read_records(spark, input_path, delimiter, columns)
    with naming_wrong_headers():
        minority_table = _build_training_table(records, label_col, drop_cols).minority()
    _quarantine_rows(minority_table.unusable(), quarantine, "unusable minority records")
    return minority_table.points(partitions)


def rebalance_delimited(
    spark: SparkSession,
    input_path: str,
    output: str,
    n_features: int,
    delimiter: str = " ",
    *,
    recipe: Recipe = CONVERGING,
    single_file: bool = False,
    partitions: int | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Rebalance a file with a label and ``n_features`` features per line, preserving its format.

    Returns the written rows with their lineage. Invalid lines are written to ``quarantine``.
    """
    require_disjoint_paths(spark, input_path, output, quarantine)
    parsed_df = stage(
        parse_lines(read_lines(spark, input_path), n_features, delimiter),
        "parsed-lines",
    )
    n_invalid = _quarantine_rows(
        select_invalid_lines(parsed_df), quarantine, "invalid lines"
    )
    valid_df = select_valid_rows(parsed_df)
    balance = ClassBalance.of(class_counts(valid_df), recipe.threshold)
    points = with_ids(minority_points(valid_df), partitions)
    synthesis = synthesize(balance.attach(points), n_features, recipe)
    rebalanced_df = union_real_rows(checkpoint(synthesis.rows), valid_df)
    write_lines(rebalanced_df, output, delimiter, single_file)
    counts = {
        "n_invalid": n_invalid,
        "n_seeds": synthesis.n_seeds,
        "n_added": synthesis.n_added,
    }
    write_report(spark, output, {**asdict(balance), **counts})
    return rebalanced_df


def read_delimited_points(
    spark: SparkSession,
    input_path: str,
    n_features: int,
    delimiter: str = " ",
    quarantine: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read minority records from a headerless file as ``id``, ``label`` and ``features``.

    Invalid lines are written to ``quarantine`` with the rejection reason.
    """
    require_disjoint_paths(spark, input_path, quarantine)
    parsed_df = parse_lines(read_lines(spark, input_path), n_features, delimiter)
    parsed_df = checkpoint(parsed_df.filter("label = 1 OR reason IS NOT NULL"))
    _quarantine_rows(select_invalid_lines(parsed_df), quarantine, "invalid lines")
    return with_ids(select_valid_rows(parsed_df), partitions)


def oversample_csv_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Convert the customer exports into a rebalanced, all-numeric CSV training set."""
    input_path = table_path(data_dir, "cust_csv_lines")
    output = output or make_unique_path(spark, "rebalanced-exports")
    return rebalance_csv(
        spark, input_path, output, columns=EXPORT_COLUMNS, quarantine=quarantine
    )


def load_minority_points(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Load minority records from the customer exports as labelled vectors."""
    input_path = table_path(data_dir, "cust_csv_lines")
    points = read_csv_points(
        spark, input_path, columns=EXPORT_COLUMNS, quarantine=quarantine
    )
    return points.withColumnRenamed("id", "line_id")


def oversample_delimited_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Rebalance the wide, space-separated training file."""
    input_path = table_path(data_dir, "wide_lines")
    output = output or make_unique_path(spark, "rebalanced-lines")
    rebalanced_df = rebalance_delimited(
        spark, input_path, output, WIDE_LINE_WIDTH, quarantine=quarantine
    )
    return rebalanced_df.selectExpr(
        "id AS line_id", "round_no", "neighbor_id", "along", "label", "features"
    )


def load_delimited_points(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Load minority records from the wide training file as labelled vectors."""
    input_path = table_path(data_dir, "wide_lines")
    points = read_delimited_points(
        spark, input_path, WIDE_LINE_WIDTH, quarantine=quarantine
    )
    return points.withColumnRenamed("id", "line_id")


def _build_training_table(
    records: DataFrame, label_col: str, drop_cols: Sequence[str]
) -> TrainingTable:
    """Build a table keyed on ``line_id``, if present; exported IDs may be duplicated or missing."""
    id_col = "line_id" if "line_id" in records.columns else None
    feature_cols = TrainingTable(records.drop(*drop_cols), label_col, id_col).features
    return TrainingTable(records, label_col, id_col, feature_cols)


def _quarantine_rows(df: DataFrame, quarantine: str | None, description: str) -> int:
    quarantine = quarantine or make_unique_path(df.sparkSession, "quarantine")
    n_rows = write_table(df, quarantine).count()
    if n_rows:
        log.warning("%d %s are in %s", n_rows, description, quarantine)
    return n_rows
