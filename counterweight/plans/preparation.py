"""Jobs that validate raw exports and prepare them as training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from counterweight.operators.balance import is_minority
from counterweight.operators.frames import create_small_dataframe
from counterweight.operators.keys import with_surrogate_keys
from counterweight.operators.prepare import TrainingTable, prepare
from counterweight.operators.text_columns import coercion_losses, infer_types
from counterweight.sources.csv_files import (
    get_header_names,
    split_records,
    with_line_shape,
    write_csv,
)
from counterweight.sources.stored import write_table
from counterweight.sources.tables import (
    CUSTOMER_FEATURES,
    EXPORT_COLUMNS,
    FLOWER_MEASURES,
    LABEL,
    read_table,
)
from counterweight.workspace import checkpoint, make_unique_path

RECORD_SHAPES = ("empty", "short", "long", "well_formed")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, inferred type and training role of each column in the exports."""
    lines = read_table(spark, data_dir, "cust_csv_lines")
    header_names = get_header_names(lines)
    # Header names may be duplicated or empty, so identify columns by position.
    positional_cols = [f"field_{i}" for i in range(max(len(header_names), 1))]
    types_df = infer_types(
        split_records(lines, positional_cols).select(*positional_cols)
    )
    header_df = create_small_dataframe(
        spark, enumerate(header_names, 1), "column_no int, column_name string"
    )
    column_name = col("column_name")
    role = (
        when(column_name == LABEL, "label")
        .when((column_name == "cust_no") | column_name.contains(LABEL), "dropped")
        .otherwise("feature")
    )
    return (
        header_df.join(types_df, "column_no", "left")
        .fillna({"n_null": 0, "inferred_type": "string"})
        .withColumn("column_role", role)
    )


def csv_line_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each export file's header and count its empty, short, long and well-formed lines.

    Lines with too few or too many fields are quarantined in ``output``.
    """
    lines = with_line_shape(
        read_table(spark, data_dir, "cust_csv_lines"), EXPORT_COLUMNS
    )
    malformed_line = when(
        col("shape").isin("short", "long"), struct("line_id", "line_no", "line_text")
    )
    # Aggregate valid lines but keep one row per malformed line, so one scan feeds both outputs.
    line_counts = checkpoint(
        lines.groupBy("file_name", "shape", malformed_line.alias("line")).count()
    )
    write_table(
        line_counts.filter("line IS NOT NULL").selectExpr(
            "file_name", "line.*", "shape AS reason"
        ),
        output or make_unique_path(spark, "malformed-lines"),
    )

    def count_lines(*shapes: str) -> Column:
        return F.sum(when(col("shape").isin(*shapes), col("count")).otherwise(0))

    return line_counts.groupBy("file_name").agg(
        (count_lines("header") > 0).alias("header_ok"),
        count_lines(*RECORD_SHAPES).alias("n_lines"),
        *(count_lines(shape).alias(f"n_{shape}") for shape in RECORD_SHAPES),
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exported values that a numeric cast silently turns into null, by feature and class."""
    records = split_records(
        read_table(spark, data_dir, "cust_csv_lines"), EXPORT_COLUMNS
    )
    return coercion_losses(records, LABEL, CUSTOMER_FEATURES)


def prepare_and_write_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the customer label and features to CSV as doubles, and return the written rows."""
    prepared_df = prepare(
        read_table(spark, data_dir, "cust_features"), LABEL, drop_cols=["cust_no"]
    )
    return write_csv(
        prepared_df,
        output or make_unique_path(spark, "training-csv"),
        single_file=single_file,
    )


def validate_minority_features(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the null, NaN and infinite feature values of minority customers for correction.

    The full affected rows are quarantined in ``output``. If ``strict``, any such row fails the run.
    """
    output = output or make_unique_path(spark, "unusable-customers")
    customers = read_table(spark, data_dir, "cust_features")
    training_table = TrainingTable(customers, LABEL, "cust_no", CUSTOMER_FEATURES)
    quarantined_df = write_table(training_table.unusable(), output)
    if strict and (n_invalid := quarantined_df.count()):
        raise ValueError(
            f"{n_invalid} minority rows have unusable features; they are in {output}"
        )
    invalid_values = TrainingTable(
        quarantined_df, LABEL, "cust_no", CUSTOMER_FEATURES
    ).unusable_values()
    return invalid_values.withColumnRenamed("id", "cust_no")


def key_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique, deterministic surrogate key to each minority specimen, even duplicates."""
    minority_df = read_table(spark, data_dir, "flower_measures").filter(
        is_minority(LABEL)
    )
    return with_surrogate_keys(minority_df.select(*FLOWER_MEASURES)).withColumnRenamed(
        "id", "row_id"
    )
