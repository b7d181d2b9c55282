"""Readers that map the modelling tables to a common ``id``, ``label``, ``features`` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ltrim, size, substring_index

from counterweight.functions.vectors import all_finite, as_vector
from counterweight.operators.balance import minority_points
from counterweight.operators.skew import SideTable
from counterweight.sources.delimited_text import parse_lines, select_valid_rows
from counterweight.sources.tables import (
    CONTACT_FEATURES,
    CUSTOMER_FEATURES,
    EMBEDDING_WIDTH,
    LABEL,
    WIDE_LINE_WIDTH,
    read_table,
)

DEFAULT_K = 3

# Trailing columns of every synthetic row output, with the neighbour ID named to match its table.
SYNTHETIC_CUSTOMER_COLUMNS = ("neighbor_id AS neighbor_no", "along", "features")
SYNTHETIC_CONTACT_COLUMNS = ("neighbor_id", "along", "features")


def to_customer_rows(customers: DataFrame) -> DataFrame:
    """Convert the customer table to labelled rows."""
    return customers.select(
        col("cust_no").alias("id"),
        col(LABEL).alias("label"),
        as_vector(CUSTOMER_FEATURES).alias("features"),
    )


def read_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customers as labelled rows."""
    return to_customer_rows(read_table(spark, data_dir, "cust_features"))


def read_customer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the minority customers with finite features."""
    return minority_points(read_customer_rows(spark, data_dir)).drop("label")


def deduplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming contact feed.

    Rows with the same ``contact_id`` are exact duplicates. The label is part of the key only so
    that Spark can push label filters below the shuffle and into the scan. For streams, the key
    also includes ``logged_at`` so that a watermark on that column, if set, can evict old state.
    """
    watermark_cols = ["logged_at"] if contacts.isStreaming else []
    return contacts.dropDuplicates(["contact_id", LABEL, *watermark_cols])


def to_contact_rows(contacts: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate contacts and convert them to labelled rows, keeping ``extra_cols``."""
    return deduplicate_contacts(contacts).select(
        col("contact_id").alias("id"),
        col(LABEL).alias("label"),
        as_vector(CONTACT_FEATURES).alias("features"),
        *extra_cols,
    )


def read_contact_rows(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read all contacts as deduplicated, labelled rows."""
    return to_contact_rows(
        read_table(spark, data_dir, "campaign_contacts"), *extra_cols
    )


def read_contact_points(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read the minority contacts with finite features."""
    return minority_points(read_contact_rows(spark, data_dir, *extra_cols)).drop(
        "label"
    )


def with_campaign_settings(contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the campaign's ``k`` and ``fraction``, defaulting to 3 and 1 if missing or invalid."""
    settings = SideTable(campaigns.select("campaign_id", "knn", "sample_fraction"))
    return contacts.join(settings.for_join(), "campaign_id", "left").selectExpr(
        *contacts.columns,
        f"if(knn >= 1, knn, {DEFAULT_K}) AS k",
        "if(sample_fraction BETWEEN 0 AND 1, sample_fraction, 1) AS fraction",
    )


def read_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wide training file and return its valid rows."""
    return select_valid_rows(
        parse_lines(read_table(spark, data_dir, "wide_lines"), WIDE_LINE_WIDTH)
    )


def read_wide_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid minority lines, filtering on the first token to avoid parsing the rest."""
    label = substring_index(ltrim("line_text"), " ", 1).try_cast("double")
    lines = read_table(spark, data_dir, "wide_lines").filter(label == 1)
    return select_valid_rows(parse_lines(lines, WIDE_LINE_WIDTH))


def to_vector_points(vectors: DataFrame) -> DataFrame:
    """Select the finite behaviour embeddings with the expected size and a ``class_code``."""
    points = vectors.selectExpr(
        "cust_no AS id", "class_code", "cast(embedding AS ARRAY<DOUBLE>) AS features"
    )
    has_valid_size = size("features") == EMBEDDING_WIDTH
    return points.filter(
        col("class_code").isNotNull() & has_valid_size & all_finite("features")
    )
