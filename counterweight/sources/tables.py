"""The modelling tables, each stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterweight.sources.files import escape_glob

LABEL = "is_target"

# Feature columns of each table, in feature vector order.
CUSTOMER_FEATURES = (
    "age",
    "tenure_months",
    "product_count",
    "has_app",
    "balance",
    "monthly_income",
    "txn_count",
    "txn_amount",
    "days_idle",
    "login_count",
    "credit_use",
    "spend_ratio",
)
CONTACT_FEATURES = (
    "offer_value",
    "discount_pct",
    "talk_seconds",
    "prior_contacts",
    "days_since_last",
    "engagement",
)
FLOWER_MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

CUSTOMER_WIDTH = len(CUSTOMER_FEATURES)
CONTACT_WIDTH = len(CONTACT_FEATURES)
WIDE_LINE_WIDTH = 54
EMBEDDING_WIDTH = 32

# The fields of a customer export, in order.
EXPORT_COLUMNS = ("cust_no", *CUSTOMER_FEATURES, LABEL, "is_target_broad")

# The columns that streaming jobs read from each feed.
FEED_SCHEMAS = {
    "cust_csv_lines": "line_id long, file_name string, line_no int, line_text string",
    "campaign_contacts": """
        contact_id long, campaign_id long, contacted_at timestamp_ltz, logged_at timestamp_ltz,
        offer_value double, discount_pct double, talk_seconds int, prior_contacts int,
        days_since_last int, engagement double, is_target int
    """,
    "label_updates": "update_id long, cust_no long, is_target int, observed_at timestamp_ltz",
    "model_scores": """
        score_id long, sample_no int, arm string, cust_no long, score double,
        scored_at timestamp_ltz
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read table ``name`` as a file stream, including files that are added later."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    return reader.parquet(table_path(escape_glob(data_dir), f"{{{name}}}"))
