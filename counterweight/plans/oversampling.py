"""Whole-table oversampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from counterweight.functions.numbers import is_finite
from counterweight.functions.vectors import all_finite, as_vector
from counterweight.operators.balance import (
    class_counts,
    is_minority,
    minority_points,
    with_oversampling_targets,
)
from counterweight.operators.prepare import TrainingTable
from counterweight.operators.rebalance import Rebalanced, rebalance
from counterweight.operators.skew import lookup
from counterweight.operators.synthesis import (
    synthesize,
    generate_synthetic_rows,
    union_real_rows,
)
from counterweight.plans.inputs import (
    SYNTHETIC_CONTACT_COLUMNS,
    SYNTHETIC_CUSTOMER_COLUMNS,
    DEFAULT_K,
    deduplicate_contacts,
    read_contact_rows,
    read_customer_rows,
    read_wide_rows,
)
from counterweight.recipe import BALANCED, CONVERGING, EVEN, Recipe
from counterweight.sources.csv_files import write_csv
from counterweight.sources.files import write_report
from counterweight.sources.stored import write_table
from counterweight.sources.tables import (
    CONTACT_FEATURES,
    CONTACT_WIDTH,
    CUSTOMER_FEATURES,
    CUSTOMER_WIDTH,
    LABEL,
    WIDE_LINE_WIDTH,
    read_table,
)
from counterweight.workspace import checkpoint, make_unique_path


def oversample_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    label_col: str = LABEL,
    fraction: float = 1.0,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return real and synthetic customers, with lineage to each synthetic row's two source rows.

    Writes the unusable minority rows and a row count report to ``output``. For any other table,
    use :func:`counterweight.oversample` with ``lineage=True``.
    """
    output = output or make_unique_path(spark, "customer-run")
    result = _rebalance_customers(
        spark, data_dir, label_col, CONVERGING.but(fraction=fraction, k=k)
    )
    write_report(
        spark, output, result.figures(write_table(result.unusable(), output).count())
    )
    return result.traced().withColumnRenamed("neighbor_id", "neighbor_no")


def oversample_passthrough(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Oversample on the broad label, which is usually common enough to need no synthetic rows."""
    return oversample_table(spark, data_dir, output, label_col="is_target_broad")


def oversample_sampled_seeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.25,
) -> DataFrame:
    """Oversample from a random fraction of the minority rows to reduce cost.

    Writes the full rebalanced table and returns only the synthetic rows.
    """
    output = output or make_unique_path(spark, "sampled-seeds")
    result = _rebalance_customers(
        spark, data_dir, LABEL, CONVERGING.but(fraction=fraction)
    )
    stored = write_table(result.traced(), output)
    write_report(spark, output, result.figures())
    synthetic = stored.filter("round_no > 0").withColumn(
        "features", as_vector(CUSTOMER_FEATURES)
    )
    return synthetic.selectExpr("cust_no", "round_no", *SYNTHETIC_CUSTOMER_COLUMNS)


def oversample_keyless_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebalance the specimens, which have no primary key and many duplicates, and write to CSV."""
    source = TrainingTable(
        read_table(spark, data_dir, "flower_measures").drop("cust_no"), LABEL
    )
    rebalanced = rebalance(source, CONVERGING).traced()
    output_df = rebalanced.withColumn("is_synthetic", col("round_no") > 0).drop(
        "round_no", "along"
    )
    return write_csv(
        output_df, output or make_unique_path(spark, "rebalanced-specimens")
    )


def oversample_documented_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only synthetic customers: ``creation_factor`` per seed, evenly spaced on its segment."""
    return generate_synthetic_rows(
        read_customer_rows(spark, data_dir), CUSTOMER_WIDTH, EVEN
    ).selectExpr(
        "id AS cust_no",
        "round_no",
        "neighbor_id AS neighbor_no",
        "along",
        f"double(label) AS {LABEL}",
        "features",
    )


def oversample_exact_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate exactly enough synthetic contacts to make the two classes equal in size."""
    return generate_synthetic_rows(
        read_contact_rows(spark, data_dir), CONTACT_WIDTH, BALANCED
    ).selectExpr(
        "id AS contact_id",
        "round_no",
        "neighbor_id",
        "along",
        f"double(label) AS {LABEL}",
        "features",
    )


def approx_oversample_wide(
    spark: SparkSession, data_dir: str, stretch: float = 2.0
) -> DataFrame:
    """Generate synthetic rows for the wide training file using approximate k-NN.

    Neighbours are at most ``stretch`` times as far away as the exact nearest neighbours.
    """
    # Checkpoint to parse the text once. Non-minority rows are only counted, so drop their features.
    minority_features = when(is_minority(), col("features"))
    rows = checkpoint(
        read_wide_rows(spark, data_dir).withColumn("features", minority_features)
    )
    synthetic = generate_synthetic_rows(
        rows, WIDE_LINE_WIDTH, EVEN.but(stretch=stretch)
    )
    return synthetic.selectExpr(
        "id AS line_id", "round_no", "neighbor_id", "along", "features"
    )


def oversample_joined_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic contacts from concatenated contact and customer features."""
    contacts = read_contact_rows(spark, data_dir, "cust_no").filter(
        "cust_no IS NOT NULL"
    )
    customers = read_customer_rows(spark, data_dir).selectExpr(
        "id AS cust_no", "features AS customer_features"
    )
    # Majority rows are only counted, so pre-aggregate to one row per customer before the join.
    counts = (
        class_counts(contacts, ["cust_no"])
        .join(customers, "cust_no", "left_semi")
        .selectExpr(
            "coalesce(sum(n_minority), 0) AS n_minority",
            "coalesce(sum(n_other), 0) AS n_other",
        )
    )
    points = (
        lookup(checkpoint(minority_points(contacts)), customers, ["cust_no"], ["id"])
        .selectExpr("id", "cust_no", "features || customer_features AS features")
        .filter(all_finite("features"))
    )
    synthetic = synthesize(
        with_oversampling_targets(points, counts), CONTACT_WIDTH + CUSTOMER_WIDTH, EVEN
    ).rows
    return synthetic.selectExpr(
        "id AS contact_id", "round_no", "cust_no", *SYNTHETIC_CONTACT_COLUMNS
    )


def oversample_overdrawn_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance customers by oversampling overdrawn accounts on balance and order features."""
    feature_cols = ["c_acctbal", "n_orders", "top_price"]
    price = col("o_totalprice")
    order_stats = (
        read_table(spark, data_dir, "orders")
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            count("*").alias("n_orders"),
            F.max(when(is_finite(price), price)).alias("top_price"),
        )
    )
    customers = read_table(spark, data_dir, "customer").withColumn(
        "label", expr("if(c_acctbal < 0, 1D, 0D)")
    )
    rows = checkpoint(
        customers.join(order_stats, "c_custkey", "left")
        .fillna(0, ["n_orders", "top_price"])
        .select(
            col("c_custkey").alias("id"),
            "label",
            as_vector(feature_cols).alias("features"),
        )
    )
    return union_real_rows(
        generate_synthetic_rows(rows, len(feature_cols), EVEN), rows
    ).selectExpr(
        "id AS c_custkey",
        "round_no",
        "neighbor_id AS neighbor_key",
        "along",
        f"label AS {LABEL}",
        "features",
    )


def run_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rebalanced contact feed and return row counts for the output table."""
    raw_contacts = read_table(spark, data_dir, "campaign_contacts")
    contacts = deduplicate_contacts(
        raw_contacts.select("contact_id", LABEL, *CONTACT_FEATURES)
    )
    source = TrainingTable(contacts, LABEL, "contact_id", CONTACT_FEATURES)
    rebalanced = rebalance(source, CONVERGING).traced()
    stored = write_table(
        rebalanced.select(
            LABEL, *CONTACT_FEATURES, "contact_id", "round_no", "neighbor_id", "along"
        ),
        output or make_unique_path(spark, "rebalanced-contacts"),
    )
    is_real = col("round_no") == 0
    is_minority_row = is_minority(LABEL)
    counts = stored.withColumn("features", as_vector(CONTACT_FEATURES)).agg(
        count_if(is_real & is_minority_row).alias("n_minority"),
        count_if(~is_minority_row).alias("n_other"),
        count_if(is_real & is_minority_row & ~all_finite("features")).alias(
            "n_unusable"
        ),
        count_if(col("round_no") == 1).alias("n_seeds"),
        count_if(~is_real).alias("n_added"),
        count("*").alias("n_output"),
    )
    return counts.selectExpr(
        "*", "try_divide(n_minority + n_added, n_other) AS ratio_after"
    )


def _rebalance_customers(
    spark: SparkSession, data_dir: str, label_col: str, recipe: Recipe
) -> Rebalanced:
    customers = read_table(spark, data_dir, "cust_features")
    return rebalance(
        TrainingTable(customers, label_col, "cust_no", CUSTOMER_FEATURES), recipe
    )
