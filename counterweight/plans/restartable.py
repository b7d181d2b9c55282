"""Long-running jobs that persist each completed step so they can resume after an interruption.

Each step is fingerprinted with its input checksum and settings, and is reused only if the
fingerprint matches. Random draws depend only on the data, so a restart produces identical rows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict
from datetime import date
from itertools import batched, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from counterweight.functions.periods import in_utc_months, utc_month
from counterweight.operators.balance import (
    ClassBalance,
    class_counts,
    count_points,
    minority_points,
)
from counterweight.operators.frames import create_small_dataframe, union_all
from counterweight.operators.neighbors import nearest_neighbors
from counterweight.operators.synthesis import (
    expand_seeds,
    synthesize,
    generate_synthetic_rows,
    with_quotas,
    union_real_rows,
)
from counterweight.plans.inputs import (
    SYNTHETIC_CONTACT_COLUMNS,
    SYNTHETIC_CUSTOMER_COLUMNS,
    to_contact_rows,
    read_customer_rows,
)
from counterweight.recipe import EVEN, Recipe
from counterweight.sources.stored import (
    PeriodTable,
    FingerprintedTable,
    is_in_periods,
    checksum,
    write_table,
)
from counterweight.sources.tables import CONTACT_WIDTH, CUSTOMER_WIDTH, read_table
from counterweight.workspace import checkpoint, make_unique_path

MONTHLY_SCHEMA = """
    id long, label int, features array<double>, round_no int, neighbor_id long, along double,
    month_start date
"""
PASS_LOG_SCHEMA = """
    pass_no int, n_minority long, n_other long, n_points long, n_seeds long, n_added long
"""
SMALL_FRACTION_RECIPE = EVEN.but(sizing="inclusive", fraction=0.05)


def oversample_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: Recipe = EVEN,
    months_per_commit: int = 6,
    redo: Collection[date] = (),
) -> DataFrame:
    """Backfill one rebalanced training partition per UTC month, and return the synthetic rows.

    A partition is built if it is missing, its contacts have changed or its start date is in
    ``redo``. Each scan of the feed builds up to ``months_per_commit`` partitions, which bounds the
    work lost to an interruption.
    """
    contacts = read_table(spark, data_dir, "campaign_contacts").filter(
        "contacted_at IS NOT NULL"
    )
    contacts = contacts.withColumn("month_start", utc_month("contacted_at"))
    monthly_stats = (
        to_contact_rows(contacts, "month_start")
        .groupBy("month_start")
        .agg(F.count("*"), checksum())
    )
    fingerprints = {
        month: {"rows": n_rows, "checksum": input_checksum, "recipe": asdict(recipe)}
        for month, n_rows, input_checksum in monthly_stats.collect()
    }
    table = PeriodTable(
        spark, output or make_unique_path(spark, "monthly-sets"), "month_start"
    )
    pending_months = sorted(
        {*table.outdated(fingerprints), *(fingerprints.keys() & redo)}
    )
    for batch_months in batched(pending_months, months_per_commit):
        contacts_in_range = contacts.filter(
            in_utc_months("contacted_at", batch_months[0], batch_months[-1])
        )
        batch_df = checkpoint(
            to_contact_rows(
                contacts_in_range.filter(is_in_periods("month_start", batch_months)),
                "month_start",
            )
        )
        synthetic_df = generate_synthetic_rows(
            batch_df, CONTACT_WIDTH, recipe, ["month_start"]
        )
        table.replace(
            union_real_rows(synthetic_df, batch_df),
            {month: fingerprints[month] for month in batch_months},
        )
    synthetic_df = table.read(MONTHLY_SCHEMA, fingerprints).filter("round_no > 0")
    return synthetic_df.selectExpr(
        "id AS contact_id", "round_no", "month_start", *SYNTHETIC_CONTACT_COLUMNS
    )


def oversample_replicates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: Recipe = EVEN,
    replicates: int = 5,
) -> DataFrame:
    """Write independent synthetic customer sets, one per directory, from one stored k-NN search."""
    output = output or make_unique_path(spark, "replicates")
    customers = read_customer_rows(spark, data_dir)
    points = minority_points(customers)
    n_points, input_checksum = points.agg(F.count("*"), checksum()).first()
    knn_fingerprint = {
        "points": n_points,
        "checksum": input_checksum,
        "k": recipe.k,
        "stretch": recipe.stretch,
    }
    neighbor_table = FingerprintedTable(spark, f"{output}/neighbors", knn_fingerprint)
    if not neighbor_table.is_finished():
        neighbor_table.write(
            nearest_neighbors(
                points, recipe.k, carry=["features"], stretch=recipe.stretch
            )
        )

    balance = ClassBalance.of(class_counts(customers), recipe.threshold)
    seeds = with_quotas(balance.attach(neighbor_table.read()), recipe)
    fingerprint = {
        **knn_fingerprint,
        "balance": asdict(balance),
        "recipe": asdict(recipe),
    }
    replicate_dfs = []
    for replicate_no in range(1, replicates + 1):
        replicate_table = FingerprintedTable(
            spark, f"{output}/replicate_{replicate_no}", fingerprint
        )
        if not replicate_table.is_finished():
            replicate_seeds = seeds.withColumn("replicate_no", lit(replicate_no))
            replicate_table.write(
                expand_seeds(
                    replicate_seeds,
                    CUSTOMER_WIDTH,
                    recipe,
                    balance.deficit,
                    ["replicate_no"],
                )
            )
        replicate_dfs.append(replicate_table.read())
    return union_all(replicate_dfs).selectExpr(
        "replicate_no", "id AS cust_no", "round_no", *SYNTHETIC_CUSTOMER_COLUMNS
    )


def oversample_until_gate_closes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: Recipe = SMALL_FRACTION_RECIPE,
) -> DataFrame:
    """Oversample customers in small passes up to the class ratio threshold; return the pass log."""
    output = output or make_unique_path(spark, "gentle-passes")
    return oversample_in_passes(
        read_customer_rows(spark, data_dir), CUSTOMER_WIDTH, recipe, output
    )


def oversample_in_passes(
    df: DataFrame, n_features: int, recipe: Recipe, output: str
) -> DataFrame:
    """Oversample iteratively until the class ratio reaches the threshold; return one row per pass.

    Each pass applies ``recipe`` to the result of the previous one. All rows are written to
    ``output``/table with their ``pass_no``, which is 0 for real rows. IDs are cast to strings; a
    synthetic row's ID has the form ``<seed id>/<pass_no>/<round_no>``.
    """
    if recipe.fraction == 0:
        raise ValueError("with a seed fraction of 0 the gate would never close")
    spark = df.sparkSession
    input_stats = class_counts(df, (), count_points(), checksum()).first()
    fingerprint = {"input": input_stats.asDict(), "recipe": asdict(recipe)}
    real_df = df.selectExpr("string(id) AS id", "label", "features", "0 AS pass_no")
    real_points = checkpoint(minority_points(real_df))

    synthetic_dfs, pass_log, n_added = [], [], 0
    for pass_no in count(1):
        counts = input_stats.n_minority + n_added, input_stats.n_other
        counts_df = create_small_dataframe(
            spark, [counts], "n_minority long, n_other long"
        )
        balance = ClassBalance.of(counts_df, recipe.threshold)
        if not balance.gate_open or input_stats.n_points < 2:
            break
        pass_table = FingerprintedTable(spark, f"{output}/pass_{pass_no}", fingerprint)
        if not pass_table.is_finished():
            points = union_all([real_points, *synthetic_dfs]).withColumn(
                "pass_no", lit(pass_no)
            )
            synthesis = synthesize(
                balance.attach(points), n_features, recipe, ["pass_no"]
            )
            new_rows = synthesis.rows.withColumn(
                "id", concat_ws("/", "id", "pass_no", "round_no")
            )
            pass_table.write(
                new_rows, n_seeds=synthesis.n_seeds, n_added=synthesis.n_added
            )
        metrics = pass_table.figures()
        pass_log.append(
            (
                pass_no,
                *counts,
                input_stats.n_points + n_added,
                metrics["n_seeds"],
                metrics["n_added"],
            )
        )
        synthetic_dfs.append(pass_table.read().select(*real_df.columns))
        n_added += metrics["n_added"]

    write_table(union_all([real_df, *synthetic_dfs]), f"{output}/table")
    pass_log_df = create_small_dataframe(spark, pass_log, PASS_LOG_SCHEMA)
    pass_log_df = pass_log_df.selectExpr(
        "*", "(n_minority + n_added) / n_other AS ratio_after"
    )
    return write_table(pass_log_df, f"{output}/pass_log")
