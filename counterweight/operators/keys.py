"""Generate surrogate keys for tables without an id column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from counterweight.operators.ordered import running_sums
from counterweight.operators.skew import repeat_rows


def with_surrogate_keys(df: DataFrame) -> DataFrame:
    """Add ``id`` (row number in sort order) and ``copy_no`` (row number among duplicates).

    Both start at 1 and depend only on the data, not on input order or partitioning.
    Unlike content hashes, the ids cannot collide at any table size.
    """
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    cumulative_df = running_sums(distinct_df, (), df.columns, "copies")
    return repeat_rows(cumulative_df, "copies", "copy_no", df.count()).selectExpr(
        "copies_so_far - copies + copy_no AS id", *df.columns, "copy_no"
    )


def with_ids(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Add ``id`` using :func:`with_surrogate_keys` if missing, and optionally repartition by it."""
    keyed_df = df if "id" in df.columns else with_surrogate_keys(df).drop("copy_no")
    return (
        keyed_df if n_partitions is None else keyed_df.repartition(n_partitions, "id")
    )
