"""Skew-resistant joins and row expansion that keep tasks balanced despite hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from counterweight.functions.draws import uniform
from counterweight.workspace import checkpoint

SALT_COL = "_salt"
BROADCAST_ROWS = 500_000
JOIN_ROWS_PER_TASK = 250_000
SAMPLED_ROWS_PER_SALT = 200
MAX_TASKS = 200_000

COPIES_PER_SLICE = 4_096
MIN_COPIES_PER_TASK = 10_000
MAX_COPIES_PER_TASK = 2_000_000


class SideTable:
    """A narrow table that is checkpointed and counted, and broadcast only if it is small enough."""

    def __init__(self, df: DataFrame):
        self.frame = checkpoint(df)
        self.rows = self.frame.count()

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small, or unhinted for a shuffle join."""
        return broadcast(self.frame) if self.rows <= BROADCAST_ROWS else self.frame


def task_count(spark: SparkSession, rows: int, fewest: int, most: int) -> int:
    """Return the number of tasks needed to process up to ``most`` rows per task.

    Scales up to one task per core as long as each task still gets about ``fewest`` rows.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, rows // fewest + 1)
    return min(max(math.ceil(rows / most), parallelism), MAX_TASKS)


def spread(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Repartition ``df`` into ``n_partitions``, skipping the shuffle if one partition is enough."""
    return df.repartition(n_partitions, *keys) if n_partitions > 1 else df


def salt_join_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    salt_counts: SideTable,
    how: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COL`` to both tables, splitting each key into its number of ``_salts`` buckets.

    Rows of ``skewed_df`` are salted by the hash of ``salt_by``, and rows of ``other_df`` are
    replicated for every salt, so each matching pair still joins exactly once. Keys missing from
    ``salt_counts`` get a single bucket if ``how`` is 'left', and are dropped if it is 'inner'.
    """
    n_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(salt_counts.for_join(), list(keys), how)
        return joined.select(*df.columns, salt.alias(SALT_COL))

    return (
        with_salt(skewed_df, pmod(xxhash64(*salt_by), n_salts)),
        with_salt(other_df, explode(sequence(lit(0), n_salts - 1))),
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows: int, drawn_by: Sequence[str] = ()
) -> SideTable:
    """Return keys estimated by sampling to exceed ``rows`` rows, with their salt count ``_salts``.

    By default the sample depends on the physical layout of ``df``, which is fine for partitioning
    decisions. If it can affect the output rows, pass the row's unique key columns as ``drawn_by``
    to sample deterministically.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows)
    if drawn_by:
        sample = df.filter(uniform(0, "hot keys", *drawn_by) < fraction)
    else:
        sample = df.select(*keys).sample(fraction=fraction, seed=0)
    n_salts = ceil(count("*") / (fraction * rows))
    return SideTable(
        sample.groupBy(*keys).agg(n_salts.alias("_salts")).filter("_salts > 1")
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``facts`` to avoid skew."""
    hot_keys = find_hot_keys(facts, keys, JOIN_ROWS_PER_TASK)
    if not hot_keys.rows:
        return facts.join(dimension, list(keys), how)
    facts, dimension = salt_join_keys(facts, dimension, keys, salt_by, hot_keys, "left")
    return facts.join(dimension, [*keys, SALT_COL], how).drop(SALT_COL)


def repeat_rows(
    df: DataFrame, count_expr: str, index_col: str, expected_rows: int
) -> DataFrame:
    """Repeat each row ``count_expr`` times, numbering the copies from 1 in ``index_col``.

    Large repeat counts are split into slices, which are repartitioned based on ``expected_rows`` of
    output before being exploded. Otherwise Spark would size the tasks by the small input.
    """
    spark = df.sparkSession
    n_tasks = task_count(spark, expected_rows, MIN_COPIES_PER_TASK, MAX_COPIES_PER_TASK)
    # Spark constant-folds a literal sequence during planning, even if the filter would exclude it.
    slice_starts = f"sequence(1L, greatest({count_expr}, 1), {COPIES_PER_SLICE}L)"
    copy_indices = (
        f"sequence(_first, least({count_expr}, _first + {COPIES_PER_SLICE - 1}))"
    )
    sliced = df.filter(f"{count_expr} > 0").selectExpr(
        "*", f"explode({slice_starts}) AS _first"
    )
    return (
        spread(sliced, n_tasks)
        .selectExpr("*", f"explode({copy_indices}) AS {index_col}")
        .drop("_first")
    )
