"""Running aggregates, ranks and order statistics over groups of any size.

A plain window processes each group in a single task. This module range-partitions the rows, runs
a window within each range, and combines ranges with a second window over one summary row per
range. Range boundaries are computed up front, so the rows are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, get, least, lit, struct, when

from counterweight.functions.columns import with_pushdown_barrier
from counterweight.operators.skew import task_count
from counterweight.workspace import checkpoint

# Always ascending, with nulls first. Negate a numeric column to sort descending.
Order = Sequence[Column | str]

MIN_ROWS_PER_RANGE = 100_000
MOST_ROWS_PER_RANGE = 4_000_000
MAX_RANGES = 20_000
SAMPLED_ROWS_PER_RANGE = 50


def running_sums(
    df: DataFrame, by: Sequence[str], order: Order, *cols: str
) -> DataFrame:
    """Add ``<name>_so_far`` (inclusive running sum) and ``<name>_total`` for each column."""
    scanned = _scan(df, by, order, cols, F.sum)
    sum_exprs = [
        f"{name}_inside + coalesce({name}_before, 0) AS {name}_so_far" for name in cols
    ]
    return scanned.selectExpr(
        *df.columns, *sum_exprs, *(f"{name}_total" for name in cols)
    )


def running_minima(
    df: DataFrame, by: Sequence[str], order: Order, *cols: str
) -> DataFrame:
    """Replace each column in ``cols`` with its inclusive running minimum, ignoring nulls."""
    minima = {name: least(f"{name}_inside", f"{name}_before") for name in cols}
    return _scan(df, by, order, cols, F.min).withColumns(minima).select(*df.columns)


def with_row_number(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a consecutive global row number starting at 1. ``order`` must have no ties."""
    numbered = running_sums(df.withColumn("_one", lit(1)), (), order, "_one")
    return numbered.select(*df.columns, F.col("_one_so_far").alias(name))


def value_ranks(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return count ``n``, ranks ``first`` to ``last`` and ``n_total`` per group and value."""
    counts = df.groupBy(*by, value_col).agg(F.count("*").alias("n"))
    return running_sums(counts, by, [value_col], "n").selectExpr(
        *by, value_col, "n", "n_so_far - n + 1 AS first", "n_so_far AS last", "n_total"
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Build an aggregate over :func:`value_ranks` that selects the ``rank``-th smallest value."""
    return F.max(when(rank.between(F.col("first"), F.col("last")), F.col(value_col)))


def _scan(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    cols: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add the partial aggregates of a prefix scan for each column in ``cols``.

    ``<name>_inside`` is the running aggregate within the row's range, ``<name>_before`` covers
    the group's preceding ranges, and ``<name>_total`` covers the whole group.
    """
    rows = checkpoint(df.withColumn("_group", struct(*by) if by else lit(0)))
    count = rows.count()
    ranged = rows.withColumn("_range", lit(0))
    n_ranges = task_count(
        rows.sparkSession, count, MIN_ROWS_PER_RANGE, MOST_ROWS_PER_RANGE
    )
    n_ranges = min(n_ranges, MAX_RANGES)

    range_window = Window.partitionBy("_group", "_range").orderBy(*order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_aggs = {
        f"{name}_inside": agg_func(name).over(running_window) for name in cols
    }
    totals = {f"{name}_total": agg_func(name).over(range_window) for name in cols}
    if n_ranges == 1:
        return ranged.withColumns(
            running_aggs | totals | {f"{n}_before": lit(None) for n in cols}
        )

    sort_cols = (F.col(col) if isinstance(col, str) else col for col in order)
    sort_key = struct(
        "_group", *(col.alias(f"_{i}") for i, col in enumerate(sort_cols))
    )
    ranged = ranged.withColumn("_key", sort_key)
    bounds = _range_bounds(ranged, count, n_ranges)
    ranged = _assign_ranges(ranged, bounds, n_ranges).drop("_key")
    # Only groups that span a range boundary need cross-range aggregates: at most two per range.
    boundary_groups = (
        get(bounds, F.col("_range") + offset)["_group"] for offset in (-1, 0)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_range_aggs = (
        ranged.filter(F.col("_group").isin(*boundary_groups))
        .groupBy("_group", "_range")
        .agg(*(agg_func(name).alias(name) for name in cols))
        .select(
            "_group",
            "_range",
            *(
                agg_func(name).over(preceding_window).alias(f"{name}_before")
                for name in cols
            ),
            *(
                agg_func(name).over(group_window).alias(f"{name}_across")
                for name in cols
            ),
        )
    )
    return (
        ranged.repartitionById(n_ranges, "_range")
        .withColumns(running_aggs | totals)
        .join(broadcast(cross_range_aggs), ["_group", "_range"], "left")
        .withColumns(
            {f"{n}_total": coalesce(f"{n}_across", f"{n}_total") for n in cols}
        )
    )


def _range_bounds(rows: DataFrame, count: int, n_ranges: int) -> Column:
    """Return the sorted ``_key`` range boundaries, computed once from a bounded sample."""
    quantile_lambda = f"at -> get(keys, int(at * size(keys) div {n_ranges}))"
    return checkpoint(
        rows.sample(
            fraction=min(1.0, n_ranges * SAMPLED_ROWS_PER_RANGE / count), seed=0
        )
        .selectExpr("sort_array(collect_list(_key)) AS keys")
        .selectExpr(
            f"transform(sequence(1L, {n_ranges - 1}), {quantile_lambda}) AS bounds"
        )
    ).scalar()


def _assign_ranges(rows: DataFrame, bounds: Column, n_ranges: int) -> DataFrame:
    """Set ``_range``, initially 0, to the number of ``bounds`` <= ``_key`` by binary search."""
    range_id = F.col("_range")
    for bit in reversed(range((n_ranges - 1).bit_length())):
        in_upper_half = get(bounds, range_id + (2**bit - 1)) <= F.col("_key")
        rows = rows.withColumn(
            "_range", range_id + when(in_upper_half, 2**bit).otherwise(0)
        )
    return rows.withColumn("_range", with_pushdown_barrier(range_id))
