"""Class counts, imbalance checks and oversampling targets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from counterweight.functions.columns import with_pushdown_barrier
from counterweight.functions.vectors import all_finite
from counterweight.operators.skew import SideTable
from counterweight.recipe import IMBALANCE_THRESHOLD


def is_minority(label_col: str = "label") -> Column:
    """Return true for label 1 and false for any other label, including null."""
    return col(label_col).eqNullSafe(1)


def count_points() -> Column:
    """Return an ``n_points`` aggregate counting the rows :func:`minority_points` would return."""
    return count_if(is_minority() & all_finite("features")).alias("n_points")


def filter_finite_rows(df: DataFrame, finite: bool = True) -> DataFrame:
    """Keep rows whose features are all finite, or the remaining rows if ``finite`` is false.

    The barrier prevents predicate pushdown below the projection that builds the vector. If pushed
    down, the filter would reference every feature column, and Catalyst would infer a constraint
    for each subset of them during planning.
    """
    with_barrier = df.withColumn("features", with_pushdown_barrier(col("features")))
    return with_barrier.filter(
        all_finite("features") if finite else ~all_finite("features")
    )


def minority_points(df: DataFrame) -> DataFrame:
    """Return the minority rows with finite features, as required for distance calculations."""
    return filter_finite_rows(df.filter(is_minority()))


def class_counts(
    df: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_minority``, ``n_other`` and any ``extra_aggs`` per group in a single pass."""
    n_minority = count_if(is_minority())
    return df.groupBy(*by).agg(
        n_minority.alias("n_minority"),
        (count("*") - n_minority).alias("n_other"),
        *extra_aggs,
    )


def with_imbalance_check(
    counts: DataFrame, threshold: float = IMBALANCE_THRESHOLD
) -> DataFrame:
    """Add ``ratio``, ``gate_open``, ``deficit`` and ``creation_factor`` to class counts.

    ``gate_open`` is true when the class ratio is below ``threshold``. Otherwise ``deficit`` and
    ``creation_factor`` are 0. The factor is null for an imbalanced group with no minority rows.
    The check and the factor use exact arithmetic to avoid rounding errors in borderline cases.
    """
    is_imbalanced = f"n_minority < n_other * {Decimal(str(threshold)):f}BD"
    return counts.selectExpr(
        "*",
        "try_divide(n_minority, n_other) AS ratio",
        f"{is_imbalanced} AS gate_open",
        f"if({is_imbalanced}, n_other - n_minority, 0) AS deficit",
        # (N - 1) div P equals ceil((N - P) / P).
        f"if({is_imbalanced}, (n_other - 1) div nullif(n_minority, 0), 0) AS creation_factor",
    )


@dataclass(frozen=True)
class ClassBalance:
    """Class balance statistics for an entire table."""

    n_minority: int
    n_other: int
    ratio: float | None
    gate_open: bool
    deficit: int
    creation_factor: int | None

    @classmethod
    def of(
        cls, counts: DataFrame, threshold: float = IMBALANCE_THRESHOLD
    ) -> ClassBalance:
        """Compute the class balance from a single row of class counts."""
        return cls(
            **with_imbalance_check(counts.select("n_minority", "n_other"), threshold)
            .first()
            .asDict()
        )

    def attach(self, points: DataFrame) -> DataFrame:
        """Add ``deficit`` and ``creation_factor``, or return no rows if ``gate_open`` is false."""
        return points.filter(lit(self.gate_open)).withColumns(
            {
                "deficit": lit(self.deficit).cast("long"),
                "creation_factor": lit(self.creation_factor).cast("long"),
            }
        )


def with_oversampling_targets(
    points: DataFrame,
    counts: DataFrame,
    by: Sequence[str] = (),
    threshold: float = IMBALANCE_THRESHOLD,
) -> DataFrame:
    """Keep the points in imbalanced groups and add ``deficit`` and ``creation_factor``."""
    if not by:
        return ClassBalance.of(counts, threshold).attach(points)
    targets = with_imbalance_check(counts, threshold).filter("gate_open")
    return points.join(
        SideTable(targets.select(*by, "deficit", "creation_factor")).for_join(),
        list(by),
    )
