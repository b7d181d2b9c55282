"""Expressions for feature vectors stored as ``array<double>`` columns.

Hot-path expressions are unrolled per element so that they stay in whole-stage code generation,
which higher-order functions do not support.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, expr, lit, sqrt, zip_with

from counterweight.functions.columns import quoted

# Above this width, the generated method is too large to JIT-compile and runs ten times slower.
MAX_UNROLLED_WIDTH = 20


def as_vector(names: Sequence[str]) -> Column:
    """Assemble the named numeric or boolean columns into a vector of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def as_columns(vector: str, names: Sequence[str]) -> list[Column]:
    """Expand ``vector`` into one column per element, aliased to ``names``."""
    return [expr(f"{vector}[{i}] AS {quoted(name)}") for i, name in enumerate(names)]


def all_finite(vector: str) -> Column:
    """Check that ``vector`` is non-null and has no null, NaN or infinite elements."""
    # arrays_overlap returns null, not false, when there is no match and an element is null.
    non_finite = "array(double('nan'), double('inf'), double('-inf'))"
    return expr(f"arrays_overlap({vector}, {non_finite}) <=> false")


def interpolate(start: str, end: str, weight: str, width: int) -> Column:
    """Compute ``start + weight * (end - start)``, using the same weight for every element."""
    if width > MAX_UNROLLED_WIDTH:
        return zip_with(start, end, lambda a, b: a + col(weight) * (b - a))
    elements = (
        f"{start}[{i}] + {weight} * ({end}[{i}] - {start}[{i}])" for i in range(width)
    )
    return expr(f"array({', '.join(elements)})")


def midpoint(start: str, end: str, width: int) -> Column:
    """Compute ``(start + end) / 2``, which is symmetric in the two endpoints."""
    elements = (f"({start}[{i}] + {end}[{i}]) / 2" for i in range(width))
    return expr(f"array({', '.join(elements)})")


def squared_differences(start: str, end: str, width: int) -> Column:
    """Return the element-wise terms of the squared Euclidean distance."""
    differences = (f"({start}[{i}] - {end}[{i}])" for i in range(width))
    return expr(f"array({', '.join(f'{diff} * {diff}' for diff in differences)})")


def total(vector: str, width: int) -> Column:
    """Sum the elements of ``vector`` in index order."""
    return expr(" + ".join(f"{vector}[{i}]" for i in range(width)))


def signed_log_sql(vector: str, index: int) -> str:
    """Build SQL for the signed log of one element, defined for zero and negative values too.

    Without it, a few balances in the billions would dominate the feature's scale in a linear model.
    """
    return f"sign({vector}[{index}]) * log1p(abs({vector}[{index}]))"


def distance(start: str, end: str) -> Column:
    """Compute the unscaled Euclidean distance, summing the terms in feature order."""
    squares = zip_with(start, end, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squares, lit(0.0), lambda acc, x: acc + x))
