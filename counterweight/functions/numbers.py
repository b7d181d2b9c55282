"""Numeric parsing and validation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnan, lit, when

from counterweight.functions.columns import quoted

# ASCII digits with optional sign, decimal point and exponent. A plain Spark cast would also accept
# "NaN", "Infinity", "1d" and hex floats. Possessive quantifiers avoid backtracking on long input.
INTEGER_PATTERN = "[+-]?+[0-9]++"
DECIMAL_PATTERN = "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite; false for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def parse_number(name: str) -> Column:
    """Parse column ``name`` as a double; null unless it is a finite decimal after trimming."""
    cast_sql = f"try_cast({quoted(name)} AS DOUBLE)"
    is_decimal = _matches_pattern_sql(name, DECIMAL_PATTERN)
    return expr(
        f"CASE WHEN {is_decimal} AND abs({cast_sql}) < double('inf') THEN {cast_sql} END"
    )


def parse_integer(name: str) -> Column:
    """Parse column ``name`` as a 64-bit integer; null unless it is a valid integer literal."""
    is_integer = _matches_pattern_sql(name, INTEGER_PATTERN)
    return expr(f"CASE WHEN {is_integer} THEN try_cast({quoted(name)} AS BIGINT) END")


def non_finite_reason(value: Column) -> Column:
    """Return why ``value`` is invalid for distances ('null', 'nan' or 'infinite'), else null."""
    return (
        when(value.isNull(), "null")
        .when(isnan(value), "nan")
        .when(F.abs(value) == math.inf, "infinite")
    )


def _matches_pattern_sql(name: str, pattern: str) -> str:
    return rf"{quoted(name)} RLIKE r'\A *+{pattern} *+\z'"
