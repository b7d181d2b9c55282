"""Type inference for string columns, and profiling of values that fail numeric conversion."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from counterweight.functions.columns import quoted
from counterweight.functions.numbers import parse_integer, parse_number

# Ordered from narrowest to widest. Each type accepts every value that an earlier one does.
CANDIDATE_TYPES = ("int", "bigint", "double", "string")


def infer_types(df: DataFrame) -> DataFrame:
    """Return ``n_null`` and ``inferred_type`` for each ``column_no`` of an all-string DataFrame.

    The inferred type is the narrowest that fits every value, or 'string' for an all-null column.
    All rows are scanned. Unlike in Spark's schema inference, "NaN" and non-ASCII digits are
    treated as strings rather than numbers.
    """

    def summarize_column(column_no: int, name: str) -> Column:
        text = col(quoted(name))
        integer = col(f"_integer_{column_no}")
        type_index = (
            when(text.isNull(), None)
            .when(integer.between(-(2**31), 2**31 - 1), CANDIDATE_TYPES.index("int"))
            .when(integer.isNotNull(), CANDIDATE_TYPES.index("bigint"))
            .when(parse_number(name).isNotNull(), CANDIDATE_TYPES.index("double"))
            .otherwise(CANDIDATE_TYPES.index("string"))
        )
        widest_index = coalesce(F.max(type_index), lit(CANDIDATE_TYPES.index("string")))
        return struct(
            lit(column_no).alias("column_no"),
            count_if(text.isNull()).alias("n_null"),
            lit(list(CANDIDATE_TYPES))[widest_index].alias("inferred_type"),
        )

    indexed_cols = list(enumerate(df.columns, start=1))
    parsed = df.withColumns(
        {f"_integer_{i}": parse_integer(name) for i, name in indexed_cols}
    )
    return parsed.agg(
        array(*starmap(summarize_column, indexed_cols)).alias("all")
    ).select(inline("all"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast every string column to its inferred type, without introducing nulls."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    inferred = infer_types(df.select(*map(quoted, string_cols))).collect()
    types = {string_cols[row.column_no - 1]: row.inferred_type for row in inferred}
    return df.withColumns(
        {name: col(quoted(name)).cast(data_type) for name, data_type in types.items()}
    )


def coercion_losses(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Count numeric, missing and lost values per ``feature`` and ``is_minority``.

    A value is lost if it is non-null but becomes null when parsed as a number. ``top_lost`` is the
    most frequent lost value, with ties broken by the smallest string.
    """
    labeled = df.withColumn("is_minority", parse_number(label_col).eqNullSafe(1))
    unpivoted = labeled.unpivot(
        "is_minority", [*map(quoted, feature_cols)], "feature", "text"
    )
    counts_by_lost_value = unpivoted.groupBy(
        "feature",
        "is_minority",
        when(parse_number("text").isNull(), col("text")).alias("lost"),
    ).agg(count("*").alias("n"), count("text").alias("n_present"))
    return counts_by_lost_value.groupBy("feature", "is_minority").agg(
        expr("sum(if(lost IS NULL, n_present, 0)) AS n_numeric"),
        expr("sum(n - n_present) AS n_missing"),
        expr("sum(if(lost IS NULL, 0, n)) AS n_lost"),
        expr(
            "min_by(lost, struct(-n, lost)) FILTER (WHERE lost IS NOT NULL) AS top_lost"
        ),
    )
