"""I/O for headerless training files, where each line is a label followed by its features."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, size, split, trim, when

from counterweight.functions.columns import with_pushdown_barrier
from counterweight.functions.numbers import DECIMAL_PATTERN
from counterweight.functions.vectors import all_finite
from counterweight.sources.files import is_parquet, require_replaceable


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text``, along with ``line_id`` for Parquet input or ``file_name`` for text."""
    if is_parquet(path):
        return spark.read.parquet(path).select("line_id", "line_text")
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS line_text")


def parse_lines(lines: DataFrame, n_features: int, delimiter: str = " ") -> DataFrame:
    """Parse ``label`` and ``features``. Only invalid lines keep their text and get a ``reason``.

    A valid line has exactly ``n_features`` + 1 finite decimals. Extra spaces are ignored.
    """
    if n_features < 1 or not delimiter:
        raise ValueError("a line needs a delimiter and at least one feature")
    separator = " ++" if delimiter == " " else f" *+{re.escape(delimiter)} *+"
    text = trim("line_text")
    tokens = split(text, separator)
    matches_format = text.rlike(
        rf"\A{DECIMAL_PATTERN}(?:{separator}{DECIMAL_PATTERN}){{{n_features}}}+\z"
    )
    is_valid = all_finite("values")
    reason = (
        when(text == "", "empty")
        .when(size(tokens) <= n_features, "short")
        .when(size(tokens) > n_features + 1, "long")
        .otherwise("not_a_number")
    )
    values = with_pushdown_barrier(when(matches_format, tokens.cast("array<double>")))
    output_cols = {
        "label": when(is_valid, col("values")[0]),
        "features": when(is_valid, F.slice("values", 2, n_features)),
        "reason": when(~is_valid, reason),
        "line_text": when(~is_valid, col("line_text")),
    }
    return lines.withColumn("values", values).withColumns(output_cols).drop("values")


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return valid labelled rows from :func:`parse_lines`, renaming any ``line_id`` to ``id``."""
    id_exprs = ["line_id AS id"] if "line_id" in parsed.columns else []
    return parsed.filter("label IS NOT NULL").selectExpr(*id_exprs, "label", "features")


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines from :func:`parse_lines`, with their ``reason`` and ``line_text``."""
    return parsed.filter("label IS NULL").drop("label", "features")


def write_lines(
    df: DataFrame, path: str, delimiter: str = " ", single_file: bool = False
) -> None:
    """Write the ``label`` and ``features`` of ``df`` as text, overwriting previous output."""
    require_replaceable(df.sparkSession, path)
    line = concat_ws(
        delimiter, col("label").cast("string"), col("features").cast("array<string>")
    )
    lines = df.select(line)
    (lines.repartition(1) if single_file else lines).write.mode("overwrite").text(path)
