"""I/O for CSV data with a header, stored as files or as a Parquet table with one row per line."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, sign, size, transform, trim, when

from counterweight.functions.columns import with_pushdown_barrier, quoted
from counterweight.functions.delimited import split_fields
from counterweight.sources.files import is_parquet, require_replaceable

IS_RECORD = "line_no > 1 AND line_text != ''"
HEADER_MISMATCH_MESSAGE = (
    "all files must have the same header, with a name for each column, but {} differs"
)


def read_records(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``path`` as space-trimmed string columns, with null for empty or missing fields.

    A path ending in ``.parquet`` is read as a table of raw lines, and keeps its ``line_id``.
    ``columns`` names the fields by position, overriding the header. Without it, a file whose
    header differs from the first file's is rejected, since its columns would be misaligned.
    """
    if is_parquet(path):
        lines = spark.read.parquet(path)
        columns = columns or _get_common_header(lines, delimiter)
        return split_records(lines, columns, delimiter).select(
            "line_id", *map(quoted, columns)
        )

    schema = columns and ", ".join(f"{quoted(name)} string" for name in columns)
    records = spark.read.csv(
        path,
        schema,
        sep=delimiter,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=True,
        enforceSchema=bool(columns) or len(spark.read.text(path).inputFiles()) == 1,
    )
    return records.selectExpr(
        *(_trim_to_null_sql(quoted(name), name) for name in records.columns)
    )


@contextmanager
def naming_wrong_headers() -> Iterator[None]:
    """Re-raise a task failure caused by a header mismatch as a ValueError naming the file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        match = re.search(r"CSV file: (\S+)", str(exc))
        if not match:
            raise
        raise ValueError(HEADER_MISMATCH_MESSAGE.format(match[1])) from exc


def get_header_names(lines: DataFrame, delimiter: str = ",") -> list[str]:
    """Return the field names of the first header in ``lines``, or an empty list if it has none."""
    header = lines.filter("line_no = 1").agg(
        min_by("line_text", "line_id").alias("text")
    )
    fields = header.select(split_fields(col("text"), delimiter)).first()[0]
    return [name.strip(" ") for name in fields or []]


def split_records(
    lines: DataFrame, columns: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Drop headers and empty lines, and add each line's leading fields as string ``columns``."""
    fields = with_pushdown_barrier(split_fields(col("line_text"), delimiter))
    exprs = (
        _trim_to_null_sql(f"get(_fields, {i})", name) for i, name in enumerate(columns)
    )
    return (
        lines.filter(IS_RECORD)
        .withColumn("_fields", fields)
        .selectExpr(*lines.columns, *exprs)
    )


def with_line_shape(
    lines: DataFrame, columns: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Add ``shape``: 'header', 'wrong_header', 'empty', 'short', 'long' or 'well_formed'."""
    text = col("line_text")
    size_diff_sign = sign(size(split_fields(text, delimiter)) - len(columns)).cast(
        "int"
    )
    header_shape = when(text == delimiter.join(columns), "header").otherwise(
        "wrong_header"
    )
    record_shape = when(text == "", "empty").otherwise(
        lit(["short", "well_formed", "long"])[size_diff_sign + 1]
    )
    return lines.withColumn(
        "shape",
        when(col("line_no") == 1, header_shape).when(col("line_no") > 1, record_shape),
    )


def write_csv(
    df: DataFrame, path: str, delimiter: str = ",", single_file: bool = False
) -> DataFrame:
    """Write ``df`` as CSV with a header, overwriting previous output, and read it back.

    ``single_file`` sends all rows through one task, so use it only for small tables.
    """
    require_replaceable(df.sparkSession, path)
    options = {"sep": delimiter, "header": True, "escape": '"'}
    (df.repartition(1) if single_file else df).write.csv(
        path, mode="overwrite", **options
    )
    return df.sparkSession.read.csv(path, df.schema, **options)


def _get_common_header(lines: DataFrame, delimiter: str) -> list[str]:
    expected = get_header_names(lines, delimiter)
    actual = transform(
        split_fields(col("line_text"), delimiter), lambda name: trim(name)
    )
    mismatches = lines.filter(
        (col("line_no") == 1) & (actual != lit(expected).cast("array<string>"))
    )
    if mismatched_file := mismatches.agg(F.min("file_name")).first()[0]:
        raise ValueError(HEADER_MISMATCH_MESSAGE.format(mismatched_file))
    return expected


def _trim_to_null_sql(expr: str, alias: str) -> str:
    return f"nullif(trim({expr}), '') AS {quoted(alias)}"
