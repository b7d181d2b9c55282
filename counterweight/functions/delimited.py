"""Column expressions for parsing delimited text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a CSV line into a variable-length array of fields, stripping enclosing quotes.

    Delimiters inside double quotes are literal, and an unclosed quote extends to the end of the
    line. Unlike ``from_csv``, this lets callers detect lines with too few or too many fields.
    """
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            f"the delimiter must be one character other than a quote: {delimiter!r}"
        )
    separator = re.escape(delimiter)
    padding = "" if delimiter == " " else " *+"
    field = f'{separator}({padding}(?:"[^"]*+"?+)*+[^{separator}]*+)'
    raw_fields = regexp_extract_all(concat(lit(delimiter), line), lit(field))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, separator)
    )


def _unquote(field: Column) -> Column:
    trimmed = trim(field)
    unquoted = replace(regexp_replace(trimmed, r'\A"|"\z', ""), lit('""'), lit('"'))
    return when(trimmed.startswith('"'), unquoted).otherwise(field)
