"""Column expressions, joins and sampling helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from counterweight.operators.skew import lookup
from counterweight.workspace import stage

BROADCAST_ENTRIES = 200_000
BROADCAST_BYTES = 16 << 20
# Fixed size of each value in a row, excluding variable-length data.
SLOT_BYTES = 8
SAMPLE_HASH_RANGE = 1 << 52


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls in ``column`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null document join key. The text hash distinguishes rows that share an id."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add a join ``key`` and nest all columns in ``row`` to avoid clashes with internal columns."""
    return docs.select(row_key(id_col, text_col).alias("key"), struct("*").alias("row"))


class LookupTable:
    """A lookup table with unique ``keys``, materialized and sized to choose a join strategy.

    ``size`` is the row count. ``is_small`` also checks the size in bytes, because URLs, ids and
    lists can be arbitrarily long.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.frame = stage(df, "lookup")
        self.keys = list(keys)
        row_bytes = sum(
            _estimate_bytes(col(field.name), field.dataType) for field in df.schema
        )
        self.size, n_bytes = self.frame.agg(count("*"), F.sum(row_bytes)).first()
        self.is_small = (
            self.size <= BROADCAST_ENTRIES and (n_bytes or 0) <= BROADCAST_BYTES
        )

    def onto(
        self, facts: DataFrame, salt_cols: Sequence[str] = (), how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to this table, using a broadcast join if it is small, else a shuffle join.

        For skewed join keys, pass ``salt_cols`` to name the columns used for salting.
        """
        if self.is_small:
            return facts.join(broadcast(self.frame), self.keys, how)
        if not salt_cols:
            return facts.join(self.frame, self.keys, how)
        return lookup(facts, self.frame, self.keys, salt_cols, how)


def bounded_sample(df: DataFrame, key: str, value: Column, rows: int) -> DataFrame:
    """Sample ``value`` from at most ``rows`` rows by hashing ``key``, independent of partitioning.

    Rows where ``value`` is null are skipped.
    """
    fraction = min(1.0, 2 * rows / max(df.count(), 1))
    hashed = df.select(
        pmod(xxhash64(key), lit(SAMPLE_HASH_RANGE)).alias("draw"), value.alias("value")
    )
    # Pre-filter so that each task does not return its own ``rows`` candidates.
    candidates = hashed.filter(
        (col("draw") < fraction * SAMPLE_HASH_RANGE) & col("value").isNotNull()
    )
    return candidates.orderBy("draw", "value").limit(rows)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of ``value`` in bytes, including nested data."""
    payload_bytes = zero = lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind), zero
        )
    return SLOT_BYTES + coalesce(payload_bytes, zero)
