"""Parquet tables whose writes can be interrupted at any point and safely retried."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.types import StructType

from counterweight.operators.frames import create_small_dataframe
from counterweight.sources.files import (
    find_paths,
    read_json,
    require_replaceable,
    write_json,
)

# Committed batches are identified by their _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, overwriting previous output, and read it back."""
    require_replaceable(df.sparkSession, path)
    df.write.option(SUCCESS_MARKER_KEY, True).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checksum() -> Column:
    """Return an order-independent checksum aggregate over labelled rows with unique IDs.

    Checksums of disjoint sets of rows can be combined with XOR.
    """
    null_mask = "transform(features, value -> value IS NULL)"
    return expr(f"bit_xor(xxhash64(id, label, features, {null_mask})) AS checksum")


class FingerprintedTable:
    """A persisted result that is reused only if it was committed with the same fingerprint.

    ``stamp`` is the fingerprint: any JSON object that identifies the input and configuration.
    """

    def __init__(self, spark: SparkSession, path: str, stamp: dict):
        self._spark = spark
        self._path = path
        self._stamp = stamp
        self._manifest = f"{path}/_MANIFEST.json"

    def figures(self) -> dict | None:
        """Return the metrics recorded at commit, or None if the table needs to be written."""
        manifest = read_json(self._spark, self._manifest)
        return (
            manifest["figures"]
            if manifest and manifest["stamp"] == self._stamp
            else None
        )

    def is_finished(self) -> bool:
        """Return whether the stored table can be reused."""
        return self.figures() is not None

    def write(self, df: DataFrame, **metrics: object) -> None:
        """Write ``df``, then commit it by writing the manifest."""
        write_table(df, self._path)
        write_json(
            self._spark, self._manifest, {"stamp": self._stamp, "figures": metrics}
        )

    def read(self) -> DataFrame:
        """Read the stored rows."""
        return self._spark.read.parquet(self._path)


class BatchTable:
    """A table partitioned by batch number, where only committed batches are visible to readers.

    Rewriting a batch overwrites it, so replaying after a failure creates no duplicates. Batches can
    be read as appends (:meth:`rows`), upserts (:meth:`current`) or snapshots (:meth:`latest`).
    Read methods accept ``before`` to get the table's state prior to that batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batch_numbers(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = find_paths(self._spark, self._path, "batch_no=*/_SUCCESS")
        batch_nos = sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [
            batch_no for batch_no in batch_nos if before is None or batch_no < before
        ]

    def write(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write ``df`` as batch ``batch_no`` and read it back."""
        write_table(df.select(*self._schema.names), self._folder(batch_no))
        return self._read([batch_no]).drop("batch_no")

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the batch after the last committed one."""
        return self.write(df, max(self.batch_numbers(), default=-1) + 1)

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the rows of all batches, with their ``batch_no``."""
        return self._read(self.batch_numbers(before))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, skipping the batch listing if ``before - 1`` is committed."""
        if before and find_paths(self._spark, self._folder(before - 1), "_SUCCESS"):
            return self._read([before - 1]).drop("batch_no")
        return self._read(self.batch_numbers(before)[-1:]).drop("batch_no")

    def current(self, keys: Sequence[str], before: int | None = None) -> DataFrame:
        """Return each key's row from the latest batch that contains it."""
        batch_nos = self.batch_numbers(before)
        rows = self._read(batch_nos)
        if len(batch_nos) > 1:
            values = struct(*(name for name in self._schema.names if name not in keys))
            rows = (
                rows.groupBy(*keys)
                .agg(max_by(values, "batch_no").alias("_row"))
                .select(*keys, "_row.*")
            )
        return rows.select(*self._schema.names)

    def _folder(self, batch_no: int) -> str:
        return f"{self._path}/batch_no={batch_no}"

    def _read(self, batch_nos: Sequence[int]) -> DataFrame:
        schema = StructType([*self._schema]).add("batch_no", "long")
        if not batch_nos:
            return create_small_dataframe(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*map(self._folder, batch_nos))


class PeriodTable:
    """A table partitioned by calendar period, with a manifest of each period's input fingerprint.

    Spark stages the files and moves whole partitions into place when a write commits. A period is
    added to the manifest only after that, so every listed period is complete.
    """

    def __init__(self, spark: SparkSession, path: str, period_col: str):
        self._spark = spark
        self._path = path
        self._period = period_col
        self._ledger = f"{path}/_PERIODS.json"

    def outdated(self, fingerprints: Mapping[date, dict]) -> list[date]:
        """Return periods not committed with the given fingerprint, or missing their directory."""
        manifest = self._entries()
        existing_periods = self._present()
        return sorted(
            period
            for period, fingerprint in fingerprints.items()
            if (entry := manifest.get(str(period))) is None
            or entry["stamp"] != fingerprint
            or (entry["has_rows"] and period not in existing_periods)
        )

    def replace(
        self,
        df: DataFrame,
        fingerprints: Mapping[date, dict],
        empty: Collection[date] = (),
    ) -> None:
        """Overwrite the periods in ``fingerprints``; ``empty`` lists those absent from ``df``."""
        replaced_periods = set(map(str, fingerprints))
        manifest = {
            period: entry
            for period, entry in self._entries().items()
            if period not in replaced_periods
        }
        write_json(self._spark, self._ledger, manifest)
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        writer = df.hint("rebalance", self._period).write.partitionBy(self._period)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, mode="overwrite"
        )
        for period in self._present().intersection(empty):
            write_table(
                df.drop(self._period).limit(0), f"{self._path}/{self._period}={period}"
            )
        for period, fingerprint in fingerprints.items():
            manifest[str(period)] = {
                "stamp": fingerprint,
                "has_rows": period not in empty,
            }
        write_json(self._spark, self._ledger, manifest)

    def finished(self) -> list[date]:
        """Return the committed periods listed in the manifest."""
        return sorted(map(date.fromisoformat, self._entries()))

    def read(self, schema: str, periods: Collection[date]) -> DataFrame:
        """Read the rows for ``periods``."""
        if not periods:
            return create_small_dataframe(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .parquet(self._path)
            .filter(is_in_periods(self._period, periods))
        )

    def _entries(self) -> dict[str, dict]:
        return read_json(self._spark, self._ledger) or {}

    def _present(self) -> set[date]:
        paths = find_paths(self._spark, self._path, f"{self._period}=*")
        return {date.fromisoformat(path.rpartition("=")[2]) for path in paths}


def is_in_periods(period_col: str, periods: Collection[date]) -> Column:
    """Check whether the date column ``period_col`` is in ``periods``, which must be non-empty."""
    return expr(
        f"{period_col} IN ({', '.join(f'DATE {str(period)!r}' for period in periods)})"
    )
