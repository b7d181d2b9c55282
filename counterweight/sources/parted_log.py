"""A table that is appended to in batches and supports partition pruning on read."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from counterweight.operators.frames import create_small_dataframe
from counterweight.sources.files import (
    find_paths,
    read_json,
    require_replaceable,
    write_json,
)

PARTITION_COL = "_part"
MANIFEST_FILE = "_PARTS.json"
# A partition spread across this many batches is compacted by the next write.
MOST_PIECES = 8


class PartitionedLog:
    """Rows of ``schema`` plus an integer ``PARTITION_COL``, in a directory per batch and partition.

    A batch commits by writing a manifest of the directories that make up each partition. As a
    result, uncommitted batches are invisible, replays are idempotent, and read cost does not grow
    with the number of batches. With ``keys``, rows are upserted by key within their partition.
    Read methods accept ``before`` to get the table's state prior to that batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = StructType.fromDDL(
            f"{schema}, {PARTITION_COL} long, batch_no long"
        )

    def parts(self, before: int | None = None) -> dict[int, list[int]]:
        """Map each partition ID to the batches that contain its rows."""
        manifest = (
            read_json(self._spark, f"{self._folder(before - 1)}/{MANIFEST_FILE}")
            if before
            else None
        )
        if manifest is None:
            paths = find_paths(self._spark, self._path, f"batch_no=*/{MANIFEST_FILE}")
            path_by_batch = {
                int(re.search(r"=(\d+)/[^/]+$", path)[1]): path for path in paths
            }
            prior_batches = sorted(
                (n for n in path_by_batch if before is None or n < before), reverse=True
            )
            manifests = (
                read_json(self._spark, path_by_batch[batch_no])
                for batch_no in prior_batches
            )
            manifest = next(
                (candidate for candidate in manifests if candidate is not None), {}
            )
        return {int(partition): batches for partition, batches in manifest.items()}

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given ``partitions``, or all partitions if None."""
        manifest = self.parts(before)
        selected = (
            manifest
            if partitions is None
            else {p: manifest.get(p, []) for p in partitions}
        )
        rows = self._pieces(selected)
        needs_merge = any(len(batches) > 1 for batches in selected.values())
        return self._current(rows) if needs_merge else rows.drop("batch_no")

    def write(
        self,
        df: DataFrame,
        batch_no: int,
        truncate_partitions: Collection[int] = (),
        clustered: bool = False,
    ) -> None:
        """Write ``df`` as batch ``batch_no``, discarding prior rows of ``truncate_partitions``.

        Set ``clustered`` to skip the shuffle when each partition's rows are already co-located.
        """
        manifest = self.parts(before=batch_no)
        batch_dir = self._folder(batch_no)
        for partition in truncate_partitions:
            manifest.pop(partition, None)
        to_compact = {
            p: manifest[p] for p in manifest if len(manifest[p]) >= MOST_PIECES
        }
        rows = df.withColumn("batch_no", lit(batch_no)).select(*self._schema.names)
        if to_compact:
            rows = self._current(rows.unionByName(self._pieces(to_compact)))
        require_replaceable(self._spark, batch_dir)
        rows = rows.drop("batch_no")
        if to_compact or not clustered:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", PARTITION_COL)
        writer = rows.write.partitionBy(PARTITION_COL)
        writer.option("partitionOverwriteMode", "static").parquet(
            batch_dir, mode="overwrite"
        )
        for path in find_paths(self._spark, batch_dir, f"{PARTITION_COL}=*"):
            partition = int(path.rpartition("=")[2])
            manifest[partition] = (
                [batch_no]
                if partition in to_compact
                else [*manifest.get(partition, []), batch_no]
            )
        write_json(self._spark, f"{batch_dir}/{MANIFEST_FILE}", manifest)

    def _folder(self, batch_no: int) -> str:
        return f"{self._path}/batch_no={batch_no}"

    def _pieces(self, manifest: Mapping[int, Sequence[int]]) -> DataFrame:
        paths = [
            f"{self._folder(n)}/{PARTITION_COL}={p}"
            for p in manifest
            for n in manifest[p]
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def _current(self, rows: DataFrame) -> DataFrame:
        if not self._keys:
            return rows.drop("batch_no")
        latest = max_by(struct(*rows.drop("batch_no").columns), "batch_no")
        return (
            rows.groupBy(PARTITION_COL, *self._keys)
            .agg(latest.alias("_row"))
            .select("_row.*")
        )


def collect_partition_ids(df: DataFrame) -> list[int]:
    """Collect distinct ``PARTITION_COL`` values. The log's directory count bounds the result."""
    return [partition for (partition,) in df.select(PARTITION_COL).distinct().collect()]
