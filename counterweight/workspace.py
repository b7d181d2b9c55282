"""Shared storage for checkpoints, staged data and default job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="counterweight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, with ``purpose`` as its name prefix."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    # Re-alias the columns to avoid ambiguous self-joins between the result and its source tables.
    return frame.toDF(*frame.columns).checkpoint()


def stage(frame: DataFrame, purpose: str, parted_by: str | None = None) -> DataFrame:
    """Materialize ``frame`` like :func:`checkpoint`, but as Parquet to allow column pruning.

    If ``parted_by`` is given, the output is partitioned by that column to allow partition pruning.
    """
    spark = frame.sparkSession
    path = make_unique_path(spark, purpose)
    frame.write.parquet(path, partitionBy=parted_by, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)
