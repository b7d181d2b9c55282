"""Helpers for reading and writing files from tasks on storage shared by all executors."""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from counterweight.sources.files import find_paths, qualify_path, read_json, write_json

MANIFEST_FILE = "_MANIFEST.json"


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder, which must be empty or not exist."""
    if find_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty; choose another folder")
    return qualify_path(spark, folder)


def task_file_name(prefix: str, file_idx: int) -> str:
    """Build an output file name for the current task. Names sort by partition, then file index.

    Names are unique per task attempt, so a failed or speculative attempt cannot overwrite the
    successful attempt's files. Only the successful attempt's files are listed in the manifest.
    """
    context = TaskContext.get()
    return (
        f"{prefix}-{context.partitionId():06d}-{file_idx:05d}-{context.taskAttemptId()}"
    )


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``uri`` on success.

    This prevents a failed task from leaving a partial file at ``uri``.
    """
    fs, path = FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open the file at ``uri`` for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def write_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Write ``manifest`` to mark ``folder`` as complete. Readers use only the files it lists."""
    write_json(spark, f"{folder}/{MANIFEST_FILE}", manifest)


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read the manifest written by :func:`write_manifest`."""
    manifest = read_json(spark, f"{folder}/{MANIFEST_FILE}")
    if manifest is None:
        raise FileNotFoundError(
            f"{folder} has no {MANIFEST_FILE}, so it was never finished"
        )
    return manifest


def scan_files[File](
    spark: SparkSession,
    files: Sequence[File],
    read_file: Callable[[File], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read ``files`` into a DataFrame using ``read_file``, with one task per file."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_idx in batch["id"].to_pylist():
                yield from read_file(files[file_idx])

    return spark.range(len(files), numPartitions=max(len(files), 1)).mapInArrow(
        scan, schema
    )


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary of at most ``size`` bytes; empty if data is insufficient."""
    if not samples:
        return b""
    # The trainer holds out some samples and fails if there are too few, so repeat small inputs.
    training_samples = samples * math.ceil(32 / len(samples))
    try:
        return zstandard.train_dictionary(size, training_samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, dictionary id and a checksum."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)


def make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor for frames written with :func:`make_compressor`."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdDecompressor(zstd_dict)
