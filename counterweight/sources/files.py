"""Path, listing and small-file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import re
from itertools import permutations

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Matches all file names except those Spark writes: "part-...", "_..." and hidden files.
NON_SPARK_FILES_GLOB = "{[^p_.]*,p[^a]*,pa[^r]*,par[^t]*,part[^-]*,p,pa,par,part}"


def is_parquet(path: str) -> bool:
    """Return whether the file or directory name ends in ``.parquet``."""
    return path.rstrip("/").endswith(".parquet")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and authority Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def find_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths under ``base_dir`` that match the glob ``pattern``."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or []]


def next_version_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Return ``<base_dir>/<name>_N``, where N is the highest existing version plus one."""
    suffixes = (
        path.rpartition("_")[2] for path in find_paths(spark, base_dir, f"{name}_*")
    )
    return f"{base_dir}/{name}_{max(map(int, filter(str.isdecimal, suffixes)), default=0) + 1}"


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON object at ``path``, or return None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write ``content`` to ``path`` as JSON, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def write_report(spark: SparkSession, output_dir: str, metrics: dict) -> None:
    """Log the figures of a run, and keep them in its output folder as ``_REPORT.json``."""
    log.info("%s: %s", output_dir, json.dumps(metrics))
    write_json(spark, f"{output_dir}/_REPORT.json", metrics)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if ``path`` contains anything other than previous Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path) or find_paths(spark, path, NON_SPARK_FILES_GLOB):
        raise FileExistsError(
            f"{path} holds files that are not earlier output; choose another path"
        )


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise ValueError for equal or nested paths, since writing one would overwrite the other."""
    qualified_paths = []
    for path in filter(None, paths):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        qualified_paths.append(
            fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        )
    for parent, child in permutations(qualified_paths, 2):
        if child.startswith(parent):
            raise ValueError(
                f"input and outputs must lie apart, but {parent} contains {child}"
            )


def _get_fs_and_path(spark: SparkSession, path: str):
    """Get the Hadoop FileSystem and Path from the JVM, as PySpark has no wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
