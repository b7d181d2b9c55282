import contextlib
import functools
import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from counterweight.operators import ordered, skew
from counterweight.operators.neighbors import cells, search
from counterweight.session import build_session
from counterweight.workspace import checkpoint
from tests import awkward_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use a large UTC offset to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start Spark in another directory so that, as on a cluster, workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def runs_of(spark, data_dir, awkward_dir, empty_dir, tmp_path_factory):
    """Return a cached function that runs a job on all three datasets concurrently."""

    def run_job(job, input_dir, output_dir):
        accepts_output = "output" in inspect.signature(job).parameters
        result = (
            job(spark, input_dir, str(output_dir))
            if accepts_output
            else job(spark, input_dir)
        )
        return checkpoint(result), output_dir

    @functools.cache
    def run_on_all_datasets(job):
        with ThreadPoolExecutor() as pool:
            return {
                input_dir: pool.submit(
                    run_job, job, input_dir, tmp_path_factory.mktemp("output")
                )
                for input_dir in (data_dir, awkward_dir, empty_dir)
            }

    return run_on_all_datasets


@pytest.fixture
def result_of(runs_of, any_dir):
    """Return a function that gets a job's result DataFrame for ``any_dir``."""
    return lambda job: runs_of(job)[any_dir].result()[0]


@pytest.fixture
def output_of(runs_of, any_dir):
    """Return a function that gets a job's output directory for ``any_dir``."""
    return lambda job: runs_of(job)[any_dir].result()[1]


@pytest.fixture
def tiny_cells(monkeypatch):
    """Lower the size limits so a few hundred points need multiple cell levels and salted tiles."""
    monkeypatch.setattr(search, "CELL_ROWS", 40)
    monkeypatch.setattr(search, "TILE_ROWS", 20)


@pytest.fixture
def many_ranges(monkeypatch):
    """Lower the range size so running aggregates over a few hundred rows span a dozen ranges."""
    monkeypatch.setattr(ordered, "MOST_ROWS_PER_RANGE", 70)


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Lower the thresholds to disable broadcasts and treat repeated join keys as hot keys."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "JOIN_ROWS_PER_TASK", 5)
    monkeypatch.setattr(cells, "BROADCAST_BYTES", 0)
