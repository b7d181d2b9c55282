"""Tests for the large-input code paths of skew-resistant joins, scans and graph operators."""

import datetime
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from counterweight.functions.periods import utc_day, utc_month, utc_week
from counterweight.operators import components, distances, skew
from counterweight.operators.keys import with_surrogate_keys
from counterweight.operators.ordered import (
    with_row_number,
    running_minima,
    running_sums,
)
from counterweight.operators.tiles import Tiles
from counterweight.workspace import get_shared_folder
from tests import brute_force
from tests.sql import multiset


def skewed_df(spark):
    return spark.range(900).selectExpr(
        "id",
        "if(id % 3 = 0, 0, nullif(id % 7, 6)) AS key",
        "nullif(id * 37 % 101, 5) AS n",
    )


def test_running_aggregates_match_window_functions(spark, many_ranges):
    df = skewed_df(spark)
    window = "OVER (PARTITION BY key ORDER BY id DESC)"
    sums = df.fillna(0, "n").selectExpr(
        "*", f"sum(n) {window}", "sum(n) OVER (PARTITION BY key)"
    )
    actual = running_sums(df.fillna(0, "n"), ["key"], [-col("id")], "n")
    assert multiset(actual.collect()) == multiset(sums.collect())
    minima = df.selectExpr("id", "key", f"min(n) {window}")
    actual = running_minima(df, ["key"], [-col("id")], "n")
    assert multiset(actual.collect()) == multiset(minima.collect())


def test_running_sum_shuffles_rows_once_and_splits_skewed_group(
    spark, many_ranges, capsys
):
    actual = running_sums(skewed_df(spark), ["key"], ["id"], "n")
    actual.explain()
    row_plan, _, summary_plan = capsys.readouterr().out.partition("BroadcastExchange")
    assert row_plan.count("Exchange") == 1 and "partial_sum" in summary_plan
    sizes = actual.groupBy(spark_partition_id()).agg(F.count("n_so_far")).collect()
    assert len(sizes) > 10 and max(size for _, size in sizes) < 150


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_ranges):
    assert all(
        row.place == 900 - row.id
        for row in with_row_number(skewed_df(spark), [-col("id")], "place").collect()
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(
    spark, many_ranges, monkeypatch
):
    monkeypatch.setattr(skew, "COPIES_PER_SLICE", 16)
    df = skewed_df(spark).select("key")
    keyed = with_surrogate_keys(df.coalesce(1)).collect()
    assert sorted(row.id for row in keyed) == list(range(1, 901))
    assert multiset(keyed) == multiset(with_surrogate_keys(df.repartition(7)).collect())


def test_tiles_split_hot_keys_and_skip_unmatched_keys(spark):
    df = skewed_df(spark).filter("key IS NOT NULL")
    tiles = Tiles.cut(df, spark.range(100).toDF("key"), "key", 50)
    sizes = [row["count"] for row in tiles.left.groupBy(*tiles.keys).count().collect()]
    assert max(sizes) < 75 and sum(sizes) == df.count()
    assert tiles.right.count() == len(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, no_broadcasts, how):
    facts = skewed_df(spark)
    names = spark.range(4).selectExpr("id AS key", "string(id) AS name")
    assert multiset(
        skew.lookup(facts, names, ["key"], ["id"], how).collect()
    ) == multiset(facts.join(names, "key", how).collect())


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_of_long_chain_star_and_pairs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = np.random.default_rng(1).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, 1_000 + i) for i in range(200)),
        (-1, -2),
        (-2, -1),
        (-5, -6),
    ]
    component_by_node = dict(
        components.connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert all(component_by_node[a] == component_by_node[b] for a, b in edges)
    assert sorted(Counter(component_by_node.values()).values()) == [2, 2, 200, 300]


@pytest.mark.parametrize("count", [1, 2, 90])
def test_distance_profile_over_many_blocks(spark, monkeypatch, count):
    monkeypatch.setattr(distances, "SMALLEST_BLOCK", 1)
    monkeypatch.setattr(distances, "PAIRS_IN_CACHE", 20)
    vectors = np.random.default_rng(2).integers(0, 9, (count, 2)) * [1.0, 1e10]
    points = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, features array<double>"
    )
    profile = distances.distance_profile(points).collect()
    assert len(profile) == count
    for row in profile:
        exact_distances = np.delete(
            brute_force.distances(vectors[row.id], vectors), row.id
        )
        expected_stats = (
            (
                exact_distances.min(),
                pytest.approx(exact_distances.mean()),
                exact_distances.max(),
            )
            if count > 1
            else (None,) * 3
        )
        assert row[1:] == (count - 1, *expected_stats)


def test_only_last_block_needs_extra_tile_for_intra_block_pairs(spark, monkeypatch):
    monkeypatch.setattr(distances, "LARGEST_BLOCK", 100)
    vectors = spark.range(300).selectExpr(
        "id AS vector_no", "array(double(id)) AS features"
    )
    tiles = distances._block_pairs(vectors, 300)
    left, right = (
        set(side.select("low", "high").collect()) for side in (tiles.left, tiles.right)
    )
    assert right == {(0, 1), (0, 2), (1, 2)} and left == right | {(2, 3)}


def test_distance_profile_keeps_rows_with_duplicate_or_null_ids(spark, monkeypatch):
    monkeypatch.setattr(distances, "LARGEST_BLOCK", 1)
    rows = [(1, [0.0]), (1, [0.0]), (1, [4.0]), (None, [5.0]), (2, [11.0])]
    points = spark.createDataFrame(rows, "id long, features array<double>")
    duplicates = [(1, 4, 0.0, 5.0, 11.0)] * 2
    unique = [(1, 4, 1.0, 4.0, 7.0), (None, 4, 1.0, 4.25, 6.0), (2, 4, 6.0, 8.75, 11.0)]
    assert multiset(distances.distance_profile(points).collect()) == multiset(
        duplicates + unique
    )


def assert_tile_matches_brute_force(vectors):
    copies = np.arange(len(vectors)) % 3 + 1
    columns = {
        "vector_no": range(len(vectors)),
        "features": list(vectors),
        "copies": copies,
    }
    table = pa.table(columns | {"low": [0] * len(vectors), "high": [1] * len(vectors)})
    half = len(vectors) // 2
    actual = distances._compute_tile_stats(
        table.slice(0, half), table.slice(half)
    ).to_pylist()
    for i, row in enumerate(actual):
        # A tile covers the pairs inside its lower block, but not those inside its upper one.
        others = np.setdiff1d(np.arange(len(vectors) if i < half else half), [i])
        expected = brute_force.distances(vectors[i], vectors[others])
        assert (row["least"], row["most"]) == (expected.min(), expected.max())
        assert row["total"] == pytest.approx(
            expected @ copies[others], rel=1e-13, abs=0
        )


def test_tile_computes_few_distances_elementwise(monkeypatch):
    pair_counts = []
    original_distance_matrix = distances._distance_matrix

    def spy_distance_matrix(starts, ends_by_feature):
        pair_counts.append(len(starts) * ends_by_feature.shape[1])
        return original_distance_matrix(starts, ends_by_feature)

    monkeypatch.setattr(distances, "_distance_matrix", spy_distance_matrix)
    assert_tile_matches_brute_force(
        np.random.default_rng(4).lognormal(0, 2, (3_000, 12))
    )
    assert sum(pair_counts) < 1_500**2 / 5


@pytest.mark.parametrize(
    "shape", ["ties", "twins", "far_clusters", "overflow", "underflow"]
)
def test_matrix_product_distances_preserve_precision_in_edge_cases(monkeypatch, shape):
    monkeypatch.setattr(distances, "PAIRS_IN_CACHE", 2_000)
    rng = np.random.default_rng(5)
    samples = rng.normal(size=(600, 4))
    vectors = {
        "ties": np.round(samples * 3) / 10 + 1e3,
        "twins": np.tile(samples[:300], (2, 1)) * 1e6 + samples * 1e-6,
        "far_clusters": samples + rng.integers(0, 3, (600, 1)) * 1e9,
        "overflow": samples * np.where(np.arange(600) == 590, 1e200, 1)[:, None],
        "underflow": samples * 10.0 ** rng.integers(-170, -140, (600, 1)),
    }
    assert_tile_matches_brute_force(vectors[shape])


def test_periods_use_utc_before_and_after_epoch(spark):
    timestamps = spark.sql(
        "SELECT timestamp_micros(micros) AS at FROM VALUES (-1), (1738367999999999) AS t(micros)"
    )
    actual = [
        tuple(map(datetime.date.isoformat, row))
        for row in timestamps.select(
            utc_day("at"), utc_week("at"), utc_month("at")
        ).collect()
    ]
    assert actual == [
        ("1969-12-31", "1969-12-29", "1969-12-01"),
        ("2025-01-31", "2025-01-27", "2025-01-01"),
    ]


def make_fake_session(master, conf):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_and_uses_shared_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
