import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from counterweight.operators.diagnostics import neighborhood_class_counts
from counterweight.operators.neighbors import (
    NeighborIndex,
    cell_search,
    nearest_neighbors,
    neighbor_pairs,
    search,
)
from counterweight.operators.neighbors.cells import CELL_COL, cut_into_cells
from counterweight.workspace import checkpoint
from tests import brute_force

POINTS_SCHEMA = "id long, features array<double>"


def frame(spark, points, schema=POINTS_SCHEMA):
    return spark.createDataFrame(
        [(key, list(map(float, vector))) for key, vector in points.items()], schema
    )


def collect_neighbor_lists(df):
    return {
        row.id: [(nbr.distance, nbr.id) for nbr in row.neighbors]
        for row in df.collect()
    }


def make_edge_case_points(count=600):
    """Generate equal parts duplicates, grid points with ties, and Gaussian points with outliers."""
    rng = np.random.default_rng(7)
    third = count // 3
    vectors = np.concatenate(
        [
            np.full((third, 3), 2.0),
            rng.integers(0, 5, (third, 3)),
            rng.normal(size=(third - 4, 3)) * [1, 30, 0.01],
            [[8e10, 0, 0], [8e10, 0.01, 0], [-1e200, 1, 1], [1e-200, 0, 0]],
        ]
    )
    return dict(zip(map(int, rng.permutation(count) - third), vectors))


def test_known_distances_and_order(spark):
    # Four setosa samples from Fisher's iris dataset, with their distances at full precision.
    flowers = {
        0: [5.1, 3.8, 1.6, 0.2],
        1: [4.6, 3.2, 1.4, 0.2],
        2: [5.3, 3.7, 1.5, 0.2],
        3: [5.0, 3.3, 1.4, 0.2],
    }
    actual = collect_neighbor_lists(nearest_neighbors(frame(spark, flowers), k=5))
    assert actual[0] == [
        (0.24494897427831785, 2),
        (0.5477225575051662, 3),
        (0.8062257748298548, 1),
    ]
    assert actual[1] == [
        (0.4123105625617663, 3),
        (0.8062257748298548, 0),
        (0.8660254037844388, 2),
    ]
    assert actual[3] == [
        (0.4123105625617663, 1),
        (0.5099019513592786, 2),
        (0.5477225575051662, 0),
    ]


@pytest.mark.parametrize("points", [{}, {1: [0, 0]}, {1: [0, 0], 2: [1e10, 0]}])
def test_fewer_points_than_neighbors(spark, points):
    assert collect_neighbor_lists(
        nearest_neighbors(frame(spark, points))
    ) == brute_force.find_nearest_neighbors(points, 3)


def test_single_cell_search_matches_brute_force(spark):
    points = make_edge_case_points(1800)
    assert collect_neighbor_lists(
        nearest_neighbors(frame(spark, points))
    ) == brute_force.find_nearest_neighbors(points, 3)


@pytest.mark.parametrize("k", [1, 3, 60])
def test_multi_cell_search_matches_brute_force(spark, tiny_cells, k):
    points = make_edge_case_points()
    assert collect_neighbor_lists(
        nearest_neighbors(frame(spark, points), k)
    ) == brute_force.find_nearest_neighbors(points, k)


def test_search_without_any_broadcast(spark, tiny_cells, no_broadcasts):
    points = make_edge_case_points()
    assert collect_neighbor_lists(
        nearest_neighbors(frame(spark, points))
    ) == brute_force.find_nearest_neighbors(points, 3)


def test_equidistant_points(spark, tiny_cells):
    points = dict(enumerate(np.eye(100)))
    assert collect_neighbor_lists(
        nearest_neighbors(frame(spark, points))
    ) == brute_force.find_nearest_neighbors(points, 3)


def test_cell_size_is_bounded_for_identical_points(spark):
    points = frame(spark, {key: [1.0, 2.0] for key in range(500)}).withColumn(
        CELL_COL, lit(0).cast("long")
    )
    partitioned, _ = cut_into_cells(points, 30)
    sizes = [row["count"] for row in partitioned.groupBy(CELL_COL).count().collect()]
    assert sum(sizes) == 500 and max(sizes) <= 30


def test_grouped_search_uses_per_group_points_and_k(spark, tiny_cells):
    """The null key forms the largest group, with 70% of the points."""
    points = make_edge_case_points()
    group_by_id = {key: max(0, key % 10 - 6) for key in points}
    rows = [
        (key, vector.tolist(), group_by_id[key] or None, group_by_id[key] + 2)
        for key, vector in points.items()
    ]
    grouped = spark.createDataFrame(rows, f"{POINTS_SCHEMA}, site int, wanted int")
    expected = {}
    for group in range(4):
        members = {
            key: vector for key, vector in points.items() if group_by_id[key] == group
        }
        expected |= brute_force.find_nearest_neighbors(members, group + 2)
    assert (
        collect_neighbor_lists(nearest_neighbors(grouped, "wanted", by=["site"]))
        == expected
    )


@pytest.mark.parametrize("every, rounds", [(10, 1), (300, 1), (2, 2)])
def test_small_minority_class_searches_full_index_in_one_round(
    spark, monkeypatch, every, rounds
):
    """At one row in 300, the minority class is too small to provide a distance bound."""
    index_sizes = []
    original_tiles = NeighborIndex._tiles

    def spy_tiles(index, *args):
        index_sizes.append(index.size)
        return original_tiles(index, *args)

    monkeypatch.setattr(search, "CELL_ROWS", 200)
    monkeypatch.setattr(NeighborIndex, "_tiles", spy_tiles)
    points = make_edge_case_points()
    labels = {key: 1 if key % every == 0 else [0, None, 2][key % 3] for key in points}
    rows = [(key, vector.tolist(), labels[key]) for key, vector in points.items()]
    invalid = [
        (1_000, None, 1),
        (1_001, [2.0, None, 2.0], 1),
        (1_002, [math.nan] * 3, 0),
    ]
    actual = neighborhood_class_counts(
        spark.createDataFrame(rows + invalid, f"{POINTS_SCHEMA}, label int"), 3
    )
    expected = []
    for key, nearest in brute_force.find_nearest_neighbors(points, 3).items():
        if labels[key] == 1:
            n_minority = sum(labels[neighbor_id] == 1 for _, neighbor_id in nearest)
            expected.append((key, n_minority, 3 - n_minority, nearest[-1][0]))
    assert sorted(actual.collect()) == sorted(expected)
    assert index_sizes.count(len(points)) == rounds


def test_sparse_search_respects_groups_and_handles_singletons_and_no_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "CELL_ROWS", 200)
    points = make_edge_case_points()
    groups = {
        None: points,
        1: {key: points[key] for key in range(25)},
        2: {0: points[0]},
    }
    rows = [
        (key, vector.tolist(), site, 2 if site else 4)
        for site, members in groups.items()
        for key, vector in members.items()
    ]
    grouped = spark.createDataFrame(rows, f"{POINTS_SCHEMA}, site int, wanted int")
    index = NeighborIndex(grouped, "wanted", by=["site"])
    actual = index.among_points(col("id") % 12 == 0, sparse=True)
    assert actual.columns == [*grouped.columns, "neighbors"]
    assert {(row.site, row.id): row.neighbors for row in actual.collect()} == {
        (site, key): nearest
        for site, members in groups.items()
        for key, nearest in brute_force.find_nearest_neighbors(
            members, 2 if site else 4
        ).items()
        if key % 12 == 0
    }
    assert index.among_points(col("id") > 1_000, sparse=True).isEmpty()


@pytest.mark.parametrize("other_id", [1, None])
def test_neighborhood_class_counts_rejects_duplicate_and_null_ids_in_any_class(
    spark, other_id
):
    df = spark.createDataFrame(
        [(1, [0.0], 1), (other_id, [1.0], 0)], f"{POINTS_SCHEMA}, label int"
    )
    with pytest.raises(ValueError, match="1 points lack"):
        neighborhood_class_counts(df, 3)


def test_external_queries_with_and_without_radius(spark, tiny_cells):
    points = make_edge_case_points()
    queries = {key: vector + 0.25 for key, vector in make_edge_case_points(150).items()}
    index = NeighborIndex(frame(spark, points))
    expected = brute_force.find_nearest_neighbors(points, 3, queries)
    assert collect_neighbor_lists(index.search(frame(spark, queries))) == expected
    in_radius = {
        key: [nbr for nbr in nearest if nbr[0] <= 0.5]
        for key, nearest in expected.items()
    }
    assert (
        collect_neighbor_lists(index.search(frame(spark, queries), within=lit(0.5)))
        == in_radius
    )


def test_string_ids_and_passthrough_features(spark, tiny_cells):
    points = {
        f"row {key}": vector for key, vector in make_edge_case_points(150).items()
    }
    actual = nearest_neighbors(
        frame(spark, points, "id string, features array<double>"), carry=["features"]
    )
    expected = brute_force.find_nearest_neighbors(points, 3)
    pairs = neighbor_pairs(actual).collect()
    assert len(pairs) == 450
    for pair in pairs:
        assert (pair.distance, pair.neighbor_id) == expected[pair.id][
            pair.neighbor_rank - 1
        ]
        assert pair.neighbor_features == points[pair.neighbor_id].tolist()


def test_stretch_bounds_every_distance(spark, tiny_cells):
    points = dict(enumerate(np.random.default_rng(3).normal(size=(600, 6))))
    actual = collect_neighbor_lists(nearest_neighbors(frame(spark, points), stretch=2))
    for key, exact in brute_force.find_nearest_neighbors(points, 3).items():
        assert all(
            approx[0] <= 2 * true[0]
            for approx, true in zip(actual[key], exact, strict=True)
        )


def test_search_caps_duplicates_before_shuffle_and_avoids_cross_joins(
    spark, tiny_cells, monkeypatch, capsys
):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    def check_and_partition(points, max_rows):
        assert (
            points.groupBy("features").count().agg(F.max("count")).first()[0]
            <= max_rows // 8
        )
        return cut_into_cells(points, max_rows)

    monkeypatch.setattr(search, "checkpoint", explain_and_checkpoint)
    monkeypatch.setattr(search, "cut_into_cells", check_and_partition)
    nearest_neighbors(frame(spark, make_edge_case_points(120))).explain()
    single_cell_df = frame(spark, make_edge_case_points(30))
    nearest_neighbors(single_cell_df).explain()
    NeighborIndex(single_cell_df).search(single_cell_df).explain()
    plans = capsys.readouterr().out
    assert "row_number(), 4, Partial" in plans
    assert "NestedLoop" not in plans and "Cartesian" not in plans


@pytest.mark.parametrize(
    "arguments", [{"k": 0}, {"stretch": 0.5}, {"stretch": math.nan}]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        nearest_neighbors(frame(spark, {}), **arguments)


@pytest.mark.parametrize(
    "second", [(1, [1.0]), (None, [1.0]), (2, [math.nan]), (2, None)]
)
def test_rejects_duplicate_ids_and_invalid_points(spark, second):
    with pytest.raises(ValueError, match="1 points lack"):
        nearest_neighbors(spark.createDataFrame([(1, [0.0]), second], POINTS_SCHEMA))


VALUES = st.one_of(
    st.integers(-2, 2).map(float),
    st.floats(-10, 10),
    st.floats(allow_nan=False, allow_infinity=False),
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    arrays(float, st.tuples(st.integers(1, 60), st.integers(1, 4)), elements=VALUES),
    st.integers(1, 3),
)
def test_cell_search_is_exact_for_any_finite_values(vectors, k):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cell_search, "LEAF_ROWS", 4)
        count = len(vectors)
        indices, distances = cell_search.nearest_in_cell(
            vectors, vectors, k, np.full(count, np.inf), np.arange(count)
        )
    actual = {
        row: [
            (distance, i)
            for distance, i in zip(distances[row], indices[row])
            if i < count
        ]
        for row in range(count)
    }
    assert actual == brute_force.find_nearest_neighbors(dict(enumerate(vectors)), k)
