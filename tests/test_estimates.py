"""Tests that approximate jobs meet their accuracy guarantees against exact results."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from counterweight.operators import skew
from counterweight.operators.distances import distance_quantiles
from counterweight.operators.metrics import estimated_area_under_roc
from counterweight.operators.neighbors import nearest_neighbors, search
from counterweight.plans import diagnostics, evaluation, neighbors, oversampling
from counterweight.plans.inputs_sql import (
    CONTACT_POINTS,
    HAS_FINITE_FEATURES,
    WIDE_ROWS,
)
from tests import brute_force
from tests.sql import records
from tests.synthetic_rules import collect_synthetic_rows, assert_on_segments


def test_approx_knn_meets_recall_target_per_class(any_dir, result_of):
    vectors = records(
        f"""SELECT cust_no, class_code, embedding::DOUBLE[] AS features FROM cust_vectors
            WHERE class_code <> 0 AND len(features) = 32 AND {HAS_FINITE_FEATURES}""",
        any_dir,
    )
    pairs_by_class = brute_force.group_by(
        result_of(neighbors.approx_knn_vectors).collect(), "class_code"
    )
    for code, members in brute_force.group_by(vectors, "class_code").items():
        points = {row["cust_no"]: row["features"] for row in members}
        exact, pairs = brute_force.find_nearest_neighbors(
            points, 3
        ), pairs_by_class.pop(code, [])
        distinct_pairs = {(pair.cust_no, pair.neighbor_no) for pair in pairs}
        assert len(pairs) == len(distinct_pairs) == sum(map(len, exact.values()))
        for pair in pairs:
            assert (
                pair.distance
                == brute_force.distances(
                    points[pair.cust_no], [points[pair.neighbor_no]]
                )[0]
            )
        hits = sum(pair.distance <= exact[pair.cust_no][-1][0] for pair in pairs)
        assert hits >= 0.9 * len(pairs)
    assert not pairs_by_class


@pytest.mark.parametrize("dimensions", [2, 6, 20])
def test_stretch_of_two_achieves_90_percent_recall(spark, monkeypatch, dimensions):
    monkeypatch.setattr(search, "CELL_ROWS", 2_000)
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(8_000, dimensions)) @ rng.normal(size=(dimensions, 20))
    points = dict(enumerate(vectors.tolist()))
    df = spark.createDataFrame(points.items(), "id long, features array<double>")
    rows = nearest_neighbors(df, stretch=2).filter("id < 400").collect()
    exact = brute_force.find_nearest_neighbors(
        points, 4, {row.id: points[row.id] for row in rows}
    )
    hits = [
        neighbor.distance <= exact[row.id][-1][0]
        for row in rows
        for neighbor in row.neighbors
    ]
    assert len(hits) == 1_200 and np.mean(hits) >= 0.9


def test_approx_oversample_wide_interpolates_toward_near_neighbors(any_dir, result_of):
    rows = records(f"FROM {WIDE_ROWS}", any_dir)
    points = brute_force.get_minority_points(rows)
    synthetic = collect_synthetic_rows(
        result_of(oversampling.approx_oversample_wide), "line_id"
    )
    counts = {
        seed: len(group)
        for seed, group in brute_force.group_by(synthetic, "id").items()
    }
    assert counts == brute_force.rows_per_point(rows)
    assert_on_segments(synthetic, points)
    exact = brute_force.find_nearest_neighbors(points, 3)
    for row in synthetic:
        assert (
            brute_force.distances(points[row["id"]], [points[row["neighbor_id"]]])[0]
            <= 2 * exact[row["id"]][-1][0]
        )


def make_clustered_points(count, dimensions):
    """Generate clusters of intrinsic dimension eight, for tests large enough to trigger pruning."""
    rng = np.random.default_rng(dimensions)
    centers = rng.normal(size=(12, dimensions))[rng.integers(0, 12, count)]
    vectors = 4 * centers + rng.normal(size=(count, 8)) @ rng.normal(
        size=(8, dimensions)
    )
    return dict(enumerate(vectors.astype(np.float32).tolist()))


def third_neighbor_distances(points, n_queries):
    exact = brute_force.find_nearest_neighbors(
        points, 4, {key: points[key] for key in range(n_queries)}
    )
    return {key: nearest[-1][0] for key, nearest in exact.items()}


def test_approx_knn_meets_recall_target_with_pruning(spark, tmp_path):
    points = make_clustered_points(20_000, 32)
    columns = {
        "cust_no": list(points),
        "class_code": pa.array([1] * len(points), pa.int32()),
        "embedding": pa.array(points.values(), pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "cust_vectors.parquet")
    pairs = (
        neighbors.approx_knn_vectors(spark, str(tmp_path))
        .filter("cust_no < 400")
        .collect()
    )
    kth_distances = third_neighbor_distances(points, 400)
    hits = [pair.distance <= kth_distances[pair.cust_no] for pair in pairs]
    assert len(hits) == 1_200 and 0.9 <= np.mean(hits) < 1


def test_approx_oversample_wide_meets_recall_and_distance_bounds_with_pruning(
    spark, tmp_path
):
    points = make_clustered_points(12_000, 54)
    lines = [" ".join(map(repr, [1, *vector])) for vector in points.values()]
    lines += ["0" + " 0" * 54] * 41_000
    table = pa.table({"line_id": range(len(lines)), "line_text": lines})
    pq.write_table(table, tmp_path / "wide_lines.parquet")
    synthetic = oversampling.approx_oversample_wide(spark, str(tmp_path))
    rows = synthetic.filter("line_id < 400 AND round_no = 3").collect()
    kth_distances = third_neighbor_distances(points, 400)
    actual = [
        brute_force.distances(points[row.line_id], [points[row.neighbor_id]])
        for row in rows
    ]
    ratios = np.concatenate(actual) / [kth_distances[row.line_id] for row in rows]
    assert len(rows) == 400 and 0.9 <= np.mean(ratios <= 1) < 1 and ratios.max() <= 2


def test_approx_neighbors_are_independent_of_partitioning_at_duplicate_limit(
    spark, monkeypatch
):
    """Capping duplicate vectors changes the trees, so use duplicate groups exactly at the limit."""
    monkeypatch.setattr(search, "CELL_ROWS", 800)
    monkeypatch.setattr(skew, "SAMPLED_ROWS_PER_SALT", 20)
    vectors = np.random.default_rng(4).normal(size=(1_600, 6))
    vectors = np.concatenate([vectors, np.repeat(vectors[:8], 99, axis=0)])
    points = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, features array<double>"
    )
    first, *others = (
        sorted(nearest_neighbors(points.repartition(n_partitions), stretch=2).collect())
        for n_partitions in (1, 2, 7)
    )
    assert others == [first, first]


def test_pair_count_overflow_fails_job(spark, data_dir):
    with pytest.raises(Exception, match="pairs do not fit a smallint"):
        diagnostics.approx_distance_quantiles(
            spark, data_dir, 0.1, count_type="smallint"
        ).collect()


def test_distance_quantiles(any_dir, result_of):
    vectors = [row["features"] for row in records(f"FROM {CONTACT_POINTS}", any_dir)]
    estimates = sorted(result_of(diagnostics.approx_distance_quantiles).collect())
    assert [row.quantile_pct for row in estimates] == (
        [1, 5, 25, 50, 75, 95, 99] if len(vectors) > 1 else []
    )
    pair_distances = np.array(
        [
            distance
            for i in range(1, len(vectors))
            for distance in brute_force.distances(vectors[i], vectors[:i])
        ]
    )
    for row in estimates:
        assert row.n_pairs == len(pair_distances)
        assert 100 * np.mean(pair_distances < row.distance) <= row.quantile_pct + 0.5
        assert 100 * np.mean(pair_distances <= row.distance) >= row.quantile_pct - 0.5


@pytest.mark.parametrize(
    "job", [diagnostics.approx_distance_quantiles, neighbors.approx_knn_vectors]
)
def test_estimates_are_deterministic(spark, runs_of, data_dir, job):
    first, _ = runs_of(job)[data_dir].result()
    assert sorted(job(spark, data_dir).collect()) == sorted(first.collect())


def test_distance_quantiles_of_one_and_two_points(spark):
    points = spark.createDataFrame(
        [(1, [0.0, 0.0]), (2, [3.0, 4.0])], "id long, features array<double>"
    )
    assert sorted(distance_quantiles(points, [1, 99], 0.05).collect()) == [
        (1, 1, 5.0),
        (99, 1, 5.0),
    ]
    assert distance_quantiles(points.filter("id = 1"), [1, 99], 0.05).isEmpty()


def test_approx_auc_over_all_scores_is_within_tolerance(any_dir, result_of):
    scores = records(
        """FROM model_scores JOIN cust_features USING (cust_no)
           WHERE isfinite(score) AND is_target IS NOT NULL""",
        any_dir,
    )
    arms = brute_force.group_by(scores, "arm")
    estimates = result_of(evaluation.approx_roc_auc).collect()
    assert sorted(row.arm for row in estimates) == sorted(arms)
    for row in estimates:
        is_positive = [record["is_target"] == 1 for record in arms[row.arm]]
        exact = brute_force.auc(
            [record["score"] for record in arms[row.arm]], is_positive
        )
        assert (row.positives, row.negatives) == (
            sum(is_positive),
            len(is_positive) - sum(is_positive),
        )
        assert row.auc == (exact and pytest.approx(exact, rel=0.005))


def test_auc_is_exact_when_bins_are_too_coarse(spark):
    rows = [("narrow", 0.3 + i * 1e-9, i >= 90) for i in range(100)] + [
        ("one class", 0.1, True)
    ]
    scored = spark.createDataFrame(
        rows, "arm string, score double, is_positive boolean"
    )
    actual = sorted(estimated_area_under_roc(scored, ["arm"], 0.005).collect())
    assert actual == [("narrow", 10, 90, 1.0), ("one class", 1, 0, None)]
