"""Tests for jobs on large-input query plans: many cells and range partitions, no broadcasts."""

from concurrent.futures import ThreadPoolExecutor

from counterweight.plans import (
    diagnostics,
    evaluation,
    grouped_oversampling,
    neighbors,
    oversampling,
    relabeling,
)
from tests.sql import assert_equals_sql, multiset
from tests.test_fixed_results import JOBS

DETERMINISTIC_JOBS = [
    relabeling.knn_refresh_after_relabel,
    diagnostics.synthetic_overlap_audit,
    diagnostics.minority_neighborhood_mix,
    diagnostics.neighbor_count_sweep,
    diagnostics.neighbor_graph_components,
    diagnostics.neighbor_usage,
    diagnostics.feature_distance_share,
    neighbors.minority_knn,
    neighbors.knn_lookalikes,
    neighbors.knn_per_campaign,
    neighbors.knn_wide_vectors,
    neighbors.knn_keyless_distances,
    evaluation.roc_curve,
    evaluation.oversampling_gain_significance,
]
RANDOMIZED_JOBS = [
    oversampling.oversample_exact_balance,
    oversampling.oversample_keyless_rows,
    grouped_oversampling.oversample_per_campaign,
]


def test_large_input_plans_return_same_rows(spark, awkward_dir, request):
    def collect_rows(job):
        return multiset(job(spark, awkward_dir).collect())

    def compare_with_sql(job):
        assert_equals_sql(job(spark, awkward_dir), JOBS[job], awkward_dir)

    with ThreadPoolExecutor(6) as pool:
        small_plan_results = list(pool.map(collect_rows, RANDOMIZED_JOBS))
        for fixture_name in ("tiny_cells", "many_ranges", "no_broadcasts"):
            request.getfixturevalue(fixture_name)
        comparisons = pool.map(compare_with_sql, DETERMINISTIC_JOBS)
        assert list(pool.map(collect_rows, RANDOMIZED_JOBS)) == small_plan_results
        list(comparisons)
