"""Tests that deterministic jobs match their reference SQL on normal, edge-case and empty tables."""

import pytest

from counterweight import streaming
from counterweight.plans import (
    balance,
    balance_sql,
    diagnostics,
    diagnostics_sql,
    evaluation,
    evaluation_sql,
    neighbors,
    neighbors_sql,
    preparation,
    preparation_sql,
    relabeling,
    relabeling_sql,
    text_files,
    text_files_sql,
)
from counterweight.streaming import final_results_sql
from tests.sql import assert_equals_sql

JOBS = {
    balance.class_balance_gate: balance_sql.CUSTOMER_BALANCE,
    balance.campaign_oversampling_plan: balance_sql.CAMPAIGN_PLAN,
    diagnostics.minority_distance_profile: diagnostics_sql.DISTANCE_PROFILE,
    diagnostics.neighbor_count_sweep: diagnostics_sql.DISTANCES_BY_RANK,
    diagnostics.neighbor_usage: diagnostics_sql.NEIGHBOR_IN_DEGREES,
    diagnostics.neighbor_graph_components: diagnostics_sql.CONNECTED_COMPONENTS,
    diagnostics.feature_distance_share: diagnostics_sql.FEATURE_DISTANCE_SHARES,
    diagnostics.minority_neighborhood_mix: diagnostics_sql.NEIGHBORHOOD_MIX,
    diagnostics.synthetic_overlap_audit: diagnostics_sql.SEGMENT_CLEARANCES,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.roc_auc: evaluation_sql.AREA_UNDER_ROC,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.recall_at_equal_fpr: evaluation_sql.RECALL_AT_FPR,
    evaluation.arm_comparison: evaluation_sql.GAINS_AND_LOSSES,
    evaluation.newly_flagged_customers: evaluation_sql.NEWLY_FLAGGED,
    evaluation.oversampling_gain_significance: evaluation_sql.SIGNIFICANCE_OF_GAIN,
    neighbors.minority_knn: neighbors_sql.MINORITY_NEIGHBORS,
    neighbors.knn_lookalikes: neighbors_sql.LOOKALIKES,
    neighbors.knn_per_campaign: neighbors_sql.NEIGHBORS_PER_CAMPAIGN,
    neighbors.knn_wide_vectors: neighbors_sql.WIDE_NEIGHBORS,
    neighbors.knn_keyless_distances: neighbors_sql.SPECIMEN_DISTANCES,
    preparation.csv_infer_schema: preparation_sql.EXPORT_SCHEMA,
    preparation.csv_line_validation: preparation_sql.LINE_SHAPES_PER_FILE,
    preparation.coercion_loss_report: preparation_sql.COERCION_LOSSES,
    preparation.prepare_and_write_csv: preparation_sql.PREPARED_CUSTOMERS,
    preparation.validate_minority_features: preparation_sql.UNUSABLE_MINORITY_VALUES,
    preparation.key_keyless_rows: preparation_sql.KEYED_SPECIMENS,
    relabeling.merge_label_updates: relabeling_sql.LABEL_TRANSITIONS,
    relabeling.knn_refresh_after_relabel: relabeling_sql.CHANGED_NEIGHBORS,
    text_files.load_minority_points: text_files_sql.EXPORTED_POINTS,
    text_files.load_delimited_points: text_files_sql.WIDE_POINTS,
    streaming.stream_class_balance: final_results_sql.CAMPAIGN_BALANCE,
    streaming.stream_sliding_imbalance: final_results_sql.SEVEN_DAY_BALANCE,
    streaming.stream_prepare_csv: final_results_sql.PREPARED_EXPORTS,
    streaming.stream_minority_knn: final_results_sql.CONTACT_NEIGHBORS,
    streaming.stream_outcome_confusion: final_results_sql.OUTCOME_COUNTS,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(any_dir, result_of, job):
    assert_equals_sql(result_of(job), JOBS[job], any_dir)
