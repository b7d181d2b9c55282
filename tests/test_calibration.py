"""Tests that calibrated scores match a reference isotonic fit regardless of partitioning."""

import json
from fractions import Fraction

import numpy as np
import pytest

from counterweight.operators import calibration
from counterweight.plans.evaluation import recalibrate_scores
from tests import brute_force
from tests.sql import records

LATEST_SCORES = """
    SELECT sample_no, arm, cust_no, score, (is_target = 1)::INTEGER AS outcome,
           outcome IS NOT NULL AND cust_no % 5 <> 0 AS is_fitting
    FROM (
        FROM model_scores
        QUALIFY score_id = max(score_id) OVER (PARTITION BY sample_no, arm, cust_no)
    ) LEFT JOIN cust_features USING (cust_no)
    WHERE isfinite(score)
"""


def fit_isotonic(scores, outcomes):
    """Return distinct scores and their fitted values, repeatedly pooling the lowest-mean prefix."""
    distinct, inverse = np.unique(scores, return_inverse=True)
    sums = np.bincount(inverse, outcomes).astype(int)
    counts = np.bincount(inverse)
    fitted = []
    while (i := len(fitted)) < len(distinct):
        means = list(
            map(Fraction, sums[i:].cumsum().tolist(), counts[i:].cumsum().tolist())
        )
        min_mean = min(means)
        fitted += [float(min_mean)] * (len(means) - means[::-1].index(min_mean))
    return distinct, fitted


def assert_corrected(result, data_dir):
    actual = {row[:3]: row[3:] for row in result.collect()}
    rows = records(LATEST_SCORES, data_dir)
    brier_scores = {}
    assert result.count() == len(rows)
    for arm, arm_rows in brute_force.group_by(rows, "arm").items():
        training = [
            (row["score"], row["outcome"]) for row in arm_rows if row["is_fitting"]
        ]
        knots = training and fit_isotonic(*zip(*training))
        residuals = []
        for row in arm_rows:
            probability = np.interp(row["score"], *knots) if knots else None
            expected = (
                row["score"],
                row["is_fitting"],
                pytest.approx(probability, abs=1e-12),
            )
            assert actual[row["sample_no"], arm, row["cust_no"]] == expected
            if knots and row["outcome"] is not None and not row["is_fitting"]:
                residuals.append(
                    [row["score"] - row["outcome"], probability - row["outcome"]]
                )
        if residuals:
            brier_scores[arm] = np.square(residuals).mean(axis=0).tolist()
    return brier_scores


def test_calibrated_scores_and_report_match_reference(
    any_dir, result_of, output_of, data_dir
):
    brier_scores = assert_corrected(result_of(recalibrate_scores), any_dir)
    report = json.loads((output_of(recalibrate_scores) / "_REPORT.json").read_text())[
        "arms"
    ]
    reported = {
        entry["arm"]: [entry["error_before"], entry["error_after"]] for entry in report
    }
    assert all(
        reported[arm] == pytest.approx(brier_scores[arm]) for arm in brier_scores
    )
    assert (
        any_dir != data_dir
        or brier_scores["oversampled"][1] < brier_scores["oversampled"][0]
    )


def test_pools_merge_across_score_ranges(spark, awkward_dir, many_ranges, monkeypatch):
    monkeypatch.setattr(calibration, "SCORES_PER_STRETCH", 5)
    monkeypatch.setattr(calibration, "STRETCHES_PER_MERGE", 4)
    assert_corrected(recalibrate_scores(spark, awkward_dir), awkward_dir)
