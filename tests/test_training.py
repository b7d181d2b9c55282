import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from counterweight.operators import experiments, grouped_logistic
from counterweight.operators.classifiers import Learner, score_rows
from counterweight.operators.grouped_logistic import RIDGE, fit_per_group
from counterweight.plans import training
from counterweight.plans.inputs import read_customer_rows
from counterweight.plans.inputs_sql import (
    CONTACT_ROWS,
    CUSTOMER_ROWS,
    HAS_FINITE_FEATURES,
)
from counterweight.recipe import EVEN
from tests import brute_force
from tests.sql import records
from tests.synthetic_rules import assert_binomial


def read_trainable_rows(table, data_dir):
    return records(
        f"FROM {table} WHERE label IS NOT NULL AND {HAS_FINITE_FEATURES}", data_dir
    )


def feature_aucs(rows):
    is_positive = [row["label"] == 1 for row in rows]
    return np.array(
        [
            brute_force.auc(values, is_positive)
            for values in zip(*(row["features"] for row in rows))
        ]
    )


def best_single_feature_auc(aucs):
    return np.maximum(aucs, 1 - aucs).max()


def compute_auc(scores):
    return brute_force.auc(
        [row.score for row in scores], [row.is_positive for row in scores]
    )


def test_compares_models_with_and_without_oversampling(spark, data_dir, tmp_path):
    rows = read_trainable_rows(CUSTOMER_ROWS, data_dir)
    results = training.compare_with_without(spark, data_dir, str(tmp_path)).collect()
    scores = spark.read.parquet(str(tmp_path)).collect()
    assert len(results) == 10 and len(scores) == 2 * len(rows)
    for result in results:
        held_out = [row for row in rows if row["id"] % 5 == result.fold]
        n_synthetic = sum(
            brute_force.rows_per_point(
                [row for row in rows if row["id"] % 5 != result.fold]
            ).values()
        )
        fold_scores = [
            row for row in scores if (row.fold, row.arm) == (result.fold, result.arm)
        ]
        assert (result.positives, result.negatives) == brute_force.class_sizes(held_out)
        assert (result.tp + result.fn, result.fp + result.tn) == (
            result.positives,
            result.negatives,
        )
        assert result.n_added == (n_synthetic if result.arm == "oversampled" else 0)
        assert result.tp == sum(
            row.is_positive and row.score >= 0.5 for row in fold_scores
        )
        assert result.auc == pytest.approx(compute_auc(fold_scores))

    means = {
        arm: np.mean([(row.auc, row.recall, row.fpr) for row in arm_results], axis=0)
        for arm, arm_results in brute_force.group_by(results, "arm").items()
    }
    assert min(means["plain"][0], means["oversampled"][0]) > best_single_feature_auc(
        feature_aucs(rows)
    )
    assert (means["oversampled"][1:] > means["plain"][1:]).all()


@pytest.fixture
def fitted_inputs(monkeypatch):
    """Stub Learner.fit_all to capture each training set's feature matrix without fitting."""
    captured = []

    def fake_fit_all(learner, training_sets, sizes):
        captured.extend(
            np.array([row.inputs.toArray() for row in df.collect()])
            for df in training_sets
        )
        assert list(map(len, captured)) == sizes
        return [None] * len(training_sets)

    monkeypatch.setattr(Learner, "fit_all", fake_fit_all)
    return captured


def make_fold_marked_rows(spark, num_features, count=100):
    """Create rows whose features one-hot encode their fold, to expose leakage into derived rows."""
    rows = [
        (i, int(10 * i < count), np.eye(num_features)[i % 5].tolist())
        for i in range(count)
    ]
    return spark.createDataFrame(rows, "id long, label int, features array<double>")


def test_cross_validation_does_not_leak_held_out_rows(spark, fitted_inputs):
    experiments.cross_validate(make_fold_marked_rows(spark, 5), 5, EVEN, Learner(5))
    assert [len(features) for features in fitted_inputs] == [80, 144] * 5
    assert not any(
        features[:, i // 2].any() for i, features in enumerate(fitted_inputs)
    )


def test_tuning_does_not_leak_held_out_rows(spark, fitted_inputs, monkeypatch):
    monkeypatch.setattr(
        training, "read_customer_rows", lambda *_: make_fold_marked_rows(spark, 12)
    )
    training.tune_neighbors_and_fraction(spark, "unused", ks=(1, 5), fractions=(1,))
    assert [len(features) for features in fitted_inputs] == [144, 144]
    assert not any(features[:, 0].any() for features in fitted_inputs)


def test_campaign_training_does_not_leak_held_out_contacts(spark, monkeypatch):
    contacts_df = make_fold_marked_rows(spark, 6, count=600).withColumn(
        "campaign_id", col("id") % 2
    )
    training_rows = []

    def spy_fit_per_group(df, by, width):
        training_rows.extend(df.collect())
        return fit_per_group(df, by, width)

    monkeypatch.setattr(training, "read_contact_rows", lambda *_: contacts_df)
    monkeypatch.setattr(training, "fit_per_group", spy_fit_per_group)
    assert (
        training.per_campaign_models(spark, "unused").where("modelled").count() == 120
    )
    assert len(training_rows) == 2 * 432 and not any(
        row.features[0] for row in training_rows
    )


def test_saved_model_scores_every_valid_customer(spark, data_dir, tmp_path):
    rows_by_id = {row["id"]: row for row in records(f"FROM {CUSTOMER_ROWS}", data_dir)}
    results = training.train_save_and_score(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row.cust_no for row in results) == sorted(rows_by_id)
    for row in results:
        assert row.is_target == rows_by_id[row.cust_no]["label"]
        assert row.scored == brute_force.is_finite(rows_by_id[row.cust_no]["features"])
        assert row.predicted == (row.score >= 0.5 if row.scored else None)
    labeled = [row for row in results if row.scored and row.is_target is not None]
    auc = brute_force.auc(
        [row.score for row in labeled], [row.is_target == 1 for row in labeled]
    )
    assert auc > best_single_feature_auc(
        feature_aucs(read_trainable_rows(CUSTOMER_ROWS, data_dir))
    )
    assert np.mean([row.predicted for row in labeled if row.is_target == 1]) >= 0.5

    customer_df = (
        read_customer_rows(spark, data_dir)
        .where(col("id") == labeled[0].cust_no)
        .select("features")
    )
    saved_model = PipelineModel.load(str(tmp_path / "model_1"))
    assert score_rows(saved_model, customer_df).first().score == labeled[0].score


def test_tuning_evaluates_grid_and_saves_best_model(spark, data_dir, tmp_path):
    rows = read_trainable_rows(CUSTOMER_ROWS, data_dir)
    held_out = [row for row in rows if row["id"] % 5 == 0]
    quotas = list(
        brute_force.rows_per_point([row for row in rows if row["id"] % 5]).values()
    )
    results = training.tune_neighbors_and_fraction(
        spark, data_dir, str(tmp_path)
    ).collect()
    scores = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert sorted(row[:2] for row in results) == [
        (k, fraction) for k in (1, 3, 5) for fraction in (0.5, 1)
    ]
    for result in results:
        assert_binomial(result.n_seeds, len(quotas), result.fraction)
        assert result.n_added == result.n_seeds * quotas[0]
        assert (result.positives, result.negatives) == brute_force.class_sizes(held_out)
        assert result.auc == pytest.approx(
            compute_auc([row for row in scores if (row.k, row.fraction) == result[:2]])
        )

    (best,) = [row for row in results if row.is_best]
    assert (
        best.auc
        == max(row.auc for row in results)
        > best_single_feature_auc(feature_aucs(held_out))
    )
    recipe = json.loads((tmp_path / "best_model_1" / "recipe.json").read_text())
    assert (recipe["k"], recipe["fraction"]) == best[:2]
    assert PipelineModel.load(str(tmp_path / "best_model_1"))


def test_campaign_models_score_held_out_contacts(spark, data_dir):
    campaigns = brute_force.group_by(
        read_trainable_rows(CONTACT_ROWS, data_dir), "campaign_id"
    )
    campaigns.pop(None)
    results = brute_force.group_by(
        training.per_campaign_models(spark, data_dir).collect(), "campaign_id"
    )
    weights = []
    aucs = []
    baseline_aucs = []
    true_positives = 0
    for campaign_id, rows in campaigns.items():
        held_out, scores = [row for row in rows if row["id"] % 5 == 0], results[
            campaign_id
        ]
        has_model = (
            min(brute_force.class_sizes([row for row in rows if row["id"] % 5])) >= 20
        )
        assert sorted(row.contact_id for row in scores) == sorted(
            row["id"] for row in held_out
        )
        assert all(
            row.modelled == has_model == (row.score is not None) for row in scores
        )
        if has_model and compute_auc(scores) is not None:
            weights.append(sum(row.is_positive for row in scores))
            aucs.append(compute_auc(scores))
            baseline_aucs.append(feature_aucs(held_out))
            true_positives += sum(
                row.is_positive and row.score >= 0.5 for row in scores
            )
    assert np.average(aucs, weights=weights) > best_single_feature_auc(
        np.average(baseline_aucs, 0, weights)
    )
    assert true_positives >= 0.4 * sum(weights)


def test_grouped_models_converge_even_on_separable_data(spark):
    rng = np.random.default_rng(5)
    features = rng.normal(size=(300, 2)) * [1, 1e9]
    labels = {
        "noisy": features[:, 0] > rng.normal(size=300),
        "separable": features[:, 0] < 0,
    }
    rows = [
        (group, x.tolist(), bool(y))
        for group, group_labels in labels.items()
        for x, y in zip(features, group_labels)
    ]
    df = spark.createDataFrame(
        rows, "site string, features array<double>, is_positive boolean"
    )
    inputs = np.column_stack(
        [np.ones(300), np.sign(features) * np.log1p(np.abs(features))]
    )
    models = fit_per_group(df, ["site"], 2).frame.collect()
    assert len(models) == 2
    for model in models:
        weights = np.array(model.weights)
        gradient = inputs.T @ (labels[model.site] - 1 / (1 + np.exp(-inputs @ weights)))
        assert gradient == pytest.approx([0, *(RIDGE * weights[1:])], abs=1e-3)


def test_fit_raises_if_not_converged(spark):
    df = spark.range(50).selectExpr(
        "id % 2 AS site", "array(double(id)) AS features", "id > 9 AS is_positive"
    )
    with pytest.raises(RuntimeError, match="not converged after 2 passes"):
        fit_per_group(df, ["site"], 1, max_passes=2)


def test_newton_step_is_halved_when_loss_increases():
    weights = [1.0, 8.0]
    step = [0.0, 6.0]
    prev_loss = 5.0
    data_loss = 9.0
    state = weights, step, prev_loss, data_loss, [0.0, 0.0], [1.0, 0.0, 1.0]
    (updated,) = grouped_logistic._newton_step(
        *(pd.Series([value]) for value in state)
    ).itertuples()
    assert (list(updated.weights), list(updated.step), updated.loss) == (
        [1, 5],
        [0, 3],
        prev_loss,
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (training.compare_with_without, 0),
        (training.train_save_and_score, 0),
        (training.tune_neighbors_and_fraction, 6),
        (training.per_campaign_models, 0),
    ],
)
def test_handles_empty_tables(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows


@pytest.mark.parametrize("label", [0, 1])
def test_handles_single_class_input(spark, awkward_dir, tmp_path, label):
    customers_df = spark.read.parquet(f"{awkward_dir}/cust_features.parquet")
    customers_df = customers_df.where("cust_no % 5 IN (0, 1)")
    customers_df.withColumn("is_target", lit(label)).write.parquet(
        str(tmp_path / "cust_features.parquet")
    )
    assert not any(
        row.scored
        for row in training.train_save_and_score(spark, str(tmp_path)).collect()
    )
    results = training.compare_with_without(spark, str(tmp_path)).collect()
    assert len(results) == 4
    assert all(
        row.auc is None and row.n_added == row.fn == row.fp == 0 for row in results
    )
