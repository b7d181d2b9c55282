"""Evaluation of the plain and oversampled models from their logged scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, when

from counterweight.functions.numbers import is_finite
from counterweight.operators import metrics
from counterweight.operators.balance import is_minority
from counterweight.operators.calibration import (
    apply_calibration,
    fit_isotonic_calibration,
)
from counterweight.operators.ordered import with_row_number
from counterweight.operators.skew import lookup
from counterweight.sources.files import write_report
from counterweight.sources.stored import write_table
from counterweight.sources.tables import LABEL, read_table
from counterweight.workspace import make_unique_path, stage

MODEL_KEYS = ("sample_no", "arm")
ARMS = ("plain", "oversampled")
FPR_PERCENTS = (1, 5, 10, 20)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, recall and false-positive rate per model and sample."""
    return metrics.confusion_matrix(_read_labelled_scores(spark, data_dir), MODEL_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and sample."""
    return metrics.area_under_roc(_read_labelled_scores(spark, data_dir), MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and false-positive rate at every score threshold, per model and sample."""
    return metrics.roc_points(_read_labelled_scores(spark, data_dir), MODEL_KEYS)


def recall_at_equal_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall at fixed false-positive rates to separate real gains from threshold shifts."""
    return metrics.recall_at_fpr(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS, FPR_PERCENTS
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, relative_error: float = 0.005
) -> DataFrame:
    """Compute a cheap estimate of each model's ROC AUC over the full scoring log."""
    scores = read_table(spark, data_dir, "model_scores").filter(is_finite(col("score")))
    labelled_scores = lookup(
        scores, _read_known_labels(spark, data_dir), ["cust_no"], ["score_id"]
    )
    return metrics.estimated_area_under_roc(labelled_scores, ["arm"], relative_error)


def arm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true and false positives gained and lost by oversampling, per sample.

    Both models are compared on the same customers.
    """
    is_positive = col("is_positive")
    is_gained = _is_flagged_only_by("oversampled", "plain")
    is_lost = _is_flagged_only_by("plain", "oversampled")
    counts = (
        _read_paired_scores(spark, data_dir)
        .groupBy("sample_no")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            count_if(is_positive & is_gained).alias("hits_gained"),
            count_if(is_positive & is_lost).alias("hits_lost"),
            count_if(~is_positive & is_gained).alias("alarms_gained"),
            count_if(~is_positive & is_lost).alias("alarms_lost"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(hits_gained - hits_lost, positives) AS recall_change",
        "try_divide(alarms_gained - alarms_lost, negatives) AS fpr_change",
    )


def newly_flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative customers flagged only by the oversampled model, ranked by highest score."""
    is_newly_flagged = ~col("is_positive") & _is_flagged_only_by("oversampled", "plain")
    candidates = (
        _read_paired_scores(spark, data_dir)
        .filter(is_newly_flagged)
        .groupBy("cust_no")
        .agg(count("*").alias("n_samples"), F.max("oversampled").alias("best_score"))
    )
    return with_row_number(
        candidates, [-col("best_score"), "cust_no"], "candidate_rank"
    )


def oversampling_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the two models' ROC AUC difference is statistically significant, per sample."""
    return metrics.compare_auc(
        _read_paired_scores(spark, data_dir), ["sample_no"], "cust_no", *ARMS
    )


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate each model's scores to probabilities, correcting the inflation from oversampling.

    A fifth of the customers is held out of the fit. Writes the calibration table, the calibrated
    scores, and each model's holdout Brier score before and after calibration to ``output``.
    """
    output = output or make_unique_path(spark, "recalibration")
    is_labelled = col("is_positive").isNotNull()
    is_held_out = col("cust_no") % 5 == 0
    scores = _read_latest_scores(spark, data_dir).join(
        _read_known_labels(spark, data_dir), "cust_no", "left"
    )
    scores = stage(
        scores.withColumn("is_fitting", is_labelled & ~is_held_out), "scores"
    )
    knots = fit_isotonic_calibration(scores.filter("is_fitting"), ["arm"])
    stored_knots = write_table(knots, f"{output}/corrections")
    calibrated = apply_calibration(scores, stored_knots, ["arm"], ["cust_no"])
    calibrated = write_table(calibrated, f"{output}/scores")
    errors = (
        calibrated.filter(is_labelled & is_held_out)
        .groupBy("arm")
        .agg(
            count("*").alias("n_held_out"),
            expr("avg(pow(score - int(is_positive), 2)) AS error_before"),
            expr("avg(pow(probability - int(is_positive), 2)) AS error_after"),
        )
    )
    write_report(
        spark,
        output,
        {"arms": [row.asDict() for row in errors.orderBy("arm").collect()]},
    )
    return calibrated.select(
        *MODEL_KEYS, "cust_no", "score", "is_fitting", "probability"
    )


def _is_flagged_only_by(arm: str, other_arm: str) -> Column:
    return metrics.is_predicted_positive(arm) & ~metrics.is_predicted_positive(
        other_arm
    )


def _read_known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_table(spark, data_dir, "cust_features").filter(
        col(LABEL).isNotNull()
    )
    return labelled.select("cust_no", is_minority(LABEL).alias("is_positive"))


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each customer's latest score per model and sample, dropping it if null or non-finite."""
    return (
        read_table(spark, data_dir, "model_scores")
        .groupBy(*MODEL_KEYS, "cust_no")
        .agg(max_by("score", "score_id").alias("score"))
        .filter(is_finite(col("score")))
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest scores for customers with a known label."""
    return _read_latest_scores(spark, data_dir).join(
        _read_known_labels(spark, data_dir), "cust_no"
    )


def _read_paired_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest labelled scores by arm, keeping customers with a finite score in both."""
    latest_score_per_arm = (
        max_by("score", when(col("arm") == arm, col("score_id"))).alias(arm)
        for arm in ARMS
    )
    pairs = (
        read_table(spark, data_dir, "model_scores")
        .groupBy("sample_no", "cust_no")
        .agg(*latest_score_per_arm)
    )
    valid_pairs = pairs.filter(is_finite(col("plain")) & is_finite(col("oversampled")))
    return valid_pairs.join(_read_known_labels(spark, data_dir), "cust_no")
