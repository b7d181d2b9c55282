"""Binary classification metrics for rows with a finite ``score`` and a boolean ``is_positive``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    sqrt,
    var_samp,
    when,
)

from counterweight.operators.ordered import running_sums
from counterweight.operators.skew import SideTable, lookup
from counterweight.workspace import checkpoint

DECISION_THRESHOLD = 0.5
BINS_PER_LOGIT = 256
LARGEST_LOGIT = 40.0
# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96


def is_predicted_positive(score_col: str = "score") -> Column:
    """Return whether ``score_col`` is at or above the decision threshold."""
    return col(score_col) >= DECISION_THRESHOLD


def confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tp``, ``fn``, ``fp``, ``tn``, ``recall`` and ``fpr`` for each group."""
    is_positive = col("is_positive")
    predicted_positive = is_predicted_positive()
    counts = predictions.groupBy(*by).agg(
        count_if(is_positive & predicted_positive).alias("tp"),
        count_if(is_positive & ~predicted_positive).alias("fn"),
        count_if(~is_positive & predicted_positive).alias("fp"),
        count_if(~is_positive & ~predicted_positive).alias("tn"),
    )
    return counts.selectExpr(
        "*", "try_divide(tp, tp + fn) AS recall", "try_divide(fp, fp + tn) AS fpr"
    )


def roc_points(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve, using every distinct score as a ``threshold``.

    Each point has ``tp``, ``fp``, ``recall`` and ``fpr``.
    """
    return _counts_by_threshold(predictions, by).selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, positives) AS recall",
        "try_divide(fp, negatives) AS fpr",
    )


def area_under_roc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group. Ties count as half."""
    return _aggregate_auc(predictions, by).drop("tied")


def classification_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the columns of :func:`area_under_roc` and :func:`confusion_matrix` in one pass."""
    predicted_positive = is_predicted_positive("threshold").cast("long")
    tp, fp = (
        F.sum(predicted_positive * col(count_col)) for count_col in ("hits", "alarms")
    )
    metrics = _aggregate_auc(predictions, by, tp=tp, fp=fp).drop("tied")
    return metrics.selectExpr(
        "*",
        "positives - tp AS fn",
        "negatives - fp AS tn",
        "try_divide(tp, positives) AS recall",
        "try_divide(fp, negatives) AS fpr",
    )


def estimated_area_under_roc(
    predictions: DataFrame, by: Sequence[str], relative_error: float
) -> DataFrame:
    """Approximate :func:`area_under_roc` within ``relative_error``, binning instead of sorting.

    Binning can only misrank pairs that share a bin, so their count bounds the error. Groups whose
    error bound exceeds the tolerance fall back to the exact computation.
    """
    score = col("score")
    logit = (
        when(score <= 0, -LARGEST_LOGIT)
        .when(score >= 1, LARGEST_LOGIT)
        .otherwise(greatest(log(score / (1 - score)), lit(-LARGEST_LOGIT)))
    )
    binned_auc = checkpoint(
        _aggregate_auc(
            predictions.withColumn("score", floor(logit * BINS_PER_LOGIT)), by
        )
    )
    max_error = col("tied") / 2
    exceeds_tolerance = coalesce(
        max_error > relative_error * (col("auc") - max_error), lit(False)
    )
    estimates = binned_auc.filter(~exceeds_tolerance).drop("tied")
    fallback_groups = SideTable(binned_auc.filter(exceeds_tolerance).select(*by))
    if not fallback_groups.rows:
        return estimates
    return estimates.unionByName(
        area_under_roc(predictions.join(fallback_groups.for_join(), list(by)), by)
    )


def recall_at_fpr(
    predictions: DataFrame, by: Sequence[str], fpr_percents: Sequence[int]
) -> DataFrame:
    """Compute each group's recall at the lowest threshold whose FPR is within ``fpr_percent``.

    Groups without both classes are omitted. If even the highest score yields too many false
    positives, the threshold is null and the counts are 0.
    """
    threshold_counts = (
        _counts_by_threshold(predictions, by)
        .filter("positives > 0 AND negatives > 0")
        .withColumn("fpr_percent", explode(lit(list(fpr_percents))))
        .withColumn("within", expr("100 * fp <= fpr_percent * negatives"))
    )
    return threshold_counts.groupBy(*by, "fpr_percent").agg(
        expr("min(if(within, threshold, NULL)) AS threshold"),
        expr("max(if(within, tp, 0)) AS tp"),
        expr("max(if(within, fp, 0)) AS fp"),
        expr("max(if(within, tp, 0) / positives) AS recall"),
    )


def compare_auc(
    paired_scores: DataFrame,
    by: Sequence[str],
    id_col: str,
    baseline_col: str,
    challenger_col: str,
) -> DataFrame:
    """Compare the AUCs of two score columns on the same rows (DeLong et al., 1988).

    For each group with at least two rows per class, return ``positives``, ``negatives``,
    ``auc_<column>`` for both columns, the ``std_error`` of their difference, and a ``verdict`` on
    ``challenger_col``: 'better', 'worse' or 'undecided'. Positive-negative pairs are counted from
    running sums and never materialized.
    """
    score_cols = [baseline_col, challenger_col]
    predictions = checkpoint(
        paired_scores.unpivot([*by, id_col, "is_positive"], score_cols, "arm", "score")
    )
    # Count concordant pairs twice and tied pairs once so that placement values stay integers.
    placements = _counts_by_threshold(predictions, [*by, "arm"]).selectExpr(
        *by,
        "arm",
        "threshold AS score",
        "2 * (negatives - fp) + alarms AS of_positive",
        "2 * tp - hits AS of_negative",
    )
    with_placements = lookup(predictions, placements, [*by, "arm", "score"], [id_col])
    placement = expr("if(is_positive, of_positive, of_negative)")
    paired_placements = with_placements.groupBy(*by, id_col, "is_positive").agg(
        *(F.max(when(col("arm") == name, placement)).alias(name) for name in score_cols)
    )
    is_positive = col("is_positive")
    difference = col(challenger_col) - col(baseline_col)
    group_stats = paired_placements.groupBy(*by).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        *(
            F.sum(when(is_positive, col(name)).cast("decimal(19)")).alias(name)
            for name in score_cols
        ),
        var_samp(when(is_positive, difference)).alias("of_positives"),
        var_samp(when(~is_positive, difference)).alias("of_negatives"),
    )
    p = col("positives").cast("double")
    n = col("negatives").cast("double")
    scaled_std_error = sqrt(p * col("of_positives") + n * col("of_negatives"))
    verdict = when(difference > CRITICAL_VALUE * scaled_std_error, "better").when(
        difference < -CRITICAL_VALUE * scaled_std_error, "worse"
    )
    return group_stats.filter((p > 1) & (n > 1)).select(
        *by,
        "positives",
        "negatives",
        *((col(name) / (2 * p * n)).alias(f"auc_{name}") for name in score_cols),
        (scaled_std_error / (2 * p * n)).alias("std_error"),
        verdict.otherwise("undecided").alias("verdict"),
    )


def _counts_by_threshold(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the positives (``hits``) and negatives (``alarms``) at each distinct score.

    Also add their running sums in descending score order and their group totals.
    """
    counts = predictions.groupBy(*by, col("score").alias("threshold")).agg(
        expr("count_if(is_positive) AS hits"),
        expr("count_if(NOT is_positive) AS alarms"),
    )
    return running_sums(
        counts, by, [-col("threshold")], "hits", "alarms"
    ).withColumnsRenamed(
        {
            "hits_so_far": "tp",
            "alarms_so_far": "fp",
            "hits_total": "positives",
            "alarms_total": "negatives",
        }
    )


def _aggregate_auc(
    predictions: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute the AUC and the fraction of ``tied`` pairs for each group.

    Pairs are counted as decimals to avoid 64-bit overflow. ``extra_aggs`` holds additional named
    aggregates over :func:`_counts_by_threshold` to include in the result.
    """
    total_pairs_sql = "double(positives) * negatives"
    counts = (
        _counts_by_threshold(predictions, by)
        .groupBy(*by, "positives", "negatives")
        .agg(
            expr(
                "double(sum(cast(alarms AS DECIMAL(19)) * (tp - hits))) AS ordered_pairs"
            ),
            expr("double(sum(cast(alarms AS DECIMAL(19)) * hits)) AS tied_pairs"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
    return counts.selectExpr(
        *by,
        "positives",
        "negatives",
        f"try_divide(ordered_pairs + tied_pairs / 2, {total_pairs_sql}) AS auc",
        f"try_divide(tied_pairs, {total_pairs_sql}) AS tied",
        *extra_aggs,
    )
