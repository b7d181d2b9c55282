"""DuckDB SQL for model evaluation metrics computed from logged scores."""

_SCORED = """(
    SELECT sample_no, arm, cust_no, score, is_target = 1 AS positive
    FROM (
        FROM model_scores
        QUALIFY score_id = max(score_id) OVER (PARTITION BY sample_no, arm, cust_no)
    ) JOIN cust_features USING (cust_no)
    WHERE isfinite(score) AND is_target IS NOT NULL
)"""

_PAIRED = f"""(
    SELECT sample_no, cust_no, positive, oversampled.score,
           oversampled.score >= 0.5 AND plain.score < 0.5 AS gained,
           plain.score >= 0.5 AND oversampled.score < 0.5 AS lost
    FROM {_SCORED} plain JOIN {_SCORED} oversampled USING (sample_no, cust_no, positive)
    WHERE plain.arm = 'plain' AND oversampled.arm = 'oversampled'
)"""

CONFUSION_COUNTS = f"""
SELECT sample_no, arm,
       count(*) FILTER (positive AND score >= 0.5) AS tp,
       count(*) FILTER (positive AND score < 0.5) AS fn,
       count(*) FILTER (NOT positive AND score >= 0.5) AS fp,
       count(*) FILTER (NOT positive AND score < 0.5) AS tn,
       tp / nullif(tp + fn, 0) AS recall,
       fp / nullif(fp + tn, 0) AS fpr
FROM {_SCORED}
GROUP BY sample_no, arm
"""

AREA_UNDER_ROC = f"""
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank
    FROM {_SCORED}
    WINDOW by_score AS (PARTITION BY sample_no, arm ORDER BY score)
)
SELECT sample_no, arm,
       count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(middle_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY sample_no, arm
"""

_THRESHOLD_COUNTS = f"""(
    SELECT DISTINCT sample_no, arm, score AS threshold,
           count(*) FILTER (positive) OVER downwards AS tp,
           count(*) FILTER (NOT positive) OVER downwards AS fp,
           count(*) FILTER (positive) OVER whole AS positives,
           count(*) FILTER (NOT positive) OVER whole AS negatives
    FROM {_SCORED}
    WINDOW whole AS (PARTITION BY sample_no, arm),
           downwards AS (PARTITION BY sample_no, arm ORDER BY score DESC)
)"""

ROC_POINTS = f"""
SELECT sample_no, arm, threshold, tp, fp,
       tp / nullif(positives, 0) AS recall, fp / nullif(negatives, 0) AS fpr
FROM {_THRESHOLD_COUNTS}
"""

RECALL_AT_FPR = f"""
WITH steps AS (
    SELECT *, 100 * fp <= fpr_percent * negatives AS allowed
    FROM {_THRESHOLD_COUNTS}, unnest([1, 5, 10, 20]) AS percents(fpr_percent)
    WHERE positives > 0 AND negatives > 0
)
SELECT sample_no, arm, fpr_percent,
       min(threshold) FILTER (allowed) AS threshold,
       coalesce(arg_min(tp, threshold) FILTER (allowed), 0) AS tp,
       coalesce(arg_min(fp, threshold) FILTER (allowed), 0) AS fp,
       coalesce(arg_min(tp / positives, threshold) FILTER (allowed), 0) AS recall
FROM steps
GROUP BY sample_no, arm, fpr_percent
"""

GAINS_AND_LOSSES = f"""
SELECT sample_no,
       count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       count(*) FILTER (positive AND gained) AS hits_gained,
       count(*) FILTER (positive AND lost) AS hits_lost,
       count(*) FILTER (NOT positive AND gained) AS alarms_gained,
       count(*) FILTER (NOT positive AND lost) AS alarms_lost,
       (hits_gained - hits_lost) / nullif(positives, 0) AS recall_change,
       (alarms_gained - alarms_lost) / nullif(negatives, 0) AS fpr_change
FROM {_PAIRED}
GROUP BY sample_no
"""

NEWLY_FLAGGED = f"""
SELECT cust_no, count(*) AS n_samples, max(score) AS best_score,
       row_number() OVER (ORDER BY best_score DESC, cust_no) AS candidate_rank
FROM {_PAIRED}
WHERE gained AND NOT positive
GROUP BY cust_no
"""

SIGNIFICANCE_OF_GAIN = f"""
WITH scores AS (
    SELECT sample_no, cust_no, positive, plain.score AS plain, oversampled.score AS oversampled
    FROM {_SCORED} plain JOIN {_SCORED} oversampled USING (sample_no, cust_no, positive)
    WHERE plain.arm = 'plain' AND oversampled.arm = 'oversampled'
), placements AS (
    SELECT own.sample_no, own.positive,
           avg((1 + sign(own.plain - other.plain) * if(own.positive, 1, -1)) / 2) AS before,
           avg((1 + sign(own.oversampled - other.oversampled) * if(own.positive, 1, -1)) / 2)
               AS after
    FROM scores own JOIN scores other
        ON own.sample_no = other.sample_no AND own.positive <> other.positive
    GROUP BY own.sample_no, own.cust_no, own.positive
)
SELECT sample_no,
       count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       avg(before) FILTER (positive) AS auc_plain,
       avg(after) FILTER (positive) AS auc_oversampled,
       sqrt(var_samp(after - before) FILTER (positive) / positives
            + var_samp(after - before) FILTER (NOT positive) / negatives) AS std_error,
       CASE WHEN auc_oversampled - auc_plain > 1.96 * std_error THEN 'better'
            WHEN auc_plain - auc_oversampled > 1.96 * std_error THEN 'worse'
            ELSE 'undecided' END AS verdict
FROM placements
GROUP BY sample_no
HAVING positives > 1 AND negatives > 1
"""
