"""DuckDB SQL for the expected results of the streaming jobs after all input is processed."""

from counterweight.plans.inputs_sql import (
    CLASS_COUNTS,
    CONTACT_POINTS,
    CONTACT_ROWS,
    CREATION_FACTOR,
    EXPORT_NUMBERS,
    knn_sql,
    vector,
)
from counterweight.sources.tables import CUSTOMER_FEATURES

PREPARED_EXPORTS = f"""
SELECT line_id, is_target, {", ".join(CUSTOMER_FEATURES)},
       CASE WHEN is_target IS DISTINCT FROM 1 THEN 'other'
            WHEN list_count({vector(CUSTOMER_FEATURES)}) = 12 THEN 'point'
            ELSE 'unusable' END AS row_kind
FROM {EXPORT_NUMBERS}
"""

CAMPAIGN_BALANCE = f"""
SELECT campaign_id, {CLASS_COUNTS}, if(gate_open, {CREATION_FACTOR}, 0) AS creation_factor
FROM {CONTACT_ROWS}
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
"""

SEVEN_DAY_BALANCE = f"""
SELECT campaign_id, make_timestamp(epoch_us(contacted_at))::DATE - days_back::INT AS window_start,
       {CLASS_COUNTS}
FROM {CONTACT_ROWS}, range(7) AS offsets(days_back)
WHERE campaign_id IS NOT NULL AND epoch_us(logged_at) - epoch_us(contacted_at) <= 72 * 3_600_000_000
GROUP BY campaign_id, window_start
"""

CONTACT_NEIGHBORS = f"""
SELECT id AS contact_id, neighbor_rank, neighbor_id, distance
FROM {knn_sql(CONTACT_POINTS, CONTACT_POINTS)}
"""

OUTCOME_COUNTS = """
WITH judged AS (
    SELECT sample_no, arm, score >= 0.5 AS flagged, is_target = 1 AS positive
    FROM model_scores scores
    LEFT JOIN label_updates updates
      ON updates.cust_no = scores.cust_no AND is_target IS NOT NULL
     AND epoch_us(observed_at) - epoch_us(scored_at) BETWEEN 0 AND 720 * 3_600_000_000
    WHERE isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY observed_at, update_id DESC) = 1
)
SELECT sample_no, arm,
       count(*) FILTER (positive AND flagged) AS tp,
       count(*) FILTER (positive AND NOT flagged) AS fn,
       count(*) FILTER (NOT positive AND flagged) AS fp,
       count(*) FILTER (NOT positive AND NOT flagged) AS tn,
       count(*) FILTER (positive IS NULL) AS n_unjudged
FROM judged
GROUP BY sample_no, arm
"""
