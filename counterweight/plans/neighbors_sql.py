"""DuckDB SQL for the exact nearest-neighbour tables."""

from counterweight.plans.inputs_sql import (
    CONTACT_POINTS,
    CUSTOMER_PAIRS,
    CUSTOMER_POINTS,
    CUSTOMER_ROWS,
    HAS_FINITE_FEATURES,
    WIDE_ROWS,
    knn_sql,
    vector,
)
from counterweight.sources.tables import FLOWER_MEASURES

_UNLABELLED = f"(FROM {CUSTOMER_ROWS} WHERE label IS NULL AND {HAS_FINITE_FEATURES})"
_WITH_CAMPAIGN = f"(FROM {CONTACT_POINTS} LEFT JOIN campaigns USING (campaign_id))"
_SAME_CAMPAIGN = "p.id <> n.id AND p.campaign_id = n.campaign_id"
_WIDE_POINTS = f"(FROM {WIDE_ROWS} WHERE label = 1)"
_MEASURES = ", ".join(FLOWER_MEASURES)

MINORITY_NEIGHBORS = f"""
SELECT id AS cust_no, neighbor_rank, neighbor_id AS neighbor_no, distance FROM {CUSTOMER_PAIRS}
"""

LOOKALIKES = f"""
SELECT id AS cust_no, neighbor_rank, neighbor_id AS neighbor_no, distance
FROM {knn_sql(_UNLABELLED, CUSTOMER_POINTS)}
"""

NEIGHBORS_PER_CAMPAIGN = f"""
SELECT id AS contact_id, neighbor_rank, campaign_id, neighbor_id, distance
FROM {knn_sql(_WITH_CAMPAIGN, CONTACT_POINTS, "if(p.knn >= 1, p.knn, 3)", _SAME_CAMPAIGN)}
"""

WIDE_NEIGHBORS = f"""
SELECT id AS line_id, neighbor_rank, neighbor_id, distance
FROM {knn_sql(_WIDE_POINTS, _WIDE_POINTS)}
"""

SPECIMEN_DISTANCES = f"""
WITH specimens AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (SELECT *, is_target AS label, {vector(FLOWER_MEASURES)} AS features FROM flower_measures)
    WHERE label = 1 AND {HAS_FINITE_FEATURES}
), pairs AS (
    SELECT id, neighbor_rank, distance FROM {knn_sql("specimens", "specimens")}
)
SELECT {_MEASURES}, count(DISTINCT id) AS n_copies,
       max(distance) FILTER (neighbor_rank = 1) AS distance_1,
       max(distance) FILTER (neighbor_rank = 2) AS distance_2,
       max(distance) FILTER (neighbor_rank = 3) AS distance_3
FROM specimens LEFT JOIN pairs USING (id)
GROUP BY {_MEASURES}
"""
