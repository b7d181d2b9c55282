"""DuckDB SQL for the results of the relabelling jobs."""

from counterweight.plans.inputs_sql import (
    CUSTOMER_PAIRS,
    CUSTOMER_ROWS,
    HAS_FINITE_FEATURES,
    knn_sql,
)

LABEL_TRANSITIONS = """
WITH winners AS (
    FROM label_updates
    QUALIFY row_number() OVER (PARTITION BY cust_no ORDER BY observed_at DESC, update_id DESC) = 1
)
SELECT cust_no, customers.is_target AS old_label,
       if(update_id IS NULL, old_label, winners.is_target) AS new_label,
       update_id,
       CASE WHEN new_label = 1 AND old_label IS DISTINCT FROM 1 THEN 'joined'
            WHEN old_label = 1 AND new_label IS DISTINCT FROM 1 THEN 'left'
            ELSE 'same' END AS movement
FROM cust_features customers LEFT JOIN winners USING (cust_no)
"""

_RELABELLED_POINTS = f"""(
    FROM {CUSTOMER_ROWS}
    WHERE {HAS_FINITE_FEATURES} AND id IN (SELECT cust_no FROM ({LABEL_TRANSITIONS}) WHERE new_label = 1)
)"""

CHANGED_NEIGHBORS = f"""
WITH earlier AS {CUSTOMER_PAIRS}, later AS {knn_sql(_RELABELLED_POINTS, _RELABELLED_POINTS)}
SELECT id AS cust_no, neighbor_rank, earlier.neighbor_id AS old_neighbor_no,
       later.neighbor_id AS new_neighbor_no, later.distance AS new_distance,
       CASE WHEN old_neighbor_no IS NULL THEN 'insert'
            WHEN new_neighbor_no IS NULL THEN 'delete'
            ELSE 'update' END AS change_type
FROM earlier FULL JOIN later USING (id, neighbor_rank)
WHERE old_neighbor_no IS DISTINCT FROM new_neighbor_no
"""
