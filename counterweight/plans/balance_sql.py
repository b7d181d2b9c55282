"""DuckDB SQL for customer and per-campaign class balance."""

from counterweight.plans.inputs_sql import (
    CLASS_COUNTS,
    CONTACT_ROWS,
    CREATION_FACTOR,
    CUSTOMER_ROWS,
    HAS_FINITE_FEATURES,
)

CUSTOMER_BALANCE = f"""
SELECT *,
       if(gate_open, n_other - n_minority, 0) AS deficit,
       if(gate_open, {CREATION_FACTOR}, 0) AS creation_factor
FROM (SELECT count(*) AS n_rows, {CLASS_COUNTS} FROM {CUSTOMER_ROWS})
"""

CAMPAIGN_PLAN = f"""
WITH counts AS (
    SELECT campaign_id, title,
           count(id) FILTER (label = 1) AS n_minority,
           count(id) - n_minority AS n_other,
           count(id) FILTER (label = 1 AND {HAS_FINITE_FEATURES}) AS n_points
    FROM campaigns FULL JOIN {CONTACT_ROWS} USING (campaign_id)
    WHERE campaign_id IS NOT NULL
    GROUP BY campaign_id, title
)
SELECT *, n_minority / nullif(n_other, 0) AS ratio,
       CASE WHEN 10 * n_minority >= 3 * n_other THEN 'closed'
            WHEN n_points < 2 THEN 'too_few'
            ELSE 'ready' END AS status,
       if(status = 'ready', {CREATION_FACTOR}, 0) AS creation_factor,
       n_points * creation_factor AS n_to_add
FROM counts
"""
