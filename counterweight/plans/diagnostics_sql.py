"""DuckDB SQL for the minority class diagnostics."""

from counterweight.plans.inputs_sql import (
    CONTACT_POINTS,
    CUSTOMER_PAIRS,
    CUSTOMER_POINTS,
    CUSTOMER_ROWS,
    FEATURE_NAMES,
    HAS_FINITE_FEATURES,
    knn_sql,
)

_FINITE_ROWS = f"(FROM {CUSTOMER_ROWS} WHERE {HAS_FINITE_FEATURES})"

DISTANCE_PROFILE = f"""
WITH points AS MATERIALIZED {CUSTOMER_POINTS}, distances AS (
    SELECT p.id AS cust_no, list_distance(p.features, n.features) AS distance
    FROM points p LEFT JOIN points n ON p.id <> n.id
)
SELECT cust_no, count(distance) AS n_others, min(distance) AS min_distance,
       avg(distance) AS mean_distance, max(distance) AS max_distance
FROM distances
GROUP BY cust_no
"""

DISTANCES_BY_RANK = f"""
SELECT neighbor_rank AS k, count(*) AS n_points, count(*) FILTER (distance = 0) AS n_zero,
       avg(distance) AS mean_distance, median(distance) AS median_distance,
       max(distance) AS max_distance
FROM {knn_sql(CONTACT_POINTS, CONTACT_POINTS, "10")}
GROUP BY neighbor_rank
"""

NEIGHBOR_IN_DEGREES = f"""
WITH pairs AS MATERIALIZED {CUSTOMER_PAIRS}
SELECT point.id AS cust_no, count(incoming.id) AS n_listed_by, count(outgoing.id) AS n_mutual
FROM {CUSTOMER_POINTS} point
LEFT JOIN pairs incoming ON incoming.neighbor_id = point.id
LEFT JOIN pairs outgoing ON outgoing.id = point.id AND outgoing.neighbor_id = incoming.id
GROUP BY point.id
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([id, neighbor_id]) AS a, unnest([neighbor_id, id]) AS b FROM {CUSTOMER_PAIRS}
), reached(cust_no, origin) AS (
    SELECT id, id FROM {CUSTOMER_POINTS}
    UNION
    SELECT b, origin FROM reached JOIN links ON a = cust_no WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY island_no) AS island_size
FROM (SELECT cust_no, min(origin) AS island_no FROM reached GROUP BY cust_no)
"""

FEATURE_DISTANCE_SHARES = f"""
WITH pairs AS (
    SELECT [pow(features[i] - neighbor_features[i], 2) FOR i IN range(1, 13)] AS terms
    FROM {CUSTOMER_PAIRS}
    WHERE distance > 0
)
SELECT {FEATURE_NAMES}[place] AS feature,
       avg(terms[place] / list_sum(terms)) AS mean_share,
       count(*) FILTER (list_position(terms, list_max(terms)) = place) AS n_largest
FROM range(1, 13) AS places(place) LEFT JOIN pairs ON true
GROUP BY place
"""

NEIGHBORHOOD_MIX = f"""
SELECT id AS cust_no,
       (count(*) FILTER (neighbor_label = 1))::INT AS n_minority,
       count(neighbor_id)::INT - n_minority AS n_other,
       max(distance) AS reach
FROM {CUSTOMER_POINTS} LEFT JOIN {knn_sql(CUSTOMER_POINTS, _FINITE_ROWS)} USING (id)
GROUP BY id
"""

SEGMENT_CLEARANCES = f"""
WITH segments AS MATERIALIZED (
    SELECT id AS cust_no, neighbor_id AS neighbor_no, distance AS segment_length,
           [(features[i] + neighbor_features[i]) / 2 FOR i IN range(1, 13)] AS middle
    FROM {CUSTOMER_PAIRS}
), other_rows AS MATERIALIZED (
    FROM {_FINITE_ROWS} WHERE label IS DISTINCT FROM 1
)
SELECT cust_no, neighbor_no, segment_length, min(list_distance(middle, features)) AS other_distance
FROM segments LEFT JOIN other_rows ON true
GROUP BY cust_no, neighbor_no, segment_length
"""
