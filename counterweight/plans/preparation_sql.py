"""DuckDB SQL for the results of the preparation jobs."""

from counterweight.plans.inputs_sql import (
    CUSTOMER_ROWS,
    EXPORT_LINES,
    EXPORT_RECORDS,
    FEATURE_NAMES,
    parse_number_sql,
)
from counterweight.sources.tables import (
    CUSTOMER_FEATURES,
    EXPORT_COLUMNS,
    FLOWER_MEASURES,
)

EXPORT_SCHEMA = f"""
WITH header AS (
    SELECT generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM (FROM {EXPORT_LINES} WHERE line_no = 1 ORDER BY line_id LIMIT 1)
), texts AS (
    SELECT column_no, column_name, line_id, nullif(fields[column_no], '') AS text,
           regexp_full_match(text, '[+-]?[0-9]+') AS is_integer
    FROM header LEFT JOIN {EXPORT_RECORDS} ON true
)
SELECT column_no, column_name, count(line_id) - count(text) AS n_null,
       CASE count(text)
            WHEN 0 THEN 'string'
            WHEN count(try_cast(text AS INT)) FILTER (is_integer) THEN 'int'
            WHEN count(try_cast(text AS BIGINT)) FILTER (is_integer) THEN 'bigint'
            WHEN count({parse_number_sql("text")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       CASE WHEN column_name = 'is_target' THEN 'label'
            WHEN column_name = 'cust_no' OR contains(column_name, 'is_target') THEN 'dropped'
            ELSE 'feature' END AS column_role
FROM texts
GROUP BY column_no, column_name
"""

LINE_SHAPES_PER_FILE = f"""
SELECT file_name,
       bool_or(line_no = 1 AND line_text = '{",".join(EXPORT_COLUMNS)}') AS header_ok,
       count(*) FILTER (line_no > 1) AS n_lines,
       count(*) FILTER (line_no > 1 AND line_text = '') AS n_empty,
       count(*) FILTER (line_no > 1 AND line_text <> '' AND len(fields) < 15) AS n_short,
       count(*) FILTER (line_no > 1 AND len(fields) > 15) AS n_long,
       count(*) FILTER (line_no > 1 AND len(fields) = 15) AS n_well_formed
FROM {EXPORT_LINES}
GROUP BY file_name
"""

COERCION_LOSSES = f"""
WITH texts AS (
    SELECT {FEATURE_NAMES}[place] AS feature,
           coalesce({parse_number_sql("fields[14]")} = 1, false) AS is_minority,
           nullif(fields[place + 1], '') AS text,
           {parse_number_sql("text")} AS value
    FROM {EXPORT_RECORDS}, range(1, 13) AS places(place)
), top AS (
    SELECT feature, is_minority, text AS top_lost
    FROM texts
    WHERE text IS NOT NULL AND value IS NULL
    GROUP BY feature, is_minority, text
    QUALIFY row_number() OVER (PARTITION BY feature, is_minority ORDER BY count(*) DESC, text) = 1
)
SELECT feature, is_minority, count(value) AS n_numeric, count(*) - count(text) AS n_missing,
       count(text) - count(value) AS n_lost, top_lost
FROM texts LEFT JOIN top USING (feature, is_minority)
GROUP BY feature, is_minority, top_lost
"""

PREPARED_CUSTOMERS = f"""
SELECT COLUMNS(*)::DOUBLE FROM (SELECT is_target, {", ".join(CUSTOMER_FEATURES)} FROM cust_features)
"""

UNUSABLE_MINORITY_VALUES = f"""
SELECT cust_no, feature,
       CASE WHEN value IS NULL THEN 'null'
            WHEN isnan(value) THEN 'nan'
            ELSE 'infinite' END AS problem
FROM (
    SELECT id AS cust_no, unnest({FEATURE_NAMES}) AS feature, unnest(features) AS value
    FROM {CUSTOMER_ROWS}
    WHERE label = 1
)
WHERE value IS NULL OR NOT isfinite(value)
"""

_MEASURES = ", ".join(FLOWER_MEASURES)
_NULLS_FIRST = ", ".join(f"{name} NULLS FIRST" for name in FLOWER_MEASURES)

KEYED_SPECIMENS = f"""
SELECT *, row_number() OVER (PARTITION BY {_MEASURES} ORDER BY row_id) AS copy_no
FROM (
    SELECT row_number() OVER (ORDER BY {_NULLS_FIRST}) AS row_id, {_MEASURES}
    FROM flower_measures
    WHERE is_target = 1
)
"""
