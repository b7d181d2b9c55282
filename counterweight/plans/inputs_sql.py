"""DuckDB SQL for each table's labelled rows and for brute-force k-NN search."""

from __future__ import annotations

from collections.abc import Sequence

from counterweight.sources.tables import (
    CONTACT_FEATURES,
    CUSTOMER_FEATURES,
    EXPORT_COLUMNS,
)

HAS_FINITE_FEATURES = (
    "len(list_filter(features, lambda x: isfinite(x))) = len(features)"
)
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
FEATURE_NAMES = str(list(CUSTOMER_FEATURES))


def vector(columns: Sequence[str]) -> str:
    """Build SQL that combines ``columns`` into a list of doubles."""
    return f"[{', '.join(f'{name}::DOUBLE' for name in columns)}]"


def parse_number_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to a double, or NULL if it is not a finite ASCII decimal."""
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) AND isfinite({value}) THEN {value} END"


def knn_sql(
    query_points: str, points: str, k: str = "3", condition: str = "p.id <> n.id"
) -> str:
    """Build SQL that joins each query point ``p`` to its k nearest points ``n``.

    Only pairs that satisfy the join ``condition`` are considered.
    """
    distance = "list_distance(p.features, n.features)"
    return f"""(
        WITH probes AS MATERIALIZED (FROM {query_points}), points AS MATERIALIZED (FROM {points})
        SELECT p.*, n.id AS neighbor_id, n.label AS neighbor_label, n.features AS neighbor_features,
               {distance} AS distance,
               row_number() OVER (PARTITION BY p.id ORDER BY {distance}, n.id)::INT AS neighbor_rank
        FROM probes p JOIN points n ON {condition}
        QUALIFY neighbor_rank <= {k}
    )"""


def _parse_export_column_sql(name: str) -> str:
    field = f"fields[{EXPORT_COLUMNS.index(name) + 1}]"
    return f"{parse_number_sql(field)} AS {name}"


CUSTOMER_ROWS = f"""(
    SELECT cust_no AS id, is_target AS label, {vector(CUSTOMER_FEATURES)} AS features
    FROM cust_features
)"""
CUSTOMER_POINTS = f"(FROM {CUSTOMER_ROWS} WHERE label = 1 AND {HAS_FINITE_FEATURES})"
CUSTOMER_PAIRS = knn_sql(CUSTOMER_POINTS, CUSTOMER_POINTS)

CONTACT_ROWS = f"""(
    SELECT DISTINCT ON (contact_id)
           contact_id AS id, is_target AS label, {vector(CONTACT_FEATURES)} AS features,
           campaign_id, cust_no, contacted_at, logged_at
    FROM campaign_contacts
)"""
CONTACT_POINTS = f"(FROM {CONTACT_ROWS} WHERE label = 1 AND {HAS_FINITE_FEATURES})"

CLASS_COUNTS = """
    count(*) FILTER (label = 1) AS n_minority,
    count(*) FILTER (label IS DISTINCT FROM 1) AS n_other,
    n_minority / nullif(n_other, 0) AS ratio,
    10 * n_minority < 3 * n_other AS gate_open
"""
CREATION_FACTOR = "ceil((n_other - n_minority) / nullif(n_minority, 0))::BIGINT"

EXPORT_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',( *(?:"[^"]*"?)*[^,]*)', 1),
        lambda field: CASE WHEN trim(field, ' ') LIKE '"%'
            THEN trim(replace(regexp_replace(trim(field, ' '), '^"|"$', '', 'g'), '""', '"'), ' ')
            ELSE trim(field, ' ') END
    ) AS fields
    FROM cust_csv_lines
)"""
EXPORT_RECORDS = f"(FROM {EXPORT_LINES} WHERE line_no > 1 AND line_text <> '')"
EXPORT_NUMBERS = f"""(
    SELECT line_id,
           {", ".join(map(_parse_export_column_sql, EXPORT_COLUMNS))}
    FROM {EXPORT_RECORDS}
)"""

WIDE_ROWS = f"""(
    SELECT line_id AS id, features[1] AS label, features[2:] AS features
    FROM (
        SELECT line_id,
               [{parse_number_sql("word")} FOR word IN string_split(line_text, ' ') IF word <> ''] AS features
        FROM wide_lines
    )
    WHERE len(features) = 55 AND {HAS_FINITE_FEATURES}
)"""
