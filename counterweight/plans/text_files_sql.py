"""DuckDB SQL for the minority points loaded from text files."""

from counterweight.plans.inputs_sql import (
    EXPORT_NUMBERS,
    HAS_FINITE_FEATURES,
    WIDE_ROWS,
    vector,
)
from counterweight.sources.tables import CUSTOMER_FEATURES

EXPORTED_POINTS = f"""
SELECT line_id, is_target AS label, {vector(CUSTOMER_FEATURES)} AS features
FROM {EXPORT_NUMBERS}
WHERE label = 1 AND {HAS_FINITE_FEATURES}
"""

WIDE_POINTS = f"SELECT id AS line_id, label, features FROM {WIDE_ROWS} WHERE label = 1"
