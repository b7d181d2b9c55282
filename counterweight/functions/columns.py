"""Helpers for referencing and evaluating columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, allowing for dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every downstream filter that references it. It
    cannot push a filter below a generator, so expensive parsing runs only once per row.
    """
    return explode(array(value))
