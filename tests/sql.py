"""Helpers to run DuckDB SQL on a data directory and compare a DataFrame with the result."""

import math
from pathlib import Path

import duckdb


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).arrow().read_all()


def records(sql, data_dir):
    return run_sql(sql, data_dir).to_pylist()


def sort_key(value):
    """Return a sort key under which null and NaN are orderable and each equals itself."""
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(sort_key, value))
    if value is None:
        return 0, 0
    return (1, 0) if isinstance(value, float) and math.isnan(value) else (2, value)


def multiset(rows):
    return sorted(map(sort_key, rows))


def same_value(found, wanted):
    """Compare two values, with a tolerance for floats because summation order affects rounding."""
    if isinstance(found, float) and isinstance(wanted, float) and math.isfinite(wanted):
        return math.isclose(found, wanted, rel_tol=1e-11)
    return sort_key(found) == sort_key(wanted)


def assert_equals_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    actual_rows = sorted(map(tuple, df.collect()), key=sort_key)
    expected_rows = sorted(
        (tuple(row.values()) for row in expected.to_pylist()), key=sort_key
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(same_value, row, expected_row)), (row, expected_row)
