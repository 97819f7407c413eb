"""Helpers for comparing results with each other or with DuckDB, ignoring row order."""

import math

import duckdb

from forgepulse.sources.datasets import TABLE_SCHEMAS, table_path


def rows(result, *columns):
    """Collect a DataFrame's rows as tuples, sorted by their non-float values."""
    return sort_rows(
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    )


def values(result, column):
    return [row[0] for row in rows(result, column)]


def sort_rows(tuples):
    def sort_key(row):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return [
            (value is None, type(value).__name__, value) for value in non_float_values
        ]

    return sorted(tuples, key=sort_key)


def run_sql(data_dir, sql):
    """Run `sql` against a dataset in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(rows(result), expected)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for got, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert got == wanted or all(map(_same_value, got, wanted)), f"{got} != {wanted}"


def _same_value(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def get_physical_plan(result):
    """Return the physical plan, which is the final executed plan after an action on `result`."""
    return result._jdf.queryExecution().executedPlan().toString()
