"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from payrisk.sources.schemas import SCHEMAS
from payrisk.sources.tables import table_path


def run_sql(sql, data_dir):
    """Run a query in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{parquet_path}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual_df, sql, data_dir):
    """Assert that a DataFrame has the same column names, column order, types and rows as the SQL result."""
    assert_same_table(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual_df, expected_df):
    """Assert that two DataFrames have the same column names, column order, types and rows."""
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(actual, expected):
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"found and expected {mismatches} in {actual_row}"


def _column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table):
    # Sums of doubles are subject to rounding error, so use those columns only as tie-breakers.
    sort_fields = sorted(table.schema, key=lambda field: str(field.type) == "double")
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
