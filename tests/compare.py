"""Helpers to compare results regardless of row order and to run the queries' SQL statements."""

import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapehouse.plans.sql import read_statement


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def run_named_statement(data_dir: str, name: str) -> pa.Table:
    """Run the SQL statement with the given name."""
    return run_sql(data_dir, read_statement(name))


def _sort_key(row: tuple) -> tuple:
    def normalise(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return value.normalize() if isinstance(value, Decimal) else value

    exact_values = [
        str(None if isinstance(value, float) else normalise(value)) for value in row
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
            or str(actual) == str(expected) == "nan"
        )
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a tolerance."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key) for table in tables
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
