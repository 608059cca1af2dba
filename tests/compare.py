"""Helpers for comparing results regardless of row order."""

import os
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest

from race_lake.sources.tables import INPUT_SCHEMAS, table_path


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = table_path(data_dir, table_name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table()


def to_arrow_table(data):
    return data if isinstance(data, pa.Table) else data.toArrow()


def to_sorted_tuples(data):
    """Convert a DataFrame or Arrow table to sorted tuples, with timestamps as epoch seconds."""
    columns = [
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in to_arrow_table(data).columns
    ]

    def sort_key(row):
        return [
            (
                value is not None,
                round(value, 6) if isinstance(value, float) else _to_sortable(value),
            )
            for value in row
        ]

    return sorted(zip(*columns), key=sort_key)


def assert_same_rows(actual, expected):
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def _to_sortable(value):
    return repr(value) if isinstance(value, (dict, list)) else value
