"""Helpers for running a job's SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from careledger.schema import (
    EXTRACT_LINES,
    LOAD_LINES,
    REPORT_LINES,
    RULE_DRAFTS,
    UNCHECKED_ROWS,
    WAREHOUSE_TABLES,
)
from careledger.sources.tables import table_path

ALL_TABLES = (
    *WAREHOUSE_TABLES,
    LOAD_LINES,
    EXTRACT_LINES,
    REPORT_LINES,
    RULE_DRAFTS,
    UNCHECKED_ROWS,
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            if os.path.exists(path := table_path(data_dir, table)):
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that schemas and rows match, including duplicates. Floats use a small tolerance."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        actual_schema == expected_schema
    ), f"\n{actual_schema} is not\n{expected_schema}"
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row} is not\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*map(_column_to_list, table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _column_to_list(column: pa.ChunkedArray) -> list:
    values = column.to_pylist()
    return list(map(sorted, values)) if pa.types.is_map(column.type) else values


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
