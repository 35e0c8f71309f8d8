"""Parse delivered CSV files into typed rows and find the values that violate the table schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.parsing import iso_date, leading_integer, plain_money
from careledger.functions.status import status_or_empty
from careledger.operators.costly import with_columns_once
from careledger.schema import DATE, INTEGER, LOAD_LINES, MONEY, TEXT, Field, Table
from careledger.sources.csv_files import read_lines
from careledger.sources.csv_lines import parse_cells_to_columns, parse_cells_to_map

FILE_KEY = ("delivery_id", "target")
ARRIVAL_ORDER = ("delivery_id", "line_no")

_PARSERS = {DATE: iso_date, INTEGER: leading_integer, MONEY: plain_money}


def filter_by_target(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Filter raw lines or parsed rows to those whose ``target`` is one of ``tables``."""
    return lines.filter(_in_list_sql("target", [table.name for table in tables]))


def parse_typed_rows(
    lines: DataFrame, tables: Sequence[Table], headers: DataFrame | None = None
) -> DataFrame:
    """Parse the data rows of all files for ``tables`` in a single pass.

    The result has the union of the tables' columns; a column is null where the row's target table
    lacks it. ``raw_NAME`` keeps the text of a value that failed to parse. ``is_well_typed`` is true
    if all values parsed and no required value is missing. A null status becomes an empty string.
    """
    fields = _get_fields_by_name(tables)
    columns = {
        name: F.expr(f"IF({_column_applies_sql(tables, name)}, '{name}', NULL)")
        for name in fields
    }
    raw_df = parse_cells_to_columns(
        filter_by_target(lines, tables), FILE_KEY, columns, headers
    )

    raw_names = {
        name: f"raw_{name}" for name, field in fields.items() if field.type != TEXT
    }
    typed_df = raw_df.withColumnsRenamed(raw_names)
    if raw_names:
        parsed_cols = {
            name: _PARSERS[fields[name].type](F.col(raw_name))
            for name, raw_name in raw_names.items()
        }
        typed_df = with_columns_once(typed_df, parsed_cols)
    cleaned_cols = {
        raw_name: F.expr(f"IF({name} IS NULL, {raw_name}, NULL)")
        for name, raw_name in raw_names.items()
    }
    if "situacao" in fields:
        cleaned_cols["situacao"] = F.when(
            F.expr(_column_applies_sql(tables, "situacao")), status_or_empty()
        )
    violations_sql = ", ".join(
        _type_violation_sql(tables, field) for field in fields.values()
    )
    return typed_df.withColumns(
        {**cleaned_cols, "is_well_typed": F.expr(f"coalesce({violations_sql}) IS NULL")}
    )


def parse_valid_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Return one table's delivered rows that pass type validation, with their arrival order."""
    rows = parse_typed_rows(lines, [table]).filter("is_well_typed")
    return rows.selectExpr(*ARRIVAL_ORDER, *table.data_columns)


def find_type_violations(rows: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return one row per ``missing`` or ``unreadable`` value in :func:`parse_typed_rows` output."""
    checks = [
        (
            name,
            _type_violation_sql(tables, field),
            "NULL" if field.type == TEXT else f"raw_{name}",
        )
        for name, field in _get_fields_by_name(tables).items()
    ]
    return _explode_violations(rows.filter("NOT is_well_typed"), checks)


def find_label_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per ``not_allowed`` label in :func:`parse_typed_rows` output."""
    checks = [
        (
            f.name,
            f"IF(NOT {_in_list_sql(f.name, f.labels)}, 'not_allowed', NULL)",
            f.name,
        )
        for f in table.fields
        if f.labels
    ]
    return _explode_violations(filter_by_target(rows, [table]), checks)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each delivered data row as a map from header name to text, in any column order."""
    return parse_cells_to_map(read_lines(spark, data_dir, LOAD_LINES), FILE_KEY)


def _get_fields_by_name(tables: Sequence[Table]) -> dict[str, Field]:
    """Index the tables' data fields by name. A given name has the same type in every table."""
    return {field.name: field for table in tables for field in table.data_fields}


def _in_list_sql(column: str, values: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


def _column_applies_sql(
    tables: Sequence[Table], column: str, required: bool = False
) -> str:
    """Build a SQL predicate that is true if the row's target table has the column.

    With ``required``, the column must also be mandatory in that table.
    """
    table_names = [
        table.name
        for table in tables
        if any(f.name == column and (f.required or not required) for f in table.fields)
    ]
    if 0 < len(table_names) < len(tables):
        return _in_list_sql("target", table_names)
    return "TRUE" if table_names else "FALSE"


def _type_violation_sql(tables: Sequence[Table], field: Field) -> str:
    """Build a SQL expression that gives the field's violation type, or null if it is valid."""
    has_raw_value = "FALSE" if field.type == TEXT else f"raw_{field.name} IS NOT NULL"
    return f"""CASE
        WHEN {field.name} IS NOT NULL THEN NULL
        WHEN {has_raw_value} THEN 'unreadable'
        WHEN {_column_applies_sql(tables, field.name, required=True)} THEN 'missing'
    END"""


def _explode_violations(
    rows: DataFrame, checks: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Return one row per violation. Each check is (column name, problem SQL, raw value SQL)."""
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {problem_sql} AS problem, string({value_sql}) AS raw_value)"
        for name, problem_sql, value_sql in checks
    )
    violations_sql = (
        f"inline(filter(array({structs_sql}), cell -> cell.problem IS NOT NULL))"
    )
    return rows.selectExpr(*FILE_KEY, "line_no", "line", violations_sql)
