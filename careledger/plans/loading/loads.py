"""Entry points for loading the whole warehouse or individual tables.

:func:`load_deliveries` is the production entry point. Those with a ``data_dir`` read both the
stored tables and the deliveries from it, and load into a branch at ``output_dir``, leaving the
source unmodified. Deliveries are a ``load_lines`` table, or CSV files such as ``17/claims.csv``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careledger.operators.joins import union_by_name
from careledger.plans.loading.loader import (
    LoadPolicy,
    LoadReport,
    load,
    build_load_batch,
)
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    LOAD_LINES,
    OCCUPATIONS,
    PRIMARY_CARE,
    PROCEDURES,
    ROSTER,
    RULES,
    SHORT_NAMES,
    WAREHOUSE_TABLES,
    Table,
)
from careledger.sources.csv_files import read_lines
from careledger.sources.warehouse import Warehouse
from careledger.workspace import scratch_space


def load_folder(
    warehouse: Warehouse,
    input_dir: str,
    tables: Sequence[Table] = WAREHOUSE_TABLES,
    policy: LoadPolicy = LoadPolicy(),
) -> LoadReport:
    """Load the files in ``input_dir`` named after one of ``tables`` and return the load report."""
    with scratch_space(warehouse.spark):
        lines = read_lines(warehouse.spark, input_dir, LOAD_LINES)
        return load(warehouse, build_load_batch(lines, tables), policy)


def load_deliveries(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    policy: LoadPolicy = LoadPolicy(),
) -> LoadReport:
    """Load all valid files, then raise ``FilesRefused`` if any file was not loaded."""
    report = load_folder(
        Warehouse.existing(spark, warehouse_dir), input_dir, policy=policy
    )
    report.raise_if_refused()
    return report


def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all eight tables and return one row per file.

    Each delivery stops at its first rejected file.
    """
    return load_folder(Warehouse.branch(spark, data_dir, output_dir), data_dir).files


def load_reference_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new codes into the two catalogues, the short names and the primary-care list.

    Each file is accepted or rejected independently. Returns the inserted rows of all four tables.
    """
    tables = (OCCUPATIONS, PROCEDURES, SHORT_NAMES, PRIMARY_CARE)
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    report = load_folder(warehouse, data_dir, tables, LoadPolicy(stop_at_refusal=False))

    def select_inserted_rows(table: Table) -> DataFrame:
        code_col, label_col, *other_cols = table.data_columns
        return _read_inserted_rows(warehouse, report, table).selectExpr(
            f"'{table.name}' AS table_name",
            "id",
            f"{code_col} AS code",
            f"{label_col} AS label",
            *other_cols,
        )

    return union_by_name(map(select_inserted_rows, tables))


def load_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new facility snapshots and return the inserted rows."""
    return _load_table(spark, data_dir, output_dir, FACILITIES)


def load_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rules for pairs that have none yet and return the inserted rows."""
    return _load_table(spark, data_dir, output_dir, RULES)


def load_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append staff rosters that pass the orphan check and return the inserted rows."""
    return _load_table(spark, data_dir, output_dir, ROSTER)


def load_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append claims that pass the orphan check and return the inserted rows."""
    return _load_table(spark, data_dir, output_dir, CLAIMS)


def _load_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    return _read_inserted_rows(
        warehouse, load_folder(warehouse, data_dir, [table]), table
    )


def _read_inserted_rows(
    warehouse: Warehouse, report: LoadReport, table: Table
) -> DataFrame:
    return warehouse.read_appended(table).filter(f"id > {report.last_old_ids[table]:d}")
