"""Build a copy of the warehouse that satisfies all unique key, foreign key and label constraints.

Parquet enforces no constraints, so historical data contains some violations. Each row is assigned
the first outcome that applies:

* ``duplicate``: a row with a lower id has the same natural key, treating a null status as empty;
* ``invalid``: a rule's kind or level is not an allowed label;
* ``unknown_code``: its procedure or occupation is missing from the catalogue;
* ``orphan``: its facility has no snapshot at or before its month;
* ``kept``.

If a kept row's month has no snapshot, the latest earlier one is forward-filled as ``added``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.logic import any_of
from careledger.functions.status import status_or_empty
from careledger.operators.asof import asof_join
from careledger.operators.ids import with_new_ids
from careledger.operators.joins import (
    with_membership_flag,
    lookup_join,
    union_by_name,
    anti_join,
)
from careledger.plans.quality.stored import foreign_key_violations, stored_key_conflicts
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_DETAIL_COLUMNS,
    FACILITY_MONTH_KEY,
    WAREHOUSE_TABLES,
    Table,
    get_child_tables,
)
from careledger.sources.tables import DataFolder, Tables
from careledger.sources.versions import get_job_output, write_table
from careledger.sources.warehouse import Warehouse
from careledger.workspace import scratch_space, stage_as_parquet


def repair(tables: Tables, copy: Warehouse) -> DataFrame:
    """Write the repaired tables to the empty ``copy``, validate them, and return the outcomes.

    Rejected rows are written to ``quarantine/TABLE`` in the copy, with all columns and the outcome.
    """
    with scratch_space(copy.spark):
        copy_tasks = [
            partial(_copy_valid_rows, tables, table, copy) for table in WAREHOUSE_TABLES
        ]
        outcomes = [
            *run_concurrently(copy.spark, copy_tasks),
            _backfill_snapshots(tables, copy),
        ]
    validate(copy)
    return union_by_name(outcomes).select(
        "table_name", "source_id", *FACILITY_MONTH_KEY, "outcome"
    )


def validate(warehouse: Warehouse) -> None:
    """Raise ``ValueError`` on duplicate keys, foreign key violations or invalid labels."""
    spark = warehouse.spark
    folder = warehouse.location
    violations = {
        "keys": stored_key_conflicts(spark, folder),
        "references": foreign_key_violations(spark, folder),
        "labels": union_by_name(
            warehouse.read(table).filter(has_invalid_label(table)).select("id")
            for table in WAREHOUSE_TABLES
        ),
    }
    check_results = run_concurrently(spark, (df.isEmpty for df in violations.values()))
    if failed_checks := [
        name for name, passed in zip(violations, check_results) if not passed
    ]:
        raise ValueError(
            f"The warehouse at {folder} has broken {' and '.join(failed_checks)}"
        )


def repair_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy without broken keys, references and labels; one outcome for every row."""
    with get_job_output(spark, output_dir, "repair_warehouse").new_version() as folder:
        return repair(DataFolder(spark, data_dir), Warehouse(spark, folder))


def _copy_valid_rows(tables: Tables, table: Table, copy: Warehouse) -> DataFrame:
    """Quarantine the rejected rows, copy the valid ones, and return each row's outcome.

    The few rejected rows are written first, so that the anti-join uses a table of known size.
    """
    rejected_rows = write_table(
        _find_rejected_rows(tables, table), f"{copy.location}/quarantine/{table.name}"
    )
    valid_rows = anti_join(tables[table], rejected_rows, ["id"])
    copy.append(
        table,
        (
            valid_rows.withColumn("situacao", status_or_empty())
            if table == CLAIMS
            else valid_rows
        ),
    )
    copy.declare(table)
    copied_rows = copy.read(table).withColumn("outcome", F.lit("kept"))
    return _to_outcome_rows(union_by_name([copied_rows, rejected_rows]), table)


def _find_rejected_rows(tables: Tables, table: Table) -> DataFrame:
    natural_key = F.struct(
        *(status_or_empty().alias(n) if n == "situacao" else n for n in table.key)
    )
    df = tables[table].withColumn("key", natural_key)
    id_ranges = df.groupBy("key").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    df = lookup_join(
        df, stage_as_parquet(id_ranges.filter("first_id < last_id")), ["key"]
    )

    outcome = F.when(F.expr("id > first_id"), "duplicate").when(
        has_invalid_label(table), "invalid"
    )
    for catalogue in (parent for parent in table.parents if parent != FACILITIES):
        df = with_membership_flag(
            df, tables[catalogue], catalogue.key, f"in_{catalogue.name}"
        )
        outcome = outcome.when(~F.col(f"in_{catalogue.name}"), "unknown_code")
    if FACILITIES in table.parents:
        first_month = F.min("competencia").alias("first_month")
        df = lookup_join(
            df, tables[FACILITIES].groupBy("cod_cnes").agg(first_month), ["cod_cnes"]
        )
        outcome = outcome.when(
            F.expr("first_month IS NULL OR competencia < first_month"), "orphan"
        )
    return df.select(*table.columns, outcome.alias("outcome")).filter(
        "outcome IS NOT NULL"
    )


def _backfill_snapshots(tables: Tables, copy: Warehouse) -> DataFrame:
    snapshots = copy.read(FACILITIES)
    referenced_keys = union_by_name(
        copy.read(child).select(*FACILITY_MONTH_KEY)
        for child in get_child_tables(FACILITIES)
    )
    missing_keys = anti_join(referenced_keys.distinct(), snapshots, FACILITY_MONTH_KEY)
    snapshot_columns = {
        "copied_id": F.col("id"),
        **{name: F.col(name) for name in FACILITY_DETAIL_COLUMNS},
    }
    forward_filled = asof_join(
        missing_keys, snapshots, ["cod_cnes"], "competencia", snapshot_columns
    )

    last_id = tables[FACILITIES].agg(F.max("id")).first()[0] or 0
    added_snapshots = write_table(
        with_new_ids(forward_filled, last_id), f"{copy.location}/added_snapshots"
    )
    copy.append(FACILITIES, added_snapshots)
    outcomes = added_snapshots.withColumns(
        {"id": F.col("copied_id"), "outcome": F.lit("added")}
    )
    return _to_outcome_rows(outcomes, FACILITIES)


def has_invalid_label(table: Table) -> Column:
    """Return a predicate that is true if any column holds a value outside its allowed labels."""
    conditions = (
        ~F.col(field.name).isin(*field.labels) for field in table.fields if field.labels
    )
    return any_of([F.lit(False), *conditions])


def _to_outcome_rows(df: DataFrame, table: Table) -> DataFrame:
    key_columns = (name for name in FACILITY_MONTH_KEY if name in table.columns)
    return df.selectExpr(
        f"'{table.name}' AS table_name", "id AS source_id", *key_columns, "outcome"
    )
