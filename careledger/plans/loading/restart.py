"""Simulate failure recovery: inject two failures into the load, then rerun it to completion."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.measures import sum_columns
from careledger.plans.loading.creation import summarize_tables
from careledger.plans.loading.loader import load, build_load_batch
from careledger.schema import CLAIMS, FACILITIES, LOAD_LINES, WAREHOUSE_TABLES, Table
from careledger.sources.csv_files import read_lines
from careledger.sources.warehouse import Warehouse
from careledger.workspace import stage_as_parquet


class SimulatedLoadFailure(Exception):
    """A failure injected deliberately to interrupt a load."""


class FailAfterFacilitiesWarehouse(Warehouse):
    """A warehouse that fails writes to every table after facilities in load order."""

    def append(self, table: Table, rows: DataFrame) -> None:
        if WAREHOUSE_TABLES.index(table) > WAREHOUSE_TABLES.index(FACILITIES):
            raise SimulatedLoadFailure(f"stopped before {table.name}")
        super().append(table, rows)


class PartialClaimsWriteWarehouse(Warehouse):
    """A warehouse that fails after writing half of the new claims, simulating a partial commit."""

    def append(self, table: Table, rows: DataFrame) -> None:
        if table == CLAIMS:
            super().append(
                table, rows.filter(F.col("id") < rows.agg(F.avg("id")).scalar())
            )
            raise SimulatedLoadFailure("stopped within claims")
        super().append(table, rows)


def load_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full load with two injected failures, and summarize the resulting tables.

    Each attempt relies only on persisted state: the parsed input and the tables written so far.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    batch = build_load_batch(read_lines(spark, data_dir, LOAD_LINES))
    # Schema violations depend only on the input, so compute them once for all attempts.
    batch = replace(
        batch, bad_cells=stage_as_parquet(batch.bad_cells.hint("rebalance"))
    )
    base_max_ids = _get_base_max_ids(warehouse)
    for failing_warehouse_cls in (
        FailAfterFacilitiesWarehouse,
        PartialClaimsWriteWarehouse,
    ):
        with suppress(SimulatedLoadFailure):
            load(failing_warehouse_cls(spark, warehouse.location, data_dir), batch)
    load(warehouse, batch)

    def get_summary_columns(table: Table) -> list:
        is_new = F.coalesce(F.col("id") > base_max_ids[table], F.lit(True)).alias(
            "is_new"
        )
        return ["id", is_new, "qtd_aprovada"] if table == CLAIMS else ["id", is_new]

    measures = [
        F.count_distinct("id").alias("n_ids"),
        F.count_if("is_new").alias("n_new"),
    ]
    return summarize_tables(
        warehouse, get_summary_columns, [*measures, *sum_columns("qtd_aprovada")]
    )


def _get_base_max_ids(branch: Warehouse) -> dict[Table, int]:
    """Return the maximum id of each table in the branch's base.

    An empty branch is queried directly because it caches the ids, so its loads avoid rescanning.
    """
    if any(map(branch.has_files, WAREHOUSE_TABLES)):
        branch = Warehouse.branch(branch.spark, branch.base)
    return {table: branch.last_id(table) for table in WAREHOUSE_TABLES}
