"""Initialise a warehouse from historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.measures import row_count
from careledger.functions.months import month_label, month_start
from careledger.operators.joins import union_by_name, anti_join
from careledger.schema import CLAIMS, WAREHOUSE_TABLES, Table
from careledger.sources.tables import DataFolder, Tables
from careledger.sources.warehouse import Warehouse
from careledger.workspace import new_scratch_path


def migrate_history(warehouse: Warehouse, source_tables: Tables) -> None:
    """Create the eight warehouse tables and copy the source rows whose ids are not yet present.

    The migration is idempotent: a rerun or retry adds only missing rows. A null in a required
    column fails that table's write without leaving partial output.
    """

    def migrate_table(table: Table, df: DataFrame) -> None:
        if warehouse.has_files(table):
            df = anti_join(df, warehouse.read(table), ["id"])
            if df.isEmpty():
                return
        warehouse.append(table, _enforce_not_null(df, table))
        warehouse.declare(table)

    run_concurrently(
        warehouse.spark,
        [partial(migrate_table, t, source_tables[t]) for t in WAREHOUSE_TABLES],
    )


def summarize_tables(
    warehouse: Warehouse,
    get_columns: Callable[[Table], Sequence[str | Column]],
    aggregations: Sequence[Column],
) -> DataFrame:
    """Aggregate each table's selected columns by month, using ``all`` for non-monthly tables."""
    all_rows = union_by_name(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            (month_start() if table.is_monthly else F.lit(None).cast("date")).alias(
                "month"
            ),
            *get_columns(table),
        )
        for table in WAREHOUSE_TABLES
    )
    summary = all_rows.groupBy("table_name", "month").agg(
        row_count("n_rows"), *aggregations
    )
    return summary.withColumn("month", F.coalesce(month_label("month"), F.lit("all")))


def create_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a warehouse at ``output_dir`` from the stored tables and return summary statistics."""
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    migrate_history(warehouse, DataFolder(spark, data_dir))
    return summarize_tables(
        warehouse,
        lambda table: ["id", "is_glosada"] if table == CLAIMS else ["id"],
        [
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(F.col("is_glosada").cast("int")).alias("n_denied"),
        ],
    )


def _enforce_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Add null checks that run in the same pass as the write, since Parquet ignores NOT NULL."""
    return df.withColumns(
        {
            field.name: F.coalesce(
                field.name,
                F.raise_error(f"{table.name}.{field.name} is required but null"),
            )
            for field in table.fields
            if field.required
        }
    )
