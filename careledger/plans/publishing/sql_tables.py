"""Register the eight warehouse tables for SQL users with access to monetary columns.

A catalogue table would need every new month partition registered, and sessions would cache its file
listing. Each table is therefore exposed as a view that casts the stored files to the declared
schema. Spark resolves it on every query, and partition pruning and predicate pushdown still apply.
"""

from __future__ import annotations

import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.status import IS_DENIED_SQL
from careledger.operators.joins import union_by_name
from careledger.plans.publishing.sql_views import (
    VIEW_NAMES,
    validate_database_isolation,
    table_source_sql,
)
from careledger.schema import CLAIMS, WAREHOUSE_TABLES, Table
from careledger.sources import files
from careledger.workspace import new_scratch_path


def register(spark: SparkSession, folder: str, database: str) -> None:
    """Create or replace the eight table views in ``database``, which must not hold public views."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    validate_database_isolation(spark, database, VIEW_NAMES)
    location = files.qualify_path(spark, str(folder))
    statements = [
        f"CREATE OR REPLACE VIEW {database}.{table.name} AS {_build_table_query(location, table)}"
        for table in WAREHOUSE_TABLES
    ]
    run_concurrently(spark, (partial(spark.sql, statement) for statement in statements))


def profile_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return each registered column's type and its exact row, null and distinct value counts."""
    unpivoted = union_by_name(
        _unpivot_columns(spark.table(f"{database}.{t.name}"), t.name)
        for t in WAREHOUSE_TABLES
    )
    group_key = ["table_name", "column_name", "data_type"]
    return (
        unpivoted.groupBy(*group_key, "value")
        .agg(F.sum("n").alias("n"))
        .groupBy(*group_key)
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_nulls"),
            F.count("value").alias("n_distinct"),
        )
    )


def register_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register the eight tables as SQL views and profile them through those views.

    If ``database`` is omitted, one is created for ``data_dir`` in the shared scratch folder.
    """
    if database is None:
        database = f"warehouse_{zlib.crc32(files.qualify_path(spark, str(data_dir)).encode()):08x}"
        location = new_scratch_path(spark, database).replace("'", r"\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    register(spark, data_dir, database)
    return profile_tables(spark, database)


def _build_table_query(folder: str, table: Table) -> str:
    columns = [
        f"CAST({f.name} AS {f.type.simpleString()}) AS {f.name}" for f in table.fields
    ]
    denied_flag = [f"{IS_DENIED_SQL} AS is_glosada"] if table == CLAIMS else []
    return f"SELECT {', '.join(columns + denied_flag)} FROM {table_source_sql(folder, table)}"


def _unpivot_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-weight row per column so empty tables appear."""

    def unpivot(source: DataFrame, value_template: str, weight: int) -> DataFrame:
        structs = ", ".join(
            f"struct('{column}' AS column_name, '{data_type}' AS data_type,"
            f" string({value_template.format(column)}) AS value)"
            for column, data_type in df.dtypes
        )
        inline_expr = f"inline(array({structs}))"
        return source.selectExpr(
            f"'{table_name}' AS table_name", inline_expr, f"{weight} AS n"
        )

    return unpivot(df, "{}", 1).union(
        unpivot(df.sparkSession.sql("SELECT 1"), "NULL", 0)
    )
