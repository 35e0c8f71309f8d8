"""Read tables from a data folder with one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from careledger.schema import Table

Tables = Mapping[Table, DataFrame]
"""Input type for jobs that read multiple tables: a :class:`DataFolder` or a plain dictionary."""


def table_path(folder: str, table: Table) -> str:
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema and column order, without schema inference."""
    df = spark.read.schema(table.schema).parquet(table_path(folder, table))
    return df.selectExpr(*table.columns) if table.is_monthly else df


class DataFolder(dict):
    """The tables in a data folder, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark = spark
        self._folder = folder

    def __missing__(self, table: Table) -> DataFrame:
        return self.setdefault(table, read_table(self._spark, self._folder, table))
