"""Warehouse storage: eight Parquet tables in a single data folder."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.status import is_denied
from careledger.operators.joins import union_by_name
from careledger.schema import CLAIMS, WAREHOUSE_TABLES, Table
from careledger.sources import files
from careledger.sources.pruning import filter_by_months
from careledger.sources.tables import Tables, read_table, table_path
from careledger.sources.versions import VersionedFolder
from careledger.workspace import new_scratch_path

# A write commits every finished task it finds under its attempt id, which defaults to 0. Using a
# unique attempt id prevents it from also committing orphaned files from a killed write.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"

# Marks a table as replaced, so that a branch no longer inherits rows from its base.
_REPLACED_MARKER = "_REPLACED"


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables at ``location``. Only one job may write to a warehouse at a time.

    If ``base`` is set, the warehouse is a zero-copy branch: it inherits the base's rows and stores
    its own appends separately. The base is never modified.
    """

    spark: SparkSession
    location: str
    base: str | None = None

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open an existing warehouse. Raises on missing tables so a typo can't create a new one."""
        warehouse = cls(spark, location)
        for table in WAREHOUSE_TABLES:
            warehouse._install_edition(table)
        missing_tables = [
            table.name for table in WAREHOUSE_TABLES if not warehouse.has_files(table)
        ]
        if missing_tables:
            raise FileNotFoundError(
                f"{location} is not a warehouse: no {', '.join(missing_tables)}"
            )
        return warehouse

    @classmethod
    def branch(
        cls, spark: SparkSession, base: str, location: str | None = None
    ) -> Warehouse:
        """Return a branch of ``base`` at ``location``, which defaults to a new scratch path."""
        if location and files.qualify_path(spark, location) == files.qualify_path(
            spark, base
        ):
            raise ValueError(f"A branch needs a location other than its base, {base}")
        return cls(spark, location or new_scratch_path(spark, "warehouse"), base)

    def read(self, table: Table, months: Sequence[date] | None = None) -> DataFrame:
        """Read the table's current rows. Monthly tables are filtered to ``months``, if given."""
        inherits_base = self.base and not files.exists(
            self.spark, f"{self.path(table)}/{_REPLACED_MARKER}"
        )
        base_dfs = [read_table(self.spark, self.base, table)] if inherits_base else []
        rows = self._combine(table, [*base_dfs, *self._own_rows(table)])
        return (
            filter_by_months(rows, months)
            if table.is_monthly and months is not None
            else rows
        )

    def tables(self) -> Tables:
        """Read the current state of all eight tables."""
        return {table: self.read(table) for table in WAREHOUSE_TABLES}

    def read_appended(self, table: Table) -> DataFrame:
        """Read only the rows stored at this location, excluding any inherited from the base."""
        return self._combine(table, self._own_rows(table))

    def last_id(self, table: Table) -> int:
        """Return the maximum id in the table, or 0 if it has no positive ids.

        The result is saved as a high-water mark in the name of an empty file. The next call only
        looks for ids above that mark, so Parquet statistics skip all but the newly appended rows.
        """
        marker_dir = f"{self.location}/_last_ids/{table.name}"
        marker_names = map(basename, files.glob_paths(self.spark, marker_dir, "[0-9]*"))
        high_water_mark = max(map(int, marker_names), default=0)
        new_max_id = (
            self.read(table)
            .filter(F.col("id") > high_water_mark)
            .agg(F.max("id"))
            .first()[0]
        )
        if new_max_id:
            files.touch(self.spark, f"{marker_dir}/{new_max_id}")
        return new_max_id or high_water_mark

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows that already have ids, adding the denial flag to claims.

        Rebalancing produces one file for a small month and many for a large one. Sorting by key
        clusters each facility's rows so that Parquet statistics can skip other facilities.
        """
        partition_cols = ["competencia"] if table.is_monthly else []
        sort_cols = dict.fromkeys([*partition_cols, *table.key])
        rebalanced_df = _to_storage_schema(table, rows).hint(
            "rebalance", *partition_cols
        )
        writer = rebalanced_df.sortWithinPartitions(*sort_cols).write
        writer.option(_ATTEMPT_OPTION, secrets.randbelow(2**31))
        writer.parquet(self.path(table), mode="append", partitionBy=partition_cols)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace the entire contents of a non-monthly table.

        The new version is written in full and then swapped with the old one, which is archived in
        ``_editions``. If the job stops after the write, :meth:`existing` completes a partial swap.
        """
        with self._editions(table).new_version() as version_folder:
            _to_storage_schema(table, rows).hint("rebalance").write.parquet(
                f"{version_folder}/next"
            )
            files.touch(self.spark, f"{version_folder}/next/{_REPLACED_MARKER}")
        if files.exists(self.spark, self.path(table)):
            files.move(self.spark, self.path(table), f"{version_folder}/previous")
        self._install_edition(table)

    def declare(self, table: Table) -> None:
        """Write an empty Parquet file if the table has no files, so readers can infer its schema."""
        if not self.has_files(table):
            self._empty(table).write.parquet(self.path(table), mode="append")

    def has_files(self, table: Table) -> bool:
        return bool(files.glob_paths(self.spark, self.path(table), "[^_.]*"))

    def path(self, table: Table) -> str:
        return table_path(self.location, table)

    def _editions(self, table: Table) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.location}/_editions/{table.name}")

    def _install_edition(self, table: Table) -> None:
        table_versions = self._editions(table)
        if not files.exists(self.spark, self.path(table)) and table_versions.versions():
            files.move(self.spark, f"{table_versions.current()}/next", self.path(table))

    def _own_rows(self, table: Table) -> list[DataFrame]:
        table_exists = files.exists(self.spark, self.path(table))
        return [read_table(self.spark, self.location, table)] if table_exists else []

    def _combine(self, table: Table, dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            _to_storage_schema(table, union_by_name(dfs)) if dfs else self._empty(table)
        )

    def _empty(self, table: Table) -> DataFrame:
        null_columns = (
            F.lit(None).cast(field.type).alias(field.name) for field in table.fields
        )
        return _to_storage_schema(table, self.spark.range(0).select(*null_columns))


def _to_storage_schema(table: Table, rows: DataFrame) -> DataFrame:
    projected_df = rows.selectExpr(*table.columns)
    return (
        projected_df.withColumn("is_glosada", is_denied())
        if table == CLAIMS
        else projected_df
    )
