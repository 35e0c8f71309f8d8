"""The result of a cleaning step and its persistence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from careledger.concurrency import run_concurrently
from careledger.schema import Table
from careledger.sources.csv_files import write_load_file
from careledger.sources.versions import VersionedFolder


@dataclass(frozen=True)
class CleaningResult:
    """Load-ready ``rows`` for a table, and the ``dropped`` input rows, each with a ``reason``."""

    table: Table
    rows: DataFrame
    dropped: DataFrame

    def save(self, output: VersionedFolder, order_by: Sequence[str] = ()) -> None:
        """Write a new output version containing the load file and the ``quarantine`` table.

        Pass ``order_by`` if keys may be duplicated, because the loader keeps the first row per key.
        """
        sorted_rows = self.rows.orderBy(*order_by) if order_by else self.rows
        with output.new_version() as version_dir:
            write_tasks = [
                partial(write_load_file, sorted_rows, version_dir, self.table),
                partial(self.dropped.write.parquet, f"{version_dir}/quarantine"),
            ]
            run_concurrently(output.spark, write_tasks)
