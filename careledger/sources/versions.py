"""Versioned job outputs that a rerun supersedes without overwriting any files.

Each write goes to a new numbered folder and is committed by creating a marker file. Readers use the
latest committed version, so they never see partial output, a failed run leaves the last successful
version in place, and no job has to delete files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

from careledger.sources import files
from careledger.workspace import new_scratch_path

_COMMIT_MARKER = "_COMPLETE"
_METADATA_FILE = "_NOTE.json"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Ten years of monthly partitions. Beyond this, a task falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 120


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned output, with each version in a ``vNUMBER-ATTEMPT`` folder under ``path``."""

    spark: SparkSession
    path: str

    def versions(self) -> dict[int, str]:
        """Return the committed version folders keyed by version number, oldest first."""
        folders = map(
            dirname,
            files.glob_paths(self.spark, self.path, f"v[0-9]*-*/{_COMMIT_MARKER}"),
        )
        return dict(sorted((int(basename(f)[1:].split("-")[0]), f) for f in folders))

    def has(self, version: int) -> bool:
        """Return whether the given version is committed, without inspecting other versions."""
        return bool(
            files.glob_paths(
                self.spark, self.path, f"v{version:06d}-*/{_COMMIT_MARKER}"
            )
        )

    def current(self) -> str:
        """Return the folder of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet")
        return versions[max(versions)]

    def current_partitions(self, pattern: str) -> dict[str, str]:
        """Return the latest folder per partition value when versions replace only some partitions.

        ``pattern`` matches the partition folders within a version, such as ``month=*``.
        """
        return {
            basename(folder).split("=", 1)[1]: folder
            for version_folder in self.versions().values()
            for folder in files.glob_paths(self.spark, version_folder, pattern)
        }

    def note(self, folder: str | None = None) -> dict:
        """Read a version's metadata (the latest by default), or an empty dict if it has none."""
        folders = [folder] if folder else list(self.versions().values())
        has_metadata = folders and files.exists(
            self.spark, f"{folders[-1]}/{_METADATA_FILE}"
        )
        return (
            files.read_json(self.spark, f"{folders[-1]}/{_METADATA_FILE}")
            if has_metadata
            else {}
        )

    def leave_note(self, folder: str, **metadata) -> None:
        """Store metadata with an in-progress version for the next run to read."""
        files.write_json(self.spark, f"{folder}/{_METADATA_FILE}", metadata)

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a folder to write to, and commit it as a version if the block succeeds."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        folder = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        yield folder
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")


def get_job_output(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> VersionedFolder:
    """Return the job's output folder under ``output_dir``, or a new scratch folder if unset."""
    path = (
        f"{str(output_dir).rstrip('/')}/{job_name}"
        if output_dir
        else new_scratch_path(spark, job_name)
    )
    return VersionedFolder(spark, path)


def write_without_shuffle(rows: DataFrame, path: str, partition_by: str) -> None:
    """Write a new Parquet table partitioned by a low-cardinality column, such as month.

    Each task keeps one file open per partition, so the rows are neither shuffled nor sorted.
    """
    with unsorted_writes(rows.sparkSession):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers: tasks keep a file open per partition and don't sort."""
    conf = spark.conf
    previous_limit = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, int(previous_limit) or _MAX_OPEN_FILES)
    try:
        yield
    finally:
        conf.set(_OPEN_FILES_SETTING, previous_limit)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
