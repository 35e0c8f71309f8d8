"""Exactly-once streaming sinks that commit one table version per micro-batch number.

Tables are partitioned, and each version has a manifest of the directories that make up each
partition. A micro-batch therefore reads and writes only the affected partitions, and the writer
never has to re-list the table's history.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.operators.dedup import last_per_key
from careledger.sources import files
from careledger.sources.versions import VersionedFolder, write_without_shuffle

COMPACTION_THRESHOLD = 16


class AppendTable:
    """An append sink partitioned by ``partition_col``, a non-null string or numeric expression.

    Compaction is tiered: once a partition has ``compact_every`` directories in one tier, they are
    merged into one directory in the next. Directory count and write amplification both grow only
    logarithmically.

    With ``rebalance=False`` micro-batches are written without a shuffle: each task adds a file to
    every partition it has rows for, and compaction merges those files later.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: Column | None = None,
        compact_every: int = COMPACTION_THRESHOLD,
        rebalance: bool = True,
    ):
        self._versions = VersionedFolder(spark, path)
        self._partition = (
            F.lit("all") if partition_col is None else partition_col.cast("string")
        )
        self._compact_every = compact_every
        self._rebalance = rebalance
        self._last_written: dict = {}

    def has(self, number: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._state_at(number).get("number", -1) >= number

    def append(
        self, df: DataFrame, number: int, replacing: Collection[str] = ()
    ) -> None:
        """Append a micro-batch, first truncating the partitions listed in ``replacing``."""
        if self.has(number):
            # Spark commits streaming state while computing the rows, so even a retry must evaluate them.
            df.write.format("noop").mode("append").save()
            return
        previous_partitions = self._state_at(number).get("partitions", {})
        partitions = {
            name: list(entries)
            for name, entries in previous_partitions.items()
            if name not in replacing
        }
        with self._versions.new_version(number) as version_dir:
            added_paths = self._write(df, version_dir, "added", self._rebalance)
            for name, path in added_paths.items():
                partitions.setdefault(name, []).append([0, path])
            self._compact(partitions, df.schema, version_dir)
            manifest = {"number": number, "schema": df.schema.jsonValue()}
            manifest |= {"partitions": partitions, "added": added_paths}
            self._versions.leave_note(version_dir, **manifest)
        self._last_written = manifest

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        manifest = self._current()
        stored_partitions = manifest["partitions"]
        names = (
            stored_partitions
            if partitions is None
            else stored_partitions.keys() & set(partitions)
        )
        paths = (path for name in names for _, path in stored_partitions[name])
        return self._merged(self._read(paths, StructType.fromJson(manifest["schema"])))

    def read_newest(self) -> tuple[DataFrame, list[str]]:
        """Return the rows of the latest micro-batch and the names of their partitions."""
        manifest = self._current()
        df = self._read(
            manifest["added"].values(), StructType.fromJson(manifest["schema"])
        )
        return df, list(manifest["added"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` would be written to."""
        return [name for (name,) in df.select(self._partition).distinct().collect()]

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _compact(
        self, partitions: dict[str, list], schema: StructType, version_dir: str
    ) -> None:
        threshold = self._compact_every
        paths_to_compact = []
        tiers = {}
        for name, entries in partitions.items():
            n_required = threshold
            while len(entries) >= n_required and entries[-n_required][0] == tiers.get(
                name, 0
            ):
                paths_to_compact += [path for _, path in entries[-n_required:]]
                del entries[-n_required:]
                tiers[name], n_required = tiers.get(name, 0) + 1, threshold - 1
        if paths_to_compact:
            compacted_paths = self._write(
                self._merged(self._read(paths_to_compact, schema)),
                version_dir,
                "merged",
            )
            for name, path in compacted_paths.items():
                partitions[name].append([tiers[name], path])

    def _write(
        self, df: DataFrame, version_dir: str, subdir: str, rebalance: bool = True
    ) -> dict[str, str]:
        """Write ``df`` and return each partition's new directory, relative to the table root."""
        output_df = df.withColumn("partition", self._partition)
        path = f"{version_dir}/{subdir}"
        if rebalance:
            output_df.hint("rebalance", "partition").write.parquet(
                path, partitionBy="partition"
            )
        else:
            write_without_shuffle(output_df, path, "partition")
        dir_names = map(
            basename, files.glob_paths(self._versions.spark, path, "partition=*")
        )
        return {
            name.split("=")[1]: f"{basename(version_dir)}/{subdir}/{name}"
            for name in dir_names
        }

    def _read(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        full_paths = [f"{self._versions.path}/{path}" for path in paths]
        return self._versions.spark.read.schema(schema).parquet(*full_paths)

    def _state_at(self, number: int) -> dict:
        is_cached = self._last_written.get("number") in (number - 1, number)
        if not is_cached:
            self._last_written = self._versions.note()
        return self._last_written

    def _current(self) -> dict:
        manifest = self._last_written or self._versions.note()
        if not manifest:
            raise FileNotFoundError(
                f"Nothing has been written to {self._versions.path} yet"
            )
        return manifest


class UpsertTable(AppendTable):
    """A merge-on-read upsert sink that keeps the most recently written row for each key.

    A micro-batch writes only its changed rows. Reads and compactions drop the superseded ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_every: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, compact_every=compact_every)
        self._key = key

    def upsert(self, updates_df: DataFrame, number: int) -> None:
        self.append(
            updates_df.withColumn("_increment", F.lit(number).cast("long")), number
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return super().read(partitions).drop("_increment")

    def _merged(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._key, ["_increment"])
