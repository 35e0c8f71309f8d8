"""Base class for streaming jobs, and helpers for replaying stored data as micro-batches."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careledger.concurrency import run_concurrently
from careledger.schema import Table
from careledger.session import set_defaults
from careledger.sources import files
from careledger.sources.tables import table_path
from careledger.workspace import new_scratch_path

REPLAY_MICRO_BATCHES = 3

# By default the file source silently ignores files over a week older than the newest it has seen.
# Files extracted from archives can be dated 1970 or earlier, so raise the limit to 100,000 years.
_MAX_FILE_AGE = "36500000d"

# State grows unbounded without a watermark, so keep it on disk in RocksDB, not on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming query whose checkpoint and output tables are stored under ``folder``.

    On restart, Spark retries the unfinished micro-batch by calling :meth:`write` with the same batch
    number. The sinks skip numbers they have already committed, so no row is lost or duplicated.
    """

    output_mode = "append"
    max_increment_bytes: int | None = 64 * 1024**3
    """Micro-batch size limit. Larger backlogs are split so that a restart loses little work."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, type(self).__name__))

    @abstractmethod
    def stream(self, landing_dir: str) -> DataFrame:
        """Build the streaming DataFrame over the files that arrive in ``landing_dir``."""

    @abstractmethod
    def write(self, micro_batch_df: DataFrame, number: int) -> None:
        """Write one micro-batch of :meth:`stream` to the job's tables."""

    def start(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available files and stop, or poll every ``trigger_interval``, e.g. ``1 minute``."""
        set_defaults(self.spark, _STATE_STORE_DEFAULTS)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream(str(landing_dir))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def arrivals(self, landing_dir: str, table: Table) -> DataFrame:
        """Read the Parquet files under the table's directory in ``landing_dir`` as a stream.

        To deliver related files atomically, write them to a directory whose name starts with ``_``,
        which the file source ignores, and then rename it.
        """
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.max_increment_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_increment_bytes)
        return reader.parquet(table_path(landing_dir, table), recursiveFileLookup=True)

    def replay(self, micro_batches: Mapping[Table, Sequence[DataFrame]]) -> None:
        """Land the tables' micro-batches one at a time, resuming from the checkpoint for each.

        Micro-batches already landed by an earlier replay into the same folder are skipped.
        """
        landing_dir = f"{self.folder}/landing"
        staging_prefix = f"_waiting-{uuid.uuid4().hex}"
        pending_batches = {
            (number, table_path(landing_dir, table)): df
            for table, dfs in micro_batches.items()
            for number, df in enumerate(dfs)
            if not files.exists(
                self.spark, f"{table_path(landing_dir, table)}/{number}"
            )
        }
        write_tasks = (
            partial(df.write.parquet, f"{path}/{staging_prefix}-{number}")
            for (number, path), df in pending_batches.items()
        )
        run_concurrently(self.spark, write_tasks)
        for step in range(max(map(len, micro_batches.values()))):
            for path in (path for number, path in pending_batches if number == step):
                files.move(
                    self.spark, f"{path}/{staging_prefix}-{step}", f"{path}/{step}"
                )
            self.start(landing_dir).awaitTermination()


def split_by_hash(
    df: DataFrame, key_cols: Sequence[str], n_splits: int
) -> list[DataFrame]:
    """Split rows into ``n_splits`` micro-batches by the hash of ``key_cols``, ignoring any ordering."""
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(n_splits))
    return [df.filter(bucket == i) for i in range(n_splits)]


def split_by_range(df: DataFrame, range_col: Column, n_splits: int) -> list[DataFrame]:
    """Split rows into ``n_splits`` ranges of an integer column. Equal values share a micro-batch."""
    low, high = (
        bound or 0 for bound in df.agg(F.min(range_col), F.max(range_col)).first()
    )
    boundaries = [low + (high + 1 - low) * i // n_splits for i in range(n_splits + 1)]
    return [
        df.filter(range_col.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
