"""Checkpoint and stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from careledger.sources.files import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shared_folder_lock = threading.Lock()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    A session on one machine falls back to a temporary folder. A cluster must name a shared one.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="careledger-")
            )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialize ``df`` immediately and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Run :func:`checkpoint_eagerly` and also return ``aggregates`` computed in the same pass."""
    observed_df, observation = _observe_aggregates(df, aggregates)
    return checkpoint_eagerly(observed_df), list(observation.get.values())


def stage_as_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a Parquet table and read it back.

    This is slower to write than :func:`checkpoint_eagerly`, but downstream steps get column and
    partition pruning, and Spark plans their joins from the table's actual size.
    """
    spark = df.sparkSession
    staging_dir = (
        f"{_scratch_folder.get() or get_shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    )
    df.write.parquet(staging_dir, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(staging_dir)


def staged_with(
    df: DataFrame, *aggregates: Column, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, list]:
    """Run :func:`stage_as_parquet` and also return ``aggregates`` computed in the same pass."""
    observed_df, observation = _observe_aggregates(df, aggregates)
    return stage_as_parquet(observed_df, partition_by), list(observation.get.values())


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Clean up tables staged inside the block on exit. They must not be used afterwards."""
    with closing(ScratchFolder(spark, get_shared_folder(spark))) as folder:
        token = _scratch_folder.set(folder.path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends, rather than at garbage collection.

    This suits steps that evaluate each DataFrame once. It applies to the whole session while the
    block is active, and is a no-op if the setting has already been configured.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _observe_aggregates(
    df: DataFrame, aggregates: Sequence[Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates)]
    return df.observe(observation, *metrics), observation
