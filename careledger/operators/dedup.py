"""Deduplication operators that keep one complete row per key.

These use aggregations rather than window functions. Each task reduces its rows to one per key
before the shuffle, so the duplicates of a hot key never all end up in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import semi_join
from careledger.workspace import stage_as_parquet


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key."""
    return _pick_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key."""
    return _pick_row_per_key(df, keys, order_by, F.max_by)


def deduplicate_lookup_table(
    df: DataFrame, keys: Sequence[str], *columns: str | Column
) -> DataFrame:
    """Return the keys and selected columns of a stored table, with one row per key.

    Parquet does not enforce unique keys. For a duplicate key, keep the row with the lowest ``id``,
    as a load would, so that a lookup join can never fan out.
    """
    # Order by a struct because ``min_by`` would otherwise skip rows whose id is still null.
    lowest_id_entry = F.min_by(F.struct(*columns), F.struct("id")).alias("_entry")
    return df.groupBy(*keys).agg(lowest_id_entry).select(*keys, "_entry.*")


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions.

    Most keys are unique, and counting key hashes filters those out without shuffling full rows.
    ``df`` is read twice.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes_df = stage_as_parquet(
        hashed_df.groupBy("_hash").count().filter("count > 1")
    )
    return semi_join(hashed_df, duplicate_hashes_df, ["_hash"]).drop("_hash")


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduped_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
