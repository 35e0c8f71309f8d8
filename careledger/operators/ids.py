"""Surrogate key generation for new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.workspace import staged_with

# Number of low bits in which ``monotonically_increasing_id`` stores the position within a partition.
_POSITION_BITS = 33


def with_new_ids(df: DataFrame, above: int) -> DataFrame:
    """Add a unique ``id`` greater than ``above``, without a sort or a shuffle. Ids may have gaps.

    Rows are staged with their partition id and position, so ids are stable across task retries and
    later uses of the result. Ids are interleaved across partitions, which keeps them nearly dense.
    """
    partition_id = F.shiftright("_place", _POSITION_BITS)
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    staged_df, (max_partition_id,) = staged_with(indexed_df, F.max(partition_id))
    position = F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    new_id = position * ((max_partition_id or 0) + 1) + partition_id + (above + 1)
    return staged_df.select(new_id.alias("id"), *df.columns)
