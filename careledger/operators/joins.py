"""Many-to-one joins that stay balanced when the join key is skewed.

No broadcast hints are used. Spark broadcasts the lookup table when it is below the broadcast
threshold; otherwise it shuffles both sides and splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def splittable(rows: DataFrame) -> DataFrame:
    """Return the same rows in a form that allows skew optimisation of an adjacent join.

    Adaptive query execution (AQE) only splits a skewed join if no other operator shares its
    partitioning. If an input was just grouped by the join key, or the result is grouped by it next,
    the hot key runs in one task. This ``coalesce`` moves no data; it only clears the output
    partitioning known to the planner.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table. The join key must be unique in ``lookup_df``."""
    return rows.join(splittable(lookup_df), list(keys), how)


def with_membership_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the row's key is in ``lookup_df``."""
    flags_df = lookup_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(rows, flags_df, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return lookup_join(rows, other_df.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df``. A key containing a null never matches."""
    return lookup_join(rows, other_df.select(*keys), keys, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
