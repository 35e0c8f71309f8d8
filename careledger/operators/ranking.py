"""Row numbers and running totals for groups that may be too large for one task.

A regular window sorts each group in a single task. These operators split a group into ordered
blocks, sort each block independently, and offset it by the sum of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from careledger.functions.measures import null_to_zero, row_count
from careledger.operators.joins import lookup_join
from careledger.workspace import checkpoint_eagerly, staged_with

INTEGER_BLOCK_BITS = 16
BLOCK_ROWS = 1 << INTEGER_BLOCK_BITS


def integer_block(value: Column | str) -> Column:
    """Return a block id for ascending integers unique in their group (at most 65,536 rows each)."""
    return F.shiftright(value, INTEGER_BLOCK_BITS)


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    amounts: Mapping[str, Column],
    block_id: Column | None = None,
) -> DataFrame:
    """Add each amount's inclusive running total (``NAME``) and group total (``NAME_total``).

    ``order_by`` must be unique within a group, and group keys and amounts must be non-null.
    ``block_id`` must be non-decreasing along ``order_by``. If it is omitted, the rows are range
    partitioned, which suits any data but needs a checkpoint because the boundaries are sampled
    at random.
    """
    if block_id is None:
        partitioned_df = df.repartitionByRange(*group_by, *order_by)
        blocked_df = checkpoint_eagerly(
            partitioned_df.withColumn("_block", F.spark_partition_id())
        )
    else:
        blocked_df = df.withColumn("_block", block_id)

    group_window = Window.partitionBy(*group_by).orderBy("_block")
    offsets_df = (
        blocked_df.groupBy(*group_by, "_block")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *group_by,
            "_block",
            *(
                (F.sum(n).over(group_window) - F.col(n)).alias(f"_{n}_before")
                for n in amounts
            ),
            *(
                F.sum(n).over(_unbounded_window(group_window)).alias(f"{n}_total")
                for n in amounts
            ),
        )
    )
    block_window = (
        Window.partitionBy(*group_by, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return blocked_df.join(offsets_df, [*group_by, "_block"]).select(
        *df.columns,
        *(
            (F.col(f"_{name}_before") + F.sum(amount).over(block_window)).alias(name)
            for name, amount in amounts.items()
        ),
        *(f"{name}_total" for name in amounts),
    )


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    ties: Sequence[str] = (),
    rows_per_block: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based row number (``position``) and the group size (``position_total``).

    Rows are ordered by the integer ``value_col``, with ``ties`` as tie-breakers. Each group starts
    as one block. A block with more than twice ``rows_per_block`` rows is split based on its row
    count and value range, and split again wherever the values are skewed. Offsets are only computed
    for groups that were split, however dense or sparse the values are. The group and value columns
    of ``df`` are read once per level of splitting, and then ``df`` is read once in full.
    """
    blocked_df, sizes_df = assign_balanced_blocks(
        df, group_by, value_col, rows_per_block
    )
    group_window = Window.partitionBy(*group_by).orderBy("_block")
    offsets_df = sizes_df.select(
        *group_by,
        "_block",
        (F.sum("_n").over(group_window) - F.col("_n")).alias("_before"),
        F.sum("_n").over(_unbounded_window(group_window)).alias("_total"),
    )
    block_window = Window.partitionBy(*group_by, "_block").orderBy(value_col, *ties)
    return lookup_join(blocked_df, offsets_df, [*group_by, "_block"]).select(
        *df.columns,
        (null_to_zero("_before") + F.row_number().over(block_window)).alias("position"),
        F.coalesce("_total", F.count("*").over(_unbounded_window(block_window))).alias(
            "position_total"
        ),
    )


def assign_balanced_blocks(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    rows_per_block: int = BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``_block`` id, and the block sizes (``_n``) of the split groups."""
    block_keys = [*group_by, "_block"]
    blocked_df = df.withColumns(
        {"_block": F.lit(0).cast("long"), "_is_cut": F.lit(False)}
    )
    needs_split = F.expr(f"_n > {2 * rows_per_block:d} AND _low < _high")
    value_range = "CAST(_high AS DECIMAL(20)) - _low"
    shift_bits = F.expr(
        f"greatest(0, int(log2(({value_range}) * {rows_per_block:d}D / _n)))"
    )
    while True:
        stats_df = blocked_df.groupBy(*block_keys, "_is_cut").agg(
            row_count("_n"),
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
        )
        split_stats_df = stats_df.filter(needs_split | F.col("_is_cut"))
        sizes_df, (n_to_split,) = staged_with(split_stats_df, F.count_if(needs_split))
        if not n_to_split:
            return blocked_df, sizes_df
        splits_df = sizes_df.filter(needs_split).select(
            *block_keys, shift_bits.alias("_bits")
        )
        blocked_df = lookup_join(blocked_df, splits_df, block_keys).select(
            *df.columns,
            F.expr(
                f"coalesce(shiftleft(shiftright({value_col}, _bits), _bits), _block) AS _block"
            ),
            F.expr("_is_cut OR _bits IS NOT NULL AS _is_cut"),
        )


def value_ranks(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return the row counts ``n_below``, ``n_above`` and ``n_all`` per group and integer value.

    Equal values are aggregated before ranking, so ties add no cost however many there are.
    """
    counts_df = checkpoint_eagerly(df.groupBy(*group_by, value_col).count())
    ranked_df = running_totals(
        counts_df,
        group_by,
        [value_col],
        {"n": F.col("count")},
        integer_block(value_col),
    )
    return ranked_df.select(
        *group_by,
        value_col,
        (F.col("n") - F.col("count")).alias("n_below"),
        (F.col("n_total") - F.col("n")).alias("n_above"),
        F.col("n_total").alias("n_all"),
    )


def lower_medians(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact lower ``median`` of an integer column, and its size ``n_all``."""
    return (
        value_ranks(df, group_by, value_col)
        .filter("2 * n_below < n_all AND 2 * n_above <= n_all")
        .select(*group_by, F.col(value_col).alias("median"), "n_all")
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
