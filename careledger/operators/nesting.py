"""Operators that nest parent or child records by joining on a foreign key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import lookup_join, union_by_name
from careledger.operators.ranking import with_position


def nest_parent(
    df: DataFrame, parent_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the full parent row as the struct ``output_col``, which is null if no parent matches."""
    return lookup_join(
        df,
        deduplicate_lookup_table(
            parent_df, keys, F.struct(*parent_df.columns).alias(output_col)
        ),
        keys,
    )


def paginate_children(
    parent_df: DataFrame,
    child_dfs: Mapping[str, DataFrame],
    keys: Sequence[str],
    page_size: int,
) -> DataFrame:
    """Return one row per parent and 1-based ``page``, with an array for each of ``child_dfs``.

    The key must be unique in ``parent_df``. Each child DataFrame needs the key, an ``id`` and the
    ``item`` to collect, which is either that id or a struct with it as the first field. Arrays are
    sorted by id and never null, a parent without children gets one page, and orphaned children are
    dropped. Neither the row numbering nor the arrays need to hold all of a parent's children at
    once, so a parent may have any number of them.
    """
    items_df = union_by_name(
        child_df.select(
            *keys, "id", F.lit(child_index).alias("_kind"), F.col("item").alias(name)
        )
        for child_index, (name, child_df) in enumerate(child_dfs.items())
    )
    paged_items_df = with_position(items_df, [*keys, "_kind"], "id").selectExpr(
        *keys, *child_dfs, f"CAST((position - 1) DIV {page_size:d} + 1 AS INT) AS page"
    )
    pages_df = (
        union_by_name([paged_items_df, parent_df.select(*keys, F.lit(1).alias("page"))])
        .groupBy(*keys, "page")
        .agg(*(F.sort_array(F.collect_list(name)).alias(name) for name in child_dfs))
    )
    return lookup_join(pages_df, parent_df, keys, "inner")
