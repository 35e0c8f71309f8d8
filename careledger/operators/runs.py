"""Gaps-and-islands operators for monthly time series: consecutive runs and gap filling.

Both operators aggregate by key and month first. Each key then has at most one row per calendar
month, which bounds the size of every window partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.measures import row_count, sum_columns
from careledger.functions.months import month_from_index, month_index


def consecutive_month_runs(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    amounts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per key and maximal run of consecutive months in which the key occurs.

    A run has ``first_month``, ``last_month``, ``n_months``, ``n_rows`` and the sum of each amount.
    """
    amounts = amounts or {}
    monthly_df = df.groupBy(*keys, month_index(date_col).alias("_month")).agg(
        row_count("n_rows"),
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
    )
    # The month index minus the row number is constant within a run, so it identifies the run.
    run_id = F.col("_month") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("_month")
    )
    return (
        monthly_df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(
            month_from_index(F.min("_month")).alias("first_month"),
            month_from_index(F.max("_month")).alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            *sum_columns("n_rows", *amounts),
        )
        .drop("_run")
    )


def gapless_monthly_sums(
    df: DataFrame, keys: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Sum ``amount_col`` for each month from a key's first to its last, filling gaps with 0."""
    monthly_df = df.groupBy(*keys, month_index(date_col).alias("_month")).agg(
        *sum_columns(amount_col)
    )
    next_month = F.lead("_month").over(Window.partitionBy(*keys).orderBy("_month"))
    return (
        monthly_df.withColumn("_until", F.coalesce(next_month - 1, "_month"))
        .withColumn("_each", F.explode(F.sequence("_month", "_until")))
        .select(
            *keys,
            month_from_index("_each").alias(date_col),
            F.when(F.col("_each") == F.col("_month"), F.col(amount_col))
            .otherwise(0)
            .alias(amount_col),
        )
    )
