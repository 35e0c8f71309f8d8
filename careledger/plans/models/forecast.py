"""Forecast next quarter's claimed quantity per facility, for planning its ceiling.

A prediction is the facility's recent level multiplied by the month's seasonal index. The level is a
median, so it is robust to spikes and incomplete reports. A single facility has too little history
to estimate seasonality, so the seasonal index is pooled across all facilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions.months import month_from_index, month_index
from careledger.operators.joins import lookup_join
from careledger.schema import CLAIMS
from careledger.sources.tables import read_table
from careledger.workspace import checkpoint_eagerly

HORIZON_MONTHS = 3
MIN_HISTORY_MONTHS = 12
RECENT_MONTHS = 12

# Pseudo-count that shrinks each calendar month's seasonal index towards 1 (no seasonality).
SEASONALITY_PRIOR = 5


def predict(series: DataFrame) -> DataFrame:
    """Compute ``predicted`` per ``phase`` and facility over the horizon starting at ``origin``.

    ``series`` holds each phase's training data: ``actual`` per facility and ``month`` index.
    """
    facility_window = Window.partitionBy("phase", "cod_cnes")
    ratio_to_median = F.try_divide("actual", F.median("actual").over(facility_window))
    observed = series.withColumns(
        {
            "month_of_year": F.pmod("month", F.lit(12)),
            "ratio": F.coalesce(ratio_to_median, F.lit(1.0)),
            "age": F.row_number().over(facility_window.orderBy(F.desc("month"))),
        }
    )
    # Clip ratios to limit outliers, and sum as decimals so the result is independent of row order.
    clipped_ratio = F.expr("CAST(least(greatest(ratio, 0.5), 2) AS DECIMAL(7, 6))")
    seasonal_index = (F.sum(clipped_ratio).cast("double") + SEASONALITY_PRIOR) / (
        F.count("*") + SEASONALITY_PRIOR
    )
    seasonality = observed.groupBy("phase", "month_of_year").agg(
        seasonal_index.alias("season")
    )

    levels = (
        lookup_join(
            observed.filter(F.col("age") <= RECENT_MONTHS),
            seasonality,
            ["phase", "month_of_year"],
        )
        .groupBy("phase", "cod_cnes", "origin")
        .agg(F.median(F.col("actual") / F.col("season")).alias("level"))
    )
    forecast_months = levels.withColumn(
        "month", F.explode(F.sequence("origin", F.col("origin") + HORIZON_MONTHS - 1))
    ).withColumn("month_of_year", F.pmod("month", F.lit(12)))
    return lookup_join(
        forecast_months, seasonality, ["phase", "month_of_year"]
    ).selectExpr(
        "cod_cnes",
        "month",
        "phase",
        "greatest(level * coalesce(season, 1), 0) AS predicted",
    )


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``forecast`` of the next three months and a ``backtest`` of the last three.

    The backtest months are held out of its training data. Only facilities with at least a year of
    history before the backtest are included.
    """
    monthly_totals = checkpoint_eagerly(
        read_table(spark, data_dir, CLAIMS)
        .groupBy("cod_cnes", month_index().alias("month"))
        .agg(F.sum("qtd_apresentada").alias("actual"))
    )
    next_month = (monthly_totals.agg(F.max("month")).first()[0] or 0) + 1
    backtest_start = next_month - HORIZON_MONTHS
    n_history_months = F.count_if(F.col("month") < backtest_start).over(
        Window.partitionBy("cod_cnes")
    )
    phases_sql = f"explode(map('backtest', {backtest_start}, 'forecast', {next_month})) AS (phase, origin)"
    series = (
        monthly_totals.withColumn("history", n_history_months)
        .filter(F.col("history") >= MIN_HISTORY_MONTHS)
        .selectExpr("cod_cnes", "month", "actual", phases_sql)
        .filter("month < origin")
    )
    return (
        predict(series)
        .join(monthly_totals, ["cod_cnes", "month"], "left")
        .select(
            "cod_cnes",
            month_from_index("month").alias("competencia"),
            "phase",
            "actual",
            "predicted",
        )
    )
