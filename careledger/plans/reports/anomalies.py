"""Outlier detection for claims and monthly volumes, using medians so outliers do not skew the baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions.measures import row_count, sum_columns
from careledger.operators.joins import lookup_join
from careledger.operators.ranking import lower_medians
from careledger.schema import CLAIMS, FACILITY_MONTH_KEY, MONEY
from careledger.sources.tables import read_table
from careledger.workspace import stage_as_parquet

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.001


def unit_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 3, min_compared: int = 5
) -> DataFrame:
    """Find claims with a unit price over ``factor`` times above or below the procedure's yearly median."""
    group_key = ["cod_proced", "year"]
    # Round half up to whole cents with integer arithmetic, so the comparisons below are exact.
    unit_cents_expr = "(CAST(val_apresentado * 200 AS BIGINT) + qtd_apresentada) DIV (2L * qtd_apresentada)"
    unit_prices_df = (
        read_table(spark, data_dir, CLAIMS)
        .filter("qtd_apresentada > 0 AND val_apresentado > 0")
        .selectExpr(
            "id",
            *FACILITY_MONTH_KEY,
            "cod_proced",
            "year(competencia) AS year",
            f"{unit_cents_expr} AS cents",
        )
    )
    medians_df = stage_as_parquet(
        lower_medians(unit_prices_df, group_key, "cents").filter(
            F.col("n_all") >= min_compared
        )
    )
    price, median = F.col("cents"), F.col("median")
    return (
        lookup_join(unit_prices_df, medians_df, group_key, "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "id",
            *FACILITY_MONTH_KEY,
            "cod_proced",
            _cents_to_money(price).alias("unit_price"),
            _cents_to_money(median).alias("median_price"),
            F.col("n_all").alias("n_compared"),
        )
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, factor: float = 5, min_months: int = 12
) -> DataFrame:
    """Find months in which a facility's claimed quantity is over ``factor`` MADs from its median.

    The median and MAD (median absolute deviation) are computed over monthly totals, so each window
    partition stays small.
    """
    facility_window = Window.partitionBy("cod_cnes")
    abs_deviation = F.abs(F.col("qtd_apresentada") - F.col("median"))
    return (
        read_table(spark, data_dir, CLAIMS)
        .groupBy(*FACILITY_MONTH_KEY)
        .agg(*sum_columns("qtd_apresentada"))
        .withColumn("n_months", F.count("*").over(facility_window))
        .withColumn("median", F.median("qtd_apresentada").over(facility_window))
        .withColumn("deviation", F.median(abs_deviation).over(facility_window))
        .filter(
            (F.col("n_months") >= min_months)
            & (abs_deviation > F.col("deviation") * factor)
        )
        .withColumn("direction", F.expr("IF(qtd_apresentada > median, 'high', 'low')"))
        .drop("n_months")
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity quantiles per procedure and year, for use as thresholds on new claims.

    The quantiles come from mergeable sketches. Each is an observed quantity, never interpolated.
    """
    accuracy = round(1 / QUANTILE_RANK_ERROR)
    estimates = F.percentile_approx(
        "qtd_apresentada", list(QUANTILES.values()), accuracy
    )
    return (
        read_table(spark, data_dir, CLAIMS)
        .groupBy("cod_proced", F.year("competencia").alias("year"))
        .agg(
            row_count("n_claims"),
            F.min("qtd_apresentada").alias("min_qtd"),
            F.max("qtd_apresentada").alias("max_qtd"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def _cents_to_money(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") / 100).cast(MONEY)
