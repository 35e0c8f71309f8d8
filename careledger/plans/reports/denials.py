"""Reports on denied claims: denial reasons, financial losses and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.measures import null_to_zero, row_count, sum_columns
from careledger.functions.months import latest_month
from careledger.functions.status import denial_cause, is_ceiling_denial, is_denied
from careledger.operators.ranking import running_totals, with_position
from careledger.operators.runs import consecutive_month_runs
from careledger.schema import (
    AMOUNT_COLUMNS,
    CLAIMS,
    FACILITY_MONTH_KEY,
    MONEY_SUM,
    PAIR_KEY,
    QUANTITY_COLUMNS,
)
from careledger.sources.tables import read_table

# Auditors reproduce the sample by hashing this salt followed by each claim's id.
AUDIT_SALT = "audit:"


def denials_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate denials by month, facility and exact reason, with the ceiling the reason refers to."""
    totals_df = _aggregate_denials(read_table(spark, data_dir, CLAIMS))
    return totals_df.select(
        "competencia",
        "cod_cnes",
        "situacao",
        denial_cause().alias("cause"),
        "n_claims",
        *QUANTITY_COLUMNS,
        "qtd_denied",
    )


def ceiling_streaks(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months in which a facility hit its physical or financial ceiling."""
    claims_df = read_table(spark, data_dir, CLAIMS)
    measures = {
        "qtd_denied": F.col("qtd_apresentada").cast("long") - F.col("qtd_aprovada")
    }
    streaks_df = consecutive_month_runs(
        claims_df.filter(is_denied() & is_ceiling_denial()),
        ["cod_cnes"],
        "competencia",
        measures,
    )
    return (
        streaks_df.filter(F.col("n_months") >= min_months)
        .withColumnRenamed("n_rows", "n_claims")
        .withColumn("is_ongoing", F.col("last_month") == latest_month(claims_df))
    )


def financial_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by amount lost per year, with the cumulative share of that year's loss.

    This report is internal because it exposes monetary amounts. Only claims that have both a
    claimed and an approved amount are summed.
    """
    loss = F.col("val_apresentado") - F.col("val_aprovado")
    has_amounts = (
        F.col("val_apresentado").isNotNull() & F.col("val_aprovado").isNotNull()
    )

    def sum_if(condition: Column, amount: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, amount))).cast(MONEY_SUM)

    yearly_df = (
        read_table(spark, data_dir, CLAIMS)
        .groupBy(F.year("competencia").alias("year"), "cod_cnes")
        .agg(
            F.count_if(~has_amounts).alias("n_unpriced"),
            *(sum_if(has_amounts, F.col(name)).alias(name) for name in AMOUNT_COLUMNS),
            sum_if(loss > 0, loss).alias("val_lost"),
        )
    )
    running_measures = {"position": F.lit(1), "lost": F.col("val_lost")}
    ranked_df = running_totals(
        yearly_df, ["year"], [F.desc("val_lost"), "cod_cnes"], running_measures
    )
    running_share = F.try_divide(
        F.col("lost").cast("double"), F.col("lost_total").cast("double")
    )
    return ranked_df.select(
        *yearly_df.columns, "position", running_share.alias("running_share")
    )


def denial_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20
) -> DataFrame:
    """Return a deterministic sample of denied claims, stratified by facility and year.

    From a stratum of ``n`` claims, the ``ceil(n / one_in)`` with the smallest SHA-256 digests are
    selected. The sampling weights sum to the number of denied claims.
    """
    columns = ("id", *FACILITY_MONTH_KEY, *PAIR_KEY, "situacao")
    digest = F.sha2(F.concat(F.lit(AUDIT_SALT), F.col("id").cast("string")), 256)
    denied_df = (
        read_table(spark, data_dir, CLAIMS)
        .filter(is_denied())
        .select(*columns, F.year("competencia").alias("year"), digest.alias("digest"))
        .withColumn("draw", F.expr("bigint(conv(left(digest, 15), 16, 10))"))
        .withColumn("digest", F.unhex("digest"))
    )
    sample_size = F.expr(f"(position_total + {one_in - 1:d}) DIV {one_in:d}")
    return (
        with_position(denied_df, ["cod_cnes", "year"], "draw", ties=["digest"])
        .filter(F.col("position") <= sample_size)
        .select(
            *columns,
            F.col("position_total").alias("n_stratum"),
            (F.col("position_total") / sample_size).alias("weight"),
        )
    )


def _aggregate_denials(claims_df: DataFrame) -> DataFrame:
    return (
        claims_df.filter(is_denied())
        .groupBy("competencia", "cod_cnes", "situacao")
        .agg(row_count("n_claims"), *sum_columns(*QUANTITY_COLUMNS))
        .withColumn("qtd_denied", F.col("qtd_apresentada") - F.col("qtd_aprovada"))
    )
