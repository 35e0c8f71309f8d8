"""Predict the probability that a claim is denied, using features known before submission.

The model is additive on the log-odds scale, with effects fitted from coarsest to finest: all
claims, the claim's circumstances, its facility and its procedure. Each effect compares its group's
observed denials with those expected from the coarser effects, and is shrunk towards zero for small
groups. Fitting takes one aggregation per effect, and the model is stored in tables because it grows
with the number of facilities.

The number of rows sharing a claim's codes in its month is deliberately excluded to avoid target
leakage: a claim is split into two rows when part of it is denied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from careledger.functions.measures import null_to_zero, row_count
from careledger.functions.months import month_start
from careledger.functions.status import is_denied
from careledger.operators.joins import with_membership_flag, lookup_join
from careledger.schema import CLAIMS, FACILITY_MONTH_KEY, PAIR_KEY, ROSTER, RULES
from careledger.sources.tables import DataFolder, Tables
from careledger.sources.versions import get_job_output
from careledger.workspace import stage_as_parquet

SCORED_MONTHS = 3
MAX_LOG_ODDS = 12


@dataclass(frozen=True)
class Effect:
    """A model term, stored as one table. ``prior`` is the pseudo-count that shrinks it towards zero."""

    name: str
    key: tuple[str, ...]
    prior: float


EFFECTS = (
    Effect("overall", ("is_claim",), prior=1),
    Effect(
        "circumstances", ("has_rule", "has_roster", "has_staff", "quarter"), prior=5
    ),
    Effect("facility", ("cod_cnes",), prior=5),
    Effect("procedure", ("cod_proced",), prior=10),
)


def add_features(claims: DataFrame, tables: Tables) -> DataFrame:
    """Add the model's feature columns to the claims.

    The flags indicate whether the claim's pair has a rule, whether the facility has a roster that
    month, and whether that roster includes the claim's occupation.
    """
    rows = claims.withColumns(
        {"is_claim": F.lit(True), "quarter": F.quarter("competencia")}
    )
    rows = with_membership_flag(rows, tables[RULES], PAIR_KEY, "has_rule")
    staff = (
        tables[ROSTER]
        .groupBy(*FACILITY_MONTH_KEY)
        .agg(F.collect_set("cod_cbo").alias("staffed"))
    )
    return lookup_join(rows, staff, FACILITY_MONTH_KEY).withColumns(
        {
            "has_roster": F.col("staffed").isNotNull(),
            "has_staff": F.array_contains("staffed", F.col("cod_cbo")).eqNullSafe(True),
        }
    )


def fit(claims: DataFrame, model_dir: str) -> None:
    """Fit each effect on the output of :func:`add_features` and save it as a table."""
    features = dict.fromkeys(name for effect in EFFECTS for name in effect.key)
    groups = claims.groupBy(*features).agg(
        row_count("n"), F.count_if(is_denied()).alias("denied")
    )
    groups = stage_as_parquet(groups).withColumn("log_odds", F.lit(0.0))
    for effect in EFFECTS:
        # Sum as decimals so that the model is deterministic regardless of row order.
        expected_denials = F.sum(
            (F.col("n") * _denial_probability()).cast("decimal(28,8)")
        ).cast("double")
        shift = _smoothed_log_odds(F.sum("denied"), effect) - _smoothed_log_odds(
            expected_denials, effect
        )
        coefficients = groups.groupBy(*effect.key).agg(shift.alias("shift"))
        coefficients.write.parquet(f"{model_dir}/{effect.name}")
        groups = _add_effect(groups, effect, model_dir)


def score(claims: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``risk`` column using the saved model. Groups unseen in training have zero effect."""
    rows = claims.withColumn("log_odds", F.lit(0.0))
    for effect in EFFECTS:
        rows = _add_effect(rows, effect, model_dir)
    return rows.withColumn("risk", _denial_probability())


def denial_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the last three months of claims with a model trained on all earlier claims."""
    tables = DataFolder(spark, data_dir)
    claims = tables[CLAIMS]
    first_scored_month = F.add_months(
        month_start(F.max("competencia")), 1 - SCORED_MONTHS
    )
    is_scored = F.col("competencia") >= F.lit(
        claims.agg(first_scored_month).first()[0]
    ).cast("date")
    with get_job_output(spark, output_dir, "denial_risk").new_version() as model_dir:
        fit(add_features(claims.filter(~is_scored), tables), model_dir)
    return score(add_features(claims.filter(is_scored), tables), model_dir).select(
        "id", *FACILITY_MONTH_KEY, is_denied().alias("is_glosada"), "risk"
    )


def _add_effect(rows: DataFrame, effect: Effect, model_dir: str) -> DataFrame:
    schema = rows.select(*effect.key).schema.add("shift", DoubleType())
    coefficients = rows.sparkSession.read.schema(schema).parquet(
        f"{model_dir}/{effect.name}"
    )
    updated_log_odds = F.col("log_odds") + null_to_zero("shift")
    return (
        lookup_join(rows, coefficients, effect.key)
        .withColumn("log_odds", updated_log_odds)
        .drop("shift")
    )


def _smoothed_log_odds(n_denied: Column, effect: Effect) -> Column:
    return F.log((n_denied + effect.prior) / (F.sum("n") - n_denied + effect.prior))


def _denial_probability() -> Column:
    return F.expr(
        f"1 / (1 + exp(-least(greatest(log_odds, -{MAX_LOG_ODDS}), {MAX_LOG_ODDS})))"
    )
