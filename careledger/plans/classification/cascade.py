"""Rule cascade that assigns each claim its effective care level.

1. The rule for the claim's procedure and occupation sets the level, unless it is contextual.
2. A contextual rule gives primary care for a listed occupation, and specialised care otherwise.
3. If no rule matches, the facility record in effect that month sets a minimum level (the floor).

Claims that predate a facility's first snapshot have no record in effect and are not published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.care_level import facility_floor, pair_level
from careledger.functions.measures import row_count, sum_columns
from careledger.functions.status import is_denied
from careledger.operators.asof import asof_join
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import with_membership_flag, lookup_join
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_MONTH_KEY,
    PAIR_KEY,
    PRIMARY_CARE,
    QUANTITY_COLUMNS,
    RULES,
)
from careledger.sources.tables import Tables

LEVEL_COLUMN = "nivel_atencao_efetivo"


def with_rule(df: DataFrame, tables: Tables, *rule_columns: str) -> DataFrame:
    """Add ``rule_level``, ``is_listed``, the resulting ``pair_level``, and ``rule_columns``."""
    rule_level = F.col("nivel_atencao").alias("rule_level")
    with_rules_df = lookup_join(
        df,
        deduplicate_lookup_table(tables[RULES], PAIR_KEY, rule_level, *rule_columns),
        PAIR_KEY,
    )
    flagged_df = with_membership_flag(
        with_rules_df, tables[PRIMARY_CARE], ["cod_cbo"], "is_listed"
    )
    return flagged_df.withColumn("pair_level", pair_level())


def with_facility(
    df: DataFrame, tables: Tables, values: Mapping[str, Column], how: str = "inner"
) -> DataFrame:
    """Add ``values`` from the facility record in effect as of each row's month."""
    return asof_join(df, tables[FACILITIES], ["cod_cnes"], "competencia", values, how)


def with_level_for_totals(
    totals_df: DataFrame, tables: Tables, *facility_columns: str
) -> DataFrame:
    """Add the facility floor and effective level to totals that already have a ``pair_level``."""
    values = {
        "facility_floor": facility_floor(),
        **{n: F.col(n) for n in facility_columns},
    }
    return with_facility(totals_df, tables, values).withColumn(
        LEVEL_COLUMN, _effective_level()
    )


def classify_claims(
    tables: Tables,
    rule_columns: Sequence[str] = (),
    facility_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each published claim with its effective level and the columns used to derive it.

    Facilities are joined first, while the rows are still narrow, because that is the only join
    that may need a shuffle.
    """
    claims_df = with_facility_floor(tables[CLAIMS], tables, facility_values or {})
    return with_effective_level(claims_df, tables, *rule_columns)


def with_facility_floor(
    df: DataFrame, tables: Tables, values: Mapping[str, Column], how: str = "inner"
) -> DataFrame:
    """Add ``facility_floor`` and other ``values`` from the facility record in effect."""
    return with_facility(
        df, tables, {"facility_floor": facility_floor(), **values}, how
    )


def with_effective_level(
    claims_df: DataFrame, tables: Tables, *rule_columns: str
) -> DataFrame:
    """Add the rule and effective level to claims that already have a ``facility_floor``."""
    return with_rule(claims_df, tables, *rule_columns).withColumn(
        LEVEL_COLUMN, _effective_level()
    )


def claim_totals() -> list[Column]:
    """Return the publishable aggregates for a group of claims, which exclude monetary amounts."""
    return [
        row_count("n_claims"),
        F.count_if(is_denied()).alias("n_denied"),
        *sum_columns(*QUANTITY_COLUMNS),
    ]


def classified_totals(
    tables: Tables,
    rule_columns: Sequence[str] = (),
    facility_columns: Sequence[str] = (),
    more_measures: Sequence[Column] = (),
) -> DataFrame:
    """Return partial :func:`claim_totals` by facility and month, with levels, for reports to sum.

    Claims are pre-aggregated before the facility join, which reduces a large hospital to a few rows.
    Only the rule tables, which do not grow with claim volume, are joined to individual claims.
    """
    totals_df = (
        with_rule(tables[CLAIMS], tables, *rule_columns)
        .groupBy(*FACILITY_MONTH_KEY, "pair_level", *rule_columns)
        .agg(*claim_totals(), *more_measures)
    )
    return with_level_for_totals(totals_df, tables, *facility_columns)


def _effective_level() -> Column:
    return F.coalesce("pair_level", "facility_floor")
