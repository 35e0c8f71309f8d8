"""Alternative classifications for comparison with the published care level, which is unchanged."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.care_level import (
    CONTEXTUAL,
    MANUAL_REVIEW,
    PRIMARY,
    SPECIALISED,
    UNCLASSIFIED,
    floor_or_review,
)
from careledger.functions.measures import row_count, sum_columns
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import (
    with_membership_flag,
    semi_join,
    union_by_name,
    anti_join,
)
from careledger.plans.classification.cascade import (
    LEVEL_COLUMN,
    classify_claims,
    with_level_for_totals,
    with_rule,
)
from careledger.plans.cleaning.rules import clean_rule_drafts
from careledger.schema import (
    CLAIMS,
    FACILITY_MONTH_KEY,
    OCCUPATIONS,
    PAIR_KEY,
    PRIMARY_CARE,
    ROSTER,
    RULE_DRAFTS,
    RULES,
)
from careledger.sources.csv_files import write_csv
from careledger.sources.tables import DataFolder, Tables
from careledger.sources.versions import get_job_output, write_table
from careledger.workspace import checkpoint_eagerly, stage_as_parquet

# Team types that deliver primary care.
PRIMARY_CARE_TEAMS = ("FAMILIA", "BUCAL", "MULTI")

# Doctors' occupation codes have several prefixes, so match on the catalogue description instead.
DOCTOR_PREFIX = "Médico"


def with_documented_level(
    tables: Tables, medical_specialties: DataFrame | None = None
) -> DataFrame:
    """Return the published claims with ``nivel_documentado``, the level under the documented rules.

    This differs from the published cascade in two ways. Claims with no matching rule stay
    unclassified. An unlisted occupation under a contextual rule is specialised care only if it is a
    medical specialty; otherwise the facility determines the level or triggers manual review.

    ``medical_specialties`` holds the specialties' ``cod_cbo`` codes and defaults to the doctors in
    the occupation catalogue.
    """
    if medical_specialties is None:
        is_doctor = F.col("descricao").startswith(DOCTOR_PREFIX)
        medical_specialties = tables[OCCUPATIONS].filter(is_doctor)
    classified = classify_claims(
        tables, facility_values={"floor_or_review": floor_or_review()}
    )
    flagged = with_membership_flag(
        classified, medical_specialties, ["cod_cbo"], "is_medical"
    )
    documented_level = (
        F.when(F.col("rule_level").isNull(), UNCLASSIFIED)
        .when(
            (F.col("rule_level") != CONTEXTUAL) | F.col("is_listed"),
            F.col("pair_level"),
        )
        .when(F.col("is_medical"), SPECIALISED)
        .otherwise(F.col("floor_or_review"))
    )
    return flagged.withColumn("nivel_documentado", documented_level)


def documented_care_level(
    spark: SparkSession, data_dir: str, medical_specialties: DataFrame | None = None
) -> DataFrame:
    """Compare each claim's published care level with its level under the documented rules."""
    return with_documented_level(
        DataFolder(spark, data_dir), medical_specialties
    ).selectExpr(
        "id",
        LEVEL_COLUMN,
        "nivel_documentado",
        f"{LEVEL_COLUMN} <> nivel_documentado AS differs",
    )


def manual_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    medical_specialties: DataFrame | None = None,
) -> DataFrame:
    """Return the facility, procedure and occupation combinations that need manual classification.

    The queue is also written to ``queue.csv``.
    """
    tables = DataFolder(spark, data_dir)
    contextual_rules = tables[RULES].filter(F.col("nivel_atencao") == CONTEXTUAL)
    table_overrides = {CLAIMS: semi_join(tables[CLAIMS], contextual_rules, PAIR_KEY)}
    queue = checkpoint_eagerly(
        with_documented_level(ChainMap(table_overrides, tables), medical_specialties)
        .filter(F.col("nivel_documentado") == MANUAL_REVIEW)
        .groupBy("cod_cnes", *PAIR_KEY)
        .agg(
            row_count("n_claims"),
            *sum_columns("qtd_apresentada"),
            F.min("competencia").alias("first_month"),
            F.max("competencia").alias("last_month"),
        )
    )
    with get_job_output(
        spark, output_dir, "manual_review_queue"
    ).new_version() as version_dir:
        write_csv(queue, f"{version_dir}/queue.csv")
    return queue


def monthly_primary_care_list(
    spark: SparkSession, data_dir: str, team_types: Sequence[str] = PRIMARY_CARE_TEAMS
) -> DataFrame:
    """Return the occupations in primary-care teams per month, flagging those on the fixed list."""
    tables = DataFolder(spark, data_dir)
    staff_counts = (
        _filter_roster_by_team(tables, team_types)
        .groupBy("competencia", "cod_cbo")
        .agg(
            F.count_distinct("cns").alias("n_people"),
            F.count_distinct("equipe_ine").alias("n_teams"),
        )
    )
    flagged = with_membership_flag(
        staff_counts, tables[PRIMARY_CARE], ["cod_cbo"], "on_fixed_list"
    )
    return flagged.select(*staff_counts.columns, "on_fixed_list")


def reclassify_by_monthly_list(
    spark: SparkSession, data_dir: str, team_types: Sequence[str] = PRIMARY_CARE_TEAMS
) -> DataFrame:
    """Return claims whose level would change if monthly team rosters replaced the fixed list."""
    tables = DataFolder(spark, data_dir)
    contextual_claims = with_rule(tables[CLAIMS], tables).filter(
        F.col("rule_level") == CONTEXTUAL
    )
    join_key = ["competencia", "cod_cbo"]
    # The list is tiny regardless of roster size. Stage it so Spark knows its size before the join.
    monthly_list = stage_as_parquet(
        _filter_roster_by_team(tables, team_types).select(*join_key).distinct()
    )
    changed = with_membership_flag(
        contextual_claims, monthly_list, join_key, "in_team"
    ).filter("in_team <> is_listed")
    monthly_level = (
        F.when(F.col("in_team"), PRIMARY).otherwise(SPECIALISED).alias("nivel_mensal")
    )
    return with_level_for_totals(changed, tables).select(
        "id",
        *FACILITY_MONTH_KEY,
        "cod_cbo",
        "qtd_aprovada",
        LEVEL_COLUMN,
        monthly_level,
    )


def merge_rules(current_rules: DataFrame, revised_rules: DataFrame) -> DataFrame:
    """Upsert ``revised_rules``, which have no id yet, into ``current_rules`` on ``PAIR_KEY``."""
    non_key_columns = [name for name in RULES.columns if name not in PAIR_KEY]
    unchanged_rules = anti_join(
        deduplicate_lookup_table(current_rules, PAIR_KEY, *non_key_columns),
        revised_rules,
        PAIR_KEY,
    )
    return union_by_name([unchanged_rules, revised_rules]).select(*RULES.columns)


def level_changes(tables: Tables, proposed_rules: DataFrame) -> DataFrame:
    """Aggregate claims by month, current care level and care level under the proposed rules."""
    proposed_tables = {RULES: proposed_rules, PRIMARY_CARE: tables[PRIMARY_CARE]}
    baseline_claims = with_rule(tables[CLAIMS], tables).select(
        *FACILITY_MONTH_KEY,
        *PAIR_KEY,
        "qtd_aprovada",
        F.col("pair_level").alias("old_pair_level"),
    )
    totals = (
        with_rule(baseline_claims, proposed_tables)
        .groupBy(*FACILITY_MONTH_KEY, "old_pair_level", "pair_level")
        .agg(row_count("n_claims"), *sum_columns("qtd_aprovada"))
    )
    return (
        with_level_for_totals(totals, tables)
        .groupBy(
            "competencia",
            F.coalesce("old_pair_level", "facility_floor").alias("old_level"),
            F.col(LEVEL_COLUMN).alias("new_level"),
        )
        .agg(
            *sum_columns("n_claims"),
            F.count_distinct("cod_cnes").alias("n_facilities"),
            *sum_columns("qtd_aprovada"),
        )
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how historical claims would be reclassified if the draft rules were adopted.

    The merged rules are written to ``proposed_rules``; the stored rules are not modified.
    """
    tables = DataFolder(spark, data_dir)
    merged_rules = merge_rules(
        tables[RULES], clean_rule_drafts(tables[RULE_DRAFTS]).rows
    )
    with get_job_output(
        spark, output_dir, "rule_change_impact"
    ).new_version() as version_dir:
        proposed_rules = write_table(merged_rules, f"{version_dir}/proposed_rules")
    return level_changes(tables, proposed_rules)


def _filter_roster_by_team(tables: Tables, team_types: Sequence[str]) -> DataFrame:
    return tables[ROSTER].filter(F.col("equipe_tipo").isin(*team_types))
