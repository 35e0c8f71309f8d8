"""Reports on classification rules: coverage, unmapped pairs, stale levels and frequent pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.care_level import (
    CONTEXTUAL,
    UNCLASSIFIED,
    facility_floor,
    intrinsic_level,
)
from careledger.functions.measures import row_count, sum_columns
from careledger.functions.status import is_denied
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import lookup_join, anti_join
from careledger.plans.classification.cascade import with_facility, with_rule
from careledger.plans.publishing.views import with_catalogue_names
from careledger.schema import CLAIMS, FACILITY_MONTH_KEY, PAIR_KEY, PROCEDURES, RULES
from careledger.sources.tables import DataFolder

FREQUENT_SHARE_THRESHOLD = 0.0005


def classification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by month and the cascade step that classifies or drops them.

    ``n_older_snapshot`` counts the claims that fell back to an earlier month's facility record.
    """
    tables = DataFolder(spark, data_dir)
    claims_df = tables[CLAIMS]
    facility_values = {
        "facility_floor": facility_floor(),
        "snapshot_month": F.col("competencia"),
    }
    snapshots_df = with_facility(
        claims_df.select(*FACILITY_MONTH_KEY).distinct(), tables, facility_values
    )
    cascade_step = (
        F.when(F.col("snapshot_month").isNull(), "dropped")
        .when(F.col("rule_level") != CONTEXTUAL, "fixed_rule")
        .when(
            (F.col("rule_level") == CONTEXTUAL) & F.col("is_listed"),
            "contextual_listed",
        )
        .when(F.col("rule_level") == CONTEXTUAL, "contextual_unlisted")
        .when(F.col("facility_floor") != UNCLASSIFIED, "facility_floor")
        .otherwise("unclassified")
    )
    return (
        with_rule(lookup_join(claims_df, snapshots_df, FACILITY_MONTH_KEY), tables)
        .groupBy("competencia", cascade_step.alias("step"))
        .agg(
            row_count("n_claims"),
            *sum_columns("qtd_apresentada"),
            F.count_distinct(*PAIR_KEY).alias("n_pairs"),
            F.count_if(F.col("snapshot_month") < F.col("competencia")).alias(
                "n_older_snapshot"
            ),
        )
    )


def unmapped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed procedure and occupation pairs that have no rule.

    Filtering the published view by its level label would miss most of them, because they fall back
    to the facility floor.
    """
    tables = DataFolder(spark, data_dir)
    measures = {
        "n_claims": F.count("*"),
        "n_denied": F.count_if(is_denied()),
        "n_facilities": F.count_distinct("cod_cnes"),
        "qtd_apresentada": F.sum("qtd_apresentada"),
        "last_month": F.max("competencia"),
    }
    unmapped_df = (
        anti_join(tables[CLAIMS], tables[RULES], PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return with_catalogue_names(unmapped_df, tables).select(
        *PAIR_KEY, "desc_procedimento", "desc_cbo", *measures
    )


def rule_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored level of each rule in use with the level derived from current data.

    Levels are derived from the rule's kind, specialty and procedure name only once, when a draft is
    cleaned. A renamed procedure or a manually loaded rule can therefore leave claims classified by
    a stale level.
    """
    tables = DataFolder(spark, data_dir)
    rules_df = deduplicate_lookup_table(
        tables[RULES], PAIR_KEY, "natureza", "especialidade", "nivel_atencao"
    )
    procedures_df = deduplicate_lookup_table(
        tables[PROCEDURES], PROCEDURES.key, "descricao"
    )
    audit_df = (
        lookup_join(rules_df, procedures_df, PROCEDURES.key)
        .select(*PAIR_KEY, "nivel_atencao", intrinsic_level().alias("derived_level"))
        .withColumn("is_stale", F.col("nivel_atencao") != F.col("derived_level"))
    )
    pair_totals_df = (
        tables[CLAIMS]
        .groupBy(*PAIR_KEY)
        .agg(row_count("n_claims"), *sum_columns("qtd_aprovada"))
    )
    return audit_df.join(pair_totals_df, list(PAIR_KEY))


def frequent_pairs(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE_THRESHOLD
) -> DataFrame:
    """Return the pairs that make up at least ``share`` of all claims, with their stored rule level.

    The counts are exact. The catalogues bound the number of distinct pairs, so each task's partial
    aggregate is about as small as an approximate sketch would be.
    """
    tables = DataFolder(spark, data_dir)
    claims_df = tables[CLAIMS]
    min_claims = claims_df.agg(
        F.count("*") * F.lit(share).cast("decimal(12,10)")
    ).scalar()
    frequent_df = (
        claims_df.groupBy(*PAIR_KEY)
        .agg(row_count("n_claims"))
        .filter(F.col("n_claims") >= min_claims)
    )
    return lookup_join(
        frequent_df,
        deduplicate_lookup_table(tables[RULES], PAIR_KEY, "nivel_atencao"),
        PAIR_KEY,
    )
