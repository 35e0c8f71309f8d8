"""Reports on teams and contracted hours, and how they compare with billed care.

The roster has person-level rows and claims do not, so both sides are aggregated before joining.
People are identified by their code (``cns``), never by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.measures import null_to_zero, row_count, sum_columns
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_MONTH_KEY,
    HOUR_COLUMNS,
    QUANTITY_COLUMNS,
    ROSTER,
)
from careledger.sources.tables import DataFolder, read_table


def aggregate_staff_totals(roster_df: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Compute ``n_posts``, ``n_people`` and weekly ``outpatient_hours`` per ``group_key``."""
    return roster_df.groupBy(*group_key).agg(
        row_count("n_posts"),
        F.count_distinct("cns").alias("n_people"),
        null_to_zero(F.sum("ch_ambulatorial_sus")).alias("outpatient_hours"),
    )


def same_month_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join facility snapshots, claim totals and staff totals on facility and exact month."""
    tables = DataFolder(spark, data_dir)
    join_key = list(FACILITY_MONTH_KEY)
    facilities_df = deduplicate_lookup_table(
        tables[FACILITIES], join_key, "nome_fantasia", "status"
    )
    claim_totals_df = (
        tables[CLAIMS]
        .groupBy(*join_key)
        .agg(row_count("n_claims"), *sum_columns(*QUANTITY_COLUMNS))
    )
    staff_totals_df = aggregate_staff_totals(tables[ROSTER], join_key)
    return (
        facilities_df.join(claim_totals_df, join_key, "full")
        .join(staff_totals_df, join_key, "full")
        .fillna(0)
    )


def staff_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approved quantity per contracted hour, flagging claims without staff and vice versa."""
    tables = DataFolder(spark, data_dir)
    join_key = [*FACILITY_MONTH_KEY, "cod_cbo"]
    claim_totals_df = (
        tables[CLAIMS].groupBy(*join_key).agg(*sum_columns("qtd_aprovada"))
    )
    match_status = (
        F.when(F.col("n_people").isNull(), "no_staff")
        .when(F.col("qtd_aprovada").isNull(), "no_claims")
        .otherwise("both")
    )
    return (
        aggregate_staff_totals(tables[ROSTER], join_key)
        .join(claim_totals_df, join_key, "full")
        .withColumn("finding", match_status)
        .fillna(0)
        .selectExpr(
            *join_key,
            "n_people",
            "outpatient_hours AS weekly_hours",
            "qtd_aprovada",
            "IF(outpatient_hours > 0, qtd_aprovada / outpatient_hours, NULL) AS per_weekly_hour",
            "finding",
        )
    )


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's name, size, hours and occupations per month.

    A team's name and type are spelled inconsistently across its members' rows, so the most
    frequent value of each is used.
    """
    team_key = [*FACILITY_MONTH_KEY, "equipe_ine"]
    members_df = read_table(spark, data_dir, ROSTER).filter("equipe_ine IS NOT NULL")
    teams_df = members_df.groupBy(*team_key).agg(
        *(
            F.mode(name, deterministic=True).alias(name)
            for name in ("equipe_nome", "equipe_tipo")
        ),
        F.count_distinct("cns").alias("n_people"),
        null_to_zero(F.sum("ch_ambulatorial_sus")).alias("outpatient_hours"),
    )
    occupations_df = (
        members_df.groupBy(*team_key, "cod_cbo")
        .agg(F.count_distinct("cns").alias("n_people"))
        .groupBy(*team_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("cod_cbo", "n_people"))).alias(
                "occupations"
            )
        )
    )
    return teams_df.join(occupations_df, team_key)


def overbooked_staff(
    spark: SparkSession, data_dir: str, max_hours: int = 60
) -> DataFrame:
    """Find staff whose contracted weekly hours across all posts exceed ``max_hours`` in a month."""
    contracted_hours = sum(null_to_zero(name).cast("long") for name in HOUR_COLUMNS)
    return (
        read_table(spark, data_dir, ROSTER)
        .groupBy("cns", "competencia")
        .agg(
            F.sum(contracted_hours).alias("weekly_hours"),
            row_count("n_posts"),
            F.sort_array(F.collect_set("cod_cnes")).alias("facilities"),
        )
        .filter(F.col("weekly_hours") > max_hours)
    )
