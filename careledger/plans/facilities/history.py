"""Facility change history and reconciliation of registry records against claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions.logic import matching_condition_names
from careledger.functions.measures import null_to_zero, row_count
from careledger.operators.asof import validity_periods
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import union_by_name
from careledger.plans.classification.cascade import with_facility
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_DETAIL_COLUMNS,
    FACILITY_MONTH_KEY,
    ROSTER,
)
from careledger.sources.csv_files import write_load_file
from careledger.sources.tables import DataFolder, read_table
from careledger.sources.versions import get_job_output
from careledger.workspace import checkpoint_eagerly

# The two facility statuses used by the registry.
ACTIVE = "ATIVO"
DEACTIVATED = "DESATIVADO"


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 facility history, listing the columns changed at each period's start.

    ``valid_to`` is exclusive and null for the current period. Missing months do not end a period.
    """
    record = F.struct(*FACILITY_DETAIL_COLUMNS).alias("record")
    snapshots = deduplicate_lookup_table(
        read_table(spark, data_dir, FACILITIES), FACILITY_MONTH_KEY, record
    )
    facility_window = Window.partitionBy("cod_cnes").orderBy("competencia")
    unbounded_window = facility_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = snapshots.withColumns(
        {
            "before": F.lag("record").over(facility_window),
            "number": F.row_number().over(facility_window),
            "n_all": F.count("*").over(unbounded_window),
        }
    ).filter("record IS DISTINCT FROM before")
    next_start = F.coalesce(F.lead("number").over(facility_window), F.col("n_all") + 1)
    change_conditions = {
        name: F.expr(f"number > 1 AND record.{name} IS DISTINCT FROM before.{name}")
        for name in FACILITY_DETAIL_COLUMNS
    }
    return period_starts.select(
        "cod_cnes",
        F.col("competencia").alias("valid_from"),
        F.lead("competencia").over(facility_window).alias("valid_to"),
        "record.*",
        (next_start - F.col("number")).alias("n_snapshots"),
        matching_condition_names(change_conditions).alias("changed"),
    )


def backfill_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward-fill missing facility snapshots that are referenced by claims or the roster.

    Rows with an earlier snapshot to copy are written to a load file. Loading it clears the orphan
    check without changing any classification, since the same records were already in effect.
    """
    tables = DataFolder(spark, data_dir)
    referenced_keys = union_by_name(
        tables[table].select(*FACILITY_MONTH_KEY) for table in (CLAIMS, ROSTER)
    ).distinct()
    missing_keys = referenced_keys.join(
        tables[FACILITIES], list(FACILITY_MONTH_KEY), "left_anti"
    )
    snapshot_columns = {
        "copied_from": F.col("competencia"),
        **{n: F.col(n) for n in FACILITY_DETAIL_COLUMNS},
    }
    backfilled = checkpoint_eagerly(
        with_facility(missing_keys, tables, snapshot_columns, "left")
    )
    with get_job_output(
        spark, output_dir, "backfill_snapshots"
    ).new_version() as version_dir:
        write_load_file(
            backfilled.filter("copied_from IS NOT NULL"), version_dir, FACILITIES
        )
    return backfilled


def billing_status_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active facilities missing a monthly report and deactivated ones that still bill."""
    tables = DataFolder(spark, data_dir)
    claims = tables[CLAIMS]
    claim_months = (
        claims.select("competencia")
        .distinct()
        .agg(F.collect_list("competencia"))
        .scalar()
    )
    snapshot_columns = {
        "status": F.col("status"),
        "snapshot_month": F.col("competencia"),
    }
    valid_months_expr = (
        "filter(calendar, m -> m >= valid_from AND (valid_to IS NULL OR m < valid_to))"
    )
    monthly_status = (
        validity_periods(
            tables[FACILITIES], ["cod_cnes"], "competencia", snapshot_columns
        )
        .withColumn("calendar", claim_months)
        .selectExpr(
            "cod_cnes",
            f"explode({valid_months_expr}) AS competencia",
            *snapshot_columns,
        )
    )
    claim_counts = claims.groupBy(*FACILITY_MONTH_KEY).agg(row_count("n_claims"))

    preceding_window = (
        Window.partitionBy("cod_cnes")
        .orderBy("competencia")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_claims = F.col("n_claims").isNotNull()
    status = F.col("status")
    is_report_missing = (
        (status == ACTIVE) & ~has_claims & F.col("last_billed").isNotNull()
    )
    is_billed_while_closed = (status == DEACTIVATED) & has_claims
    return (
        monthly_status.join(claim_counts, list(FACILITY_MONTH_KEY), "full")
        .withColumn(
            "last_billed",
            F.max(F.when(has_claims, F.col("competencia"))).over(preceding_window),
        )
        .filter(is_report_missing | is_billed_while_closed)
        .select(
            *FACILITY_MONTH_KEY,
            F.when(has_claims, "billed_while_closed")
            .otherwise("silent")
            .alias("finding"),
            "snapshot_month",
            null_to_zero("n_claims").alias("n_claims"),
            "last_billed",
        )
    )
