"""Monthly pipelines that turn raw extracts and payer reports into published metrics.

A run loads all valid input and publishes its metrics. Its quarantined rows, rejected batches, load
reports and metrics are written as one new version in a warehouse folder named after the run.
Rerunning after a failure appends only the missing rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.measures import null_to_zero, row_count, sum_columns
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import lookup_join, union_by_name
from careledger.plans.classification.cascade import LEVEL_COLUMN, classified_totals
from careledger.plans.cleaning.extracts import (
    FACILITY_EXTRACT_LAYOUT,
    NAME_SHEET_LAYOUT,
    ROSTER_EXTRACT_LAYOUT,
    ExtractLayout,
    clean_extract,
)
from careledger.plans.cleaning.reports import (
    aggregate_claim_lines,
    parse_lines,
    write_rejects,
)
from careledger.plans.loading.deliveries import FILE_KEY
from careledger.plans.loading.loader import (
    LoadPolicy,
    LoadReport,
    LoadBatch,
    append_if_absent,
    load,
)
from careledger.schema import (
    CLAIMS,
    EXTRACT_LINES,
    FACILITIES,
    FACILITY_MONTH_KEY,
    MEASURE_COLUMNS,
    PRIMARY_CARE,
    QUANTITY_COLUMNS,
    REPORT_LINES,
    ROSTER,
    RULES,
    SHORT_NAMES,
    Table,
)
from careledger.sources.csv_files import read_lines
from careledger.sources.pruning import collect_months
from careledger.sources.tables import read_table
from careledger.sources.versions import get_job_output, write_table
from careledger.sources.warehouse import Warehouse
from careledger.workspace import scratch_space, stage_as_parquet


@dataclass(frozen=True)
class MonthlyRun:
    """The published metrics and rejected inputs of a monthly run."""

    figures: DataFrame
    turned_away: DataFrame
    """The ``delivery_id``, ``target`` and ``outcome`` of each input rejected in cleaning or loading."""

    def raise_if_incomplete(self) -> None:
        if count := self.turned_away.count():
            raise InputTurnedAway(count, self.turned_away)


class InputTurnedAway(Exception):
    """Raised when some extracts or batches were not loaded.

    All other inputs were loaded, and the metrics were still published.
    """

    def __init__(self, count: int, details: DataFrame):
        super().__init__(f"{count} extract(s) or batch(es) were not loaded")
        self.details = details


def build_cleaned_load_batch(
    claims: DataFrame, roster: DataFrame | None = None
) -> LoadBatch:
    """Build a load batch from aggregated report batches and, optionally, cleaned staff extracts.

    Each report batch is treated as a claims file and each staff extract as a roster file. A sum
    that overflows its column type is reported as a ``too_large`` violation.
    """
    claim_rows = claims.select(
        F.col("batch_id").alias("delivery_id"),
        F.lit(CLAIMS.name).alias("target"),
        F.lit(None).cast("long").alias("line_no"),
        F.concat_ws(",", *CLAIMS.key).alias("line"),
        *CLAIMS.data_columns,
    )
    cast_measures = {
        name: F.col(name).try_cast(CLAIMS.schema[name].dataType)
        for name in MEASURE_COLUMNS
    }
    overflows = [
        F.when(value.isNull(), F.col(name).cast("string")).alias(name)
        for name, value in cast_measures.items()
    ]
    violations = (
        claim_rows.unpivot(
            [*FILE_KEY, "line_no", "line"], overflows, "column_name", "raw_value"
        )
        .filter("raw_value IS NOT NULL")
        .withColumn("problem", F.lit("too_large"))
    )
    rows = claim_rows.withColumns(cast_measures)
    tables = [CLAIMS]
    if roster is not None:
        metadata_cols = {
            "target": F.lit(ROSTER.name),
            "line": F.concat_ws(",", *ROSTER.key),
        }
        rows = union_by_name([rows, roster.withColumns(metadata_cols)])
        tables = [ROSTER, CLAIMS]
    files = rows.groupBy(*FILE_KEY).agg(row_count("n_submitted"))
    return LoadBatch(tables, files, rows, violations, collect_months(rows))


def refresh(warehouse: Warehouse, input_dir: str) -> MonthlyRun:
    """Clean and load the facility extracts and payer reports in ``input_dir``, then publish totals.

    The ``totals`` table is grouped by month and level of care. ``n_new`` counts the claims inserted
    by this run.
    """
    output = get_job_output(warehouse.spark, warehouse.location, "monthly_refresh")
    with output.new_version() as folder:
        report, rejected_inputs = _clean_and_load(
            warehouse, input_dir, folder, [FACILITY_EXTRACT_LAYOUT]
        )
        tables = {
            t: warehouse.read(t) for t in (CLAIMS, FACILITIES, RULES, PRIMARY_CARE)
        }
        n_new = _count_new(report.last_old_ids[CLAIMS]).alias("n_new")
        totals = (
            classified_totals(tables, more_measures=[n_new])
            .groupBy("competencia", LEVEL_COLUMN)
            .agg(*sum_columns("n_claims", "n_new", *QUANTITY_COLUMNS))
        )
        return MonthlyRun(write_table(totals, f"{folder}/totals"), rejected_inputs)


def close_month(warehouse: Warehouse, input_dir: str) -> MonthlyRun:
    """Load the same inputs as :func:`refresh`, plus short names and staff rosters.

    Publishes the ``staffing`` table: staff positions, hours and claim counts per facility month.
    """
    output = get_job_output(warehouse.spark, warehouse.location, "month_end_run")
    with output.new_version() as folder:
        layouts = [NAME_SHEET_LAYOUT, FACILITY_EXTRACT_LAYOUT, ROSTER_EXTRACT_LAYOUT]
        report, rejected_inputs = _clean_and_load(warehouse, input_dir, folder, layouts)
        staffing = _join_staffing_with_claims(warehouse, report.last_old_ids)
        return MonthlyRun(write_table(staffing, f"{folder}/staffing"), rejected_inputs)


def monthly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`refresh` on a branch of the data folder and return the totals."""
    return refresh(Warehouse.branch(spark, data_dir, output_dir), data_dir).figures


def month_end_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`close_month` on a branch of the data folder and return the staffing metrics."""
    return close_month(Warehouse.branch(spark, data_dir, output_dir), data_dir).figures


def _clean_and_load(
    warehouse: Warehouse, input_dir: str, folder: str, layouts: Sequence[ExtractLayout]
) -> tuple[LoadReport, DataFrame]:
    """Clean all inputs concurrently, then load the child tables once their parents are written."""
    spark = warehouse.spark
    with scratch_space(spark):
        tasks = [
            partial(_clean_extracts, warehouse, input_dir, folder, layout)
            for layout in layouts
        ]
        *cleaned, (claims, rejected_batches) = run_concurrently(
            spark, [*tasks, partial(_clean_reports, spark, input_dir, folder)]
        )
        roster = (
            cleaned[layouts.index(ROSTER_EXTRACT_LAYOUT)]
            if ROSTER_EXTRACT_LAYOUT in layouts
            else None
        )
        # Extract and batch ids are independent, so a rejection must not cascade to an unrelated
        # input that has the same id.
        policy = LoadPolicy(stop_at_refusal=False)
        report = load(
            warehouse,
            build_cleaned_load_batch(claims, roster),
            policy,
            f"{folder}/load",
        )
    rejected_files = report.files.filter("outcome <> 'loaded'").select(
        *FILE_KEY, "outcome"
    )
    return report, rejected_files.union(
        rejected_batches.select("batch_id", F.lit(CLAIMS.name), F.lit("rejected"))
    )


def _clean_extracts(
    warehouse: Warehouse, input_dir: str, folder: str, layout: ExtractLayout
) -> DataFrame:
    """Clean one kind of extract, quarantine the dropped rows and return the valid ones.

    Rows for a table without parents need no foreign key check and are appended immediately.
    """
    cleaned = clean_extract(
        read_lines(warehouse.spark, input_dir, EXTRACT_LINES), layout
    )
    cleaned.dropped.write.parquet(f"{folder}/extract_quarantine/kind={layout.kind}")
    rows = cleaned.rows.withColumnRenamed("extract_id", "delivery_id")
    table = layout.table
    if not table.parents:
        months = collect_months(rows) if table.is_monthly else None
        append_if_absent(warehouse, table, rows, months, warehouse.last_id(table))
    return rows


def _clean_reports(
    spark: SparkSession, input_dir: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    lines = stage_as_parquet(parse_lines(read_table(spark, input_dir, REPORT_LINES)))
    rejected_batches = write_rejects(lines, folder)
    return (
        stage_as_parquet(aggregate_claim_lines(lines, rejected_batches)),
        rejected_batches,
    )


def _count_new(previous_max_id: int) -> Column:
    return F.count_if(F.col("id") > previous_max_id)


def _join_staffing_with_claims(
    warehouse: Warehouse, previous_max_ids: Mapping[Table, int]
) -> DataFrame:
    """Aggregate roster and claim metrics per facility month.

    ``n_unstaffed`` counts claims whose occupation is not on the facility's roster that month.
    """
    roster_totals = (
        warehouse.read(ROSTER)
        .groupBy(*FACILITY_MONTH_KEY, "cod_cbo")
        .agg(
            row_count("n_posts"),
            _count_new(previous_max_ids[ROSTER]).alias("n_new_posts"),
            F.sum("ch_ambulatorial_sus").alias("outpatient_hours"),
        )
    )
    claim_totals = (
        warehouse.read(CLAIMS)
        .groupBy(*FACILITY_MONTH_KEY, "cod_cbo")
        .agg(
            row_count("n_claims"),
            _count_new(previous_max_ids[CLAIMS]).alias("n_new_claims"),
        )
    )
    joined = roster_totals.join(
        claim_totals, [*FACILITY_MONTH_KEY, "cod_cbo"], "full"
    ).drop("cod_cbo")
    occupation_totals = joined.withColumn(
        "n_unstaffed", F.expr("IF(n_posts IS NULL, n_claims, 0)")
    )
    metric_cols = [
        name for name in occupation_totals.columns if name not in FACILITY_MONTH_KEY
    ]
    monthly_totals = (
        union_by_name(
            [occupation_totals, warehouse.read(FACILITIES).select(*FACILITY_MONTH_KEY)]
        )
        .groupBy(*FACILITY_MONTH_KEY)
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in metric_cols))
    )
    short_names = deduplicate_lookup_table(
        warehouse.read(SHORT_NAMES), SHORT_NAMES.key, "nome_curto"
    )
    return lookup_join(monthly_totals, short_names, SHORT_NAMES.key).select(
        *FACILITY_MONTH_KEY, "nome_curto", *metric_cols
    )
