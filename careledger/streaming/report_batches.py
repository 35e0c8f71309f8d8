"""Streaming aggregations over payer reports. Late lines are never dropped.

Both jobs need exact distinct counts, which are not additive across micro-batches. Each micro-batch
therefore appends partial counts at the grain of the distinct keys, and only the affected groups are
recomputed from all their partial counts. These are stored in a table rather than in streaming state,
which would grow unbounded without a watermark. The table is partitioned by report batch range or
date range, and only the affected partitions are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.measures import null_to_zero, row_count, sum_columns
from careledger.functions.months import month_index, month_label
from careledger.operators.joins import semi_join, splittable
from careledger.plans.cleaning.reports import (
    validate_batches,
    get_invalid_lines,
    parse_lines,
)
from careledger.schema import CLAIMS, QUANTITY_COLUMNS, REPORT_LINES
from careledger.sources.tables import read_table
from careledger.streaming.runner import (
    REPLAY_MICRO_BATCHES,
    StreamingJob,
    split_by_range,
    split_by_hash,
)
from careledger.streaming.sinks import AppendTable, UpsertTable
from careledger.workspace import scratch_space, stage_as_parquet

LATE_AFTER_MONTHS = 3
BATCHES_PER_PARTITION = 64


class BatchStatus(StreamingJob):
    """Maintain validation status and totals per report batch. A later file can still invalidate a batch."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.status = UpsertTable(spark, f"{self.folder}/status", ["batch_id"])
        self.quarantine = AppendTable(spark, f"{self.folder}/quarantine")
        batch_range = F.expr(f"batch_id DIV {BATCHES_PER_PARTITION}")
        self._tallies = AppendTable(spark, f"{self.folder}/tallies", batch_range)

    def stream(self, landing_dir: str) -> DataFrame:
        return self.arrivals(landing_dir, REPORT_LINES)

    def write(self, micro_batch_df: DataFrame, number: int) -> None:
        with scratch_space(self.spark):
            lines_df = stage_as_parquet(parse_lines(micro_batch_df))
            tasks = [
                partial(self.quarantine.append, get_invalid_lines(lines_df), number),
                partial(self._update_status, lines_df, number),
            ]
            run_concurrently(self.spark, tasks)

    def _update_status(self, lines_df: DataFrame, number: int) -> None:
        partial_counts_df = lines_df.groupBy(
            "batch_id", "file_name", "is_valid", *CLAIMS.key
        ).agg(*_line_count_aggregates(), *sum_columns(*QUANTITY_COLUMNS))
        affected_df = _append_partial_counts(
            self._tallies, partial_counts_df, number, ["batch_id"]
        )
        self.status.upsert(_compute_batch_status(affected_df), number)


class ReportArrivals(StreamingJob):
    """Count files and lines per arrival day and billing month, and flag late arrivals."""

    key = ("day", "month")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.days = UpsertTable(spark, f"{self.folder}/days", self.key)
        self._tallies = AppendTable(spark, f"{self.folder}/tallies", month_label("day"))

    def stream(self, landing_dir: str) -> DataFrame:
        return self.arrivals(landing_dir, REPORT_LINES)

    def write(self, micro_batch_df: DataFrame, number: int) -> None:
        arrival_day = F.col("received_at").cast("date").alias("day")
        partial_counts_df = (
            parse_lines(micro_batch_df)
            .groupBy(arrival_day, "competencia", "batch_id", "file_name")
            .agg(*_line_count_aggregates())
            .withColumn("month", F.coalesce(month_label(), F.lit("unknown")))
        )
        is_late = month_index("day") - month_index() >= LATE_AFTER_MONTHS
        daily_counts_df = (
            _append_partial_counts(self._tallies, partial_counts_df, number, self.key)
            .groupBy(*self.key)
            .agg(
                *sum_columns("n_lines", "n_invalid"),
                F.count_distinct("batch_id", "file_name").alias("n_files"),
                F.bool_or(is_late.eqNullSafe(True)).alias("is_late"),
            )
        )
        self.days.upsert(daily_counts_df, number)


def stream_consolidate_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = REPLAY_MICRO_BATCHES,
) -> DataFrame:
    """Replay report lines out of order through :class:`BatchStatus` and return the status table."""
    lines_df = read_table(spark, data_dir, REPORT_LINES)
    job = BatchStatus(spark, output_dir)
    job.replay({REPORT_LINES: split_by_hash(lines_df, REPORT_LINES.key, increments)})
    return job.status.read()


def stream_report_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = REPLAY_MICRO_BATCHES,
) -> DataFrame:
    """Replay report lines in arrival order through :class:`ReportArrivals` and return daily counts."""
    lines_df = read_table(spark, data_dir, REPORT_LINES)
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', received_at)"
    )
    job = ReportArrivals(spark, output_dir)
    job.replay({REPORT_LINES: split_by_range(lines_df, epoch_seconds, increments)})
    return job.days.read()


def _line_count_aggregates() -> list[Column]:
    return [row_count("n_lines"), F.count_if(~F.col("is_valid")).alias("n_invalid")]


def _append_partial_counts(
    table: AppendTable,
    partial_counts_df: DataFrame,
    number: int,
    group_cols: Sequence[str],
) -> DataFrame:
    """Append a micro-batch's partial counts and return all partial counts for the affected groups."""
    table.append(partial_counts_df, number)
    appended_df, partitions = table.read_newest()
    return splittable(
        semi_join(
            table.read(partitions),
            appended_df.select(*group_cols).distinct(),
            group_cols,
        )
    )


def _compute_batch_status(partial_counts_df: DataFrame) -> DataFrame:
    is_valid = F.col("is_valid")
    totals_df = partial_counts_df.groupBy("batch_id").agg(
        *sum_columns("n_lines", "n_invalid"),
        F.count_distinct(F.when(is_valid, True), *CLAIMS.key).alias("n_claims"),
        *(
            null_to_zero(F.sum(F.when(is_valid, F.col(name)))).alias(name)
            for name in QUANTITY_COLUMNS
        ),
    )
    rejection_flags = ["doubled_facility", "mixed_months"]
    validated_df = totals_df.join(
        validate_batches(partial_counts_df.filter(is_valid)), "batch_id", "left"
    )
    return validated_df.fillna(False, rejection_flags).selectExpr(
        "batch_id",
        "n_lines",
        "n_invalid",
        *rejection_flags,
        *(
            f"IF({' OR '.join(rejection_flags)}, NULL, {n}) AS {n}"
            for n in ("n_claims", *QUANTITY_COLUMNS)
        ),
    )
