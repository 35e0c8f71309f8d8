"""Parse, validate and aggregate payer reports into claims.

A batch should cover one month, with one file per facility. A facility in two files would be
double-counted, and a second month means that files were mixed up, so either rejects the whole
batch. Both batch validation and aggregation use only valid lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.logic import any_of, matching_condition_names
from careledger.functions.measures import row_count, sum_columns
from careledger.functions.months import month_label
from careledger.functions.parsing import (
    parse_brazilian_integer,
    parse_brazilian_money,
    month_slash_year,
    parse_procedure_code,
)
from careledger.functions.status import denial_reason
from careledger.operators.costly import with_columns_once
from careledger.operators.joins import semi_join, splittable, union_by_name, anti_join
from careledger.schema import (
    AMOUNT_COLUMNS,
    CLAIMS,
    MEASURE_COLUMNS,
    QUANTITY_COLUMNS,
    REPORT_LINES,
)
from careledger.sources.csv_files import write_csv_folders
from careledger.sources.tables import read_table
from careledger.sources.versions import get_job_output, write_table
from careledger.workspace import checkpoint_eagerly, stage_as_parquet

_RAW_COLUMNS = ("cnes", "mes_ano", "procedimento", "cbo", *MEASURE_COLUMNS, "situacao")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse report lines into typed claim columns and add an ``is_valid`` flag.

    Invalid lines keep their raw values in ``raw_NAME`` columns for quarantine. Monetary amounts are
    optional.
    """
    trim_exprs = (f"nullif(trim({name}), '') AS raw_{name}" for name in _RAW_COLUMNS)
    trimmed = lines.selectExpr(*REPORT_LINES.key, "received_at", *trim_exprs)
    parsed = with_columns_once(
        trimmed,
        {
            "cod_cnes": F.col("raw_cnes"),
            "competencia": month_slash_year(F.col("raw_mes_ano")),
            "cod_proced": parse_procedure_code(F.col("raw_procedimento")),
            "cod_cbo": F.col("raw_cbo"),
            **{
                name: parse_brazilian_integer(F.col(f"raw_{name}"))
                for name in QUANTITY_COLUMNS
            },
            **{
                name: parse_brazilian_money(F.col(f"raw_{name}"))
                for name in AMOUNT_COLUMNS
            },
            "situacao": denial_reason(F.col("raw_situacao")),
        },
    )
    has_invalid_cell = any_of(_invalid_cell_conditions().values())
    raw_if_invalid = {
        f"raw_{name}": F.expr(f"IF(is_valid, NULL, raw_{name})")
        for name in _RAW_COLUMNS
    }
    return parsed.withColumn("is_valid", ~has_invalid_cell).withColumns(raw_if_invalid)


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their key, invalid column names and raw values."""
    bad_columns = matching_condition_names(_invalid_cell_conditions()).alias(
        "bad_columns"
    )
    raw_columns = (f"raw_{name}" for name in _RAW_COLUMNS)
    return parsed.filter("NOT is_valid").select(
        *REPORT_LINES.key, bad_columns, *raw_columns
    )


def validate_batches(valid_lines: DataFrame) -> DataFrame:
    """Compute the ``doubled_facility`` and ``mixed_months`` flags for each batch."""
    per_facility = valid_lines.groupBy("batch_id", "cod_cnes").agg(
        (F.min("file_name") < F.max("file_name")).alias("doubled_facility"),
        F.min("competencia").alias("first_month"),
        F.max("competencia").alias("last_month"),
    )
    return per_facility.groupBy("batch_id").agg(
        F.bool_or("doubled_facility").alias("doubled_facility"),
        (F.min("first_month") < F.max("last_month")).alias("mixed_months"),
    )


def rejected_batches(parsed: DataFrame) -> DataFrame:
    """Return the :func:`validate_batches` results for batches that fail validation."""
    return validate_batches(parsed.filter("is_valid")).filter(
        "doubled_facility OR mixed_months"
    )


def aggregate_claim_lines(parsed: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    """Sum valid lines into one claim per accepted batch and key, including identical lines."""
    accepted_lines = anti_join(
        parsed.filter("is_valid"), rejected_batches, ["batch_id"]
    )
    return (
        splittable(accepted_lines)
        .groupBy("batch_id", *CLAIMS.key)
        .agg(*sum_columns(*MEASURE_COLUMNS))
    )


def write_rejects(parsed: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``line_quarantine`` and ``rejected_batches`` tables, and return the latter."""
    write_tasks = [
        partial(
            write_table, rejected_batches(parsed), f"{output_dir}/rejected_batches"
        ),
        partial(
            write_table, get_invalid_lines(parsed), f"{output_dir}/line_quarantine"
        ),
    ]
    return run_concurrently(parsed.sparkSession, write_tasks)[0]


def parse_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report line's month, Brazilian-format numbers, procedure and denial reason."""
    parsed = parse_lines(read_table(spark, data_dir, REPORT_LINES))
    return parsed.selectExpr(*REPORT_LINES.key, *CLAIMS.data_columns, "is_valid")


def report_batch_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate facilities and mixed months in each batch, with the affected files."""
    valid_lines = parse_lines(read_table(spark, data_dir, REPORT_LINES)).filter(
        "is_valid"
    )
    line_counts = checkpoint_eagerly(
        valid_lines.groupBy("batch_id", "file_name", "cod_cnes", "competencia").agg(
            row_count("n_lines")
        )
    )
    mixed_month_batches = validate_batches(line_counts).filter("mixed_months")
    candidate_violations = [
        line_counts.withColumns(
            {"guard": F.lit("facility_in_many_files"), "offender": F.col("cod_cnes")}
        ),
        semi_join(line_counts, mixed_month_batches, ["batch_id"]).withColumns(
            {"guard": F.lit("mixed_months"), "offender": month_label()}
        ),
    ]
    return (
        union_by_name(candidate_violations)
        .groupBy("batch_id", "guard", "offender")
        .agg(
            F.sort_array(F.collect_set("file_name")).alias("files"),
            *sum_columns("n_lines"),
        )
        .filter("guard = 'mixed_months' OR size(files) > 1")
    )


def consolidate_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build load-ready claims from all batches that pass validation.

    Claims are written to ``claims.csv/month=yyyy-MM/batch_id=N``, where the loader reads each batch
    as one delivery. Invalid lines and rejected batches are written to the same output version.
    """
    parsed = stage_as_parquet(parse_lines(read_table(spark, data_dir, REPORT_LINES)))
    with get_job_output(
        spark, output_dir, "consolidate_reports"
    ).new_version() as version_dir:
        claims = checkpoint_eagerly(
            aggregate_claim_lines(parsed, write_rejects(parsed, version_dir))
        )
        output_rows = claims.select(
            *CLAIMS.data_columns, month_label().alias("month"), "batch_id"
        )
        write_csv_folders(
            output_rows, f"{version_dir}/{CLAIMS.name}.csv", ["month", "batch_id"]
        )
    return claims


def _invalid_cell_conditions() -> dict[str, Column]:
    """Map claim columns to conditions that detect unparseable or missing required values."""
    required_checks = {
        f.name: F.col(f.name).isNull() for f in CLAIMS.data_fields if f.required
    }
    amount_checks = {
        name: F.col(name).isNull() & F.col(f"raw_{name}").isNotNull()
        for name in AMOUNT_COLUMNS
    }
    return required_checks | amount_checks
