"""Data quality checks on delivered files, for pre-load validation or feedback to the sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.measures import null_to_zero, row_count
from careledger.functions.parsing import iso_date
from careledger.operators.asof import asof_join
from careledger.operators.costly import with_columns_once
from careledger.operators.dedup import find_duplicate_candidates
from careledger.operators.joins import lookup_join, splittable
from careledger.plans.loading.deliveries import (
    ARRIVAL_ORDER,
    FILE_KEY,
    find_label_violations,
    filter_by_target,
    find_type_violations,
    parse_typed_rows,
)
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_MONTH_KEY,
    LOAD_LINES,
    PAIR_KEY,
    ROSTER,
    RULES,
    WAREHOUSE_TABLES,
)
from careledger.sources.csv_files import read_lines
from careledger.sources.csv_lines import parse_cells_to_columns
from careledger.sources.tables import read_table
from careledger.sources.versions import get_job_output
from careledger.workspace import checkpoint_eagerly, stage_as_parquet

# Key columns across all tables. Each is part of the key in every table that contains it.
KEY_COLUMNS = (*FACILITY_MONTH_KEY, *PAIR_KEY, "cns", "situacao")


def required_and_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered cells that are required but missing, or invalid for their column's type."""
    rows = parse_typed_rows(read_lines(spark, data_dir, LOAD_LINES), WAREHOUSE_TABLES)
    return find_type_violations(rows, WAREHOUSE_TABLES).drop("line")


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered rule cells whose service kind or care level is not an allowed label."""
    rows = parse_typed_rows(read_lines(spark, data_dir, LOAD_LINES), [RULES])
    return find_label_violations(rows, RULES).drop("target", "line", "problem")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys delivered more than once. Multiple versions mean a conflict, not an exact duplicate.

    Versions are compared after type conversion, so ``40h`` and ``40`` are equal.
    """
    rows = parse_typed_rows(read_lines(spark, data_dir, LOAD_LINES), WAREHOUSE_TABLES)
    columns = dict.fromkeys(
        name for table in WAREHOUSE_TABLES for name in table.data_columns
    )
    version = F.to_json(
        F.struct(*(name for name in columns if name not in KEY_COLUMNS))
    )
    key = F.struct("target", *KEY_COLUMNS)
    keyed_rows = stage_as_parquet(
        rows.filter("is_well_typed").select(
            key.alias("key"), "delivery_id", "line_no", version.alias("version")
        )
    )
    return (
        find_duplicate_candidates(keyed_rows, ["key"])
        .groupBy("key")
        .agg(
            F.min(F.struct("delivery_id", "line_no")).alias("first"),
            row_count("n_rows"),
            F.count_distinct("delivery_id").alias("n_deliveries"),
            F.count_distinct("version").alias("n_versions"),
        )
        .filter("n_rows > 1")
        .select("key.*", "first.*", "n_rows", "n_deliveries", "n_versions")
        .select(
            "target",
            *ARRIVAL_ORDER,
            *KEY_COLUMNS,
            "n_rows",
            "n_deliveries",
            "n_versions",
        )
    )


def get_delivered_facility_months(lines: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return each facility month per roster or claims file, with its latest snapshot as of then."""
    headers = {name: F.lit(name) for name in FACILITY_MONTH_KEY}
    # A date has only one valid string form, so parsing can be deferred until after aggregation.
    facility_months = (
        parse_cells_to_columns(
            filter_by_target(lines, [ROSTER, CLAIMS]), FILE_KEY, headers
        )
        .transform(splittable)
        .groupBy(*FILE_KEY, *FACILITY_MONTH_KEY)
        .agg(row_count("n_rows"))
        .transform(with_columns_once, {"competencia": iso_date(F.col("competencia"))})
        .select(*FILE_KEY, *FACILITY_MONTH_KEY, "n_rows")
        .dropna()
    )
    snapshot_columns = {"last_snapshot": F.col("competencia")}
    joined = asof_join(
        facility_months,
        facilities,
        ["cod_cnes"],
        "competencia",
        snapshot_columns,
        "left",
    )
    return joined.withColumn(
        "is_orphan", F.expr("last_snapshot IS DISTINCT FROM competencia")
    )


def orphan_preflight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the delivered facility months that have no stored snapshot for that exact month.

    Also write ``files``, with each file's checked and orphan counts and whether it can be loaded.
    """
    lines = read_lines(spark, data_dir, LOAD_LINES)
    facility_months = checkpoint_eagerly(
        get_delivered_facility_months(lines, read_table(spark, data_dir, FACILITIES))
    )
    counts = facility_months.groupBy(*FILE_KEY).agg(
        row_count("pairs"), F.count_if("is_orphan").alias("orphans")
    )
    all_files = filter_by_target(lines, [ROSTER, CLAIMS]).select(*FILE_KEY).distinct()
    file_summary = lookup_join(all_files, counts, FILE_KEY).select(
        *FILE_KEY,
        null_to_zero("pairs").alias("n_pairs_checked"),
        null_to_zero("orphans").alias("n_orphans"),
        (null_to_zero("orphans") == 0).alias("may_load"),
    )
    with get_job_output(spark, output_dir, "orphan_preflight").new_version() as folder:
        file_summary.write.parquet(f"{folder}/files")
    return facility_months.filter("is_orphan").drop("is_orphan")
