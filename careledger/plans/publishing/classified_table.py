"""Materialized table of classified claims, for consumers that find the view's joins too expensive.

A new rule, name or snapshot can restate claims in any month, so an update cannot be limited to the
loaded months. Instead, it compares each claim's new and previous rows in a single pass, then
rewrites only the month partitions that changed.

Published rows consist mostly of names, which makes them expensive to shuffle. An update shuffles
the narrow claim rows once, for the facility join, and adds the names afterwards. Each version saves
its lookup tables, so the next update can recompute a claim's previous row alongside the new one. If
checksums show that the recomputed rows differ from the stored ones, for example after a claim was
edited, the update falls back to joining the stored rows.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import closing
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.concurrency import run_concurrently
from careledger.functions.logic import matching_condition_names
from careledger.operators.joins import lookup_join
from careledger.plans.classification.cascade import LEVEL_COLUMN
from careledger.plans.loading.loads import load_folder
from careledger.plans.publishing.views import (
    CLASSIFIED_COLUMNS,
    PUBLIC_CLAIM_COLUMNS,
    RECORD_COLUMNS,
    as_classified,
    classified_view,
    with_record,
)
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_MONTH_KEY,
    OCCUPATIONS,
    PRIMARY_CARE,
    PROCEDURES,
    RULES,
    SHORT_NAMES,
    Table,
)
from careledger.sources import files
from careledger.sources.pruning import filter_by_months
from careledger.sources.tables import DataFolder, Tables, table_path
from careledger.sources.versions import (
    VersionedFolder,
    get_job_output,
    write_table,
    write_without_shuffle,
)
from careledger.sources.warehouse import Warehouse
from careledger.workspace import scratch_space, stage_as_parquet

# Safe to broadcast: bounded by the national code lists, regardless of facility and claim volume.
_CODE_TABLES = (RULES, PRIMARY_CARE, PROCEDURES, OCCUPATIONS)
_LOOKUP_TABLES = (FACILITIES, SHORT_NAMES, *_CODE_TABLES)

# Directory next to a version's month partitions that holds its lookup tables and change log.
_AUDIT_DIR = "_audit"


def get_classified_output(warehouse: Warehouse) -> VersionedFolder:
    """Return the table's output folder. Each version holds only the months it rewrote."""
    return get_job_output(warehouse.spark, warehouse.location, "classified_claims")


def read_classified(
    output: VersionedFolder, months: Collection[str] | None = None
) -> DataFrame:
    """Read the current table, optionally limited to ``months``, given as ``yyyy-MM-dd``."""
    metadata = output.note(output.current())
    partition_paths = output.current_partitions("month=*")
    # Legacy metadata lists the months only as the keys of its checksums.
    stored_months = (
        metadata["months"] if "months" in metadata else metadata["checksums"]
    )
    selected_months = (
        month for month in stored_months if months is None or month in months
    )
    reader = output.spark.read.schema(StructType.fromJson(metadata["schema"]))
    return reader.parquet(*(partition_paths[month] for month in selected_months))


def update_classified(
    tables: Tables, output: VersionedFolder, last_id: int | None = None
) -> DataFrame:
    """Sync the materialized table with the view over ``tables`` and return new and changed rows.

    ``change`` is ``loaded`` for a claim stored since the last update, ``revealed`` for an older
    claim that had no effective snapshot, and otherwise ``restated``, with the ``changed`` columns.
    Passing the highest claim id as ``last_id`` avoids a scan of the claims.
    """
    spark = output.spark
    tables = _with_broadcast_codes(tables, CLAIMS)
    previous_metadata = output.note()
    view = classified_view(tables)
    if last_id is None:
        last_id = tables[CLAIMS].agg(F.max("id")).first()[0]
    metadata = {"schema": view.schema.jsonValue(), "last_id": last_id}
    if not previous_metadata:
        observed, metrics = _observe_checksums(view, checksum=_published_row_struct())
        with output.new_version() as folder:
            _write_version(observed, tables, folder)
            output.leave_note(folder, **metadata, **_build_version_metadata(metrics))
        return _get_changed_rows(_add_null_previous_row(read_classified(output)), None)

    # Stage the changes next to the table until we know whether a new version is needed.
    with scratch_space(spark), closing(
        files.ScratchFolder(spark, output.path)
    ) as staging:
        paired = _classify_with_previous_rows(
            tables, _read_previous_lookups(output, tables), previous_metadata["last_id"]
        )
        observed, metrics = _observe_checksums(
            paired, checksum=_published_row_struct(), former=F.col("old")
        )
        changes, change_metrics = _observe_checksums(
            _get_changed_rows(observed, previous_metadata["last_id"])
        )
        current_rows, staged_path = paired.drop("old"), f"{staging.path}/worked_out"
        write_table(changes, staged_path)
        metadata |= _build_version_metadata(metrics)
        stale_months = change_metrics.get["months"].split()
        if metadata == previous_metadata and not stale_months:
            return _get_changed_rows(
                _add_null_previous_row(read_classified(output, [])), None
            )

        if metrics.get["former"] != previous_metadata.get("checksum"):
            stored_checksums = _compute_monthly_checksums(read_classified(output))
            stale_months = [
                month
                for month, checksum in _compute_monthly_checksums(current_rows).items()
                if stored_checksums.get(month) != checksum
            ]
            stored_rows = read_classified(output, stale_months).select(
                "id", _published_row_struct().alias("old")
            )
            paired, staged_path = (
                _filter_by_iso_months(current_rows, stale_months).join(
                    stored_rows, "id", "left"
                ),
                f"{staging.path}/joined",
            )
            write_table(
                _get_changed_rows(paired, previous_metadata["last_id"]), staged_path
            )
        with output.new_version() as folder:
            _write_version(
                _filter_by_iso_months(current_rows, stale_months), tables, folder
            )
            output.leave_note(folder, **metadata)
            files.move(spark, staged_path, f"{folder}/{_AUDIT_DIR}/changes")
            return spark.read.schema(changes.schema).parquet(
                f"{folder}/{_AUDIT_DIR}/changes"
            )


def refresh_classified_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the classified claims, load the deliveries, and return added or restated rows."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    output = get_classified_output(warehouse)
    update_classified(warehouse.tables(), output, warehouse.last_id(CLAIMS))
    load_folder(warehouse, data_dir)
    return update_classified(warehouse.tables(), output, warehouse.last_id(CLAIMS))


def _with_broadcast_codes(tables: Tables, *extra_tables: Table) -> Tables:
    """Return the lookups and ``extra_tables``, broadcasting code tables to avoid claim shuffles."""
    selected = {table: tables[table] for table in (*_LOOKUP_TABLES, *extra_tables)}
    return selected | {table: F.broadcast(tables[table]) for table in _CODE_TABLES}


def _write_version(df: DataFrame, tables: Tables, folder: str) -> None:
    """Write the published rows partitioned by month, along with their lookup tables."""
    write_without_shuffle(df.withColumn("month", F.col("competencia")), folder, "month")
    audit_dir = f"{folder}/{_AUDIT_DIR}"
    writes = (
        partial(tables[t].write.parquet, table_path(audit_dir, t))
        for t in _LOOKUP_TABLES
    )
    run_concurrently(df.sparkSession, writes)


def _read_previous_lookups(output: VersionedFolder, tables: Tables) -> Tables:
    """Read the last update's lookup tables, or use ``tables`` as a guess if none were saved."""
    audit_dir = f"{output.current()}/{_AUDIT_DIR}"
    has_audit_dir = files.exists(output.spark, audit_dir)
    return (
        _with_broadcast_codes(DataFolder(output.spark, audit_dir))
        if has_audit_dir
        else tables
    )


def _classify_with_previous_rows(
    tables: Tables, previous_lookups: Tables, previous_last_id: int | None
) -> DataFrame:
    """Build the view over ``tables`` with each ``old`` row, if any, from ``previous_lookups``."""
    claims = tables[CLAIMS].select(*PUBLIC_CLAIM_COLUMNS)
    record = F.struct(*RECORD_COLUMNS)
    facility_months = with_record(claims.select(*FACILITY_MONTH_KEY).distinct(), tables)
    records = with_record(
        facility_months.select(*FACILITY_MONTH_KEY, record.alias("record")),
        previous_lookups,
        "left",
    )
    matched_claims = stage_as_parquet(
        lookup_join(claims, records, FACILITY_MONTH_KEY, "inner")
    )

    was_published = (
        _is_previously_stored(previous_last_id) & F.col("facility_floor").isNotNull()
    )
    flagged_claims = matched_claims.withColumn("was_published", was_published)
    previous_row = F.when(F.col("was_published"), _published_row_struct()).alias("old")
    previous_view = as_classified(
        flagged_claims, previous_lookups, "record", "was_published"
    )
    return as_classified(
        previous_view.select(*PUBLIC_CLAIM_COLUMNS, "record.*", previous_row),
        tables,
        "old",
    )


def _add_null_previous_row(df: DataFrame) -> DataFrame:
    return df.withColumn("old", F.when(F.lit(False), _published_row_struct()))


def _published_row_struct() -> Column:
    return F.struct(*CLASSIFIED_COLUMNS)


def _is_previously_stored(previous_last_id: int | None) -> Column:
    return F.col("id") <= F.lit(previous_last_id).cast("long")


def _filter_by_iso_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    return filter_by_months(df, list(map(date.fromisoformat, months)))


def _row_hash(row: Column) -> Column:
    fields = [row[name] for name in CLASSIFIED_COLUMNS]
    # xxhash64 skips nulls, so also hash a null flag for each field.
    return F.when(row.isNotNull(), F.xxhash64(*fields, *map(F.isnull, fields)))


def _checksum(hashes: str) -> Column:
    """Aggregate a column of row hashes into a string of the row count and the XOR of the hashes."""
    return F.concat_ws(" ", F.count(hashes), F.bit_xor(hashes)).alias(hashes)


def _compute_monthly_checksums(df: DataFrame) -> dict[str, str]:
    """Return the checksum of each month that has published rows."""
    hashed = df.withColumn("checksum", _row_hash(_published_row_struct()))
    monthly_checksums = (
        hashed.groupBy("competencia").agg(_checksum("checksum")).collect()
    )
    return {month.isoformat(): checksum for month, checksum in monthly_checksums}


def _observe_checksums(
    df: DataFrame, **row_structs: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``months`` and a checksum per row struct on write."""
    months = F.array_join(
        F.collect_set("competencia").cast("array<string>"), " "
    ).alias("months")
    hashed = df.select(
        "*", *(_row_hash(row).alias(name) for name, row in row_structs.items())
    )
    metrics = Observation()
    return (
        hashed.observe(metrics, months, *map(_checksum, row_structs)).select(
            *df.columns
        ),
        metrics,
    )


def _build_version_metadata(metrics: Observation) -> dict:
    return {
        "checksum": metrics.get["checksum"],
        "months": sorted(metrics.get["months"].split()),
    }


def _get_changed_rows(paired: DataFrame, previous_last_id: int | None) -> DataFrame:
    """Return the rows that differ from their ``old`` row, with the change type and columns."""
    was_published = F.col("old").isNotNull()
    was_stored = _is_previously_stored(previous_last_id)
    differences = {
        name: was_published & ~F.col(name).eqNullSafe(F.col(f"old.{name}"))
        for name in CLASSIFIED_COLUMNS
    }
    change_type = (
        F.when(was_published, "restated")
        .when(was_stored, "revealed")
        .otherwise("loaded")
    )
    return paired.filter(~_published_row_struct().eqNullSafe(F.col("old"))).select(
        F.when(was_stored, F.col("id")).alias("stored_id"),
        *CLAIMS.key,
        change_type.alias("change"),
        matching_condition_names(differences).alias("changed"),
        "qtd_aprovada",
        "nome_estabelecimento",
        F.col(f"old.{LEVEL_COLUMN}").alias("old_level"),
        LEVEL_COLUMN,
    )
