"""Detect and apply claim corrections, which the loader skips because their keys already exist."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from itertools import chain
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.functions.logic import any_of, matching_condition_names
from careledger.functions.months import month_label
from careledger.functions.status import status_or_empty
from careledger.operators.dedup import last_per_key, deduplicate_lookup_table
from careledger.operators.joins import lookup_join, semi_join, union_by_name, anti_join
from careledger.plans.loading.deliveries import ARRIVAL_ORDER, parse_valid_rows
from careledger.schema import CLAIMS, MEASURE_COLUMNS, LOAD_LINES
from careledger.sources import files
from careledger.sources.csv_files import read_lines
from careledger.sources.pruning import filter_by_months, collect_months
from careledger.sources.tables import read_table
from careledger.sources.versions import VersionedFolder, get_job_output
from careledger.workspace import checkpoint_eagerly

CORRECTED_COLUMNS = (*CLAIMS.data_columns, "claim_id", "action")


def find_lost_corrections(delivered: DataFrame, claims: DataFrame) -> DataFrame:
    """Return delivered rows whose measures differ from the stored claim's, with the differences."""
    matches = lookup_join(
        delivered, _deduplicate_stored_claims(claims), CLAIMS.key, "inner"
    )
    change_conditions = {
        name: ~F.col(name).eqNullSafe(F.col(f"stored.{name}"))
        for name in MEASURE_COLUMNS
    }
    return matches.filter(any_of(change_conditions.values())).select(
        *ARRIVAL_ORDER,
        "claim_id",
        matching_condition_names(change_conditions).alias("changed"),
        F.expr(
            "CAST(qtd_aprovada AS BIGINT) - stored.qtd_aprovada AS qtd_aprovada_change"
        ),
        F.expr("val_aprovado - stored.val_aprovado AS val_aprovado_change"),
    )


def lost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered claims that the loader would skip even though their measures changed."""
    delivered = checkpoint_eagerly(
        parse_valid_rows(read_lines(spark, data_dir, LOAD_LINES), CLAIMS)
    )
    claims = filter_by_months(
        read_table(spark, data_dir, CLAIMS), collect_months(delivered)
    )
    return find_lost_corrections(delivered, claims)


def apply_corrections(claims: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert the latest delivered measures into the stored claims, returning one row per key.

    ``action`` is ``inserted``, ``updated`` or ``kept``, relative to the stored claim. Delivered
    rows retain their ``delivery_id`` and ``line_no``.
    """
    stored = _deduplicate_stored_claims(
        claims.withColumn("situacao", status_or_empty())
    )
    incoming = delivered.select(*CLAIMS.key, *ARRIVAL_ORDER, _measures_struct("newest"))
    action = (
        F.when(F.col("claim_id").isNull(), "inserted")
        .when(F.col("newest") != F.col("stored"), "updated")
        .otherwise("kept")
    )
    return (
        stored.join(
            last_per_key(incoming, CLAIMS.key, ARRIVAL_ORDER), list(CLAIMS.key), "full"
        )
        .withColumns({"action": action, "figures": F.coalesce("newest", "stored")})
        .select("*", "figures.*")
        .selectExpr(*CORRECTED_COLUMNS, *ARRIVAL_ORDER)
    )


def merge_corrections(
    claims: DataFrame, delivered: DataFrame, target: VersionedFolder
) -> DataFrame:
    """Incrementally merge stored and delivered rows into ``target`` and return the full table.

    The target is partitioned by month. A partition is written when its month first appears in
    ``claims``, and rewritten only when rows are delivered for it. Those rows are deduplicated
    together with the partition's existing corrections, so merges are idempotent and independent of
    delivery order. Late-arriving claims for other months are detected with a high-water mark on
    ``id`` and appended as ``late`` partitions.
    """
    schema = apply_corrections(claims, delivered).schema
    last_id = claims.agg(F.max("id")).first()[0]
    late_rows = None
    if existing_months := target.current_partitions("month=*").keys():
        delivered = checkpoint_eagerly(delivered)
        affected_months = _collect_month_labels(delivered) & existing_months
        prior_corrections = _read_corrected_table(
            target, schema, affected_months
        ).filter("delivery_id IS NOT NULL")
        delivered = union_by_name([delivered, prior_corrections])
        is_unaffected = month_label().isin(*(existing_months - affected_months))
        high_water_mark = target.note().get("last_id")
        new_claims = claims.filter(
            is_unaffected & (high_water_mark is None or F.col("id") > high_water_mark)
        )
        late_rows = _get_late_arriving_rows(
            new_claims,
            _read_corrected_table(target, schema, _collect_month_labels(new_claims)),
        )
        claims = claims.filter(~is_unaffected)

    with target.new_version() as version_dir:
        for partition_column, rows in (
            ("month", apply_corrections(claims, delivered)),
            ("late", late_rows),
        ):
            if rows is not None:
                output_rows = rows.withColumn(partition_column, month_label()).hint(
                    "rebalance", partition_column
                )
                output_rows.write.parquet(
                    version_dir, mode="append", partitionBy=partition_column
                )
        target.leave_note(version_dir, last_id=last_id)
    return _read_corrected_table(target, schema).drop(*ARRIVAL_ORDER)


def merge_claim_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a separate copy of the claims, updated with the latest delivered measures."""
    return merge_corrections(
        read_table(spark, data_dir, CLAIMS),
        parse_valid_rows(read_lines(spark, data_dir, LOAD_LINES), CLAIMS),
        get_job_output(spark, output_dir, "corrected_claims"),
    )


def _get_late_arriving_rows(
    new_claims: DataFrame, existing_rows: DataFrame
) -> DataFrame:
    """Return rows for keys that had no stored claim yet, preserving any delivered measures."""
    filled = new_claims.withColumn("situacao", status_or_empty())
    unmatched_claims = anti_join(
        filled, existing_rows.filter("claim_id IS NOT NULL"), CLAIMS.key
    )
    corrections = semi_join(
        existing_rows.filter("claim_id IS NULL"), filled, CLAIMS.key
    )
    return apply_corrections(unmatched_claims, corrections)


def _read_corrected_table(
    target: VersionedFolder, schema: StructType, months: Collection[str] | None = None
) -> DataFrame:
    """Read each month's latest full partition and upsert the late-arriving rows added since."""
    base_paths, late_paths = {}, defaultdict(list)
    for version_dir in target.versions().values():
        for partition_dir in files.glob_paths(target.spark, version_dir, "*=*"):
            partition_column, month = basename(partition_dir).split("=")
            if months is not None and month not in months:
                continue
            if partition_column == "late":
                late_paths[month].append(partition_dir)
            else:
                base_paths[month], late_paths[month] = partition_dir, []
    reader = target.spark.read.schema(schema)
    late_rows = reader.parquet(*chain(*late_paths.values()))
    return union_by_name(
        [
            late_rows,
            anti_join(reader.parquet(*base_paths.values()), late_rows, CLAIMS.key),
        ]
    )


def _collect_month_labels(df: DataFrame) -> set[str]:
    return {month.isoformat()[:7] for month in collect_months(df)}


def _measures_struct(name: str) -> Column:
    return F.struct(*MEASURE_COLUMNS).alias(name)


def _deduplicate_stored_claims(claims: DataFrame) -> DataFrame:
    return deduplicate_lookup_table(
        claims, CLAIMS.key, F.col("id").alias("claim_id"), _measures_struct("stored")
    )
