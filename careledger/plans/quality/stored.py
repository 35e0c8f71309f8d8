"""Data quality checks on the stored tables, as Parquet does not enforce unique or foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.measures import null_to_zero, row_count, sum_columns
from careledger.functions.status import status_or_empty
from careledger.operators.dedup import last_per_key, find_duplicate_candidates
from careledger.operators.joins import (
    with_membership_flag,
    lookup_join,
    semi_join,
    splittable,
    union_by_name,
)
from careledger.plans.cleaning.reports import (
    aggregate_claim_lines,
    parse_lines,
    rejected_batches,
)
from careledger.plans.quality.delivered import KEY_COLUMNS
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_MONTH_KEY,
    OCCUPATIONS,
    PRIMARY_CARE,
    PROCEDURES,
    QUANTITY_COLUMNS,
    REPORT_LINES,
    ROSTER,
    RULES,
    WAREHOUSE_TABLES,
    Table,
    get_child_tables,
)
from careledger.sources.pruning import filter_by_months, collect_months
from careledger.sources.tables import DataFolder, Tables, read_table
from careledger.workspace import checkpoint_eagerly, stage_as_parquet

_CHILD_COUNT_COLUMNS = {
    PRIMARY_CARE: "n_listed",
    RULES: "n_rules",
    ROSTER: "n_roster",
    CLAIMS: "n_claims",
}


def find_missing_parents(tables: Tables, child: Table) -> DataFrame:
    """Return one row per foreign key violation in ``child``, checking all parents in one scan."""
    child_df, fk_check_exprs = tables[child], []
    for parent in child.parents:
        child_df = with_membership_flag(
            child_df, tables[parent], parent.key, f"in_{parent.name}"
        )
        month_expr = "competencia" if parent.is_monthly else "CAST(NULL AS DATE)"
        fk_check_exprs.append(
            f"struct(in_{parent.name} AS found, '{parent.name}' AS parent_table,"
            f" {parent.key[0]} AS code, {month_expr} AS competencia)"
        )
    return (
        child_df.filter(
            " OR ".join(f"NOT in_{parent.name}" for parent in child.parents)
        )
        .selectExpr(
            f"'{child.name}' AS child_table",
            "id AS child_id",
            f"inline(array({', '.join(fk_check_exprs)}))",
        )
        .filter("NOT found")
        .drop("found")
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that reference a missing occupation, procedure or facility month."""
    tables = DataFolder(spark, data_dir)
    return union_by_name(
        find_missing_parents(tables, table)
        for table in WAREHOUSE_TABLES
        if table.parents
    )


def count_child_rows(tables: Tables, parent: Table) -> DataFrame:
    """Count the rows in each child table that reference each row of ``parent``."""
    child_keys_df = union_by_name(
        tables[child].selectExpr(*parent.key, f"1 AS {_CHILD_COUNT_COLUMNS[child]}")
        for child in get_child_tables(parent)
    )
    count_columns = [_CHILD_COUNT_COLUMNS[child] for child in get_child_tables(parent)]
    counts_df = child_keys_df.groupBy(*parent.key).agg(*sum_columns(*count_columns))
    return (
        tables[parent]
        .join(counts_df, list(parent.key), "left")
        .select(
            F.lit(parent.name).alias("parent_table"),
            F.col("id").alias("parent_id"),
            *(
                (
                    null_to_zero(name)
                    if name in count_columns
                    else F.lit(0).cast("long")
                ).alias(name)
                for name in _CHILD_COUNT_COLUMNS.values()
            ),
        )
    )


def blocked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the catalogue entries and facility snapshots whose child rows block their deletion."""
    tables = DataFolder(spark, data_dir)
    counts_df = union_by_name(
        count_child_rows(tables, parent)
        for parent in (OCCUPATIONS, PROCEDURES, FACILITIES)
    )
    return counts_df.withColumn(
        "is_blocked", F.greatest(*_CHILD_COUNT_COLUMNS.values()) > 0
    )


def stored_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in each of the eight warehouse tables.

    Null statuses compare as equal here, so duplicate claims with a null status are also reported.
    """
    tables = DataFolder(spark, data_dir)
    conflicts_df = union_by_name(
        tables[table]
        .groupBy(F.lit(table.name).alias("table_name"), *table.key)
        .agg(
            row_count("n_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("n_rows > 1")
        for table in WAREHOUSE_TABLES
    )
    return conflicts_df.select(
        "table_name", *KEY_COLUMNS, "n_rows", "first_id", "last_id"
    )


def double_counted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored claims that are double-counted because a null status bypassed the unique key."""
    claims_df = read_table(spark, data_dir, CLAIMS).withColumn(
        "situacao", status_or_empty()
    )
    candidates_df = checkpoint_eagerly(find_duplicate_candidates(claims_df, CLAIMS.key))
    min_ids_df = candidates_df.groupBy(*CLAIMS.key).agg(F.min("id").alias("kept_id"))
    return (
        lookup_join(candidates_df, min_ids_df, CLAIMS.key, "inner")
        .filter("id > kept_id")
        .groupBy(*CLAIMS.key, "kept_id")
        .agg(
            F.sort_array(F.collect_list("id")).alias("extra_ids"),
            F.sum("qtd_aprovada").alias("extra_qtd_aprovada"),
            F.sum("val_aprovado").alias("extra_val_aprovado"),
        )
    )


def reconcile(reported_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Return the claim keys whose quantities differ, for facility months present in both inputs."""
    stored_df = (
        semi_join(
            claims_df,
            reported_df.select(*FACILITY_MONTH_KEY).distinct(),
            FACILITY_MONTH_KEY,
        )
        .transform(splittable)
        .withColumn("situacao", status_or_empty())
        .groupBy(*CLAIMS.key)
        .agg(F.struct(*sum_columns(*QUANTITY_COLUMNS)).alias("stored"))
    )
    matched_reports_df = semi_join(
        reported_df,
        claims_df.select(*FACILITY_MONTH_KEY).distinct(),
        FACILITY_MONTH_KEY,
    )
    mismatch_type = (
        F.when(F.col("stored").isNull(), "only_report")
        .when(F.col("report").isNull(), "only_stored")
        .otherwise("different")
    )
    return (
        matched_reports_df.select(
            *CLAIMS.key, F.struct(*QUANTITY_COLUMNS).alias("report")
        )
        .join(stored_df, list(CLAIMS.key), "full")
        .filter("report IS DISTINCT FROM stored")
        .select(
            *CLAIMS.key,
            mismatch_type.alias("finding"),
            *(
                F.col(f"{side}.{name}").alias(name.replace("qtd", side))
                for side in ("report", "stored")
                for name in QUANTITY_COLUMNS
            ),
        )
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quantity mismatches between the payer's latest reports and the stored claims."""
    parsed_df = stage_as_parquet(parse_lines(read_table(spark, data_dir, REPORT_LINES)))
    batch_claims_df = aggregate_claim_lines(
        parsed_df, stage_as_parquet(rejected_batches(parsed_df))
    )
    quantities_df = batch_claims_df.select("batch_id", *CLAIMS.key, *QUANTITY_COLUMNS)
    latest_df = checkpoint_eagerly(
        last_per_key(quantities_df, CLAIMS.key, ["batch_id"])
    )
    claims_df = filter_by_months(
        read_table(spark, data_dir, CLAIMS), collect_months(latest_df)
    )
    return reconcile(latest_df, claims_df)
