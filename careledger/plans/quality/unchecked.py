"""Validate and ingest rows that bypassed the loader through a manual write or a concurrent run.

These rows have no source file, so each is validated individually. Codes are trimmed and a null
status is normalized to an empty string. Each row is then assigned the first matching outcome:

* ``unknown_table``: its target is not a warehouse table;
* ``incomplete``: a required field is null or empty;
* ``invalid``: a rule's kind or level is not an allowed label;
* ``unknown_code``: its key is new, and its procedure or occupation is not in the catalogue;
* ``orphan``: its key is new, and its facility has no snapshot for that exact month;
* ``admitted``: its key is new, and it has the lowest id among the valid rows with that key;
* ``repeat``: the stored or admitted row with the same key has the same values;
* ``conflict``: that row has different values. It is left unchanged, pending manual review.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.care_level import intrinsic_level
from careledger.functions.logic import all_of, matching_condition_names
from careledger.functions.measures import row_count, sum_columns
from careledger.functions.status import status_or_empty
from careledger.functions.text import is_filled
from careledger.operators.dedup import first_per_key, deduplicate_lookup_table
from careledger.operators.ids import with_new_ids
from careledger.operators.joins import (
    with_membership_flag,
    lookup_join,
    semi_join,
    splittable,
    union_by_name,
)
from careledger.plans.loading.loader import group_into_load_stages
from careledger.plans.quality.repair import has_invalid_label
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    PAIR_KEY,
    PROCEDURES,
    RULES,
    UNCHECKED_ROWS,
    WAREHOUSE_TABLES,
    Table,
)
from careledger.sources.pruning import collect_months
from careledger.sources.tables import DataFolder, read_table
from careledger.sources.versions import get_job_output, write_table
from careledger.sources.warehouse import Warehouse
from careledger.workspace import scratch_space, stage_as_parquet

IS_REJECTED_SQL = "outcome NOT IN ('admitted', 'repeat')"

_CODE_COLUMNS = ("cod_cnes", *PAIR_KEY, "cns")


def ingest_unchecked_rows(warehouse: Warehouse, unchecked: DataFrame) -> DataFrame:
    """Append valid rows with new keys, parent tables first, and return every row's ``outcome``.

    ``stored_id`` is the lowest id stored for the row's key before the run. ``differing`` lists the
    conflicting columns in alphabetical order. The ``outcomes`` table and a ``quarantine`` table of
    rejected rows are written to the warehouse's ``admit_unchecked_rows`` folder. Existing rows are
    never updated, and a rerun appends only the rows that are still missing.
    """
    spark = warehouse.spark
    output = get_job_output(spark, warehouse.location, "admit_unchecked_rows")
    with output.new_version() as version_dir, scratch_space(spark):
        unknown_table_df = unchecked.filter(
            ~F.col("table_name").isin([t.name for t in WAREHOUSE_TABLES])
        )
        outcome_dfs = [
            unknown_table_df.selectExpr(
                "table_name", "id AS source_id", "'unknown_table' AS outcome"
            )
        ]
        for stage in group_into_load_stages(WAREHOUSE_TABLES):
            tasks = (
                partial(_ingest_table, warehouse, unchecked, table) for table in stage
            )
            outcome_dfs += run_concurrently(spark, tasks)
        combined_df = union_by_name(outcome_dfs).withColumn(
            "differing", F.coalesce("differing", F.array())
        )
        outcomes_df = write_table(combined_df, f"{version_dir}/outcomes")
        rejected_df = outcomes_df.filter(IS_REJECTED_SQL).selectExpr(
            "source_id AS id", "outcome"
        )
        unchecked.join(rejected_df, "id").write.parquet(f"{version_dir}/quarantine")
    return outcomes_df


def admit_unchecked_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid unchecked rows into a warehouse branch and return the outcome of every row."""
    unchecked = read_table(spark, data_dir, UNCHECKED_ROWS)
    return ingest_unchecked_rows(
        Warehouse.branch(spark, data_dir, output_dir), unchecked
    )


def unchecked_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each manually entered rule with its expected level and the claim volume it would affect.

    Ingestion accepts any allowed level, so review this report first. ``derived_level`` is computed
    from the rule's kind, specialty and procedure name, and ``is_stale`` is true when the entered
    level differs from it. ``stored_level`` is the level of the stored rule for the same procedure
    and occupation, if there is one.
    """
    tables = DataFolder(spark, data_dir)
    procedure_names_df = deduplicate_lookup_table(
        tables[PROCEDURES], PROCEDURES.key, "descricao"
    )
    stored_levels_df = deduplicate_lookup_table(
        tables[RULES], PAIR_KEY, F.col("nivel_atencao").alias("stored_level")
    )
    claim_totals_df = (
        tables[CLAIMS]
        .groupBy(*PAIR_KEY)
        .agg(row_count("n_claims"), *sum_columns("qtd_aprovada"))
    )
    rules_df = (
        lookup_join(
            _select_table_rows(tables[UNCHECKED_ROWS], RULES),
            procedure_names_df,
            PROCEDURES.key,
        )
        .select(
            *PAIR_KEY,
            "source_id",
            "nivel_atencao",
            intrinsic_level().alias("derived_level"),
        )
        .withColumn(
            "is_stale", ~F.col("nivel_atencao").eqNullSafe(F.col("derived_level"))
        )
    )
    enriched_df = lookup_join(
        lookup_join(rules_df, stored_levels_df, PAIR_KEY), claim_totals_df, PAIR_KEY
    )
    return enriched_df.fillna(0, ["n_claims", "qtd_aprovada"])


def _select_table_rows(unchecked: DataFrame, table: Table) -> DataFrame:
    columns = (
        F.trim(name).alias(name) if name in _CODE_COLUMNS else name
        for name in table.data_columns
    )
    filtered_df = unchecked.filter(F.col("table_name") == table.name)
    return _normalize_key(
        filtered_df.select(F.col("id").alias("source_id"), *columns), table
    )


def _normalize_key(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumn("situacao", status_or_empty()) if table == CLAIMS else df


def _ingest_table(
    warehouse: Warehouse, unchecked: DataFrame, table: Table
) -> DataFrame:
    df = _select_table_rows(unchecked, table)
    validated_df = stage_as_parquet(
        _validate_rows(
            warehouse, df, table, collect_months(df) if table.is_monthly else ()
        )
    )
    new_df = validated_df.filter("fault IS NULL AND stored_id IS NULL").select(
        *df.columns
    )
    inserts_df = with_new_ids(
        first_per_key(new_df, table.key, ["source_id"]), warehouse.last_id(table)
    )
    if not inserts_df.isEmpty():
        warehouse.append(table, inserts_df)

    inserted_values_df = inserts_df.select(
        *table.key, _values_struct(table, "first"), F.expr("source_id AS first_id")
    )
    existing_values = F.coalesce("stored", "first")
    diff_conditions = {
        name: ~F.col(name).eqNullSafe(existing_values[name])
        for name in _get_value_columns(table)
    }
    outcome = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("source_id") == F.col("first_id"), "admitted")
        .when(_values_struct(table, "own") == existing_values, "repeat")
        .otherwise("conflict")
    )
    return lookup_join(validated_df, inserted_values_df, table.key).select(
        F.lit(table.name).alias("table_name"),
        "source_id",
        outcome.alias("outcome"),
        "stored_id",
        F.when(
            F.col("fault").isNull(), matching_condition_names(diff_conditions)
        ).alias("differing"),
    )


def _validate_rows(
    warehouse: Warehouse, df: DataFrame, table: Table, months: Sequence[date]
) -> DataFrame:
    """Add each row's validation error (``fault``) and its key's ``stored_id`` and ``stored`` values."""
    keys_df = df.select(*table.key).distinct()
    matched_df = splittable(
        semi_join(
            _normalize_key(warehouse.read(table, months), table), keys_df, table.key
        )
    )
    stored_df = deduplicate_lookup_table(
        matched_df,
        table.key,
        F.expr("id AS stored_id"),
        _values_struct(table, "stored"),
    )
    joined_df = lookup_join(df, stored_df, table.key)

    required_columns = (
        F.col(field.name).cast("string")
        for field in table.data_fields
        if field.required
    )
    error_code = F.when(~all_of(map(is_filled, required_columns)), "incomplete")
    error_code = error_code.when(has_invalid_label(table), "invalid")
    for parent in sorted(table.parents, key=lambda parent: parent == FACILITIES):
        flag_column = f"in_{parent.name}"
        joined_df = with_membership_flag(
            joined_df, warehouse.read(parent, months), parent.key, flag_column
        )
        is_missing_parent = F.col("stored_id").isNull() & ~F.col(flag_column)
        error_code = error_code.when(
            is_missing_parent, "orphan" if parent == FACILITIES else "unknown_code"
        )
    return joined_df.select(
        *df.columns, "stored_id", "stored", error_code.alias("fault")
    )


def _get_value_columns(table: Table) -> list[str]:
    return sorted(set(table.data_columns) - set(table.key))


def _values_struct(table: Table, name: str) -> Column:
    return F.struct(*_get_value_columns(table)).alias(name)
