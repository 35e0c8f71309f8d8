"""Merge revised classification rules and the primary-care occupation list into the warehouse.

Loads are insert-only. Adoption is the only step that modifies stored rows: it overwrites these two
small tables, which affects the care level of claims in every month. A row keeps its id as long as
its key exists, and the ids of deleted rows are never reused.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.ids import with_new_ids
from careledger.operators.joins import with_membership_flag, union_by_name
from careledger.plans.cleaning.extracts import (
    TEAM_SHEET_LAYOUT,
    clean_extract,
    listed_occupations,
)
from careledger.plans.cleaning.results import CleaningResult
from careledger.plans.cleaning.rules import clean_rule_drafts
from careledger.schema import EXTRACT_LINES, PAIR_KEY, RULE_DRAFTS
from careledger.sources.csv_files import read_lines
from careledger.sources.tables import read_table
from careledger.sources.versions import get_job_output, write_table
from careledger.sources.warehouse import Warehouse
from careledger.workspace import scratch_space, staged_with

_VALUE_COLUMNS = ("natureza", "especialidade", "nivel_atencao", "descricao")


def apply_rule_updates(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Clean the rule draft and team sheets in ``input_dir`` and merge both into the warehouse.

    Draft rules are upserted by procedure and occupation pair; other rules are unchanged. The team
    sheets replace the entire primary-care list, unless they contain no occupations. A new key with
    an unknown code is rejected without affecting other rows. Returns every stored or proposed key
    with its ``action``, ``stored_id``, ``id`` and values. These ``decisions`` and the quarantined
    rows are written to the warehouse's ``adopt_classification`` directory.
    """
    spark = warehouse.spark
    output = get_job_output(spark, warehouse.location, "adopt_classification")
    with output.new_version() as folder, scratch_space(spark):
        rules = clean_rule_drafts(read_table(spark, input_dir, RULE_DRAFTS))
        sheets = clean_extract(
            read_lines(spark, input_dir, EXTRACT_LINES), TEAM_SHEET_LAYOUT
        )
        occupations = replace(sheets, rows=listed_occupations(sheets.rows))
        merge_tasks = [
            partial(_merge_proposal, warehouse, rules, folder, is_complete=False),
            partial(
                _merge_proposal,
                warehouse,
                occupations,
                folder,
                is_complete=not sheets.rows.isEmpty(),
            ),
        ]
        decisions_df = union_by_name(run_concurrently(spark, merge_tasks))
    return decisions_df.select(
        "table_name", *PAIR_KEY, "action", "stored_id", "id", *_VALUE_COLUMNS
    )


def adopt_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the rule draft and team sheets into a warehouse branch and return each key's action."""
    return apply_rule_updates(Warehouse.branch(spark, data_dir, output_dir), data_dir)


def _merge_proposal(
    warehouse: Warehouse, proposal: CleaningResult, folder: str, is_complete: bool
) -> DataFrame:
    """Upsert the proposal into its table. If ``is_complete``, also delete keys missing from it."""
    table = proposal.table
    folder = f"{folder}/{proposal.table.name}"
    is_kept = F.col("action") == "kept"
    is_inserted = F.col("action") == "inserted"
    actions_df, (n_kept, n_inserted) = staged_with(
        _plan_merge_actions(warehouse, proposal, is_complete),
        F.count_if(is_kept),
        F.count_if(is_inserted),
    )
    non_inserted_df = actions_df.filter(~is_inserted).withColumn(
        "id", F.expr("IF(action = 'removed', NULL, stored_id)")
    )
    inserted_df = with_new_ids(
        actions_df.filter(is_inserted), above=warehouse.last_id(table)
    )
    decisions_df = write_table(
        union_by_name([non_inserted_df, inserted_df]), f"{folder}/decisions"
    )

    write_tasks = [
        partial(proposal.dropped.write.parquet, f"{folder}/dropped_lines"),
        partial(
            decisions_df.filter("action = 'refused'").write.parquet, f"{folder}/refused"
        ),
    ]
    if n_inserted or n_kept != warehouse.read(table).count():
        write_tasks.append(
            partial(warehouse.replace, table, decisions_df.filter("id IS NOT NULL"))
        )
    run_concurrently(warehouse.spark, write_tasks)
    return decisions_df.withColumn("table_name", F.lit(table.name))


def _plan_merge_actions(
    warehouse: Warehouse, proposal: CleaningResult, is_complete: bool
) -> DataFrame:
    table = proposal.table
    values = F.struct(*(name for name in table.data_columns if name not in table.key))
    stored_id = F.col("id").alias("stored_id")
    stored_df = deduplicate_lookup_table(
        warehouse.read(table), table.key, stored_id, values.alias("stored")
    )
    proposed_df = proposal.rows.select(*table.key, values.alias("proposed"))
    joined_df = stored_df.join(proposed_df, list(table.key), "full")
    reject_reasons = []
    for parent in table.parents:
        joined_df = with_membership_flag(
            joined_df, warehouse.read(parent), parent.key, f"in_{parent.name}"
        )
        is_new_orphan = F.col("stored_id").isNull() & ~F.col(f"in_{parent.name}")
        reject_reasons.append(F.when(is_new_orphan, f"not in {parent.name}"))
    reject_reason = F.coalesce(*reject_reasons)
    action = (
        F.when(reject_reason.isNotNull(), "refused")
        .when(F.col("stored_id").isNull(), "inserted")
        .when(F.col("proposed").isNull(), "removed" if is_complete else "kept")
        .when(F.col("proposed") != F.col("stored"), "updated")
        .otherwise("kept")
    )
    current_values = F.coalesce("proposed", "stored")
    actions_df = joined_df.withColumns(
        {"action": action, "reason": reject_reason, "current": current_values}
    )
    return actions_df.select(*table.key, "action", "reason", "stored_id", "current.*")
