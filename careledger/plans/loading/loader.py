"""Validate delivered files and load them into the append-only warehouse.

Each file is fully validated before any of it is written, and is rejected for the first of these
reasons that applies:

* ``invalid``: a value is missing, unparseable or not an allowed label;
* ``orphan``: a row has no facility snapshot for its exact month;
* ``unknown_code``: a row with a new key has a procedure or occupation code not in the catalogue.

Rows from accepted files are deduplicated by key, keeping the first to arrive, and inserted if the
key is not already stored. Existing rows are never updated. Parent tables are written before their
children, and validation results do not depend on how much of the same input is already stored. The
load is therefore idempotent: rerun it to recover from a failure at any point.

All files of all deliveries are validated together using joins and aggregations, so the number of
Spark jobs depends only on the number of tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.measures import null_to_zero, row_count
from careledger.operators.dedup import first_per_key
from careledger.operators.ids import with_new_ids
from careledger.operators.joins import (
    lookup_join,
    semi_join,
    splittable,
    union_by_name,
    anti_join,
)
from careledger.plans.loading.deliveries import (
    ARRIVAL_ORDER,
    FILE_KEY,
    find_label_violations,
    filter_by_target,
    find_type_violations,
    parse_typed_rows,
)
from careledger.schema import FACILITIES, WAREHOUSE_TABLES, Table
from careledger.sources.csv_lines import extract_file_headers
from careledger.sources.tables import Tables
from careledger.sources.versions import VersionedFolder, write_table
from careledger.sources.warehouse import Warehouse
from careledger.workspace import scratch_space, stage_as_parquet, staged_with

REJECTION_OUTCOMES = ("invalid", "orphan", "unknown_code")
VIOLATION_COLUMNS = (
    *FILE_KEY,
    "line_no",
    "outcome",
    "column_name",
    "problem",
    "raw_value",
    "line",
)


@dataclass(frozen=True)
class LoadBatch:
    """A batch of typed rows to validate and load."""

    tables: Sequence[Table]
    """The target tables, parents first."""
    files: DataFrame
    """One row per ``delivery_id`` and ``target``, with ``n_submitted``."""
    rows: DataFrame
    """The file key, ``line_no``, ``line`` and the tables' columns. Scanned multiple times."""
    bad_cells: DataFrame
    """The file key, ``line_no``, ``line``, ``column_name``, ``problem`` and ``raw_value``."""
    months: Sequence[date]
    """The billing months in the batch. Reads of stored data are pruned to these months."""


@dataclass(frozen=True)
class LoadPolicy:
    """Options that control how strictly a load is validated."""

    stop_at_refusal: bool = True
    """After a rejected file, skip its delivery's files for later tables and mark them ``not_run``."""
    accept_earlier_snapshot: bool = False
    """Let a snapshot from an earlier month satisfy the orphan check, consistent with the views."""


@dataclass(frozen=True)
class LoadReport:
    """The result of a load, as recorded in the load log."""

    files: DataFrame
    """Per file: ``outcome``, ``n_submitted``, ``n_inserted`` and ``n_skipped``."""
    offences: DataFrame
    """Each violation with its line and reason, including those in ``not_run`` files."""
    last_old_ids: Mapping[Table, int]
    """Per table, the maximum id before this run. Rows inserted by this run have higher ids."""

    def raise_if_refused(self) -> None:
        rejected_count = self.files.filter("outcome <> 'loaded'").count()
        if rejected_count:
            raise FilesRefused(rejected_count, self)


class FilesRefused(Exception):
    """Raised when some files were not loaded. The rest were; ``report`` has each file's outcome."""

    def __init__(self, count: int, report: LoadReport):
        super().__init__(
            f"{count} file(s) were not loaded; the load log has the lines and reasons"
        )
        self.report = report


def build_load_batch(
    lines: DataFrame, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> LoadBatch:
    """Parse the files for ``tables`` once and stage the rows. Other targets are ignored."""
    # List files from their headers so that those without data rows still appear in the report.
    headers = extract_file_headers(filter_by_target(lines, tables), FILE_KEY)
    files = headers.selectExpr(*FILE_KEY, "n_rows AS n_submitted")
    month = (
        F.col("competencia")
        if any(table.is_monthly for table in tables)
        else F.lit(None)
    )
    typed_df = parse_typed_rows(lines, tables, headers)
    distinct_months = F.collect_set(month.cast("string"))
    partition_cols = ["target"] if len(tables) > 1 else []
    rows, (months_str,) = staged_with(
        typed_df, F.array_join(distinct_months, " "), partition_by=partition_cols
    )
    months = sorted(map(date.fromisoformat, months_str.split()))
    tables_with_labels = [
        table for table in tables if any(field.labels for field in table.fields)
    ]
    violations = [
        find_type_violations(rows, tables),
        *(find_label_violations(rows, t) for t in tables_with_labels),
    ]
    return LoadBatch(tables, files, rows, union_by_name(violations), months)


def get_load_log(warehouse: Warehouse) -> VersionedFolder:
    """Return the load log: one version per load, holding its ``files`` and ``offences`` tables."""
    return VersionedFolder(warehouse.spark, f"{warehouse.location}/load_log")


def load(
    warehouse: Warehouse,
    batch: LoadBatch,
    policy: LoadPolicy = LoadPolicy(),
    log_folder: str | None = None,
) -> LoadReport:
    """Validate the batch's files and append the new rows from the valid ones.

    The report is written to ``log_folder``, by default a new version of :func:`get_load_log`.
    """
    if log_folder is None:
        with get_load_log(warehouse).new_version() as folder:
            return load(warehouse, batch, policy, folder)

    with scratch_space(warehouse.spark):
        run = _LoadRun(warehouse, batch, policy)
        for stage in group_into_load_stages(batch.tables):
            run.check(stage)
            run.insert(stage)
        return run.report(log_folder)


def append_if_absent(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    months: Sequence[date] | None,
    last_id: int,
) -> DataFrame:
    """Insert the earliest-arriving row for each key not yet in the table, and return those rows.

    Only the stored ``months`` that the rows fall in are read, which avoids a full table scan.
    """
    new_rows = anti_join(rows, warehouse.read(table, months), table.key)
    return _deduplicate_and_append(warehouse, table, new_rows, last_id)


def _deduplicate_and_append(
    warehouse: Warehouse, table: Table, new_rows: DataFrame, last_id: int
) -> DataFrame:
    candidates = splittable(new_rows.selectExpr(*ARRIVAL_ORDER, *table.data_columns))
    deduplicated = first_per_key(candidates, table.key, ARRIVAL_ORDER)
    observation = Observation()
    rows_with_ids = with_new_ids(
        deduplicated.observe(observation, row_count("n_rows")), above=last_id
    )
    if not observation.get["n_rows"]:
        return rows_with_ids.limit(0)
    warehouse.append(table, rows_with_ids)
    return rows_with_ids


class _LoadRun:
    """The state of a single load, including the violations found and rows inserted so far."""

    def __init__(self, warehouse: Warehouse, batch: LoadBatch, policy: LoadPolicy):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.submission = batch
        self.policy = policy
        self.tables = list(batch.tables)
        self.refusal_scope = (
            ["delivery_id"] if policy.stop_at_refusal else list(FILE_KEY)
        )
        self.months = batch.months
        self.last_ids: dict[Table, int] = {}
        self.unstored: dict[Table, DataFrame] = {}
        self.offences: list[DataFrame] = []
        self.inserted: list[DataFrame] = []

    def check(self, stage: Sequence[Table]) -> None:
        """Validate the files for one stage. All of its parent tables must already be written."""
        checks = [partial(self._orphans, stage)]
        checks += [partial(self._unknown_codes, table) for table in stage]
        id_lookups = [partial(self.warehouse.last_id, table) for table in stage]
        results = run_concurrently(self.spark, [*id_lookups, *checks])
        self.last_ids.update(zip(stage, results))
        violations = list(chain(*results[len(stage) :]))
        if not self.offences:
            violations.append(
                self.submission.bad_cells.withColumn("outcome", F.lit("invalid"))
            )
        # Staging gives Spark accurate size statistics, so it can exclude rejected files without a shuffle.
        self.offences.append(
            stage_as_parquet(
                union_by_name(violations)
                .selectExpr(*VIOLATION_COLUMNS)
                .hint("rebalance")
            )
        )

    def insert(self, stage: Sequence[Table]) -> None:
        self.inserted += run_concurrently(
            self.spark, (partial(self._insert, table) for table in stage)
        )

    def report(self, folder: str) -> LoadReport:
        writes = [
            partial(write_table, self._outcomes(), f"{folder}/files"),
            partial(write_table, union_by_name(self.offences), f"{folder}/offences"),
        ]
        return LoadReport(*run_concurrently(self.spark, writes), self.last_ids)

    def _insert(self, table: Table) -> DataFrame:
        table_index = self.tables.index(table)
        violations = filter_by_target(
            union_by_name(self.offences), self.tables[: table_index + 1]
        )
        scope_key = self.refusal_scope
        accepted = anti_join(
            self.unstored[table], violations.select(*scope_key).distinct(), scope_key
        )
        inserted = _deduplicate_and_append(
            self.warehouse, table, accepted, self.last_ids[table]
        )
        return inserted.select("delivery_id", F.lit(table.name).alias("target"))

    def _unknown_codes(self, table: Table) -> list[DataFrame]:
        """Find new rows with a code missing from its catalogue. Rows with stored keys are exempt.

        The new rows are saved for the insert step, so the stored table is read only once.
        """
        rows = filter_by_target(self.submission.rows, [table])
        new_rows = anti_join(rows, self.warehouse.read(table, self.months), table.key)
        catalogues = {
            c: self.warehouse.read(c) for c in table.parents if c != FACILITIES
        }
        if catalogues:
            new_rows = stage_as_parquet(
                new_rows.selectExpr(*FILE_KEY, "line_no", "line", *table.data_columns)
            )
        self.unstored[table] = new_rows
        return [_find_unknown_codes(new_rows, catalogues)] if catalogues else []

    def _orphans(self, stage: Sequence[Table]) -> list[DataFrame]:
        """Find rows whose facility month has no snapshot.

        Only distinct facility months are joined to the snapshots. Few are unmatched, so joining
        them back does not shuffle the rows.
        """
        child_tables = [table for table in stage if FACILITIES in table.parents]
        if not child_tables:
            return []
        rows = filter_by_target(self.submission.rows, child_tables)
        facility_months = rows.select(*FACILITIES.key).distinct()
        if self.policy.accept_earlier_snapshot:
            first_month = F.min("competencia").alias("first_month")
            first_snapshots = (
                self.warehouse.read(FACILITIES).groupBy("cod_cnes").agg(first_month)
            )
            joined = facility_months.join(first_snapshots, "cod_cnes", "left")
            unmatched = joined.filter(
                "first_month IS NULL OR competencia < first_month"
            )
        else:
            snapshots = self.warehouse.read(FACILITIES, self.months)
            unmatched = anti_join(facility_months, snapshots, FACILITIES.key)
        return [
            _to_orphan_violations(
                semi_join(rows, stage_as_parquet(unmatched), FACILITIES.key),
                FACILITIES,
                "orphan",
            )
        ]

    def _outcomes(self) -> DataFrame:
        """Return one row per file with its outcome and row counts.

        The first rejection in a scope determines the outcome of that file and all later ones.
        """
        step = _position_in([table.name for table in self.tables], "target")
        rejection = F.struct(
            step.alias("step"), _position_in(REJECTION_OUTCOMES, "outcome"), "outcome"
        )
        scope_key = self.refusal_scope
        first_rejections = (
            union_by_name(self.offences)
            .groupBy(*scope_key)
            .agg(F.min(rejection).alias("first"))
        )
        outcome = (
            F.when(step > F.col("first.step"), "not_run")
            .when(step == F.col("first.step"), F.col("first.outcome"))
            .otherwise("loaded")
        )
        counts = (
            union_by_name(self.inserted).groupBy(*FILE_KEY).agg(row_count("n_inserted"))
        )
        return (
            lookup_join(
                self.submission.files.join(counts, list(FILE_KEY), "left"),
                first_rejections,
                scope_key,
            )
            .withColumns({"outcome": outcome, "n_inserted": null_to_zero("n_inserted")})
            .selectExpr(
                *FILE_KEY,
                "outcome",
                "n_submitted",
                "n_inserted",
                "IF(outcome = 'loaded', n_submitted - n_inserted, 0) AS n_skipped",
            )
        )


def _to_orphan_violations(rows: DataFrame, parent: Table, outcome: str) -> DataFrame:
    """Convert rows with no ``parent`` to violations. Null keys are reported as invalid instead."""
    key_columns = ", ".join(parent.key)
    return rows.dropna(subset=list(parent.key)).selectExpr(
        *FILE_KEY,
        "line_no",
        "line",
        f"'{outcome}' AS outcome",
        f"'{key_columns}' AS column_name",
        f"'not in {parent.name}' AS problem",
        f"concat_ws(', ', {key_columns}) AS raw_value",
    )


def _find_unknown_codes(rows: DataFrame, catalogues: Tables) -> DataFrame:
    """Return a violation for each code missing from its catalogue, scanning the rows once."""
    join_key = ["column_name", "raw_value"]
    problems = {}
    known_codes = []
    for catalogue, catalogue_df in catalogues.items():
        (code_column,) = catalogue.key
        problems[code_column] = F.when(
            F.col("column_name") == code_column, f"not in {catalogue.name}"
        )
        known_codes.append(
            catalogue_df.select(F.lit(code_column), code_column).toDF(*join_key)
        )
    codes = rows.unpivot([*FILE_KEY, "line_no", "line"], list(problems), *join_key)
    return anti_join(
        codes.filter("raw_value IS NOT NULL"), union_by_name(known_codes), join_key
    ).withColumns(
        {"outcome": F.lit("unknown_code"), "problem": F.coalesce(*problems.values())}
    )


def group_into_load_stages(tables: Sequence[Table]) -> list[list[Table]]:
    """Split the ordered tables into stages, each of whose tables can be written concurrently.

    A new stage starts whenever a table has a parent in the current one.
    """
    stages: list[list[Table]] = [[]]
    for table in tables:
        if any(parent in stages[-1] for parent in table.parents):
            stages.append([])
        stages[-1].append(table)
    return stages


def _position_in(values: Sequence[str], column: str) -> Column:
    return F.array_position(F.lit(list(values)), F.col(column))
