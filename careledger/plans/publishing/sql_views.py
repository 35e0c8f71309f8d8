"""The public views for SQL users.

A view created from a DataFrame keeps the file listing from its creation time. These views are
stored as SQL text instead, which Spark resolves on every query, so they include rows that any job
loads later. They share their column lists and cascade expressions with the DataFrame views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.care_level import FACILITY_FLOOR_SQL, PAIR_LEVEL_SQL
from careledger.functions.measures import row_count
from careledger.functions.status import IS_DENIED_SQL
from careledger.operators.joins import union_by_name
from careledger.plans.classification.cascade import LEVEL_COLUMN
from careledger.plans.publishing.views import (
    CLASSIFIED_COLUMNS,
    DENIED_COLUMNS,
    DIRECTORY_COLUMNS,
    PUBLIC_CLAIM_COLUMNS,
)
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_DETAIL_COLUMNS,
    OCCUPATIONS,
    PRIMARY_CARE,
    PROCEDURES,
    RULES,
    SHORT_NAMES,
    Table,
)
from careledger.sources import files
from careledger.sources.tables import table_path

VIEW_NAMES = ("facility_directory", "classified_claims", "denied_claims")


def table_source_sql(folder: str, table: Table) -> str:
    """Return the SQL identifier for querying the table's Parquet files directly."""
    return "parquet.`" + table_path(folder, table).replace("`", "``") + "`"


def validate_database_isolation(
    spark: SparkSession, database: str, forbidden_names: Sequence[str]
) -> None:
    """Raise ``ValueError`` if ``database`` contains any of ``forbidden_names``.

    Access is granted per database, so claim amounts must not share one with the public views.
    """
    for name in forbidden_names:
        if spark.catalog.tableExists(f"{database}.{name}"):
            raise ValueError(
                f"{database} holds {name}: keep the public views and the tables apart"
            )


def build_view_definitions(folder: str) -> dict[str, str]:
    """Return the SQL query for each view over the tables in ``folder``."""
    return {
        "facility_directory": _select_sql(
            DIRECTORY_COLUMNS, _facility_directory_sql(folder), "ORDER BY cod_cnes"
        ),
        "classified_claims": _select_sql(
            CLASSIFIED_COLUMNS, _classified_claims_sql(folder)
        ),
        "denied_claims": _select_sql(
            DENIED_COLUMNS, _claims_with_facility_sql(folder), "WHERE is_glosada"
        ),
    }


def create_views(
    spark: SparkSession, folder: str, database: str | None = None
) -> dict[str, str]:
    """Create or replace the three views and return a mapping of view name to SQL identifier.

    The views are persisted in ``database`` if given; otherwise they are session-scoped temp views.
    """
    if database:
        validate_database_isolation(spark, database, [CLAIMS.name])
    definitions = build_view_definitions(files.qualify_path(spark, str(folder)))
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")
    statements = [
        f"CREATE OR REPLACE {view_type} {prefix}{name} AS {query}"
        for name, query in definitions.items()
    ]
    run_concurrently(spark, (partial(spark.sql, statement) for statement in statements))
    return {name: prefix + name for name in definitions}


def describe_views(spark: SparkSession, identifiers: Mapping[str, str]) -> DataFrame:
    """Return one row per view column, with its position, row count and null count."""
    views = run_concurrently(
        spark, (partial(spark.table, view) for view in identifiers.values())
    )
    return union_by_name(
        _describe_view(name, view) for name, view in zip(identifiers, views)
    )


def publish_views(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Create or replace the three public SQL views and describe the columns they expose."""
    return describe_views(spark, create_views(spark, data_dir, database))


def _describe_view(name: str, view: DataFrame) -> DataFrame:
    non_null_counts = F.create_map(
        *(expr for c in view.columns for expr in (F.lit(c), F.count(c)))
    )
    return (
        view.agg(row_count("n_rows"), non_null_counts.alias("filled"))
        .select("n_rows", F.posexplode("filled"))
        .select(
            F.lit(name).alias("view_name"),
            F.col("key").alias("column_name"),
            (F.col("pos") + 1).alias("position"),
            "n_rows",
            (F.col("n_rows") - F.col("value")).alias("n_nulls"),
        )
    )


def _select_sql(columns: Sequence[str], query: str, clause: str = "") -> str:
    return f"SELECT {', '.join(columns)} FROM ({query}) {clause}"


def _lookup_join_sql(folder: str, table: Table, **columns: str) -> str:
    """Build a left join that adds ``columns`` from ``table``, deduplicated by lowest id per key."""
    join_key = ", ".join(table.key)
    aggregates = ", ".join(
        f"min_by({expr}, id) AS {name}" for name, expr in columns.items()
    )
    lookup_query = f"SELECT {join_key}, {aggregates} FROM {table_source_sql(folder, table)} GROUP BY {join_key}"
    return f"LEFT JOIN ({lookup_query}) USING ({join_key})"


def _facility_directory_sql(folder: str) -> str:
    return f"""
        SELECT cod_cnes, newest.*, coalesce(short_name, newest.nome_fantasia) AS nome_exibicao
        FROM (
            SELECT cod_cnes, max_by(
                struct({", ".join(FACILITY_DETAIL_COLUMNS)}, competencia AS competencia_referencia),
                struct(competencia, ~id)
            ) AS newest
            FROM {table_source_sql(folder, FACILITIES)}
            GROUP BY cod_cnes
        )
        {_lookup_join_sql(folder, SHORT_NAMES, short_name="nome_curto")}"""


def _validity_periods_sql(folder: str) -> str:
    """Build the query for facility validity periods. The hint lets Spark split a skewed join."""
    window = "OVER (PARTITION BY cod_cnes ORDER BY competencia, id DESC)"
    return f"""
        WITH records AS (
            SELECT cod_cnes, competencia, id, struct(
                nome_fantasia, tipo_estabelecimento, {FACILITY_FLOOR_SQL} AS facility_floor
            ) AS record
            FROM {table_source_sql(folder, FACILITIES)}
        )
        SELECT /*+ REBALANCE */ cod_cnes AS facility, record.*,
            coalesce(short_name, record.nome_fantasia) AS nome_estabelecimento,
            competencia AS valid_from, lead(competencia) {window} AS valid_to
        FROM (SELECT *, lag(record) {window} AS record_before FROM records)
        {_lookup_join_sql(folder, SHORT_NAMES, short_name="nome_curto")}
        WHERE record IS DISTINCT FROM record_before"""


def _claims_with_facility_sql(folder: str) -> str:
    return f"""
        SELECT *, {IS_DENIED_SQL} AS is_glosada
        FROM (SELECT {", ".join(PUBLIC_CLAIM_COLUMNS)} FROM {table_source_sql(folder, CLAIMS)})
        JOIN ({_validity_periods_sql(folder)}) ON cod_cnes = facility
            AND valid_from <= competencia AND (valid_to IS NULL OR competencia < valid_to)
        {_lookup_join_sql(folder, PROCEDURES, desc_procedimento="descricao")}
        {_lookup_join_sql(folder, OCCUPATIONS, desc_cbo="descricao")}"""


def _classified_claims_sql(folder: str) -> str:
    rule_columns = {
        "natureza": "natureza",
        "especialidade": "especialidade",
        "rule_level": "nivel_atencao",
    }
    return f"""
        SELECT *, coalesce({PAIR_LEVEL_SQL}, facility_floor) AS {LEVEL_COLUMN}
        FROM ({_claims_with_facility_sql(folder)})
        {_lookup_join_sql(folder, RULES, **rule_columns)}
        {_lookup_join_sql(folder, PRIMARY_CARE, is_listed="true")}"""
