"""Nested documents for applications: rows with their parents, and parents with their children."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import union_by_name
from careledger.operators.nesting import paginate_children, nest_parent
from careledger.schema import (
    AMOUNT_COLUMNS,
    CLAIMS,
    FACILITIES,
    FACILITY_MONTH_KEY,
    OCCUPATIONS,
    PAIR_KEY,
    PROCEDURES,
    QUANTITY_COLUMNS,
    ROSTER,
    Table,
    get_child_tables,
)
from careledger.sources.tables import DataFolder, Tables

PAGE_SIZE = 1000

_PARENT_COLUMNS = {
    FACILITIES: "facility",
    PROCEDURES: "procedure_entry",
    OCCUPATIONS: "occupation_entry",
}


def nest_parent_records(tables: Tables, table: Table) -> DataFrame:
    """Return a warehouse table without monetary columns, with one struct per parent table.

    The facility snapshot must match the row's month exactly. A missing parent yields a null struct.
    """
    public_columns = [name for name in table.columns if name not in AMOUNT_COLUMNS]
    df = tables[table]
    for parent in table.parents:
        df = nest_parent(df, tables[parent], parent.key, _PARENT_COLUMNS[parent])
    return df.selectExpr(
        *public_columns, *(_PARENT_COLUMNS[parent] for parent in table.parents)
    )


def claims_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one document per claim, with its facility, procedure and occupation nested."""
    return nest_parent_records(DataFolder(spark, data_dir), CLAIMS)


def roster_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one document per roster entry, with its facility and occupation nested."""
    return nest_parent_records(DataFolder(spark, data_dir), ROSTER)


def facility_with_children(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each facility snapshot with that month's staff and claims as paginated arrays."""
    tables = DataFolder(spark, data_dir)
    staff_struct = F.struct("id", "cns", "profissional_nome", "cod_cbo", "equipe_nome")
    claim_struct = F.struct("id", *PAIR_KEY, *QUANTITY_COLUMNS, "situacao")
    children = {
        "staff": tables[ROSTER].withColumn("item", staff_struct),
        "claims": tables[CLAIMS].withColumn("item", claim_struct),
    }
    snapshots = deduplicate_lookup_table(
        tables[FACILITIES], FACILITY_MONTH_KEY, "nome_fantasia"
    )
    return paginate_children(snapshots, children, FACILITY_MONTH_KEY, page_size).select(
        *FACILITY_MONTH_KEY, "page", "nome_fantasia", "staff", "claims"
    )


def catalogue_children(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the paginated ids of all rows that reference each occupation and procedure."""
    tables = DataFolder(spark, data_dir)
    relations = [
        (p, child) for p in (OCCUPATIONS, PROCEDURES) for child in get_child_tables(p)
    ]

    def select_codes(table: Table, index: int) -> DataFrame:
        (code_column,) = relations[index][0].key
        return tables[table].selectExpr(
            f"{index} AS relation", f"{code_column} AS code", "id"
        )

    def get_table_name(side: int) -> Column:
        return F.lit([relation[side].name for relation in relations])[F.col("relation")]

    join_key = ["relation", "code"]
    parents = union_by_name(
        select_codes(parent, index) for index, (parent, _) in enumerate(relations)
    )
    children = union_by_name(
        select_codes(child, index) for index, (_, child) in enumerate(relations)
    )
    child_ids = {"child_ids": children.withColumn("item", F.col("id"))}
    return paginate_children(
        parents.select(*join_key).distinct(), child_ids, join_key, page_size
    ).select(
        get_table_name(0).alias("parent_table"),
        "code",
        get_table_name(1).alias("child_table"),
        "page",
        "child_ids",
    )
