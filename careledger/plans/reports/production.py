"""Dashboard metrics for claimed and approved care. Claims are not deduplicated."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions.care_level import CONTEXTUAL, UNCLASSIFIED
from careledger.functions.measures import sum_columns
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import lookup_join, union_by_name
from careledger.operators.ranking import value_ranks
from careledger.operators.runs import gapless_monthly_sums
from careledger.plans.classification.cascade import LEVEL_COLUMN, classified_totals
from careledger.plans.publishing.views import (
    newest_snapshots,
    with_catalogue_names,
    with_display_name,
)
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_MONTH_KEY,
    PAIR_KEY,
    PROCEDURES,
    QUANTITY_COLUMNS,
    RULE_LEVELS,
    RULES,
    SHORT_NAMES,
)
from careledger.sources.tables import DataFolder
from careledger.sources.versions import get_job_output, write_table
from careledger.workspace import checkpoint_eagerly, scratch_space, stage_as_parquet

CUBE_DIMENSIONS = ("competencia", "tipo_estabelecimento", LEVEL_COLUMN, "natureza")
NO_SPECIALTY = "SEM ESPECIALIDADE"

# Maps each effective care level to its scorecard column name.
LEVEL_COLUMNS = {
    level: level.lower() for level in RULE_LEVELS if level != CONTEXTUAL
} | {UNCLASSIFIED: "nao_classificado"}


def care_level_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headline metrics by month and care level, with each level's share of the month."""
    level_totals_df = (
        classified_totals(DataFolder(spark, data_dir))
        .groupBy("competencia", LEVEL_COLUMN)
        .agg(
            *sum_columns("n_claims", "n_denied"),
            F.count_distinct("cod_cnes").alias("n_facilities"),
            *sum_columns(*QUANTITY_COLUMNS),
        )
    )
    month_total = F.sum("qtd_aprovada").over(Window.partitionBy("competencia"))
    return level_totals_df.withColumn(
        "month_share", F.try_divide("qtd_aprovada", month_total)
    )


def production_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a cube of totals over month, facility type, care level and service type.

    ``rolled_up`` is the grouping ID, with one bit set per aggregated dimension. It distinguishes
    subtotals from actual null values. The result is written to the ``cube`` table.
    """
    totals_df = classified_totals(
        DataFolder(spark, data_dir), ["natureza"], ["tipo_estabelecimento"]
    )
    measures = ("n_claims", *QUANTITY_COLUMNS)
    output = get_job_output(spark, output_dir, "production_cube")
    with output.new_version() as version_dir, scratch_space(spark):
        totals_df = stage_as_parquet(
            totals_df.select("cod_cnes", *CUBE_DIMENSIONS, *measures)
        )
        # The sums do not need facility detail, so pre-aggregate before the cube's 16x row expansion.
        measure_cube_df = (
            totals_df.groupBy(*CUBE_DIMENSIONS)
            .agg(*sum_columns(*measures))
            .cube(*CUBE_DIMENSIONS)
            .agg(
                F.grouping_id().cast("int").alias("rolled_up"), *sum_columns(*measures)
            )
        )
        cube_df = (
            union_by_name([measure_cube_df, _explode_facility_cube_cells(totals_df)])
            .groupBy("rolled_up", *CUBE_DIMENSIONS)
            .agg(
                *sum_columns("n_claims"),
                F.count("cod_cnes").alias("n_facilities"),
                *sum_columns(*QUANTITY_COLUMNS),
            )
        )
        return write_table(cube_df, f"{version_dir}/cube")


def _explode_facility_cube_cells(totals_df: DataFrame) -> DataFrame:
    """Return one row per facility and cube cell in which it has claims.

    Months, which are never null, are collected into a small array and exploded last. The resulting
    rows are already distinct, so tasks can count facilities per cell without count-distinct state.
    """
    month_column, *other_dims = CUBE_DIMENSIONS
    dim_subsets = [
        subset
        for size in range(len(other_dims) + 1)
        for subset in combinations(other_dims, size)
    ]
    all_months = F.array_distinct(F.flatten(F.collect_list("months")))
    month_bit = F.isnull(month_column).cast("int") * (1 << len(other_dims))
    return (
        totals_df.repartition("cod_cnes")
        .groupBy("cod_cnes", *other_dims)
        .agg(F.collect_set(month_column).alias("months"))
        .groupingSets(
            [["cod_cnes", *subset] for subset in dim_subsets], "cod_cnes", *other_dims
        )
        .agg(
            F.grouping_id().cast("int").alias("label_bits"), all_months.alias("months")
        )
        .withColumn(
            month_column, F.explode(F.array_append("months", F.lit(None).cast("date")))
        )
        .select(
            (F.col("label_bits") + month_bit).alias("rolled_up"),
            *CUBE_DIMENSIONS,
            "cod_cnes",
        )
    )


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's yearly approved quantity by level, denial rate and rank within its type.

    The name and type come from the facility's latest snapshot. Ties share a rank, and facilities
    with a null type are ranked as one group.
    """
    tables = DataFolder(spark, data_dir)
    level_sums = (
        F.sum(
            F.when(F.col(LEVEL_COLUMN) == level, F.col("qtd_aprovada")).otherwise(0)
        ).alias(name)
        for level, name in LEVEL_COLUMNS.items()
    )
    yearly_df = (
        classified_totals(tables)
        .groupBy("cod_cnes", F.year("competencia").alias("year"))
        .agg(
            *sum_columns("qtd_aprovada"),
            *level_sums,
            (F.sum("n_denied") / F.sum("n_claims")).alias("denial_rate"),
        )
    )
    latest_snapshots_df = newest_snapshots(
        tables[FACILITIES], "nome_fantasia", "tipo_estabelecimento"
    )
    facilities_df = with_display_name(
        latest_snapshots_df, tables[SHORT_NAMES], "nome_exibicao"
    )
    peer_group = F.struct("year", "tipo_estabelecimento")
    scorecards_df = checkpoint_eagerly(
        yearly_df.join(facilities_df, "cod_cnes").withColumn("peers", peer_group)
    )
    ranks_df = value_ranks(scorecards_df, ["peers"], "qtd_aprovada")
    return lookup_join(scorecards_df, ranks_df, ["peers", "qtd_aprovada"]).selectExpr(
        "cod_cnes",
        "year",
        "nome_exibicao",
        "tipo_estabelecimento",
        "qtd_aprovada",
        *LEVEL_COLUMNS.values(),
        "denial_rate",
        "CAST(n_above + 1 AS INT) AS type_rank",
    )


def top_procedures(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` procedures by approved quantity for each facility and month.

    Claims are aggregated first, so a window partition has at most one row per procedure code.
    """
    tables = DataFolder(spark, data_dir)
    rank_window = Window.partitionBy(*FACILITY_MONTH_KEY).orderBy(
        F.desc("qtd_aprovada"), "cod_proced"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = (
        tables[CLAIMS]
        .groupBy(*FACILITY_MONTH_KEY, "cod_proced")
        .agg(*sum_columns("qtd_aprovada"))
        .withColumns(
            {
                "position": F.row_number().over(rank_window),
                "share": F.try_divide(
                    "qtd_aprovada", F.sum("qtd_aprovada").over(total_window)
                ),
            }
        )
        .filter(F.col("position") <= top)
    )
    return with_catalogue_names(ranked_df, tables, PROCEDURES).select(
        *FACILITY_MONTH_KEY,
        "position",
        "cod_proced",
        "desc_procedimento",
        "qtd_aprovada",
        "share",
    )


def specialty_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly approved quantity per facility and specialty.

    Each row includes the previous month, the same month a year earlier and a trailing 12-month sum.
    """
    tables = DataFolder(spark, data_dir)
    series_key = ["cod_cnes", "especialidade"]
    specialties_df = deduplicate_lookup_table(tables[RULES], PAIR_KEY, "especialidade")
    claims_df = lookup_join(tables[CLAIMS], specialties_df, PAIR_KEY).fillna(
        NO_SPECIALTY, ["especialidade"]
    )
    series_window = Window.partitionBy(*series_key).orderBy("competencia")
    return gapless_monthly_sums(
        claims_df, series_key, "competencia", "qtd_aprovada"
    ).withColumns(
        {
            "previous_month": F.lag("qtd_aprovada", 1).over(series_window),
            "previous_year": F.lag("qtd_aprovada", 12).over(series_window),
            "trailing_12": F.sum("qtd_aprovada").over(
                series_window.rowsBetween(-11, 0)
            ),
        }
    )
