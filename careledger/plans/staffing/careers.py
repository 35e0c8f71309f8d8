"""Staff metrics over time: turnover, employment spells and headcounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions.measures import row_count, sum_columns
from careledger.functions.months import (
    latest_month,
    month_from_index,
    month_index,
    month_label,
    month_start,
)
from careledger.operators.runs import consecutive_month_runs
from careledger.schema import ROSTER
from careledger.sources.tables import read_table
from careledger.sources.versions import get_job_output, write_table

# 2 ** 13 registers per HyperLogLog sketch give a standard error of about 1.2%.
SKETCH_BITS = 13


def build_monthly_presence(roster_df: DataFrame) -> DataFrame:
    """Return one row per person, facility and ``month`` index, flagging where spells start and end.

    ``joined`` is true if the person is not on that facility's roster in the previous month, and
    ``leaves`` is true if they are not on it in the next month.
    """
    person_facility_window = Window.partitionBy("cns", "cod_cnes").orderBy("month")
    month = F.col("month")
    return (
        roster_df.select("cns", "cod_cnes", month_index().alias("month"))
        .distinct()
        .withColumn(
            "joined", ~F.lag(month).over(person_facility_window).eqNullSafe(month - 1)
        )
        .withColumn(
            "leaves", ~F.lead(month).over(person_facility_window).eqNullSafe(month + 1)
        )
    )


def staff_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staff who joined, left and stayed at each facility, month over month.

    Both months must have a roster, so a missing roster is never reported as all staff leaving.
    """
    facility_window = Window.partitionBy("cod_cnes").orderBy("month")
    return (
        build_monthly_presence(read_table(spark, data_dir, ROSTER))
        .groupBy("cod_cnes", "month")
        .agg(row_count("n_staff"), F.count_if(~F.col("joined")).alias("n_stayed"))
        .withColumn("before", F.lag(F.struct("month", "n_staff")).over(facility_window))
        .filter("before.month = month - 1")
        .withColumn("competencia", month_from_index("month"))
        .selectExpr(
            "cod_cnes",
            "competencia",
            "n_staff - n_stayed AS n_joined",
            "before.n_staff - n_stayed AS n_left",
            "n_stayed",
            "(before.n_staff - n_stayed) / before.n_staff AS leave_rate",
        )
    )


def staff_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous employment spells per person, facility and occupation, and the gaps between them."""
    roster_df = read_table(spark, data_dir, ROSTER)
    spell_key = ["cns", "cod_cnes", "cod_cbo"]
    previous_end = F.lag("last_month").over(
        Window.partitionBy(*spell_key).orderBy("first_month")
    )
    return (
        consecutive_month_runs(roster_df, spell_key, "competencia")
        .withColumn("previous_end", previous_end)
        .withColumn(
            "months_away", month_index("first_month") - month_index("previous_end") - 1
        )
        .withColumn("is_open", F.col("last_month") == latest_month(roster_df))
        .drop("n_rows", "previous_end")
    )


def build_staff_sketches(roster_df: DataFrame) -> DataFrame:
    """Count posts and build a mergeable HyperLogLog sketch of staff per month and occupation."""
    # Hash the IDs first, because HLL sketches ignore empty strings.
    staff_sketch = F.hll_sketch_agg(F.xxhash64("cns"), SKETCH_BITS).alias("people")
    return roster_df.groupBy(month_start().alias("month"), "cod_cbo").agg(
        row_count("n_posts"), staff_sketch
    )


def estimate_headcounts(sketches_df: DataFrame) -> DataFrame:
    """Roll up posts and estimated headcount by period (month, year, ``all``) and occupation (or ``all``)."""
    periods = F.array(
        month_label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .withColumn(
            "occupation", F.explode(F.array_distinct(F.array("cod_cbo", F.lit("all"))))
        )
        .groupBy("period", "occupation")
        .agg(
            *sum_columns("n_posts"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("n_people"),
        )
    )


def approx_distinct_staff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct staff count per occupation and period.

    Monthly sketches are written to the ``sketches`` table and merged for every period, without
    rescanning the roster.
    """
    sketches_df = build_staff_sketches(read_table(spark, data_dir, ROSTER))
    with get_job_output(
        spark, output_dir, "approx_distinct_staff"
    ).new_version() as version_dir:
        return estimate_headcounts(write_table(sketches_df, f"{version_dir}/sketches"))
