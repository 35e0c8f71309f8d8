"""Tests for the physical plan properties that determine whether jobs scale to large data."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.jobs import JOBS
from careledger.operators.asof import asof_join
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import lookup_join
from careledger.schema import CLAIMS, FACILITIES, LOAD_LINES
from careledger.sources import csv_lines
from careledger.sources.tables import read_table, table_path
from careledger.sources.warehouse import Warehouse
from careledger.workspace import staged_with
from tests.building import month, make_records, collect_sorted_rows, write_data_folder

# These jobs materialize at most a small side table, so one plan covers all their expensive work.
LAZY_JOBS = """
    approx_quantity_quantiles billing_status_gaps blocked_deletes care_level_by_month
    catalogue_children ceiling_streaks claims_with_parents classification_coverage classified_claims
    csv_scan denial_audit_sample denials_by_reason denied_claims documented_care_level
    facility_directory facility_history facility_with_children foreign_key_violations
    overbooked_staff parse_report_lines required_and_type_violations same_month_join
    specialty_trends staff_productivity staff_spells staff_turnover team_directory top_procedures
    unmapped_pairs
""".split()

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(LARGE_TABLE_CONF)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_claims_scans(df: DataFrame) -> list[str]:
    return [
        line for line in get_physical_plan(df).splitlines() if "claims.parquet" in line
    ]


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_no_forced_broadcast_cross_join_python_udf_or_global_window(
    spark, small_dir, job
):
    plan = get_physical_plan(JOBS[job](spark, small_dir))
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("job", ["care_level_by_month"])
def test_published_metrics_scan_claims_once_and_prune_monetary_columns(
    spark, small_dir, job
):
    (scan,) = get_claims_scans(JOBS[job](spark, small_dir))
    assert "val_" not in scan


def test_warehouse_read_prunes_month_partitions(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append(CLAIMS, read_table(spark, small_dir, CLAIMS).filter("id < 300"))
    (scan,) = get_claims_scans(warehouse.read(CLAIMS, [month(2, 2022)]))
    assert re.search(r"PartitionFilters: \[[^\]]*2022-02-01", scan)


def test_cube_counts_distinct_facilities_without_grouping_by_facility_and_cell(
    spark, tmp_path, shuffles
):
    facility_months = make_records(
        "cod_cnes competencia", ("A", month(1)), ("A", month(2)), ("B", month(2))
    )
    data_dir = write_data_folder(
        tmp_path, {FACILITIES: facility_months, CLAIMS: facility_months * 2}
    )
    cube_df = JOBS["production_cube"](spark, data_dir).filter("rolled_up IN (0, 15)")
    counts = collect_sorted_rows(cube_df, "competencia", "n_claims", "n_facilities")
    assert counts == [(None, 6, 2), (month(1), 2, 1), (month(2), 4, 2)]
    cube_shuffles = [columns for columns in shuffles if "spark_grouping_id" in columns]
    assert cube_shuffles and not any(
        {"cod_cnes", "competencia"} <= columns for columns in cube_shuffles
    )


def test_lookup_and_asof_joins_split_skewed_partitions(spark):
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, id % 500, 7) AS k", "id AS t"
    )
    lookup_df = spark.range(500).selectExpr("id", "id AS k", "0L AS t", "id AS v")
    for joined_df in (
        lookup_join(skewed_df, deduplicate_lookup_table(lookup_df, ["k"], "v"), ["k"]),
        asof_join(skewed_df, lookup_df, ["k"], "t", {"v": F.col("v")}),
    ):
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_raw_lines_join_headers_without_sort_or_shuffle(
    spark, sample_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    assert os.path.getsize(table_path(sample_dir, LOAD_LINES)) > 200 * 1024
    staged_plans = []

    def staged_with_spy(df, *aggregates):
        staged_plans.append(get_physical_plan(df))
        return staged_with(df, *aggregates)

    monkeypatch.setattr(csv_lines, "staged_with", staged_with_spy)
    plan = get_physical_plan(JOBS["csv_scan"](spark, sample_dir))
    assert "BroadcastHashJoin" in plan and not re.search("Sort|Exchange hash", plan)
    (header_plan,) = staged_plans
    pre_shuffle_plan = header_plan.rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
