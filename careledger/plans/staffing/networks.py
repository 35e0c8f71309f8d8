"""Graph analysis of facilities connected by shared staff and staff moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.measures import row_count
from careledger.operators.components import with_component
from careledger.operators.joins import lookup_join
from careledger.operators.pagerank import pagerank
from careledger.plans.staffing.careers import build_monthly_presence
from careledger.schema import ROSTER
from careledger.sources.tables import read_table
from careledger.workspace import checkpoint_eagerly


def shared_staff_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's connected components of facilities that share staff.

    A person's facilities are linked in a star to the one with the lowest code (``home``) rather
    than pairwise. This gives the same components with far fewer edges and counts each person
    exactly once.
    """
    person_month_key = ["competencia", "cns"]
    assignments_df = (
        read_table(spark, data_dir, ROSTER)
        .select(*person_month_key, "cod_cnes")
        .distinct()
    )
    home_facilities_df = assignments_df.groupBy(*person_month_key).agg(
        F.min("cod_cnes").alias("home")
    )
    pair_counts_df = checkpoint_eagerly(
        lookup_join(assignments_df, home_facilities_df, person_month_key)
        .groupBy("competencia", "cod_cnes", "home")
        .agg(row_count("n_people"))
    )
    edges_df = pair_counts_df.filter("cod_cnes <> home").select(
        _facility_month_node("cod_cnes").alias("src"),
        _facility_month_node("home").alias("dst"),
    )
    nodes_df = (
        pair_counts_df.groupBy("competencia", "cod_cnes")
        .agg(F.expr("sum(IF(cod_cnes = home, n_people, 0)) AS n_at_home"))
        .withColumn("node", _facility_month_node("cod_cnes"))
    )
    node_components_df = with_component(nodes_df, edges_df)
    networks_df = node_components_df.groupBy("component").agg(
        F.min("cod_cnes").alias("network"),
        row_count("n_facilities"),
        F.sum("n_at_home").alias("n_people"),
    )
    return lookup_join(node_components_df, networks_df, ["component"]).select(
        "competencia", "cod_cnes", "network", "n_facilities", "n_people"
    )


def staff_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score facilities by PageRank over staff moves, measuring direct and indirect staff inflow.

    Between consecutive months, each person adds an edge from every facility they leave to every
    facility they join.
    """
    roster_df = read_table(spark, data_dir, ROSTER)
    move_events_expr = """inline(array(
        struct(leaves AS happens, struct(cns, month + 1 AS month) AS bundle, true AS is_source),
        struct(joined AS happens, struct(cns, month) AS bundle, false AS is_source)
    ))"""
    endpoints_df = (
        build_monthly_presence(roster_df)
        .selectExpr("cod_cnes AS node", move_events_expr)
        .filter("happens")
    )
    nodes_df = roster_df.selectExpr("cod_cnes AS node").distinct()
    return pagerank(nodes_df, endpoints_df.drop("happens")).selectExpr(
        "node AS cod_cnes", "links_in AS moves_in", "links_out AS moves_out", "score"
    )


def _facility_month_node(facility_column: str) -> Column:
    """Build a facility-month node ID. Months are disjoint subgraphs, so one run covers them all."""
    return F.concat_ws("|", "competencia", facility_column)
