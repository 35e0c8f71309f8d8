"""PageRank over a graph whose edges are grouped into bundles (directed hyperedges).

A bundle links each of its sources to each of its targets. A large bundle is never expanded into
those pairs. It becomes an intermediate vertex between the sources and the targets, so the cost
scales with the number of members rather than with sources times targets.

Teleportation and dangling nodes both distribute their score uniformly. The scores are therefore
proportional to the fixed point of ``mass = 1 + damping * inflow``, which needs no global sum per
step: each step is one join and one aggregation. Every few steps, Anderson acceleration combines
the latest results so that their errors cancel, which saves more than half of the steps.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.measures import sum_columns
from careledger.operators.joins import lookup_join, union_by_name
from careledger.workspace import (
    checkpoint_eagerly,
    checkpoint_with_metrics,
    stage_as_parquet,
)

STEPS_PER_PASS = 4
ACCELERATION_HISTORY_SIZE = 8


def pagerank(
    nodes_df: DataFrame,
    members_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute ``links_in``, ``links_out`` and the PageRank ``score`` of each ``node`` (a string).

    ``members_df`` has one row per ``bundle``, ``node`` and ``is_source``. The scores sum to 1, and
    their total error is at most about ``tolerance``.
    """
    sized_members_df = checkpoint_eagerly(_with_bundle_sizes(members_df))
    member_degrees_df = sized_members_df.selectExpr(
        "node",
        "IF(is_source, 0, n_sources) AS links_in",
        "IF(is_source, n_targets, 0) AS links_out",
    )
    degrees_df = stage_as_parquet(
        union_by_name(
            [
                member_degrees_df,
                nodes_df.selectExpr("node", "0L AS links_in", "0L AS links_out"),
            ]
        )
        .groupBy("node")
        .agg(*sum_columns("links_in", "links_out"))
        .withColumn("vertex", F.concat(F.lit("node "), "node"))
    )
    transitions_df = _build_transitions(
        lookup_join(sized_members_df, degrees_df, ["node"], "inner"), damping
    )
    teleport_df = degrees_df.selectExpr("vertex", "vertex AS next", "1D AS supply")
    edges_df = (
        union_by_name([transitions_df, teleport_df])
        .groupBy("vertex", "next")
        .agg(*sum_columns("share", "supply"))
    )

    scored_df = degrees_df.join(
        _iterate_to_convergence(
            stage_as_parquet(edges_df.fillna(0)), damping, tolerance
        ),
        "vertex",
    )
    score = F.col("mass") / scored_df.agg(F.sum("mass")).scalar()
    return scored_df.select("node", "links_in", "links_out", score.alias("score"))


def _with_bundle_sizes(members_df: DataFrame) -> DataFrame:
    sizes_df = members_df.groupBy("bundle").agg(
        F.count_if("is_source").alias("n_sources"),
        F.count_if(~F.col("is_source")).alias("n_targets"),
    )
    return lookup_join(
        members_df,
        sizes_df.filter("n_sources > 0 AND n_targets > 0"),
        ["bundle"],
        "inner",
    )


def _build_transitions(members_df: DataFrame, damping: float) -> DataFrame:
    """Build weighted edges, where ``share`` is the fraction of ``vertex`` mass sent to ``next``."""
    # Direct edges propagate in one step instead of two, so use them when they need no extra rows.
    is_small = F.expr(
        "n_sources = 1 OR n_targets = 1 OR (n_sources = 2 AND n_targets = 2)"
    )
    sources_df = members_df.filter("is_source").withColumn(
        "share", damping / F.col("links_out")
    )
    targets_df = members_df.filter("NOT is_source").withColumnRenamed("vertex", "next")
    bundle_vertex = "concat('bundle ', to_json(struct(bundle)))"
    direct_edges_df = sources_df.filter(is_small).join(
        targets_df.filter(is_small)["bundle", "next"], "bundle"
    )
    in_edges_df = sources_df.filter(~is_small).selectExpr(
        "vertex", bundle_vertex, "share * n_targets"
    )
    out_edges_df = targets_df.filter(~is_small).selectExpr(
        bundle_vertex, "next", "1 / n_targets"
    )
    return (
        direct_edges_df.select("vertex", "next", "share")
        .union(in_edges_df)
        .union(out_edges_df)
    )


def _iterate_to_convergence(
    edges_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return the converged ``mass`` of each ``vertex``.

    The state holds the ``results`` of recent passes and their residuals (``changes``), newest first.
    Only convergence metrics and the residuals' small Gram matrix are collected to the driver.
    """
    inflow = F.expr("sum(mass * share + supply) AS mass")
    decay = damping**STEPS_PER_PASS
    empty_array = "CAST(array() AS ARRAY<DOUBLE>)"
    state_df = edges_df.select("vertex").distinct()
    state_df = state_df.selectExpr(
        "*", "1D AS mass", f"{empty_array} results", f"{empty_array} changes"
    )
    gram_matrix = np.empty((0, 0))
    for pass_number in count(1):
        mass_df = state_df.select("vertex", "mass")
        for _ in range(STEPS_PER_PASS):
            contributions_df = lookup_join(edges_df, mass_df, ["vertex"], "inner")
            mass_df = contributions_df.groupBy(F.expr("next AS vertex")).agg(inflow)

        history_size = min(pass_number, ACCELERATION_HISTORY_SIZE)
        state_df, (total_mass, residual_norm, *inner_products) = (
            checkpoint_with_metrics(
                state_df.join(mass_df.toDF("vertex", "result"), "vertex").selectExpr(
                    "vertex",
                    f"slice(array_prepend(results, result), 1, {history_size}) AS results",
                    f"slice(array_prepend(changes, result - mass), 1, {history_size}) AS changes",
                ),
                F.expr("sum(results[0])"),
                F.expr("sum(abs(changes[0]))"),
                *(
                    F.expr(f"sum(changes[0] * changes[{i}])")
                    for i in range(history_size)
                ),
            )
        )
        if (
            not residual_norm
            or residual_norm * decay / (1 - decay) <= tolerance * total_mass
        ):
            return state_df.selectExpr("vertex", "results[0] AS mass")

        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_size, :history_size]
        gram_matrix[0, :] = gram_matrix[:, 0] = inner_products
        weighted_sum = " + ".join(
            f"{w:.17e} * results[{i}]"
            for i, w in enumerate(_mixing_weights(gram_matrix))
        )
        state_df = state_df.withColumn("mass", F.expr(weighted_sum))


def _mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimise the norm of the combined residuals."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    return weights / weights.sum()
