"""Connected components by iterative graph contraction.

In each iteration, every node is assigned a leader: the node with the lowest random rank that it is
known to be connected to. Edges are then rewritten to connect the leaders. The graph shrinks by a
constant factor per iteration, so even a long chain converges in a logarithmic number of iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

Each task resolves full paths within a bounded chunk of edges, not just single hops, which
eliminates most iterations. The results are combined by aggregation, so node degree is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import lookup_join
from careledger.workspace import stage_as_parquet

CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges (``src``, ``dst``).

    Nodes are strings or integers. A component's id is an arbitrary one of its nodes.
    """
    leader_mappings = []
    for seed in count():
        leaders = stage_as_parquet(_elect_leaders(edges, seed, chunk_size))
        leader_mappings.append(leaders)
        for endpoint in ("src", "dst"):
            edges = _replace_with_leaders(edges, endpoint, leaders)
        edges = stage_as_parquet(edges.filter("src <> dst").distinct())
        if edges.isEmpty():
            break

    components = leader_mappings.pop()
    while leader_mappings:
        components = _replace_with_leaders(leader_mappings.pop(), "leader", components)
    return components.withColumnRenamed("leader", "component")


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. Isolated nodes form singleton components."""
    joined_df = lookup_join(df, connected_components(edges), ["node"])
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.selectExpr(f"node AS {column}", "leader AS _next")
    remapped_df = lookup_join(df, leader_lookup, [column]).withColumn(
        column, F.coalesce("_next", column)
    )
    return remapped_df.select(*df.columns)


def _elect_leaders(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    ranked_edges = edges.selectExpr(
        "src", "dst", f"xxhash64({seed}, src)", f"xxhash64({seed}, dst)"
    )
    node_type = edges.schema["src"].dataType.simpleString()
    proposals = ranked_edges.mapInArrow(
        _make_leader_proposer(chunk_size),
        f"node {node_type}, leader {node_type}, rank long",
    )
    return proposals.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _make_leader_proposer(
    chunk_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors don't need this package."""

    def propose_leaders(edges: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            edges[0].chunks + edges[1].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), dtype=np.int64)
        rank[codes] = np.concatenate([edges[2].to_numpy(), edges[3].to_numpy()])
        rank_order = np.argsort(rank)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)

        root = np.arange(len(rank))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints.dictionary.take(rank_order)
        columns = {
            "node": nodes,
            "leader": nodes.take(root),
            "rank": rank[rank_order][root],
        }
        return pa.record_batch(columns)

    def propose_leaders_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                n_edges += chunk[-1].num_rows
                if n_edges >= chunk_size:
                    yield propose_leaders(pa.Table.from_batches(chunk))
                    chunk, n_edges = [], 0
        if chunk:
            yield propose_leaders(pa.Table.from_batches(chunk))

    return propose_leaders_per_chunk
