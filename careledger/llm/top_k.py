"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and the corpus into shards, both of bounded size. Each
(block, shard) pair forms a tile, where matrix multiplication and partial selection yield k
candidates per query. A tree aggregation then merges each query's candidate lists. Neither side is
collected or broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from careledger.llm.batches import to_list_array
from careledger.workspace import stage_as_parquet

TILE_SIDE_VALUES = 1 << 21
MAX_PRODUCT_CELLS = 1 << 20
FAN_IN = 32

_LONG_MAX = (1 << 63) - 1
_MAX_EXACT_DOUBLE = 2.0**52


def top_k_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = False,
    tile_side_values: int = TILE_SIDE_VALUES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query: ``query_id``, 1-based ``rank``, id and ``score``.

    Ids must be integers, and ties are broken by the smaller id. Integer vectors produce exact
    ``long`` scores, clamped on overflow; other vectors produce ``double`` scores. Each block or
    shard holds about ``tile_side_values`` vector components.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. If there are
    fewer than ``k`` candidates, all are returned; if either input is empty, so is the result.
    Other columns are ignored, regardless of name.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, corpus)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_vectors, corpus_vectors = (
        _prepare_vectors(df, id_column, vector_column, numeric_type)
        for df in (queries, corpus)
    )
    (n_queries, query_dim), (n_corpus, corpus_dim) = map(
        _count_and_dimension, (query_vectors, corpus_vectors)
    )
    rows_per_partition = max(1, tile_side_values // max(query_dim, corpus_dim, 1))
    n_blocks = max(1, math.ceil(n_queries / rows_per_partition))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(max(n_corpus / rows_per_partition, parallelism / n_blocks))

    n_candidates = k + skip_own_id
    schema = StructType.fromDDL(
        f"query_id long, branch long, best array<struct<cost: {numeric_type}, id: long>>"
    )
    empty_table = to_arrow_schema(schema).empty_table()

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_shard(block, shard, n_candidates)
            if len(block) and len(shard)
            else empty_table
        )

    blocks_by_tile = _partition_and_replicate(
        query_vectors, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards_by_tile = _partition_and_replicate(
        corpus_vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    tiles = blocks_by_tile.cogroup(shards_by_tile)
    candidates = _merge(
        tiles.applyInArrow(search_tile, schema), n_shards, fan_in, n_candidates
    )

    best = F.expr("filter(best, hit -> hit.id <> query_id)" if skip_own_id else "best")
    hits = candidates.select(
        "query_id", F.posexplode(F.slice(best, 1, k)).alias("place", "hit")
    )
    return hits.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("hit.id").alias(id_column),
        (-F.col("hit.cost")).alias("score"),
    )


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, numeric_type: str
) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(f"array<{numeric_type}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = typed_df.where(F.col("id").isNotNull() & is_finite)
    return stage_as_parquet(valid_df.groupBy("id").agg(F.max("vector").alias("vector")))


def _count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    return vectors.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()


def _partition_and_replicate(
    vectors: DataFrame,
    partition_column: str,
    n_partitions: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition vectors by id and replicate each once per partition of the other side."""
    return vectors.selectExpr(
        "*",
        f"pmod(xxhash64(id), {n_partitions}) AS {partition_column}",
        f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_column}",
    )


def _merge(candidates: DataFrame, n_branches: int, fan_in: int, k: int) -> DataFrame:
    """Tree-merge candidate lists, at most ``fan_in`` at a time, until each query has one."""
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while True:
        parent = F.expr(f"branch DIV {fan_in}").alias("branch")
        candidates = candidates.groupBy("query_id", parent).agg(merged)
        n_branches = math.ceil(n_branches / fan_in)
        if n_branches == 1:
            return candidates


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top k as (negated score, id), so an ascending sort puts the best first."""
    shard = shard.sort_by("id")
    query_matrix = _to_matrix(block["vector"])
    corpus_matrix = _to_matrix(shard["vector"])
    dim = min(query_matrix.shape[1], corpus_matrix.shape[1])
    k = min(k, len(corpus_matrix))
    scorer = _ShardScorer(corpus_matrix[:, :dim])
    batch_size = max(1, MAX_PRODUCT_CELLS // len(corpus_matrix))

    costs, corpus_indices = [], []
    for start in range(0, len(query_matrix), batch_size):
        scores = scorer.of(query_matrix[start : start + batch_size, :dim])
        flat_indices = _top_k_indices(scores, k)
        costs.append(-scores.ravel()[flat_indices])
        corpus_indices.append(flat_indices % len(corpus_matrix))
    ids = shard["id"].to_numpy()[np.concatenate(corpus_indices)]
    hits = pa.StructArray.from_arrays([np.concatenate(costs), ids], ["cost", "id"])
    best = to_list_array(hits, np.arange(len(query_matrix) + 1) * k)
    return pa.table({"query_id": block["id"], "branch": block["shard"], "best": best})


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), dtype=values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


class _ShardScorer:
    """Computes inner products against one shard using floating-point matrix multiplication.

    For integer vectors this is exact as long as the product of the two norms fits in a double's
    53-bit significand. Scores for larger-norm integer vectors are recomputed in arbitrary precision.
    """

    def __init__(self, corpus_matrix: np.ndarray):
        self._stored = corpus_matrix
        self._floats = corpus_matrix.astype(np.float64)
        self._long = self._too_long(self._floats)

    def of(self, query_matrix: np.ndarray) -> np.ndarray:
        float_matrix = query_matrix.astype(np.float64)
        scores = float_matrix @ self._floats.T
        if query_matrix.dtype.kind == "f":
            return np.nan_to_num(scores, copy=False)
        large_norm_rows = self._too_long(float_matrix)
        scores[large_norm_rows] = scores[:, self._long] = 0
        scores = scores.astype(np.int64)
        scores[:, self._long] = self._exact(query_matrix, self._stored[self._long])
        if len(large_norm_rows):
            scores[large_norm_rows] = self._exact(
                query_matrix[large_norm_rows], self._stored
            )
        return scores

    @staticmethod
    def _too_long(matrix: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.einsum("ij,ij->i", matrix, matrix) >= _MAX_EXACT_DOUBLE
        )

    @staticmethod
    def _exact(query_matrix: np.ndarray, corpus_matrix: np.ndarray) -> np.ndarray:
        return (query_matrix.astype(object) @ corpus_matrix.T.astype(object)).clip(
            -_LONG_MAX, _LONG_MAX
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of each row's k highest scores, breaking ties by lowest column."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    mask = scores >= kth_score
    excess_ties = np.count_nonzero(mask, axis=1) - k
    for row in np.flatnonzero(excess_ties):
        mask[
            row, np.flatnonzero(scores[row] == kth_score[row])[-excess_ties[row] :]
        ] = False
    return np.flatnonzero(mask)
