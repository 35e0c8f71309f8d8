"""Tests for exact top-k search against a brute-force reference on synthetic vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from careledger.llm.queries import nearest_embeddings
from careledger.llm.top_k import top_k_inner_products
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import write_corpus

INT_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, corpus, k, skip_own_id=False) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if not (skip_own_id and vec_id == query_id)
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_matches_brute_force_with_ties_across_tiles_and_merge_levels(
    spark, skip_own_id
):
    rng = random.Random(3)
    corpus = [
        (
            vec_id,
            [2, 2, 2] if vec_id % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)],
        )
        for vec_id in rng.sample(range(-500, 500), 300)
    ]
    result_df = top_k_inner_products(
        make_df(spark, corpus[:60], INT_EMBEDDING_SCHEMA),
        make_df(spark, corpus, INT_EMBEDDING_SCHEMA),
        k=5,
        skip_own_id=skip_own_id,
        tile_side_values=60,
        fan_in=3,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        corpus[:60], corpus, 5, skip_own_id
    )


def test_integer_scores_are_exact_beyond_double_precision_and_clamp_to_long_range(
    spark,
):
    corpus = [(1, [2**30, 0]), (2, [2**30, 1]), (3, [1, 1]), (4, [-(2**62), 0])]
    result_df = top_k_inner_products(
        make_df(spark, corpus[1:3], INT_EMBEDDING_SCHEMA),
        make_df(spark, corpus, INT_EMBEDDING_SCHEMA),
        9,
    )
    assert collect_sorted_rows(result_df) == [
        *[
            (2, 1, 2, 2**60 + 1),
            (2, 2, 1, 2**60),
            (2, 3, 3, 2**30 + 1),
            (2, 4, 4, 1 - 2**63),
        ],
        *[(3, 1, 2, 2**30 + 1), (3, 2, 1, 2**30), (3, 3, 3, 2), (3, 4, 4, -(2**62))],
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [2.0]), (3, []), (4, [0.0, 4.0, 9.0])]
    invalid_rows = [
        (5, None),
        (6, [None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings_df = make_df(
        spark,
        [*valid_rows, *invalid_rows, valid_rows[0], (2, [1.0])],
        "vec_id long, embedding array<float>",
    ).withColumns(
        {name: F.lit("x") for name in ("id", "rank", "score", "shard", "query_id")}
    )
    result_df = top_k_inner_products(embeddings_df, embeddings_df, 5)
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_empty_queries_or_corpus_returns_no_rows(spark):
    non_empty_df = make_df(spark, [(1, [1])], INT_EMBEDDING_SCHEMA)
    empty_df = make_df(spark, [], INT_EMBEDDING_SCHEMA)
    assert top_k_inner_products(non_empty_df, empty_df, 1).isEmpty()
    assert top_k_inner_products(empty_df, non_empty_df, 1).isEmpty()


def test_nearest_embeddings_rounds_down_and_skips_invalid_vectors(spark, tmp_path):
    vectors = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.999]),
        (2, [-0.001, 0.0]),
        (50, [math.inf, 1.0]),
    ]
    result_df = nearest_embeddings(spark, write_corpus(tmp_path, embeddings=vectors))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 256 * 128 - 255),
        (0, 2, 2, -256),
    ]
