"""Tests for the corpus pipeline, using a synthetic corpus with documents for each filter to drop."""

from __future__ import annotations

import random

import pytest

from careledger.workspace import stage_as_parquet
from corpus_pipeline import STAGES, run
from tests.building import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, prose, write_corpus

CLEAN, SHOUTING = range(100, 200), range(200, 240)
TOO_SHORT = 300
REPETITIVE = 301
COPY = 302
NEAR_COPY = 303


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(11)
    texts = {doc_id: prose(rng, 2_000 if doc_id == 101 else 200) for doc_id in CLEAN}
    texts |= {
        doc_id: prose(rng, 200).upper().replace(" ", "!! ") for doc_id in SHOUTING
    }
    texts |= {
        TOO_SHORT: " ".join(prose(rng, 30).replace(" ", "") for _ in range(9)),
        REPETITIVE: f"{prose(rng, 400)} " * 2,
        COPY: texts[100],
        NEAR_COPY: f"{texts[101]} more",
    }
    return list(texts.items())


@pytest.fixture(scope="module")
def data_dir(spark, docs, tmp_path_factory) -> str:
    labels = [(doc_id, int(doc_id in CLEAN), 0) for doc_id in [*CLEAN, *SHOUTING][::2]]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


def test_each_filter_drops_expected_documents_and_preserves_schema(
    spark, docs, data_dir
):
    input_df = make_docs_df(
        spark, docs, "score", "kept", "component_id", "document", "n_words"
    )
    dropped_ids_by_stage = []
    for _, stage in STAGES[:-1]:
        filtered_df = stage_as_parquet(stage(spark, input_df, data_dir))
        assert (
            filtered_df.dtypes == input_df.dtypes
            and filtered_df.exceptAll(input_df).isEmpty()
        )
        dropped_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    input_df.exceptAll(filtered_df), "doc_id"
                )
            ]
        )
        input_df = filtered_df
    assert dropped_ids_by_stage == [
        list(SHOUTING),
        [TOO_SHORT, REPETITIVE],
        [COPY, NEAR_COPY],
    ]


def test_pipeline_packs_only_clean_documents(spark, data_dir):
    pieces = run(spark, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(CLEAN)
    end_offsets = [
        piece.sequence_id * 4096 + piece.offset + piece.length for piece in pieces
    ]
    assert max(end_offsets) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )


@pytest.mark.parametrize(
    "stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES]
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, stage):
    longest_doc_id = max(EDGE_CASE_DOCS, key=lambda doc: len(doc[1] or ""))[0]
    assert (longest_doc_id,) in collect_sorted_rows(
        stage(spark, make_docs_df(spark, EDGE_CASE_DOCS), data_dir), "doc_id"
    )
    assert stage(spark, make_docs_df(spark, []), data_dir).collect() == []
