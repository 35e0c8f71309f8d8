"""The pair agenda and the decoder against the sentencepiece library, on made-up texts and ids."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from careledger.llm.batches import MemoizedKernel, to_list_array
from careledger.llm.pair_agenda import BpeMerger
from careledger.llm.queries import SENTENCEPIECE_MODEL_FILE, piece_digests
from careledger.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    read_sample_rows,
    get_tokenizer_path,
)

TEXT_STRATEGY = st.text() | st.text(" \t\r\n▁aeint.=-é日") | st.text(" a", max_size=90)
IDS = st.integers(0, 31_999) | st.integers(0, 270) | st.sampled_from([1, 2, 28_705])


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(Path(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes())


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.lists(IDS), min_size=1))
def test_decode_matches_sentencepiece(codec, library, token_id_lists):
    decoded = codec.decode(pa.array(token_id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in token_id_lists]


@pytest.mark.parametrize("long_segment", [0, 99])
def test_merges_lowest_rank_first_and_breaks_ties_leftmost(long_segment):
    merger = BpeMerger(
        [(0, 2, 3, 23), (1, 1, 2, 12), (1, 1, 1, 11), (2, 1, 23, 123)], long_segment
    )
    merged = merger.merge(
        np.array([1, 2, 3, 1, 1, 1, 2, 1, 2]), np.array([0, 3, 7, 7, 8, 9])
    )
    assert merged.to_pylist() == [[123], [11, 12], [], [1], [2]]


def test_encode_raises_on_mismatch_with_sentencepiece(monkeypatch):
    codec = PieceCodec(Path(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes())
    monkeypatch.setattr(
        BpeMerger, "merge", lambda _, symbols, offsets: to_list_array(symbols, offsets)
    )
    with pytest.raises(ValueError, match="differs from the sentencepiece library"):
        codec.encode(pa.array(["some text"]))


def test_full_cache_skips_new_entries_without_changing_results():
    calls, cache = [], MemoizedKernel(max_bytes=2)

    def upper(values: pa.Array) -> pa.Array:
        calls.append("".join(values.to_pylist()))
        return pc.utf8_upper(values)

    for _ in range(2):
        assert cache.apply(upper, pa.array(list("abac"))).to_pylist() == list("ABAC")
    assert calls == ["abc", "c"]


def test_edge_case_rows_round_trip(spark, library):
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    result_df = decode_pieces(
        encode_pieces(
            make_docs_df(spark, EDGE_CASE_DOCS, "IDS", "decoded"), model_path
        ),
        model_path,
    )
    assert result_df.columns == ["doc_id", "text", "ids", "decoded"]
    expected = [
        (doc_id, text, library.encode(text or ""), (text or "").replace("▁", " "))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_decode_ignores_null_ids(spark, library):
    ids_df = make_df(
        spark, [(None,), ([None, *library.encode("hi")],)], "ids array<int>"
    )
    assert collect_sorted_rows(
        decode_pieces(ids_df, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)), "decoded"
    ) == [("",), ("hi",)]


def test_piece_digests_matches_reference_on_sample_data(spark, sample_dir, library):
    def reference_digests(doc_id: int, text: str) -> tuple:
        ids = library.encode(text)
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(piece_digests(spark, sample_dir)) == sorted(
        reference_digests(*doc) for doc in docs
    )
