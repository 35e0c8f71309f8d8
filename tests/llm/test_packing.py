"""Round-trip tests for sequence packing: each document's token IDs must be exactly recoverable."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careledger.llm.packing import assemble_sequences, pack_documents
from careledger.llm.queries import WORD_TOKENIZER_FILE, packed_pieces
from careledger.llm.text_encoders import TokenizerSpec, WordEndEncoder
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    get_executed_plan,
    read_sample_rows,
    get_tokenizer_path,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"


def reference_token_ids(docs, tokenizer_file: str = WORD_TOKENIZER_FILE) -> list[tuple]:
    encode = Tokenizer.from_file(get_tokenizer_path(tokenizer_file)).encode
    return [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in docs
    ]


def assert_contiguous(pieces, sequence_length: int) -> None:
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER])
def test_edge_case_rows_round_trip_across_many_partitions(spark, name):
    docs_df = make_docs_df(
        spark, EDGE_CASE_DOCS, "ids", "start", "offset", "part", "id"
    ).repartition(23)
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(name), 2, sequence_length=500
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert_contiguous(pieces, 500)

    restored = []
    for piece in pieces:
        if piece.start == 0:
            restored.append((piece.doc_id, [], piece.doc_tokens))
        assert (piece.doc_id, piece.start) == (restored[-1][0], len(restored[-1][1]))
        restored[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = [
        (doc_id, ids, len(ids))
        for doc_id, ids in reference_token_ids(EDGE_CASE_DOCS, name)
    ]
    assert sort_rows(restored) == sort_rows(expected)
    assert "Exchange hashpartitioning" not in get_executed_plan(packed_df)


@pytest.mark.parametrize(("last_text", "n_padding"), [("e f g", 0), ("e f", 5)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, last_text, n_padding):
    docs = [(1, "a b c d"), (2, "a b"), (3, last_text)]
    pieces_df = pack_documents(
        make_docs_df(spark, docs), get_tokenizer_path(WORD_TOKENIZER_FILE), 2, 8
    )
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, pad_id=77, sequence_length=8)
    )
    token_stream = [token for _, ids in reference_token_ids(docs) for token in ids]
    actual = [
        (sequence_id, n_tokens, np.frombuffer(ids, "<u4").tolist(), spans)
        for sequence_id, n_tokens, ids, spans in sequences
    ]
    assert actual == [
        (0, 8, token_stream[:8], [(0, 5, 1, 0), (5, 3, 2, 0)]),
        (
            1,
            len(token_stream) - 8,
            token_stream[8:] + [77] * n_padding,
            [(0, len(token_stream) - 8, 3, 0)],
        ),
    ]


@pytest.fixture(scope="module")
def both_encoders() -> tuple:
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    return TokenizerSpec.read(path).encoder(), Tokenizer.from_file(path)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.text()
        | st.text(st.characters(max_codepoint=0x17F))
        | st.lists(st.sampled_from([*"aEsßÿ '.1\n\u0301\u0338<", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_end_encoder_matches_tokenizers_library(both_encoders, texts):
    encoder, reference_tokenizer = both_encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        isinstance(encoder, WordEndEncoder)
        and encoder(pa.array(texts)).to_pylist() == expected
    )


def test_packed_pieces_matches_reference_on_sample_data(spark, sample_dir):
    token_ids_by_doc = dict(
        reference_token_ids(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    pieces = packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    assert_contiguous(pieces, 4096)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        checksum = zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(token_ids))
