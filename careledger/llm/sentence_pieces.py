"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

A text is first split into characters. A priority queue holds every adjacent pair that forms a
piece, ordered by score and then by position, and the best pair is merged until none remain.

A merge cannot span two characters that are never adjacent in any piece. Texts are split at these
boundaries, and BPE runs once per distinct segment. The ``sentencepiece`` library provides the
vocabulary and normalisation. It also serves as the reference: for every Arrow batch it encodes all
those segments and decodes all texts, and any mismatch fails the job.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import count, pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from careledger.llm.batches import (
    MemoizedKernel,
    to_list_array,
    lengths_to_offsets,
    chunks,
    concat_list_segments,
    text_or_empty,
    with_kernel_columns,
)
from careledger.llm.pair_agenda import BpeMerger

SPACE_MARKER = "▁"

# Larger chunks have a higher share of duplicate segments, which are encoded only once.
_CHUNK_SIZE = 4 << 20
_SEGMENTS_PER_CHECK = 256
_NUM_CODE_POINTS = 0x110000
_PRIVATE_USE_START = 0xE000
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Append each text's token ``ids``, without BOS/EOS tokens or sampling.

    Texts are not truncated, and null or empty text yields no ids. Score ties are broken by merging
    the leftmost pair first. Duplicate rows are preserved, and empty input produces empty output.
    Other columns pass through, including nulls, unless overwritten by an output column.
    """
    texts = text_or_empty(text_column)
    schema = "ids array<int>"
    return _apply_codec(
        docs, texts, model_path, lambda codec, batch: [codec.encode(batch)], schema
    )


def decode_pieces(df: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Append the ``decoded`` text. Null lists and null ids yield no text; unknown ids raise."""
    ids = F.array_compact(F.coalesce(F.col(ids_column).cast("array<int>"), F.array()))
    schema = "decoded string"
    return _apply_codec(
        df, ids, model_path, lambda codec, batch: [codec.decode(batch)], schema
    )


def round_trip_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Apply :func:`encode_pieces` and then :func:`decode_pieces` in a single Python pass."""

    def encode_and_decode(codec: PieceCodec, batch: pa.Array) -> list[pa.Array]:
        ids = codec.encode(batch)
        return [ids, codec.decode(ids)]

    schema = "ids array<int>, decoded string"
    return _apply_codec(
        docs, text_or_empty(text_column), model_path, encode_and_decode, schema
    )


def _apply_codec(
    df: DataFrame,
    input_col: Column,
    model_path: str,
    codec_fn: Callable[[PieceCodec, pa.Array], list[pa.Array]],
    schema: str,
) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def create_kernel() -> Callable[[pa.Array], list[pa.Array]]:
        codec = PieceCodec(broadcast_model.value)
        return lambda batch: codec_fn(codec, batch)

    return with_kernel_columns(df, input_col, create_kernel, schema, _CHUNK_SIZE)


class PieceCodec:
    """Encodes and decodes Arrow batches using a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("The SentencePiece model has no byte fallback")
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        special_ids = {
            i
            for i in range(len(pieces))
            if processor.is_control(i) or processor.is_unknown(i)
        }
        reserved_ids = special_ids.union(byte_ids)
        vocab = {piece: i for i, piece in enumerate(pieces) if i not in reserved_ids}

        ranks = np.unique(
            [-processor.get_score(i) for i in vocab.values()], return_inverse=True
        )[1]
        merges = [
            (rank, vocab[piece[:split]], vocab[piece[split:]], vocab[piece])
            for piece, rank in zip(vocab, ranks.tolist())
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        ]
        self._agenda = BpeMerger(merges)
        self._memo = MemoizedKernel()
        self._letters, self._adjacent = _build_adjacency(list(vocab))
        characters = [piece for piece in vocab if len(piece) == 1]
        self._character_ids = np.full(_NUM_CODE_POINTS, -1, dtype=np.int32)
        self._character_ids[_code_points("".join(characters))] = [
            vocab[c] for c in characters
        ]
        self._byte_ids = np.array(byte_ids, dtype=np.int32)
        vocab_chars = set("".join(vocab))
        self._separator = next(
            c for c in map(chr, count(_PRIVATE_USE_START)) if c not in vocab_chars
        )

        surfaces = {
            i: piece.replace(SPACE_MARKER, " ").encode() for piece, i in vocab.items()
        }
        surfaces |= {i: processor.decode([i]).encode() for i in special_ids}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        self._surfaces = pa.array(
            [surfaces[i] for i in range(len(pieces))], pa.binary()
        )
        self._silent = {i for i in special_ids if not surfaces[i]}
        adds_prefix_space = processor.normalize("a").startswith(SPACE_MARKER)
        self._opening = {
            i
            for piece, i in vocab.items()
            if adds_prefix_space and piece[0] == SPACE_MARKER
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = pa.concat_arrays(
            [self._segments(texts[chunk]) for chunk in chunks(texts)]
        )
        return concat_list_segments(
            self._memo.apply(self._merge, segments.values), segments.offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to text. Control ids emit no text, but a UTF-8 sequence cannot span one."""
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        surfaces = self._surfaces.take(flat_ids)
        run_offsets = np.union1d(
            offsets, np.flatnonzero(np.isin(flat_ids, list(self._silent)))
        )
        runs = list(
            map(
                _decode_utf8_lossy,
                pc.binary_join(to_list_array(surfaces, run_offsets), b"").to_pylist(),
            )
        )
        texts = (
            "".join(runs[start:end])
            for start, end in pairwise(run_offsets.searchsorted(offsets))
        )
        decoded = []
        for row_ids, text in zip(np.split(flat_ids, offsets[1:-1]), texts):
            first_id = next((i for i in row_ids if i not in self._silent), None)
            decoded.append(text[1:] if first_id in self._opening else text)
            _check_matches_library(
                decoded[-1] == self._library.decode(row_ids.tolist()), "Decoding"
            )
        return pa.array(decoded, pa.string())

    def _segments(self, texts: pa.Array) -> pa.ListArray:
        normalised = [self._library.normalize(text) for text in texts.to_pylist()]
        joined = "".join(normalised)
        char_indices = self._letters[_code_points(joined)]
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        is_boundary = np.ones(len(char_indices) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._adjacent[char_indices[:-1], char_indices[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        data = (joined + " ").encode()
        char_starts = np.flatnonzero(_is_utf8_start_byte(np.frombuffer(data, np.uint8)))
        offsets = pa.py_buffer(char_starts[boundaries].astype(np.int32))
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, offsets, pa.py_buffer(data)
        )
        return to_list_array(segments, np.searchsorted(boundaries, text_offsets))

    def _merge(self, segments: pa.Array) -> pa.ListArray:
        """Apply BPE merges. Out-of-vocabulary characters fall back to bytes, which never merge."""
        segment_texts = segments.to_numpy(zero_copy_only=False).tolist()
        joined = "".join(segment_texts)
        data = np.frombuffer(joined.encode(), np.uint8)
        is_char_start = _is_utf8_start_byte(data)
        char_ids = self._character_ids[_code_points(joined)][
            np.cumsum(is_char_start) - 1
        ]
        is_symbol = is_char_start | (char_ids < 0)
        symbols = np.where(char_ids < 0, self._byte_ids[data], char_ids)[is_symbol]
        offsets = lengths_to_offsets(is_symbol)[
            lengths_to_offsets(pc.binary_length(segments).to_numpy())
        ]

        ids = self._agenda.merge(symbols, offsets)
        for start in range(0, len(ids), _SEGMENTS_PER_CHECK):
            chunk = slice(start, start + _SEGMENTS_PER_CHECK)
            self._check_segments(segment_texts[chunk], ids[chunk])
        return ids

    def _check_segments(self, segments: list[str], ids: pa.ListArray) -> None:
        """Validate ids against the library, joining segments with an out-of-vocabulary separator."""
        expected = self._library.encode(self._separator.join(["", *segments, ""]))
        separator_ids = self._byte_ids[list(self._separator.encode())]
        ends = np.repeat(np.cumsum(ids.value_lengths().to_numpy()), len(separator_ids))
        actual = np.insert(
            ids.flatten().to_numpy(), ends, np.tile(separator_ids, len(segments))
        )
        _check_matches_library(
            self._library.encode(self._separator) + actual.tolist() == expected,
            "Encoding",
        )


def _build_adjacency(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a compact index per code point and a matrix of the pairs adjacent in any piece."""
    bigrams = {bigram for piece in pieces for bigram in map(add, piece, piece[1:])}
    alphabet, bigram_indices = np.unique(
        _code_points("".join(bigrams)), return_inverse=True
    )
    char_indices = np.full(_NUM_CODE_POINTS, len(alphabet), dtype=np.int32)
    char_indices[alphabet] = np.arange(len(alphabet))
    adjacency = np.zeros((len(alphabet) + 1,) * 2, dtype=bool)
    adjacency[bigram_indices[0::2], bigram_indices[1::2]] = True
    return char_indices, adjacency


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _is_utf8_start_byte(utf8: np.ndarray) -> np.ndarray:
    return utf8 >> 6 != 0b10


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )


def _check_matches_library(matches: bool, operation: str) -> None:
    if not matches:
        raise ValueError(
            f"{operation} differs from the sentencepiece library. Is the model plain BPE?"
        )
