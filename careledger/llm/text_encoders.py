"""Batch encoders that produce the same token ids as the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from careledger.llm.batches import (
    MemoizedKernel,
    lengths_to_offsets,
    concat_list_segments,
    split_words,
)
from careledger.llm.pair_agenda import BpeMerger

Encoder = Callable[[pa.Array], pa.ListArray]

# Config of a tokenizer that lowercases, drops whitespace and appends an end-of-word suffix.
_WORD_END_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_WORD_END_MODEL = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "end_of_word_suffix": "</w>",
    "ignore_merges": False,
}
_LATIN_LETTERS = "".join(
    c for c in map(chr, [*range(0x80), *range(0xC0, 0x100)]) if c.isalpha()
)


class TokenizerSpec(NamedTuple):
    """Broadcastable tokenizer JSON, plus lookup arrays if it is an end-of-word BPE tokenizer."""

    definition: str
    merges: np.ndarray | None = None
    byte_ids: np.ndarray | None = None

    @classmethod
    def read(cls, path: str) -> TokenizerSpec:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        model = config["model"]
        if not (
            all(config.get(name) == value for name, value in _WORD_END_STEPS.items())
            and all(model.get(name) == value for name, value in _WORD_END_MODEL.items())
            and all(_is_plain_special_token(token) for token in config["added_tokens"])
        ):
            return cls(definition)
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (rank, vocab[a], vocab[b], vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        ]
        # Byte-level BPE maps visible bytes to themselves and the rest to code points from U+0100.
        remapped = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
        ]
        byte_chars = [
            chr(256 + remapped.index(byte) if byte in remapped else byte)
            for byte in range(256)
        ]
        byte_ids = [
            [vocab[c + suffix] for c in byte_chars]
            for suffix in ("", model["end_of_word_suffix"])
        ]
        return cls(definition, np.array(merges), np.array(byte_ids, np.int32))

    def encoder(self) -> Encoder:
        """Build an encoder that applies no special tokens, truncation or padding."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_with_library(texts: pa.Array) -> pa.ListArray:
            encodings = (
                tokenizer.encode(t, add_special_tokens=False) for t in texts.to_pylist()
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        if self.merges is None:
            return encode_with_library
        return WordEndEncoder(
            BpeMerger(self.merges), self.byte_ids, encode_with_library
        )


class WordEndEncoder:
    """Encodes each distinct word in a chunk once, several times faster than ``tokenizers``.

    An end-of-word BPE tokenizer encodes each run of letters independently. A word's leading run of
    Latin-1 letters can therefore use vectorized BPE merges, and only the remainder, usually
    punctuation or empty, falls back to the library.
    """

    def __init__(
        self, merger: BpeMerger, byte_ids: np.ndarray, fallback_encoder: Encoder
    ):
        self._agenda = merger
        self._inner, self._last = byte_ids
        self._by_library = fallback_encoder
        self._words = MemoizedKernel()
        self._stems = MemoizedKernel()
        self._rests = MemoizedKernel()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return concat_list_segments(
            self._words.apply(self._encode_words, words.values), words.offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        # A suffix starting with a non-ASCII character may continue the run with another letter or
        # a combining accent, so the whole word falls back to the library.
        suffixes = pc.if_else(pc.less(suffixes, "\x80"), suffixes, words)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        split_offsets = np.repeat(word_offsets, 2)[1:]
        split_offsets[1::2] -= pc.binary_length(suffixes).to_numpy()
        offsets_buffer = pa.py_buffer(split_offsets.astype(np.int32))
        stems = pa.StringArray.from_buffers(
            2 * len(words), offsets_buffer, words.buffers()[2]
        )[::2]

        encoded_parts = [
            self._stems.apply(self._encode_stems, pc.utf8_lower(stems)),
            self._rests.apply(self._by_library, suffixes),
        ]
        interleave_order = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        return concat_list_segments(
            pa.concat_arrays(encoded_parts).take(interleave_order),
            2 * np.arange(len(words) + 1),
        )

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(stems).to_numpy())
        data = np.frombuffer(stems.buffers()[2], np.uint8, offsets[-1])
        symbols = self._inner[data]
        last_indices = offsets[offsets > 0] - 1
        symbols[last_indices] = self._last[data[last_indices]]
        return self._agenda.merge(symbols, offsets)


def _is_plain_special_token(token: dict) -> bool:
    """Return whether an added token, like ``<|endoftext|>``, is unaffected by word splitting."""
    text = token["content"]
    return text.startswith("<") and text.split() == [text] and not token["single_word"]
