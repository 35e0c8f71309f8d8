"""Quality filters that reject texts that are too short or too repetitive.

A suffix array over a text's words finds maximal repeats of any length in a single pass. Their spans
are merged, and thresholds apply to the fraction of the text they cover and to the longest repeat.
Each text is evaluated independently, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.batches import (
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    split_words,
    segment_sums,
    text_or_empty,
    with_struct_fields,
    with_kernel_columns,
)
from careledger.llm.suffix_array import find_maximal_repeats

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a text must meet to be kept. Coverage ignores repeats below ``min_repeat_words``."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_covered_words_percent: int = 20
    max_covered_chars_percent: int = 25
    max_repeat_words: int = 150


def evaluate_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_column: str = "text",
) -> DataFrame:
    """Append repetition metrics and filter flags for each text. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (see :data:`SYMBOLS`) and
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    * ``repeat_spans``: zero-based, end-exclusive word ranges covered by repeats, including first
      occurrences; ``n_repeat_words`` and ``repeat_chars`` give their total size.
    * ``longest_repeat``: length of the longest word sequence that occurs twice, overlaps allowed.
    * ``base_failed``: the text has too few words, or too many are covered by repeats.
    * ``kept``: not ``base_failed``, and character coverage and longest repeat are within limits.

    Null text is treated as empty: all metrics are 0 and it is not kept. Limits are inclusive. Texts
    are not truncated, so memory use is proportional to the longest text. Duplicate rows are
    preserved, and empty input produces empty output. Other columns pass through, including nulls,
    unless an output column of the same name overwrites them.
    """
    kernel = partial(_compute_metrics, min_repeat=limits.min_repeat_words)
    metrics = with_kernel_columns(
        docs, text_or_empty(text_column), lambda: kernel, _METRICS_SCHEMA
    )
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words")
        > limits.max_covered_words_percent * F.col("n_words")
    )
    within_limits = (F.col("longest_repeat") <= limits.max_repeat_words) & (
        100 * F.col("repeat_chars")
        <= limits.max_covered_chars_percent * F.col("word_chars")
    )
    is_kept = ~base_failed & within_limits
    flags = F.struct(base_failed.alias("base_failed"), is_kept.alias("kept"))
    return with_struct_fields(metrics, flags, ["base_failed", "kept"])


def _compute_metrics(texts: pa.Array, min_repeat: int) -> list:
    words = split_words(texts)
    text_offsets = words.offsets.to_numpy()
    char_offsets = lengths_to_offsets(pc.utf8_length(words.values).to_numpy())
    text_indices = words.value_parent_indices().to_numpy()

    starts, ends = _find_repeated_spans(words, text_indices)
    longest_repeat = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], ends - starts)

    meets_min_length = ends - starts >= min_repeat
    starts, ends = _merge_spans(
        starts[meets_min_length], ends[meets_min_length], text_indices
    )
    span_offsets = np.searchsorted(starts, text_offsets)
    text_starts = text_offsets[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    raw_texts = as_bytes(texts)
    return [
        np.diff(text_offsets),
        np.diff(char_offsets[text_offsets]),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        segment_sums(ends - starts, span_offsets),
        segment_sums(char_offsets[ends] - char_offsets[starts], span_offsets),
        longest_repeat,
        to_list_array(spans, span_offsets),
    ]


def _find_repeated_spans(
    words: pa.ListArray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeats in a chunk of texts with one suffix array, using disjoint symbols per text."""
    encoded = words.values.dictionary_encode()
    symbols = text_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
    return find_maximal_repeats(np.append(symbols, -1))


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each text. Starts and ends must both be sorted."""
    is_group_start = np.ones(len(starts), dtype=bool)
    is_group_start[1:] = (starts[1:] > ends[:-1]) | (np.diff(text_indices[starts]) > 0)
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
