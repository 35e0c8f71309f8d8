"""Tests for suffix arrays and repetition rules against brute-force references on synthetic texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from careledger.llm.queries import repetition_verdicts
from careledger.llm.repetition import evaluate_repetition
from careledger.llm.suffix_array import lcp_array, find_maximal_repeats, suffix_array
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    get_executed_plan,
    read_sample_rows,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    counts = len(words), len("".join(words)), n_symbols, len(lines) - len(set(lines))
    return doc_id, *counts, n_repeat_words, base_failed


def make_unique_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{n:04d}" for n in range(count))


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(values):
    text = [*values, -1]
    suffix_order = sorted(range(len(text)), key=lambda i: text[i:])
    expected_lcp = [
        0,
        *(
            len(commonprefix([text[a:], text[b:]]))
            for a, b in zip(suffix_order, suffix_order[1:])
        ),
    ]
    spans = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text))]
    substring_counts = Counter(tuple(text[a:b]) for a, b in spans)
    repeated_spans = {
        (a, b) for a, b in spans if substring_counts[tuple(text[a:b])] > 1
    }
    maximal_repeats = sorted(
        (a, b)
        for a, b in repeated_spans
        if not {(a - 1, b), (a, b + 1)} & repeated_spans
    )

    symbols = np.array(text)
    assert suffix_array(symbols).tolist() == suffix_order
    assert lcp_array(symbols, np.array(suffix_order)).tolist() == expected_lcp
    assert list(zip(*find_maximal_repeats(symbols))) == maximal_repeats


def test_handles_edge_case_rows_and_words_shared_across_documents(spark):
    rng = random.Random(2)
    texts = (
        " ".join(rng.choices(["a", "b", "b\n"], k=rng.randrange(40)))
        for _ in range(300)
    )
    docs = [*EDGE_CASE_DOCS, *enumerate(texts, 100)]
    result_df = evaluate_repetition(make_docs_df(spark, docs, "KEPT", "n_words", "a.b"))
    assert result_df.columns[:4] == ["doc_id", "text", "a.b", "n_words"]
    assert sort_rows(result_df.select(*BASE_COLUMNS).collect()) == sort_rows(
        reference_base_metrics(*doc) for doc in docs
    )


def test_thresholds_at_boundary_values(spark):
    short_words = make_unique_words("r", 5)
    long_words = make_unique_words("verylongword", 5)
    texts = [
        make_unique_words("w", 9),
        make_unique_words("w", 10),
        f"{short_words} {make_unique_words('w', 40)} {short_words}",
        f"{short_words} {make_unique_words('w', 39)} {short_words}",
        f"{long_words} {long_words} {make_unique_words('w', 40)}",
        f"{make_unique_words('r', 150)} {make_unique_words('w', 2000)} {make_unique_words('r', 150)}",
        f"{make_unique_words('r', 151)} {make_unique_words('w', 2000)} {make_unique_words('r', 151)}",
    ]
    result_df = evaluate_repetition(make_docs_df(spark, list(enumerate(texts))))
    assert collect_sorted_rows(
        result_df, "doc_id", "base_failed", "kept", "longest_repeat", "repeat_spans"
    ) == [
        (0, True, False, 0, []),
        (1, False, True, 0, []),
        (2, False, True, 5, [(0, 5), (45, 50)]),
        (3, True, False, 5, [(0, 5), (44, 49)]),
        (4, False, False, 5, [(0, 10)]),
        (5, False, True, 150, [(0, 150), (2150, 2300)]),
        (6, False, False, 151, [(0, 151), (2151, 2302)]),
    ]


def test_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        evaluate_repetition(make_docs_df(spark, [(1, "a")])).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_repetition_verdicts_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    verdicts_df = repetition_verdicts(spark, sample_dir)
    assert collect_sorted_rows(verdicts_df, *BASE_COLUMNS) == sorted(
        reference_base_metrics(*doc) for doc in docs
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
