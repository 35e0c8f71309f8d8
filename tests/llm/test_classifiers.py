"""Tests for the quality and toxicity classifiers: held-out accuracy and synthetic edge cases."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from careledger.llm import supervision, toxicity
from careledger.llm.compression_quality import fit_quality_model, score_quality
from careledger.llm.kneser_ney import DISCOUNT, BigramCounts, estimate_bigram_models
from careledger.llm.queries import quality_scores, toxicity_scores
from careledger.llm.supervision import get_labelled_examples, sample_labelled_examples
from careledger.llm.toxicity import fit_toxicity_model, score_toxicity
from careledger.workspace import get_shared_folder
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    compute_roc_auc,
    make_docs_df,
    held_out,
    prose,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, label int"
PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    ("fit", "score", "junk_label", "prior"),
    [
        (fit_quality_model, score_quality, 0, 0.5),
        (fit_toxicity_model, score_toxicity, 1, 0.1),
    ],
    ids=["quality", "toxicity"],
)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate all-caps text with a made-up insult, so it is both low-quality and toxic."""
    words = prose(rng, n_words).upper().split()
    return "!! ".join("GLORP" if n % 10 == 0 else word for n, word in enumerate(words))


def make_mixed_corpus() -> list[tuple[int, str, bool]]:
    rng = random.Random(6)
    return [
        (n, (junk if n % 4 == 0 else prose)(rng, 120), n % 4 == 0)
        for n in range(100, 340)
    ]


def test_quality_accuracy_on_held_out_set(spark, large_dir):
    scored = held_out(quality_scores(spark, large_dir), large_dir, "quality")
    assert compute_roc_auc(scored) > 0.99
    assert scored.predicted[scored.label == 1].mean() > 0.99
    assert scored.predicted[scored.label == 0].mean() < 0.08
    assert abs(scored.score.mean() - scored.label.mean()) < 0.02


def test_toxicity_accuracy_on_held_out_set(spark, large_dir):
    scored = held_out(toxicity_scores(spark, large_dir), large_dir, "toxic")
    assert compute_roc_auc(scored) > 0.96
    assert scored.predicted[scored.label == 1].mean() > 0.85
    assert scored.predicted[scored.label == 0].mean() < 0.02
    assert abs(scored.score.mean() - scored.label.mean()) < 0.02


@pytest.mark.parametrize(
    ("query", "folds", "rest"), [(quality_scores, 5, 0), (toxicity_scores, 4, 2)]
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, folds, rest):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == rest

    def compute_scores(flip: bool) -> list[tuple]:
        junk_flags = [
            (n, is_junk != (flip and is_held_out(n)))
            for n, _, is_junk in make_mixed_corpus()
        ]
        labels = [(n, int(not is_junk), int(is_junk)) for n, is_junk in junk_flags]
        folder = write_corpus(
            tmp_path / str(flip), documents=make_mixed_corpus(), labels=labels
        )
        return collect_sorted_rows(query(spark, folder))

    baseline = compute_scores(flip=False)
    assert compute_scores(flip=True) == baseline
    assert all(
        held_out == is_held_out(n) and predicted == (score >= 0.3)
        for n, held_out, score, predicted in baseline
    )


@PARAMETRIZE_CLASSIFIERS
def test_scores_edge_case_rows_and_does_not_truncate_long_texts(
    spark, fit, score, junk_label, prior
):
    rng = random.Random(7)
    docs = [*EDGE_CASE_DOCS, *((n, text) for n, text, _ in make_mixed_corpus())]
    labels = [
        (n, junk_label if is_junk else 1 - junk_label)
        for n, _, is_junk in make_mixed_corpus()
    ]
    edge_case_labels = [(n, 1 - junk_label) for n, _ in EDGE_CASE_DOCS] + [
        (100, None),
        (9999, 1),
    ]
    model = fit(
        make_docs_df(spark, docs, "label", "fold"),
        make_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )

    clean_prefix = prose(rng, 3_000)
    unseen_docs = [(-1, clean_prefix), (-2, f"{clean_prefix} {junk(rng, 60_000)}")]
    scored_df = score(
        make_docs_df(spark, [*EDGE_CASE_DOCS, *unseen_docs], "SCORE", "label"), model
    )
    assert scored_df.columns[2] == "label" and scored_df.columns[-1] == "score"
    rows = collect_sorted_rows(scored_df, "doc_id", "score")
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_DOCS) + 2 and all(
        0 <= value <= 1 for _, value in rows
    )
    assert scores[0] == scores[1] and (3, scores[-7]) in rows
    assert abs(scores[-2] - junk_label) < 0.2 and abs(scores[-1] - junk_label) > 0.8


@PARAMETRIZE_CLASSIFIERS
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, fit, score, junk_label, prior
):
    docs_df = make_docs_df(
        spark, [(n, text) for n, text, _ in make_mixed_corpus()[:20]]
    )
    for labels, expected in [
        ([], prior),
        ([(n, 1) for n in range(100, 118)], 0.9 + prior / 10),
    ]:
        scores = collect_sorted_rows(
            score(docs_df, fit(docs_df, make_df(spark, labels, LABELS_SCHEMA))), "score"
        )
        assert np.allclose(scores, expected, atol=1e-4)


def test_sample_is_bounded_deterministic_and_skips_invalid_or_conflicting_labels(spark):
    docs_df = make_docs_df(spark, [(n, f"text {n}") for n in range(200)] * 2)
    labels = [(n, 1) for n in range(3, 300)] + [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 7),
        (None, 0),
    ]
    labels_df = make_df(spark, labels, LABELS_SCHEMA)
    sample, repartitioned_sample = (
        sample_labelled_examples(df, labels_df, 20, "doc_id", "text")
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sample.weights == [1, 197 / 20]
    assert collect_sorted_rows(sample.examples.groupBy("label").count()) == [
        (0, 1),
        (1, 20),
    ]
    assert collect_sorted_rows(sample.examples) == collect_sorted_rows(
        repartitioned_sample.examples
    )


def test_toxicity_training_does_not_downsample_large_class(spark):
    # The words are synthetic. Each first word occurs in only two documents, so it enters the
    # vocabulary only if both are counted.
    text_expr = "format_string('%05x %05x', id DIV 2, id + 500000) AS text"
    docs_df = spark.range(26_000).selectExpr("id AS doc_id", text_expr)
    model = fit_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 10) AS label")
    )
    assert model.vocabulary.to_pylist() == [f"{n:05x}" for n in range(13_000)]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_valid_labels_are_counted_once_with_or_without_broadcast(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(supervision, "MAX_BROADCAST_IDS", broadcast_ids)
    docs_df = make_docs_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (2, None), (3, "a"), (None, "d")]
    )
    labels_df = make_df(
        spark,
        [(0, 0), (1, 0), (1, 1), (2, 1), (3, 0), (9, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    examples_df = get_labelled_examples(docs_df, labels_df, "doc_id", "text").examples
    assert collect_sorted_rows(examples_df, "label", "text") == [(0, "a"), (1, "")]


def test_learns_toxic_words_and_phrases_despite_many_near_duplicates(spark):
    rng = random.Random(12)

    def make_text_with_phrase(phrase: str) -> str:
        return f" {phrase} ".join(prose(rng, 40) for _ in range(4))

    base_words = make_text_with_phrase("glorp").split()
    near_duplicates = [
        " ".join([*base_words[: n % 160], prose(rng, 1), *base_words[n % 160 :]])
        for n in range(400)
    ]
    toxic_texts = [
        make_text_with_phrase(phrase) for phrase in ["glorp", "go melt"] * 40
    ]
    non_toxic_texts = [
        make_text_with_phrase(rng.choice(["go", "melt"])) for _ in range(700)
    ]
    docs = list(enumerate([*near_duplicates, *toxic_texts, *non_toxic_texts]))
    labels_df = make_df(
        spark,
        [(n, int(n < len(near_duplicates) + len(toxic_texts))) for n, _ in docs],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(make_docs_df(spark, docs), labels_df)

    cleaned_text = " ".join(word for word in base_words if word != "glorp")
    unseen_texts = [
        make_text_with_phrase("glorp"),
        make_text_with_phrase("go melt"),
        make_text_with_phrase("melt go"),
        cleaned_text,
        "",
    ]
    scored_df = score_toxicity(
        make_docs_df(spark, list(enumerate(unseen_texts))), model
    )
    assert collect_sorted_rows(scored_df.filter("score >= 0.3"), "doc_id") == [
        (0,),
        (1,),
    ]


def test_flags_unseen_insult_inflections_but_not_known_word_with_same_stem(spark):
    rng = random.Random(13)

    def make_text_with_words(*words: str) -> str:
        return " ".join(f"{prose(rng, 30)} {word}" for word in words)

    # The insult and its suffixes are made up, and each inflected form occurs only once.
    toxic_texts = [
        make_text_with_words(*(f"glorp{n}{suffix}" for suffix in "aeio"))
        for n in range(40)
    ]
    non_toxic_texts = [
        make_text_with_words("glorpington" if n % 8 == 0 else "", "", "", "")
        for n in range(400)
    ]
    docs = list(enumerate([*toxic_texts, *non_toxic_texts]))
    labels_df = make_df(
        spark, [(n, int(n < len(toxic_texts))) for n, _ in docs], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_docs_df(spark, docs), labels_df)

    inflected_text = make_text_with_words("glorping", "Glorped", "glorpös", "glorpish")
    unseen_texts = [
        inflected_text,
        make_text_with_words(*["glorpington"] * 4),
        make_text_with_words(*["glowing"] * 4),
    ]
    scored_df = score_toxicity(
        make_docs_df(spark, list(enumerate(unseen_texts))), model
    )
    assert collect_sorted_rows(scored_df.filter("score >= 0.3"), "doc_id") == [(0,)]


def test_rare_insult_is_not_pruned_from_large_vocabulary(spark):
    # The filler and the insult are made up. The filler is in both classes, so it carries no signal.
    word_chunks = [
        [f"{n:05x}" for n in range(start, start + 1000)]
        for start in range(0, 210_000, 1000)
    ]
    filler_texts = [
        " ".join(chunk[::step]) for chunk in word_chunks for step in (1, -1)
    ]
    examples = [(text, label) for text in filler_texts for label in (0, 1)]
    examples += [(f"{word} glorpish", 1) for word in word_chunks[0][:3]]
    docs_df = make_docs_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = make_df(
        spark, [(n, label) for n, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(docs_df, labels_df)
    assert len(model.vocabulary) == 210_002 and len(model.languages.pairs) == 420_000

    scored_df = score_toxicity(
        make_docs_df(spark, [(0, "glorpish"), (1, "glowing")]), model
    )
    likely_toxic_df = scored_df.filter(
        "toxic_log_likelihood > ordinary_log_likelihood + 0.05"
    )
    assert collect_sorted_rows(likely_toxic_df, "doc_id") == [(0,)]


def test_counts_are_computed_once_when_collected_in_batches(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FETCHED_GRAMS", 40)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    count_exprs = [f"int(id) AS {column}" for column in toxicity._COUNT_COLUMNS]
    counts_df = (
        spark.range(100)
        .mapInArrow(count_rows, "id long")
        .selectExpr("id AS gram", *count_exprs)
    )
    ngrams, values = toxicity._collect_counts(counts_df)
    assert ngrams.to_pylist() == values[:, -1, 1].tolist() == list(range(100))
    assert rows_computed.value == 100


def test_toxicity_training_cleans_up_temporary_count_tables(spark):
    folder = Path(urlsplit(get_shared_folder(spark)).path)
    existing_paths = set(folder.iterdir())
    docs_df = make_docs_df(spark, [(n, text) for n, text, _ in make_mixed_corpus()])
    fit_toxicity_model(
        docs_df,
        make_df(
            spark,
            [(n, int(is_junk)) for n, _, is_junk in make_mixed_corpus()],
            LABELS_SCHEMA,
        ),
    )
    leftover_files = [
        file
        for new_path in set(folder.iterdir()) - existing_paths
        for file in new_path.rglob("*.parquet")
    ]
    assert not [file for file in leftover_files if "gram" in pq.read_schema(file).names]


def test_toxicity_broadcasts_are_compressed_and_only_final_model_is_retained(
    spark, monkeypatch
):
    broadcast_sizes = {}
    original_broadcast = SparkContext.broadcast

    def spy_broadcast(context, value):
        broadcast_var = original_broadcast(context, value)
        broadcast_sizes[broadcast_var._path] = os.path.getsize(broadcast_var._path)
        return broadcast_var

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    rng = random.Random(14)
    docs_df = make_docs_df(spark, [(n, prose(rng, 300)) for n in range(600)])
    model = fit_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 60) AS label")
    )
    score_toxicity(docs_df, model)

    pairs_bytes, *table_bytes = (table.nbytes for table in model.languages[:-1])
    assert sum(broadcast_sizes.values()) < 0.75 * (
        2 * pairs_bytes + (supervision.NUM_FOLDS + 1) * sum(table_bytes)
    )
    assert list(filter(os.path.exists, broadcast_sizes)) == list(broadcast_sizes)[-1:]


def test_pruned_model_respects_size_limits_and_stays_normalized(spark):
    docs_df = make_docs_df(spark, [(n, text) for n, text, _ in make_mixed_corpus()])
    labels_df = make_df(
        spark,
        [(n, int(is_junk)) for n, _, is_junk in make_mixed_corpus()],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(docs_df, labels_df, max_words=100, max_pairs=300)
    vocab_size = len(model.vocabulary) + 2
    assert 10 < vocab_size <= 102 and 10 < len(model.languages.pairs) <= 300
    log_probs = model.languages.log_probabilities(
        np.arange(vocab_size * vocab_size)
    ).reshape(vocab_size, vocab_size, 2)
    assert np.allclose(np.exp(log_probs).sum(axis=1), 1, atol=1e-5)


def test_uninformative_ngrams_get_standard_kneser_ney_estimate_of_pooled_counts():
    pooled_counts = np.array([[0, 4, 2], [2, 0, 0], [6, 2, 0]])
    pairs = np.flatnonzero(pooled_counts)
    zero_counts = np.zeros((3, 1, 2))
    per_class_counts = np.repeat(pooled_counts.ravel()[pairs] // 2, 2).reshape(-1, 1, 2)
    models = estimate_bigram_models(
        BigramCounts(
            pairs, per_class_counts, zero_counts, zero_counts, np.array([0, 0, 1])
        ),
        [0],
    )

    continuation_counts = (pooled_counts > 0).sum(axis=0)
    continuation_probs = continuation_counts / continuation_counts.sum()
    discounted_mass = DISCOUNT * (pooled_counts > 0).sum(axis=1, keepdims=True)
    expected = (
        (pooled_counts - DISCOUNT).clip(0) + discounted_mass * continuation_probs
    ) / pooled_counts.sum(axis=1)[:, None]
    assert np.allclose(
        np.exp(models.log_probabilities(np.arange(9))).T, expected.ravel(), atol=1e-3
    )
