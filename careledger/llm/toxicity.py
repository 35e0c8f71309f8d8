"""Toxicity classifier that compares a text's likelihood under toxic and non-toxic language models.

Spark counts unigrams and bigrams per class, :mod:`careledger.llm.kneser_ney` estimates two language
models from the counts, and their per-word log-likelihood ratio is calibrated into a probability.
Each n-gram is counted once per document, which limits the influence of a single repetitive text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.batches import (
    Kernel,
    to_list_array,
    chunks,
    release_unused_memory,
    split_words,
    text_or_empty,
    use_small_batches,
    with_kernel_columns,
)
from careledger.llm.compact_arrays import CompressedArray
from careledger.llm.kneser_ney import BigramModels, BigramCounts, estimate_bigram_models
from careledger.llm.supervision import (
    NUM_FOLDS,
    Calibration,
    FeatureExtractor,
    calibrate,
    get_labelled_examples,
    sample_labelled_examples,
    training_folds,
)
from careledger.workspace import scratch_space, short_lived_shuffles, stage_as_parquet

MAX_WORD_BYTES = 64
# Stems are fixed-length prefixes, which keeps stemming language-agnostic.
STEM_LETTERS = 5
# Smooth each score with this many typical pseudo-words to stabilize very short texts.
DAMPING_WORDS = 60
# Approximate rows per collect. Batched because each collected row is held in memory several times.
FETCHED_GRAMS = 500_000

_COUNT_COLUMNS = [f"n_{fold}_{label}" for fold in range(NUM_FOLDS) for label in (0, 1)]


class ToxicityModel(NamedTuple):
    """Fitted toxicity model. Words missing from ``vocabulary`` fall back to their stem.

    If the stem is also missing, the word gets the unknown-word id, ``len(vocabulary)``. The id
    after that is the start-of-text marker.
    """

    vocabulary: pa.Array
    languages: BigramModels
    calibration: Calibration


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int | None = None,
    max_words: int | None = None,
    max_pairs: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model from ``labels``, which has the id column and ``label`` (1 toxic, 0 non-toxic).

    Counts and calibration use the full text of all labelled documents; see
    :func:`get_labelled_examples`. The model keeps every word, stem and bigram seen at least twice,
    and the remaining counts go to backoff. It must fit in the memory of a single process.

    For a smaller, coarser model, set ``examples_per_class`` to train on a sample (see
    :func:`sample_labelled_examples`), or ``max_words`` and ``max_pairs`` to keep only the most
    frequent n-grams. All three lose rare features. With no examples every text scores 0.1; with
    only one class, all texts get the same score.
    """
    sc = docs.sparkSession.sparkContext
    use_small_batches(docs.sparkSession)
    if examples_per_class is None:
        sample = get_labelled_examples(docs, labels, id_column, text_column)
    else:
        sample = sample_labelled_examples(
            docs, labels, examples_per_class, id_column, text_column
        )
    with scratch_space(docs.sparkSession), short_lived_shuffles(docs.sparkSession):
        vocabulary, counts = _count_ngrams(sample.examples, max_words, max_pairs)
    shared_broadcast = sc.broadcast(_compact((vocabulary, counts.pairs)))
    # All folds share the bigram keys. Each fold's other tables are broadcast immediately, so the
    # driver holds at most one fold's tables at a time.
    fold_broadcasts = [
        sc.broadcast(_compact(estimate_bigram_models(counts, training_folds(fold))[1:]))
        for fold in range(NUM_FOLDS)
    ]

    def make_out_of_fold_extractor(fold: int) -> FeatureExtractor:
        words, bigrams = shared_broadcast.value
        language_models = BigramModels(bigrams, *fold_broadcasts[fold].value)
        release_unused_memory()
        return lambda texts: _log_likelihood_ratio(
            *_log_likelihoods(texts, words, language_models), language_models
        )

    calibration = calibrate(sample, make_out_of_fold_extractor, 1, prior=0.1)
    for broadcast in (shared_broadcast, *fold_broadcasts):
        broadcast.destroy()
    return ToxicityModel(
        vocabulary, estimate_bigram_models(counts, list(range(NUM_FOLDS))), calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Append both per-word log-likelihoods and ``score``, the probability that a text is toxic.

    Texts are never truncated. Null texts and texts with no words get log-likelihoods of 0 and score
    as non-toxic. Every row is scored, identical texts get identical scores, and empty input gives
    empty output. Other columns pass through unchanged, including nulls, unless an output column of
    the same name overwrites them.
    """
    sc = docs.sparkSession.sparkContext
    model_broadcast = sc.broadcast((model.vocabulary, _compact(model.languages)))
    calibration = model.calibration

    def make_kernel() -> Kernel:
        vocabulary = model_broadcast.value[0]
        language_models = BigramModels(*model_broadcast.value[1])
        release_unused_memory()

        def score(texts: pa.Array) -> list[np.ndarray]:
            totals, lengths = _log_likelihoods(texts, vocabulary, language_models)
            scores = calibration.probabilities(
                _log_likelihood_ratio(totals, lengths, language_models)
            )
            return [*(totals / np.maximum(lengths, 1)), scores]

        return score

    output_schema = (
        "ordinary_log_likelihood double, toxic_log_likelihood double, score double"
    )
    return with_kernel_columns(
        docs, text_or_empty(text_column), make_kernel, output_schema
    )


def _compact(parts: tuple) -> tuple:
    return tuple(
        CompressedArray(part) if isinstance(part, np.ndarray) else part
        for part in parts
    )


def _words(texts: pa.Array) -> pa.ListArray:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def _stems(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, STEM_LETTERS)


def _word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    terms = pa.concat_arrays(
        [encoded.dictionary, _stems(encoded.dictionary)]
    ).dictionary_encode()
    # Build the hash table on the batch's terms, which is far cheaper than on the vocabulary.
    term_indices = pc.index_in(vocabulary, terms.dictionary).fill_null(-1).to_numpy()
    matched_ids = np.flatnonzero(term_indices >= 0)
    ids = np.full(len(terms.dictionary), len(vocabulary), dtype=np.int64)
    ids[term_indices[matched_ids]] = matched_ids
    word_ids, stem_ids = np.split(ids[terms.indices.to_numpy()], 2)
    return np.where(word_ids < len(vocabulary), word_ids, stem_ids)[
        encoded.indices.to_numpy()
    ]


def _pairs(texts: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    """Return each text's bigrams, packing (previous word id, word id) into a single integer."""
    words, unknown_id = _words(texts), len(vocabulary)
    offsets = words.offsets.to_numpy()
    word_ids = _word_ids(words.values, vocabulary)
    previous_ids = np.append(0, word_ids)
    previous_ids[offsets] = unknown_id + 1
    return to_list_array(previous_ids[:-1] * (unknown_id + 2) + word_ids, offsets)


def _log_likelihoods(
    texts: pa.Array, vocabulary: pa.Array, language_models: BigramModels
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total log-likelihood (one row per class) and its word count."""
    bigrams = _pairs(texts, vocabulary)
    unique_bigrams, inverse = np.unique(bigrams.values.to_numpy(), return_inverse=True)
    text_indices = bigrams.value_parent_indices().to_numpy()
    class_log_probs = language_models.log_probabilities(unique_bigrams).T
    totals = np.array(
        [
            np.bincount(text_indices, log_probs[inverse], len(texts))
            for log_probs in class_log_probs
        ]
    )
    return totals, np.diff(bigrams.offsets.to_numpy())


def _log_likelihood_ratio(
    totals: np.ndarray, lengths: np.ndarray, language_models: BigramModels
) -> np.ndarray:
    log_ratio = totals[1] - totals[0] + DAMPING_WORDS * language_models.usual_gap
    return (log_ratio / (lengths + DAMPING_WORDS))[:, None]


def _count_ngrams(
    examples: DataFrame, max_words: int | None, max_pairs: int | None
) -> tuple[pa.Array, BigramCounts]:
    with scratch_space(examples.sparkSession):
        vocabulary = _build_vocabulary(
            _document_frequencies(examples, _words, "string"), max_words
        )
    n_ids = len(vocabulary) + 2

    vocabulary_broadcast = examples.sparkSession.sparkContext.broadcast(vocabulary)
    bigrams = _document_frequencies(
        examples, lambda texts: _pairs(texts, vocabulary_broadcast.value), "long"
    )
    vocabulary_broadcast.destroy()
    is_frequent = _top_frequency_filter(bigrams, max_pairs)
    pair_keys, pair_counts = _collect_counts(bigrams.filter(is_frequent))

    def aggregate_rare_bigrams(word_id_expr: str, agg_template: str) -> np.ndarray:
        aggregates = [
            F.expr(agg_template.format(column)).cast("int").alias(column)
            for column in _COUNT_COLUMNS
        ]
        grouped_by_word = bigrams.filter(~is_frequent).groupBy(
            F.expr(word_id_expr).alias("gram")
        )
        word_ids, values = _collect_counts(grouped_by_word.agg(*aggregates))
        dense = np.zeros((n_ids, NUM_FOLDS, 2), dtype=np.int32)
        dense[word_ids.to_numpy()] = values
        return dense

    return vocabulary, BigramCounts(
        pairs=pair_keys.to_numpy(),
        pair_counts=pair_counts,
        rare_after=aggregate_rare_bigrams(f"gram DIV {n_ids}", "sum({})"),
        rare_before=aggregate_rare_bigrams(f"gram % {n_ids}", "count_if({} > 0)"),
        stems=np.append(
            _stems(vocabulary).dictionary_encode().indices, [n_ids - 2, n_ids - 1]
        ),
    )


def _build_vocabulary(words: DataFrame, max_words: int | None) -> pa.Array:
    """Return the frequent words and stems, sorted. A stem's count is the sum over its words."""
    terms = F.array_distinct(F.array("gram", F.substring("gram", 1, STEM_LETTERS)))
    counts = stage_as_parquet(
        words.select(F.explode(terms).alias("gram"), "total")
        .filter(F.octet_length("gram") <= MAX_WORD_BYTES)
        .groupBy("gram")
        .agg(F.sum("total").alias("total"))
    )
    frequent_terms = counts.filter(_top_frequency_filter(counts, max_words)).select(
        "gram"
    )
    return frequent_terms.toArrow()["gram"].combine_chunks().sort()


def _document_frequencies(
    examples: DataFrame,
    extract_ngrams: Callable[[pa.Array], pa.ListArray],
    ngram_type: str,
) -> DataFrame:
    """Count the examples containing each ``gram``, per fold and class and in ``total``."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            for chunk in chunks(batch["text"]):
                ngrams = extract_ngrams(batch["text"][chunk])
                encoded = ngrams.values.dictionary_encode()
                n_unique = len(encoded.dictionary)
                doc_ngram_keys = (
                    ngrams.value_parent_indices().to_numpy() * n_unique
                    + encoded.indices.to_numpy()
                )
                doc_indices, ngram_indices = np.divmod(
                    pc.unique(doc_ngram_keys).to_numpy(), n_unique
                )
                counts = np.bincount(
                    column_indices[chunk][doc_indices] * n_unique + ngram_indices,
                    None,
                    len(_COUNT_COLUMNS) * n_unique,
                )
                columns = counts.astype(np.int32).reshape(len(_COUNT_COLUMNS), n_unique)
                yield pa.record_batch(
                    [encoded.dictionary, *columns], names=["gram", *_COUNT_COLUMNS]
                )
        release_unused_memory()

    schema = ", ".join(
        [f"gram {ngram_type}", *(f"{column} int" for column in _COUNT_COLUMNS)]
    )
    sums = [F.sum(column).cast("int").alias(column) for column in _COUNT_COLUMNS]
    counts = examples.mapInArrow(count_chunks, schema).groupBy("gram").agg(*sums)
    return stage_as_parquet(
        counts.withColumn("total", F.expr(" + ".join(_COUNT_COLUMNS)))
    )


def _top_frequency_filter(counts: DataFrame, limit: int | None) -> Column:
    """Build a predicate for n-grams seen at least twice, capped to the ``limit`` most frequent."""
    if limit is None:
        return F.col("total") > 1
    cumulative_count = 0
    for frequency, ngram_count in sorted(
        counts.groupBy("total").count().collect(), reverse=True
    ):
        cumulative_count += ngram_count
        if cumulative_count > limit:
            return F.col("total") > frequency
    return F.col("total") > 1


def _collect_counts(counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect the sorted n-grams and their counts, as int16 if they fit and int32 otherwise."""
    # Materialize first: each batch is a separate query and would otherwise recompute all counts.
    counts = stage_as_parquet(counts)
    n_rows, max_count = counts.select(
        F.count("*"), F.max(F.greatest(*_COUNT_COLUMNS))
    ).first()
    spark_type, dtype = (
        ("short", np.int16) if (max_count or 0) < 1 << 15 else ("int", np.int32)
    )
    downcast_df = counts.select(
        "gram", *(F.col(column).cast(spark_type) for column in _COUNT_COLUMNS)
    )
    ngrams = np.empty(n_rows, np.int64)
    count_matrix = np.empty((n_rows, len(_COUNT_COLUMNS)), dtype)
    n_batches, start = n_rows // FETCHED_GRAMS + 1, 0
    for batch_index in range(n_batches):
        table = downcast_df.filter(
            F.pmod(F.xxhash64("gram"), F.lit(n_batches)) == batch_index
        ).toArrow()
        row_slice = slice(start, start + table.num_rows)
        ngrams[row_slice] = table["gram"].to_numpy()
        count_matrix[row_slice] = np.column_stack(
            [table[column].to_numpy() for column in _COUNT_COLUMNS]
        )
        start = row_slice.stop
    order = np.argsort(ngrams)
    return pa.array(ngrams[order]), count_matrix[order].reshape(-1, NUM_FOLDS, 2)
