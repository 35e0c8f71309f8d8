"""Two interpolated Kneser-Ney bigram models, one per class, with a shared backoff.

Independently fitted models differ on every rare n-gram by chance, and that noise overwhelms the
few discriminative n-grams. Here an n-gram's per-class count is weighted by the probability that it
is a marker of class 1, and the remaining weight goes to the pooled count. The backoff mass freed
by discounting is also pooled. Class 0 has no markers, so benign words cannot mask a class 1 marker.

Bigrams back off to unigrams, and unigrams to their stems. Each inflected form of a word may be too
rare to be informative even when the stem is a clear marker.

The last axis of each array is the class, 0 or 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DISCOUNT = 0.75
# A marker is more than this many times as frequent in class 1 as in class 0.
MARKER_RATIO = 4
# Prior log odds against being a marker. Higher for bigrams, which far outnumber unigrams.
UNIGRAM_PENALTY = 3.0
BIGRAM_PENALTY = 8.0
# Process bigrams in blocks of this size to keep temporary arrays small.
BIGRAMS_PER_BLOCK = 1 << 16


class BigramCounts(NamedTuple):
    """Bigram document frequencies, indexed by bigram or word, then fold and class.

    ``pairs`` holds the sorted frequent bigrams, encoded as ``first * n_words + second``. Rare
    bigrams are kept only as per-word totals: ``rare_after`` counts their occurrences by first word,
    and ``rare_before`` counts the distinct ones by second word.
    ``stems`` holds each word's stem id, which is less than ``n_words``.
    """

    pairs: np.ndarray
    pair_counts: np.ndarray
    rare_after: np.ndarray
    rare_before: np.ndarray
    stems: np.ndarray


class BigramModels(NamedTuple):
    """Log probabilities in backoff form: ``listed`` for known bigrams, else ``backoff + unigram``.

    ``usual_gap`` is the mean per-word log-likelihood ratio of model 1 to model 0 on class 0 text.
    """

    pairs: np.ndarray
    listed: np.ndarray
    backoff: np.ndarray
    unigram: np.ndarray
    usual_gap: float

    def log_probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return log P(second word | first word) for each bigram under both models."""
        first, second = np.divmod(bigrams, len(self.unigram))
        log_probs = self.backoff[first] + self.unigram[second]
        indices = np.searchsorted(self.pairs, bigrams)
        known = np.flatnonzero(indices < len(self.pairs))
        known = known[self.pairs[indices[known]] == bigrams[known]]
        log_probs[known] = self.listed[indices[known]]
        return log_probs


def estimate_bigram_models(counts: BigramCounts, folds: list[int]) -> BigramModels:
    """Estimate both class models from the counts in the given folds."""
    bigram_counts, rare_after, rare_before = (
        sum((table[:, fold] for fold in folds), np.int32(0))
        for table in (counts.pair_counts, counts.rare_after, counts.rare_before)
    )
    vocab_size = len(rare_after)
    first, second = (
        op(counts.pairs, vocab_size).astype(np.int32)
        for op in (np.floor_divide, np.mod)
    )
    word_marker_prob, unigram = _estimate_word_level(
        bigram_counts, second, rare_before, counts.stems
    )

    priors = _class_priors(
        np.stack([bigram_counts.sum(axis=0), rare_after.sum(axis=0)])
    )
    blocks = [
        slice(start, start + BIGRAMS_PER_BLOCK)
        for start in range(0, len(bigram_counts), BIGRAMS_PER_BLOCK)
    ]

    def compute_mass(block: slice) -> np.ndarray:
        marker_prob = np.maximum(
            _marker_probability(bigram_counts[block], priors, BIGRAM_PENALTY),
            word_marker_prob[second[block]],
        )
        return _interpolate_counts(
            bigram_counts[block],
            _pool_counts(bigram_counts[block]),
            marker_prob,
            priors,
        )

    backoff_mass, total_mass = _pool_counts(rare_after).astype(float), np.zeros(
        (vocab_size, 2)
    )
    for block in blocks:
        np.add.at(
            backoff_mass,
            first[block],
            np.minimum(_pool_counts(bigram_counts[block]), DISCOUNT),
        )
        np.add.at(total_mass, first[block], compute_mass(block))
    backoff_mass = np.maximum(backoff_mass, DISCOUNT)
    total_mass += backoff_mass
    bigram_log_probs = np.empty(bigram_counts.shape, dtype=np.float32)
    for block in blocks:
        backoff_term = backoff_mass[first[block]] * unigram[second[block]]
        bigram_log_probs[block] = np.log(
            (compute_mass(block) + backoff_term) / total_mass[first[block]]
        )

    log_tables = [
        bigram_log_probs,
        *(
            np.log(table).astype(np.float32)
            for table in (backoff_mass / total_mass, unigram)
        ),
    ]
    class0_counts = [table[:, 0] for table in (bigram_counts, rare_after, rare_before)]
    log_ratio = sum(
        weights @ (table[:, 1] - table[:, 0])
        for weights, table in zip(class0_counts, log_tables)
    )
    return BigramModels(
        counts.pairs,
        *log_tables,
        log_ratio / max(class0_counts[0].sum() + class0_counts[1].sum(), 1),
    )


def _estimate_word_level(
    bigram_counts: np.ndarray,
    second: np.ndarray,
    rare_before: np.ndarray,
    stems: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marker probability and smoothed unigram probability."""
    # Use continuation counts (distinct predecessors) here too, so that one frequently quoted line
    # does not turn its words into markers.
    continuation_counts = _totals(second, bigram_counts > 0, len(stems)) + rare_before
    is_seen = bigram_counts.any(axis=1, keepdims=True)
    pooled_counts = _totals(second, is_seen, len(stems)) + _pool_counts(rare_before)
    priors = _class_priors(continuation_counts)
    stem_marker_prob, stem_backoff = _estimate_stem_level(
        continuation_counts, stems, priors
    )
    marker_prob = np.maximum(
        _marker_probability(continuation_counts, priors, UNIGRAM_PENALTY),
        stem_marker_prob,
    )
    mass = _interpolate_counts(continuation_counts, pooled_counts, marker_prob, priors)
    backoff_mass = max(np.minimum(pooled_counts, DISCOUNT).sum(), DISCOUNT)
    return marker_prob, (mass + backoff_mass * stem_backoff) / (
        mass.sum(axis=0) + backoff_mass
    )


def _estimate_stem_level(
    counts: np.ndarray, stems: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's stem marker probability and backoff share (uniform except for markers)."""
    stem_counts = _totals(stems, counts, len(stems))[stems]
    marker_prob = _marker_probability(stem_counts, priors, UNIGRAM_PENALTY)
    weights = (
        marker_prob * (stem_counts / priors + 1) / (_pool_counts(stem_counts) + 1)
        + 1
        - marker_prob
    )
    return marker_prob, weights / weights.sum(axis=0)


def _class_priors(counts: np.ndarray) -> np.ndarray:
    return (counts.sum(axis=0) + 1) / (counts.sum() + 2)


def _marker_probability(
    counts: np.ndarray, priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate the probability that each n-gram is a marker, using the Schwarz criterion (BIC)."""
    null_probs = priors * [1, MARKER_RATIO] / (priors @ [1, MARKER_RATIO])
    pooled = np.maximum(_pool_counts(counts), 1)
    log_likelihood_ratio = _pool_counts(
        counts * np.log(np.maximum(counts, 1) / (pooled * null_probs))
    )
    exceeds_threshold = counts[:, 1:] > pooled * null_probs[1]
    return exceeds_threshold / (
        1 + np.exp(penalty + np.log(pooled) / 2 - log_likelihood_ratio)
    )


def _interpolate_counts(
    per_class: np.ndarray,
    pooled: np.ndarray,
    marker_prob: np.ndarray,
    priors: np.ndarray,
) -> np.ndarray:
    return marker_prob * _discount_counts(per_class) / priors + (
        1 - marker_prob
    ) * _discount_counts(pooled)


def _discount_counts(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0)


def _pool_counts(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=1, keepdims=True)


def _totals(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )
