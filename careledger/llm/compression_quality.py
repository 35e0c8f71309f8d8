"""A compression-based text quality classifier.

One Zstandard dictionary is trained on the good examples and one on the bad. The difference in
compressed size between the two, normalized by text length, is calibrated into a probability.
Highly repetitive text compresses equally well with either dictionary, so the log compression
ratio is used as a second calibration feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from careledger.llm.batches import Kernel, as_bytes, text_or_empty, with_kernel_columns
from careledger.llm.supervision import (
    NUM_FOLDS,
    Calibration,
    FeatureExtractor,
    calibrate,
    sample_labelled_examples,
    training_folds,
)

EXAMPLES_PER_CLASS = 2_500
SNIPPETS_PER_EXAMPLE = 16
SNIPPET_BYTES = 256
DICTIONARY_BYTES = 32 * 1024
COMPRESSION_LEVEL = 3
# Compress in blocks. Otherwise a long text would mostly reference itself instead of the dictionary.
BLOCK_BYTES = 1024
# Smoothing term added to every length, so that chance savings on very short texts have little effect.
DAMPING_BYTES = 30


class QualityModel(NamedTuple):
    """The compression dictionaries (bad, then good) and the calibration from features to scores."""

    dictionaries: Sequence[bytes]
    calibration: Calibration


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model from ``labels``, which has the id column and ``label`` (1 for good, 0 for bad).

    Uses at most ``examples_per_class`` documents per label; see :func:`sample_labelled_examples`.
    Each document contributes up to 4 KiB of evenly spaced snippets to its dictionary, which bounds
    the data collected to the driver. With no examples, every text scores 0.5. With only one class,
    all texts get the same score.
    """
    sample = sample_labelled_examples(
        docs, labels, examples_per_class, id_column, text_column
    )
    texts = text_or_empty("text")
    snippets_df = with_kernel_columns(
        sample.examples, texts, lambda: _sample_snippets, "snippets array<binary>"
    )
    examples = sorted(
        snippets_df.selectExpr("xxhash64(text)", "label", "fold", "snippets").collect()
    )

    def train_dictionaries(folds: Sequence[int]) -> list[bytes]:
        snippets_by_label: list[list[bytes]] = [[], []]
        for example in examples:
            if example.fold in folds:
                snippets_by_label[example.label] += map(bytes, example.snippets)
        return _build_dictionaries(snippets_by_label)

    fold_dictionaries = [
        train_dictionaries(training_folds(fold)) for fold in range(NUM_FOLDS)
    ]
    calibration = calibrate(
        sample,
        lambda fold: _make_feature_extractor(fold_dictionaries[fold]),
        2,
        prior=0.5,
    )
    return QualityModel(train_dictionaries(range(NUM_FOLDS)), calibration)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Append ``saving`` (normalized size difference) and ``score`` (probability that the text is good).

    Texts are never truncated. Null text is scored as an empty string, which has zero saving.
    Identical texts get identical scores, every row is scored, and empty input gives empty output.
    Other columns pass through unchanged, including nulls, except that existing ``saving`` and
    ``score`` columns are replaced.
    """

    def make_kernel() -> Kernel:
        extract_features = _make_feature_extractor(model.dictionaries)

        def score(texts: pa.Array) -> list[np.ndarray]:
            features = extract_features(texts)
            return [features[:, 0], model.calibration.probabilities(features)]

        return score

    return with_kernel_columns(
        docs, text_or_empty(text_column), make_kernel, "saving double, score double"
    )


def _split_blocks(text: bytes, max_size: int) -> list[bytes]:
    n_blocks = -(-len(text) // max_size)
    return [
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _sample_snippets(texts: pa.Array) -> list[list[list[bytes]]]:
    blocks_per_text = (_split_blocks(text, SNIPPET_BYTES) for text in as_bytes(texts))
    return [
        [
            blocks[:: len(blocks) // SNIPPETS_PER_EXAMPLE + 1]
            for blocks in blocks_per_text
        ]
    ]


def _build_dictionaries(snippets_by_label: list[list[bytes]]) -> list[bytes]:
    """Train one dictionary per label, sizing both by the smaller class so that size doesn't bias scores."""
    min_class_bytes = min(sum(map(len, snippets)) for snippets in snippets_by_label)
    size = min(DICTIONARY_BYTES, max(1024, min_class_bytes // 4))
    try:
        return [
            zstandard.train_dictionary(
                size, snippets, k=200, d=6, split_point=1.0, level=COMPRESSION_LEVEL
            ).as_bytes()
            for snippets in snippets_by_label
        ]
    except zstandard.ZstdError:
        # Training fails with too few snippets, so fall back to raw-content dictionaries.
        return [
            b"".join([b" " * 8, *snippets])[:size] for snippets in snippets_by_label
        ]


def _make_feature_extractor(dictionaries: Sequence[bytes]) -> FeatureExtractor:
    compressors = [
        zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]

    def compute_sizes(text: bytes) -> list[int]:
        blocks = _split_blocks(text, BLOCK_BYTES) or [b""]
        return [
            len(text),
            *(sum(map(len, map(c.compress, blocks))) for c in compressors),
        ]

    def extract_features(texts: pa.Array) -> np.ndarray:
        raw_size, bad_size, good_size = np.array(
            [compute_sizes(text) for text in as_bytes(texts)]
        ).T
        smoothed_size = raw_size + DAMPING_BYTES
        log_compression_ratio = np.log(np.minimum(bad_size, good_size) / smoothed_size)
        return np.column_stack(
            [(bad_size - good_size) / smoothed_size, log_compression_ratio]
        )

    return extract_features
