"""Shared classifier utilities: training set selection, sampling and score calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.batches import chunks, text_or_empty
from careledger.operators.costly import with_columns_once
from careledger.operators.joins import lookup_join, union_by_name
from careledger.workspace import stage_as_parquet

NUM_FOLDS = 4
SKETCH_SIZE = 16
# Broadcast up to this many labels. Above the threshold, the join shuffles the texts instead.
MAX_BROADCAST_IDS = 2_000_000

FeatureExtractor = Callable[[pa.Array], np.ndarray]
"""Maps texts to a feature matrix with one row per text."""


class TrainingSample(NamedTuple):
    """``examples`` has ``text``, ``label`` and ``fold``; ``weights`` are inverse class sampling rates."""

    examples: DataFrame
    weights: list[float]


def get_labelled_examples(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str
) -> TrainingSample:
    """Return all documents with a ``label`` of 0 or 1, without sampling.

    Invalid labels are ignored and documents are deduplicated as in :func:`sample_labelled_examples`.
    """
    valid_labels = _get_valid_labels(docs, labels, id_column)
    n_labels, n_duplicate_ids = valid_labels.selectExpr(
        "count(*)", "count_if(n_rows > 1)"
    ).first()

    def join_on_id(df: DataFrame, lookup: DataFrame) -> DataFrame:
        if n_labels <= MAX_BROADCAST_IDS:
            return df.join(F.broadcast(lookup), "id")
        return stage_as_parquet(df.join(lookup, "id"))

    examples = join_on_id(
        _select_texts(docs, id_column, text_column), valid_labels.select("id", "label")
    )
    if n_duplicate_ids:
        examples = stage_as_parquet(_deduplicate_by_id(examples))
    deduplicated = join_on_id(examples, stage_as_parquet(_deduplicated_ids(examples)))
    return TrainingSample(_with_fold(deduplicated.select("label", "text")), [1.0, 1.0])


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, per_class: int, id_column: str, text_column: str
) -> TrainingSample:
    """Sample at most ``per_class`` documents for each ``label`` (0 and 1) by hashing their ids.

    Other label values, null or conflicting labels, and labels for unknown or null ids are ignored.
    Examples are deduplicated by id and by exact or near-duplicate text, since one group of
    duplicates could otherwise dominate a class. Only the sampled texts are shuffled, and the sample
    does not depend on how the input is partitioned.
    """
    valid_labels = _get_valid_labels(docs, labels, id_column).select("id", "label")
    class_sizes = valid_labels.select(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()

    sample_key = F.pmod(F.xxhash64("id"), F.lit(1 << 52)) / (1 << 52)
    sampled_labels = union_by_name(
        valid_labels.filter(
            (F.col("label") == label) & (sample_key * size < 2 * per_class)
        )
        .orderBy(sample_key, "id")
        .limit(per_class)
        for label, size in enumerate(class_sizes)
    )
    # The limits above cap this broadcast at 2 * per_class ids.
    sampled_docs = _select_texts(docs, id_column, text_column).join(
        F.broadcast(sampled_labels), "id"
    )
    examples = stage_as_parquet(_with_fold(_deduplicate_by_id(sampled_docs)))
    deduplicated = examples.join(
        F.broadcast(stage_as_parquet(_deduplicated_ids(examples))), "id", "left_semi"
    )
    return TrainingSample(
        deduplicated.drop("id"), [max(size / per_class, 1.0) for size in class_sizes]
    )


def _get_valid_labels(docs: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """Return each ``id`` with exactly one valid ``label`` value, and its ``n_rows`` in ``docs``."""
    id_expr = F.col(id_column).alias("id")
    binary_labels = labels.select(id_expr, F.col("label").try_cast("int")).filter(
        "label IN (0, 1)"
    )
    label_ranges = binary_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = label_ranges.filter("label = highest").drop("highest")
    row_counts = docs.select(id_expr).groupBy("id").agg(F.count("*").alias("n_rows"))
    return stage_as_parquet(lookup_join(consistent_labels, row_counts, ["id"], "inner"))


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )


def _deduplicate_by_id(examples: DataFrame) -> DataFrame:
    return examples.groupBy("id", "label").agg(F.min("text").alias("text"))


def _with_fold(examples: DataFrame) -> DataFrame:
    return examples.withColumn("fold", F.pmod(F.hash("text"), F.lit(NUM_FOLDS)))


def _deduplicated_ids(examples: DataFrame) -> DataFrame:
    """Return the ids that remain after removing near duplicates with a bottom-k MinHash sketch.

    An id is kept if it is the smallest in its class for at least half of the hashes in its sketch.
    """
    starts_sql = "sequence(1, greatest(size(words) - 4, 1))"
    hashes_sql = f"array_distinct(transform({starts_sql}, start -> xxhash64(slice(words, start, 5))))"
    return (
        with_columns_once(examples, {"words": F.split("text", r"\s+")})
        .selectExpr(
            "id",
            "label",
            f"slice(sort_array({hashes_sql}), 1, {SKETCH_SIZE}) AS sketch",
        )
        .selectExpr(
            "id", "label", "size(sketch) AS size", "explode_outer(sketch) AS shingle"
        )
        .groupBy("label", "shingle")
        .agg(F.min("id").alias("id"), F.min_by("size", "id").alias("size"))
        .groupBy("id", "size")
        .count()
        .filter("2 * count >= size")
        .select("id")
    )


def training_folds(held_out_fold: int) -> list[int]:
    return [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]


class Calibration(NamedTuple):
    """Platt scaling: a logistic model over features with long tails compressed by arcsinh."""

    centre: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return (
            1 + np.tanh((self.inputs(features) * self.coefficients).sum(axis=1) / 2)
        ) / 2

    def inputs(self, features: np.ndarray) -> np.ndarray:
        scaled = np.arcsinh((features - self.centre) / self.spread)
        return np.column_stack([scaled, np.ones(len(features))])


def calibrate(
    sample: TrainingSample,
    extractor_factory: Callable[[int], FeatureExtractor],
    n_features: int,
    prior: float,
) -> Calibration:
    """Fit a calibration that predicts the probability of label 1 from out-of-fold features.

    Tasks call ``extractor_factory(fold)`` to get an extractor fitted on the other folds. Examples
    are reweighted to their original class sizes. With few examples, scores shrink towards
    ``prior``; with none, every score equals it.
    """
    feature_names = [f"feature_{i}" for i in range(n_features)]

    def extract_out_of_fold_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractors = [extractor_factory(fold) for fold in range(NUM_FOLDS)]
        for batch in batches:
            for fold, extractor in enumerate(extractors):
                fold_rows = batch.filter(pc.equal(batch["fold"], fold))
                for chunk in chunks(fold_rows["text"]):
                    columns = [
                        fold_rows["label"][chunk],
                        *extractor(fold_rows["text"][chunk]).T,
                    ]
                    yield pa.record_batch(columns, names=["label", *feature_names])

    schema = ", ".join(["label int", *(f"{name} double" for name in feature_names)])
    feature_table = sample.examples.mapInArrow(
        extract_out_of_fold_features, schema
    ).toArrow()
    if not feature_table.num_rows:
        prior_coefficients = np.append(
            np.zeros(n_features), np.log(prior / (1 - prior))
        )
        return Calibration(
            np.zeros(n_features), np.ones(n_features), prior_coefficients
        )
    sorted_table = feature_table.sort_by(
        [(name, "ascending") for name in feature_table.column_names]
    )
    matrix = np.column_stack([column.to_numpy() for column in sorted_table.columns])
    return _fit_calibration(
        matrix[:, 1:], matrix[:, 0].astype(int), sample.weights, prior
    )


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, class_weights: list[float], prior: float
) -> Calibration:
    class_counts = np.bincount(labels, minlength=2)[labels]
    targets = (labels * class_counts + 2 * prior) / (class_counts + 2)
    weights = np.take(class_weights, labels)
    weights /= weights.sum()
    centre = np.median(features, axis=0)
    spread = (
        2 * np.median(abs(features - centre), axis=0) + features.std(axis=0) / 10 + 1e-9
    )

    calibration = Calibration(centre, spread, np.zeros(len(centre) + 1))
    inputs = calibration.inputs(features)
    for _ in range(100):
        fitted = calibration.probabilities(features)
        hessian = (inputs.T * weights * fitted * (1 - fitted)) @ inputs
        gradient = inputs.T @ (weights * (targets - fitted))
        step = np.linalg.solve(hessian + 1e-9 * np.eye(len(gradient)), gradient)
        calibration = calibration._replace(
            coefficients=calibration.coefficients + step / max(1, abs(step).max())
        )
        if abs(step).max() < 1e-9:
            break
    return calibration
