"""Near-duplicate clustering with SimHash.

Texts are read once and hashed to 64-bit fingerprints, which are deduplicated before any comparison.
:mod:`careledger.llm.pigeonring` finds edges between the distinct fingerprints, and the clusters are
the connected components of the resulting graph.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm.batches import (
    as_bytes,
    text_or_empty,
    temp_column_name,
    with_kernel_columns,
)
from careledger.llm.pigeonring import FINGERPRINT_BITS, PART_SIZE, find_spanning_edges
from careledger.operators.components import connected_components
from careledger.operators.joins import lookup_join
from careledger.workspace import stage_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Append ``fingerprint``, a long holding the bitwise majority of a text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. Shingles are space-joined and hashed
    with XXH64, including duplicates. A text with fewer than ``shingle_words`` words forms a single
    shingle; null or blank text has fingerprint 0. Tied bits are set to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_kernel_columns(
        docs, text_or_empty(text_column), lambda: kernel, "fingerprint long"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the row's connected component. Texts are not truncated, and null or blank
    texts are clustered normally with fingerprint 0. A row with a null id still connects other rows
    but never supplies the component id. Duplicate rows are preserved, and empty input produces
    empty output. Other columns are ignored, regardless of their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fingerprints = stage_as_parquet(with_fingerprint(texts, shingle_words).drop("text"))
    nodes = stage_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_copy"))
    )

    edges = find_spanning_edges(nodes, max_distance, part_size)
    components = connected_components(stage_as_parquet(edges.distinct()))
    connected_nodes = stage_as_parquet(
        nodes.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("first_copy").alias("first_linked")
    )
    assignments = lookup_join(connected_nodes, min_ids, ["component"]).select(
        "fingerprint", "first_linked"
    )

    clusters = lookup_join(
        fingerprints, nodes.join(assignments, "fingerprint", "left"), ["fingerprint"]
    )
    component_id = F.coalesce("first_linked", "first_copy").alias("component_id")
    return clusters.select(F.col("id").alias(id_column), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_near_duplicates` cluster.

    Rows are returned unchanged. Rows that share an id are treated as one document: if any of them
    is a cluster representative, the row whose text sorts last is kept. Rows with a null id cannot
    be distinguished, so all of them are kept.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    is_representative = F.bool_or(F.col(id_column) == F.col("component_id")).alias(
        "leads"
    )
    duplicates = clusters.groupBy(id_column).agg(is_representative).filter("NOT leads")
    representatives = docs.join(
        duplicates.select(id_column), id_column, "left_anti"
    ).select(docs["*"])

    # The join has already partitioned the rows by id, so this window adds no shuffle.
    row_number_col = temp_column_name()
    id_window = Window.partitionBy(id_column).orderBy(F.desc(text_column))
    ranked = representatives.withColumn(row_number_col, F.row_number().over(id_window))
    return ranked.filter((F.col(row_number_col) == 1) | F.col(id_column).isNull()).drop(
        row_number_col
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    bits = [
        _majority_bits(text.lower().split(), shingle_words) for text in as_bytes(texts)
    ]
    return [np.packbits(bits).view("<i8")]


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles
