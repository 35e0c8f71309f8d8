"""Pack tokenized documents into fixed-length training sequences by concatenating and splitting.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
over the partition totals convert these to offsets in a global token stream, which the second pass
splits into fixed-length windows. No text or tokens are shuffled until sequences are assembled, and
only the final sequence can need padding.

Token ids are stored as little-endian unsigned 32-bit integers: ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm.batches import (
    lengths_to_offsets,
    text_or_empty,
    with_kernel_columns,
)
from careledger.llm.text_encoders import Encoder, TokenizerSpec
from careledger.operators.joins import lookup_join
from careledger.workspace import stage_as_parquet

SEQUENCE_LENGTH = 4096
ID_BYTES = 4

# Larger chunks contain a higher proportion of duplicate words.
_CHUNK_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, split them at sequence boundaries and return one row per segment.

    Each document is encoded with the given ``tokenizers`` file, without special tokens, and
    terminated with ``eos_id``. Each segment has the document id, ``start`` (its token offset in the
    document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (within that sequence) and
    the token ``ids``. Documents are packed in input partition and row order.

    Text is never truncated, and null or empty text is encoded as just ``eos_id``. Every row is
    packed, even if its id is null or duplicated. Empty input returns an empty DataFrame. Other
    columns are ignored, regardless of their names.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    broadcast_spec = docs.sparkSession.sparkContext.broadcast(
        tuple(TokenizerSpec.read(tokenizer_path))
    )

    # Materialize so that both passes see the same offsets even if an executor is lost between them.
    tokenized_df = stage_as_parquet(
        with_kernel_columns(
            docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
            text_or_empty("text"),
            lambda: _PartitionTokenizer(
                TokenizerSpec(*broadcast_spec.value).encoder(), eos_id
            ),
            "ids binary, doc_tokens long, part long, before_in_part long",
            _CHUNK_BYTES,
        ).drop("text")
    )
    totals_df = tokenized_df.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    offsets_df = stage_as_parquet(
        totals_df.select("part", partition_offset.alias("before_part"))
    )

    doc_ranges_df = lookup_join(tokenized_df, offsets_df, ["part"], "inner").selectExpr(
        "*", "before_part + before_in_part AS first", "first + doc_tokens AS beyond"
    )
    seq_len_sql = f"{sequence_length}L"
    sequence_id_expr = f"explode(sequence(first DIV {seq_len_sql}, (beyond - 1) DIV {seq_len_sql})) AS sequence_id"
    segments_df = doc_ranges_df.selectExpr("*", sequence_id_expr).selectExpr(
        "id",
        f"greatest(sequence_id * {seq_len_sql} - first, 0) AS start",
        f"least((sequence_id + 1) * {seq_len_sql}, beyond) - first - start AS length",
        "doc_tokens",
        "sequence_id",
        f"first + start - sequence_id * {seq_len_sql} AS offset",
        f"substring(ids, start * {ID_BYTES} + 1, length * {ID_BYTES}) AS ids",
    )
    return segments_df.withColumnRenamed("id", id_column)


def assemble_sequences(
    segments_df: DataFrame,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
) -> DataFrame:
    """Build training rows with ``sequence_id``, ``n_tokens``, ``ids`` and segment ``boundaries``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    segment_struct = F.struct("offset", "length", id_column, "start", "ids")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    pad_bytes = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids, (padded_length * ID_BYTES).cast("int"), pad_bytes
        ).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


class _PartitionTokenizer:
    """Tokenize one partition's texts in order while tracking the running token offset."""

    def __init__(self, encode: Encoder, eos_id: int):
        self._encode = encode
        self._end_id = eos_id
        self._so_far = 0

    def __call__(self, texts: pa.Array) -> list:
        encoded = self._encode(texts)
        lengths = encoded.value_lengths().to_numpy() + 1
        batch_offsets = lengths_to_offsets(lengths)
        token_stream = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(lengths - 1), self._end_id
        )
        ids = [
            doc_tokens.tobytes()
            for doc_tokens in np.split(token_stream.astype("<u4"), batch_offsets[1:-1])
        ]
        offsets_in_partition = self._so_far + batch_offsets[:-1]
        self._so_far += batch_offsets[-1]
        return [
            ids,
            lengths,
            np.full(len(ids), TaskContext.get().partitionId()),
            offsets_in_partition,
        ]
