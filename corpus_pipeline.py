"""Turn raw documents into training sequences: classify, apply rules, deduplicate, pack.

Each stage takes the session, the previous stage's output and the data directory. Filter stages
preserve all input columns, regardless of their names. Null text is treated as empty, so the
quality rules reject it. Duplicate rows are removed in the third stage, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.compression_quality import score_quality
from careledger.llm.queries import (
    POSITIVE_THRESHOLD,
    quality_model,
    read_corpus_table,
    pack_training_documents,
)
from careledger.llm.repetition import evaluate_repetition
from careledger.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, drop_near_duplicates
from careledger.workspace import stage_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using the compression classifier fitted on the labels in ``sf_dir``."""
    scored_df = score_quality(_nest_input_row(docs), quality_model(spark, sf_dir))
    return scored_df.filter(F.col("score") >= POSITIVE_THRESHOLD).select("document.*")


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return (
        evaluate_repetition(_nest_input_row(docs)).filter("kept").select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into training sequences."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_unrepetitive),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct so output columns cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("document"))
