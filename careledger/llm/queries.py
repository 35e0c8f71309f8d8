"""Queries that run each operator on a data directory with production settings.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.compression_quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from careledger.llm.license_templates import COMMON_NAME_TEMPLATES, TEMPLATES
from careledger.llm.licenses import scan_licenses
from careledger.llm.main_text import extract_main_text
from careledger.llm.packing import pack_documents
from careledger.llm.repetition import evaluate_repetition
from careledger.llm.sentence_pieces import round_trip_pieces
from careledger.llm.simhash import cluster_near_duplicates
from careledger.llm.top_k import top_k_inner_products
from careledger.llm.toxicity import fit_toxicity_model, score_toxicity
from careledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    filter_urls,
    url_path,
    build_url_list,
)
from careledger.operators.joins import lookup_join

POSITIVE_THRESHOLD = 0.3
END_OF_DOCUMENT_ID = 2
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_LIST = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

# Holdout sets: these documents' labels are excluded from training so accuracy can be measured.
QUALITY_HOLDOUT_SQL = "crc32(string(doc_id)) % 5 = 0"
TOXICITY_HOLDOUT_SQL = "crc32(string(doc_id)) % 4 = 2"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th vector, excluding itself.

    Vector components are quantised in steps of 1/256.
    """

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(256 * value))

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, 5, skip_own_id=True
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    evaluated = evaluate_repetition(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "repeat_chars", "longest_repeat"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by :data:`URL_LIST`, falling back to mined rules.

    Rules mined from the list alone would block everything that resembles a blocked URL. Pages
    whose path contains the id of a labelled document are therefore also used as training examples,
    labelled as blocked if that document is low quality or toxic.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    path_doc_id = (
        F.regexp_extract(url_path(F.col("url")), r"/(\d+)", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    should_block = (F.col("quality") == 0) | (F.col("toxic") == 1)
    verdicts = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id",
        F.when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict"),
    )
    labels = lookup_join(
        pages.select("url", path_doc_id), verdicts.distinct(), ["doc_id"], "inner"
    )
    classified = filter_urls(pages, build_url_list(spark, URL_LIST), labels)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the compression classifier on the quality labels, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT_SQL)
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(docs, quality_model(spark, data_dir)), QUALITY_HOLDOUT_SQL
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT_SQL)
    )
    return _select_predictions(score_toxicity(docs, model), TOXICITY_HOLDOUT_SQL)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes.

    The base metrics cover the four :data:`COMMON_NAME_TEMPLATES`, while ``labels`` covers all
    templates. ``score`` is the highest similarity of any match, or 0 if there are no matches.
    """

    def concat_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{matches_column}.label")), ","
        )

    common_indices = [TEMPLATES.index(template) for template in COMMON_NAME_TEMPLATES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"), TEMPLATES)
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(common_indices)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece with its ids and their CRC."""
    tokenizer_path = _resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    pieces = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_training_documents(docs, tokenizer_dir).drop("ids")


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip_pieces(
        docs, _resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, holdout_sql: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~F.expr(holdout_sql))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _select_predictions(scored: DataFrame, holdout_sql: str) -> DataFrame:
    predicted = (F.col("score") >= POSITIVE_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", F.expr(holdout_sql).alias("held_out"), "score", predicted
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
