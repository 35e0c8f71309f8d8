"""Tests for query output schemas, empty input tables and parity with the SQL specs."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from careledger.llm import queries
from careledger.specs import render_spec_sql
from tests.comparing import assert_same_rows
from tests.llm.corpus import SCHEMAS, write_corpus

PREDICTIONS_SCHEMA = "doc_id long, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    queries.nearest_embeddings: "query_id long, rank int, vec_id long, score long",
    queries.simhash_classes: "doc_id long, fingerprint string, component_id long",
    queries.repetition_verdicts: """doc_id long, n_words long, word_chars long, n_symbols long,
        n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean""",
    queries.url_verdicts: "page_id long, host string, path string, rule string, verdict string",
    queries.quality_scores: PREDICTIONS_SCHEMA,
    queries.page_texts: "page_id long, url string, text string, n_chars long",
    queries.toxicity_scores: PREDICTIONS_SCHEMA,
    queries.license_labels: """doc_id long, n_words long, n_base long, first_word long,
        last_word long, base_labels string, labels string, score double""",
    queries.packed_pieces: """doc_id long, start long, length long, ids_crc32 long, doc_tokens long,
        sequence_id long, offset long""",
    queries.piece_digests: "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
}


def run_spec_sql(data_dir: str, spec_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(render_spec_sql(spec_name)))


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    expected_schema = StructType.fromDDL(LEADING_COLUMNS[query])
    assert (
        result_df.schema[: len(expected_schema)].simpleString()
        == expected_schema.simpleString()
    )
    assert result_df.collect() == []


def test_nearest_embeddings_matches_sql_spec(spark, large_dir):
    result_df = queries.nearest_embeddings(spark, large_dir)
    assert_same_rows(result_df, run_spec_sql(large_dir, "nearest_embeddings"))


def test_listed_urls_match_sql_spec_and_mined_rules_classify_unlisted_urls(
    spark, large_dir
):
    verdicts_df = queries.url_verdicts(spark, large_dir)
    listed_df = verdicts_df.where("rule IS NOT NULL").drop("mined_rule", "confidence")
    assert_same_rows(listed_df, run_spec_sql(large_dir, "listed_urls"))
    unlisted_pdf = verdicts_df.where("rule IS NULL").toPandas()
    blocked_pdf = unlisted_pdf[unlisted_pdf.verdict != "allow"]
    assert (
        0 < len(blocked_pdf) < len(unlisted_pdf) / 5
        and (blocked_pdf.confidence >= 0.9).all()
    )
