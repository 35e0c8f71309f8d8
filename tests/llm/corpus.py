"""Small test corpora and helpers. All texts, addresses and labels are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

_SYLLABLES = "ka lo mi ren tus va el or shi pan du be".split()


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "  Two\tWORDS\n",
    "no\u00a0break\u2003space \x1c\x85 nul\x00byte",
    "ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 \u0301x ﬁn K",
    "日本語のテキスト 🙂🙂 \U0010ffff ▁under ▁▁score",
    "<s> </s> <unk> <0x41> <|endoftext|> it's 1,234.5 #*$%&|<>",
    "line\n\nline\nline \r\nline\n \n ",
    "again " * 5_000,
    "x" * 30_000,
    prose(random.Random(1), 200_000),
]
# The edge-case texts, plus null, duplicate and negative IDs, a duplicate row and a duplicate text.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id here"),
    (3, "word"),
    (3, "other"),
    (-7, "word"),
]


def make_docs_df(
    spark: SparkSession, rows: Sequence[tuple], *extra_names: str
) -> DataFrame:
    """Create a documents DataFrame with extra null columns, for testing column name collisions."""
    extra_columns = {name: F.lit(None).cast("date") for name in extra_names}
    return make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_columns)


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all four tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(scores_df: DataFrame, data_dir: str, label_col: str) -> pd.DataFrame:
    """Return the held-out rows of a classifier's output, joined to their ground-truth ``label``."""
    labels = pd.read_parquet(f"{data_dir}/labels.parquet").rename(
        columns={label_col: "label"}
    )
    return scores_df.where("held_out").toPandas().merge(labels, on="doc_id")


def compute_roc_auc(scored: pd.DataFrame) -> float:
    is_positive = scored.label == 1
    return (scored.score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
