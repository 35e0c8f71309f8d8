"""Tests for column expressions, using synthetic values, some of them deliberately malformed."""

from __future__ import annotations

import csv
import io
from itertools import product

import pytest
from pyspark.sql import functions as F
from careledger.functions.csv_cells import split_cells
from tests.building import make_df


def evaluate(spark, column_fn, values) -> dict:
    df = make_df(spark, [(value,) for value in values], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_split_cells_round_trips_csv_writer_output(spark):
    cells = [
        "".join(chars)
        for length in range(4)
        for chars in product('a," ', repeat=length)
    ]
    expected = {}
    for row in product(cells, repeat=2):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        expected[buffer.getvalue()] = list(row)
    assert evaluate(spark, split_cells, expected) == expected


def test_split_cells_parses_long_cell_with_escaped_quotes(spark):
    line = '"' + 'a,""' * 200_000 + '",end'
    assert evaluate(spark, split_cells, [line])[line] == ['a,"' * 200_000, "end"]
