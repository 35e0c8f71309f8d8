"""Helpers for expensive per-row expressions, such as text parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating each expression only once per row.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference. Spark
    cannot push a filter on a generator's output below it, so the columns are emitted through one.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    computed_struct = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*passthrough_columns, F.inline(F.array(computed_struct)))
