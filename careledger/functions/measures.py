"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count(name: str) -> Column:
    return F.count("*").alias(name)


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
