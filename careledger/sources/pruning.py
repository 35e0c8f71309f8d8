"""Partition pruning for tables partitioned by billing month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame


def collect_months(df: DataFrame) -> list[date]:
    """Return the sorted distinct billing months. Low cardinality makes them safe to collect."""
    return sorted(
        row[0] for row in df.select("competencia").dropna().distinct().collect()
    )


def filter_by_months(df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter to the given months, using literals so that Spark prunes all other partitions."""
    month_literals = ", ".join(f"DATE '{month.isoformat()}'" for month in months)
    return df.filter(f"competencia IN ({month_literals})" if months else "FALSE")
