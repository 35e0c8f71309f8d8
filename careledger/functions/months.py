"""Calendar month helpers.

Billing months are stored as the first day of the month by convention only, so these functions
accept any day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(date_col: Column | str = "competencia") -> Column:
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str = "competencia") -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str = "competencia") -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_from_index(index: Column | str) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), index)


def latest_month(df: DataFrame) -> Column:
    """Return the first day of the latest month in ``df`` as a scalar subquery for any DataFrame."""
    return df.agg(month_start(F.max("competencia"))).scalar()
