"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
