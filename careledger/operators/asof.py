"""As-of (point-in-time) joins that match each row to the snapshot valid at its timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.logic import all_of
from careledger.operators.joins import splittable


def validity_periods(
    snapshots: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` periods in which a key's ``values`` are unchanged.

    The latest period is open-ended, with a null ``valid_to``. Ties on key and time are broken by
    the lowest ``id``. Each window partition holds one key's history, so its size is bounded by the
    time range rather than by how many rows reference the key.
    """
    window = Window.partitionBy(*key_columns).orderBy("valid_from", F.desc("id"))
    state = F.struct(*(value.alias(name) for name, value in values.items()))
    return (
        snapshots.select(
            *key_columns,
            "id",
            F.col(time_column).alias("valid_from"),
            state.alias("_state"),
        )
        .withColumn("_state_before", F.lag("_state").over(window))
        .filter("_state IS DISTINCT FROM _state_before")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .filter("valid_from IS DISTINCT FROM valid_to")
        .select(*key_columns, "valid_from", "valid_to", "_state.*")
    )


def asof_join(
    df: DataFrame,
    snapshots: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    values: Mapping[str, Column],
    how: str = "inner",
) -> DataFrame:
    """Add ``values`` from the key's latest snapshot at or before each row's ``time_column``.

    Rows with no such snapshot are dropped, or kept with nulls if ``how`` is ``left``.

    Consecutive snapshots are usually identical, so they are first collapsed into validity periods.
    That leaves only a few per key, keeping the right side small and the range predicate cheap.
    ``df`` is scanned once, in an equi-join on the key, and may be a streaming DataFrame.
    """
    period_columns = {
        name: f"_period_{name}" for name in (*key_columns, "valid_from", "valid_to")
    }
    periods = validity_periods(
        snapshots, key_columns, time_column, values
    ).withColumnsRenamed(period_columns)
    start = F.col(period_columns["valid_from"])
    end = F.col(period_columns["valid_to"])
    keys_match = all_of(
        F.col(name) == F.col(period_columns[name]) for name in key_columns
    )
    in_period = (start <= F.col(time_column)) & (
        end.isNull() | (F.col(time_column) < end)
    )
    return df.join(splittable(periods), keys_match & in_period, how).drop(
        *period_columns.values()
    )
