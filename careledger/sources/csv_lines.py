"""Parse DataFrames of raw CSV lines, resolving cells by header name.

Column order varies by sender, so each file is parsed using its own header. Headers are extracted
with a hash aggregate and staged so that Spark knows their size when planning the join back to the
lines. The lines are never sorted, and no file has to fit in a single task.

A lines DataFrame has a two-column file key (the submission id and a label), followed by
``line_no`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.csv_cells import parse_header, split_cells
from careledger.functions.text import empty_to_null, has_visible_text
from careledger.operators.costly import with_columns_once
from careledger.operators.joins import lookup_join, semi_join
from careledger.workspace import stage_as_parquet, staged_with

# Number of leading lines whose text is carried through the header aggregation. A header that comes
# after this many blank lines requires a second scan.
_HEADER_SCAN_LINES = 8


def extract_file_headers(lines_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return each file's ``header`` (its first non-blank line), ``header_no`` and ``n_rows``.

    A file with only blank lines has a null header and zero rows.
    """
    flagged_df = with_columns_once(
        lines_df, {"_visible": has_visible_text(F.col("line"))}
    )
    header_candidate = F.expr(
        f"IF(_visible AND line_no BETWEEN 0 AND {_HEADER_SCAN_LINES}, line, NULL)"
    )
    per_file_df = (
        flagged_df.groupBy(*file_key, header_candidate.alias("text"))
        .agg(
            F.expr("min(IF(_visible, line_no, NULL)) AS first"),
            F.expr("count_if(_visible) AS n"),
        )
        .groupBy(*file_key)
        .agg(
            F.min("first").alias("header_no"),
            F.min_by("text", "first").alias("header"),
            F.expr("greatest(sum(n) - 1, 0) AS n_rows"),
        )
    )
    needs_rescan = F.expr("header IS NULL AND header_no IS NOT NULL")
    headers_df, (rescan_count,) = staged_with(per_file_df, F.count_if(needs_rescan))
    if not rescan_count:
        return headers_df
    rescan_keys_df = headers_df.filter(needs_rescan).withColumnRenamed(
        "header_no", "line_no"
    )
    rescanned_df = (
        semi_join(lines_df, rescan_keys_df, [*file_key, "line_no"])
        .select(*file_key, "line")
        .distinct()
    )
    merged_df = lookup_join(headers_df, rescanned_df, file_key).withColumn(
        "header", F.coalesce("header", "line")
    )
    return stage_as_parquet(merged_df.drop("line"))


def parse_cells_to_map(lines_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Parse each data row into ``cells``, a map of header name to value. Empty cells are null."""
    names = F.array_distinct("_header")
    layout = {"_names": names, "_positions": F.transform(names, _header_index)}
    values = F.transform(
        "_positions", lambda position: empty_to_null(F.get("_cells", position))
    )
    return _split_data_rows(
        lines_df, file_key, extract_file_headers(lines_df, file_key), layout
    ).select(*file_key, "line_no", F.map_from_arrays("_names", values).alias("cells"))


def parse_cells_to_columns(
    lines_df: DataFrame,
    file_key: Sequence[str],
    columns: Mapping[str, Column],
    headers_df: DataFrame | None = None,
) -> DataFrame:
    """Parse each data row into one string column per entry of ``columns``, keeping ``line``.

    ``columns`` maps each output column to its source header name, which may depend on the file key.
    Empty cells, missing cells and columns absent from a file are null. Pass ``headers_df`` to reuse
    an existing result of :func:`extract_file_headers`.
    """
    if headers_df is None:
        headers_df = extract_file_headers(lines_df, file_key)
    layout = {"_positions": F.transform(F.array(*columns.values()), _header_index)}
    cell_exprs = (
        f"nullif(get(_cells, _positions[{i}]), '') AS {name}"
        for i, name in enumerate(columns)
    )
    rows_df = _split_data_rows(lines_df, file_key, headers_df, layout)
    return rows_df.selectExpr(*file_key, "line_no", "line", *cell_exprs)


def _header_index(name: Column) -> Column:
    """Return the zero-based index of the last ``name`` in the header, or null if it is absent."""
    reverse_position = F.array_position("_reversed", name)
    return F.when(
        reverse_position > 0, (F.size("_header") - reverse_position).cast("int")
    )


def _split_data_rows(
    lines_df: DataFrame,
    file_key: Sequence[str],
    headers_df: DataFrame,
    layout: Mapping[str, Column],
) -> DataFrame:
    """Split non-blank data lines into ``_cells`` and attach each file's ``layout`` columns."""
    non_blank_df = lines_df.select(*file_key, "line_no", "line").filter(
        has_visible_text(F.col("line"))
    )
    layouts_df = (
        headers_df.transform(
            with_columns_once, {"_header": parse_header(F.col("header"))}
        )
        .transform(with_columns_once, {"_reversed": F.reverse("_header")})
        .select(
            *file_key,
            "header_no",
            *(value.alias(name) for name, value in layout.items()),
        )
    )
    # The outer join ensures Spark can only broadcast the layouts, never the lines.
    data_df = lookup_join(non_blank_df, layouts_df, file_key).filter(
        "line_no IS DISTINCT FROM header_no"
    )
    return with_columns_once(data_df, {"_cells": split_cells(F.col("line"))})
