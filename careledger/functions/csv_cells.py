"""Split CSV lines into cells using the dialect of the delivered files.

A double quote toggles quoting at any position, even in the middle of a cell, and is dropped.
Inside quotes, commas are literal and a doubled quote is an escaped quote. Spark's CSV reader
keeps a mid-cell quote and splits at the next comma, which would shift all subsequent columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.text import WHITE_SPACE

_BYTE_ORDER_MARK = r"\x{FEFF}"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long cells.
_CELL_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'
_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"?'


def split_cells(line: Column) -> Column:
    """Split a line into an array of untrimmed strings."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_header(line: Column) -> Column:
    """Split a header line after stripping any leading whitespace and byte-order mark."""
    return split_cells(
        F.regexp_replace(line, f"^[{WHITE_SPACE}{_BYTE_ORDER_MARK}]++", "")
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, _QUOTED_TEXT_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.contains('"'), unquoted).otherwise(cell)
