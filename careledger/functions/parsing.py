"""Parse strings into typed values. Malformed input yields null and never fails the job.

There are two number formats, and they must not be mixed up. Load files use a decimal point, so
``1.234`` is a fractional value. The payer's reports use Brazilian separators, so it means 1234.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.text import WHITE_SPACE
from careledger.schema import DATE, INTEGER, MONEY

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_BRAZILIAN_INTEGER_PATTERN = r"-?(?:[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]++)"


def leading_integer(text: Column) -> Column:
    """Parse the leading 32-bit integer: ``40h`` is 40 and ``12.7`` is 12."""
    return F.regexp_extract(text, f"^{WHITE_SPACE}*+([+-]?[0-9]++)", 1).try_cast(
        INTEGER
    )


def plain_money(text: Column) -> Column:
    """Parse an amount with a decimal point, rounding half away from zero to cents."""
    return _null_unless_matches(
        text, r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+"
    ).try_cast(MONEY)


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}").try_cast(
        DATE
    )


def month_slash_year(text: Column) -> Column:
    """Parse ``7/2025`` or ``07/2025`` as the first day of the month, ignoring surrounding spaces."""
    pattern = f" *+(0?[1-9]|1[0-2])/({_YEAR_PATTERN}) *+"
    return F.regexp_replace(
        _null_unless_matches(text, pattern), pattern, "$2-$1-01"
    ).try_cast(DATE)


def parse_brazilian_integer(text: Column) -> Column:
    """Parse an integer with optional periods as thousands separators: ``1.234`` is 1234."""
    return F.replace(
        _null_unless_matches(text, _BRAZILIAN_INTEGER_PATTERN), F.lit(".")
    ).try_cast(INTEGER)


def parse_brazilian_money(text: Column) -> Column:
    """Like :func:`parse_brazilian_integer`, with up to two decimals after a comma: ``1.234,5``."""
    ungrouped = F.replace(
        _null_unless_matches(text, _BRAZILIAN_INTEGER_PATTERN + "(?:,[0-9]{1,2})?"),
        F.lit("."),
    )
    return F.replace(ungrouped, F.lit(","), F.lit(".")).try_cast(MONEY)


def parse_procedure_code(text: Column) -> Column:
    """Extract the nine-digit procedure code, dropping punctuation and the check digit."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    return F.when(F.octet_length(digits).isin(9, 10), F.substring(digits, 1, 9))


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)
