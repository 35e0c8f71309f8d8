"""Helpers for blank strings and for case- and accent-insensitive phrase matching."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"

# No code point above this one decomposes into an ASCII letter.
_LAST_LATIN_CODE_POINT = 0x212B


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def is_filled(text: Column) -> Column:
    """Return true unless the text is null or empty. Whitespace counts as non-empty. Never null."""
    return text.isNotNull() & (text != "")


def has_visible_text(text: Column) -> Column:
    """Return true if the text contains any character other than Unicode whitespace."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def contains_any_phrase(text: Column, *phrases: str) -> Column:
    """Check whether the text contains any of the lowercase ASCII phrases, ignoring case and accents."""
    return text.rlike(
        "|".join(_accent_insensitive_pattern(phrase) for phrase in phrases)
    )


def contains_word(text: Column, word: str) -> Column:
    """Like :func:`contains_any_phrase`, but match a whole word with no adjacent letter or digit."""
    return text.rlike(
        r"(?:^|[^\p{L}\p{M}0-9])\p{M}*+"
        + _accent_insensitive_pattern(word)
        + r"(?![\p{L}0-9])"
    )


def _accent_insensitive_pattern(phrase: str) -> str:
    """Build a regex that matches the phrase with precomposed or combining accents.

    Matching with it is cheaper than normalizing case and accents in every string first.
    """
    variants = _build_letter_variants()
    return "".join(
        f"[{variants.get(char, re.escape(char))}]" + r"\p{M}*+" for char in phrase
    )


@cache
def _build_letter_variants() -> dict[str, str]:
    """Map each lowercase ASCII letter to all of its case and accent variants."""
    variants: dict[str, str] = defaultdict(str)
    for char in map(chr, range(_LAST_LATIN_CODE_POINT + 1)):
        base = unicodedata.normalize("NFD", char)[0]
        if base.isascii() and base.isalpha():
            variants[base.lower()] += char
    return dict(variants)
