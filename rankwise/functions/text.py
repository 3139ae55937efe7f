"""Text and number cleaning as Spark column expressions.

Everything here stays inside the JVM (built-in functions only), so the
expressions run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class that both the JVM
# engine and RE2 understand.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE) + "]"

# An ASCII decimal number: optional sign, digits, optional point and digits,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Replacement for a missing or empty branch or location.
NOT_SPECIFIED = "Not Specified"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_decimal_number(c: Column | str) -> Column:
    """True when the text is an ASCII decimal number (null stays null)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_cutoff(c: Column | str) -> Column:
    """Read a cutoff cell: drop every comma and surrounding white space, then
    parse an ASCII decimal number; anything else (junk, footnote marks,
    empty text) is null. Nearly all cells are plain numbers, so white space,
    which is slow to look for, is only stripped from the others."""
    plain = F.replace(_col(c), F.lit(","), F.lit(""))
    stripped = strip_ws(plain)
    return F.when(is_decimal_number(plain), plain.cast("double")).when(is_decimal_number(stripped), stripped.cast("double"))


def parse_rank(c: Column | str) -> Column:
    """Read a typed rank: surrounding white space is dropped, but commas,
    words and other notations make the rank null."""
    s = strip_ws(c)
    return F.when(is_decimal_number(s), s.cast("double"))


def clean_offer_text(c: Column | str) -> Column:
    """Clean a branch or location: null or '' becomes 'Not Specified', then
    surrounding white space goes, so blank-only text ends as ''."""
    c = _col(c)
    return strip_ws(F.when(c.isNull() | (c == ""), F.lit(NOT_SPECIFIED)).otherwise(c))


def normalize_wish(c: Column | str) -> Column:
    """Turn a typed branch or location wish into a filter value.

    Null, empty or 'skip' in any case (tested before stripping) mean no
    filter and give null; anything else is lower-cased and stripped.
    """
    c = _col(c)
    off = c.isNull() | (c == "") | (F.lower(c) == "skip")
    return F.when(~off, strip_ws(F.lower(c)))


def words(c: Column | str) -> Column:
    """Distinct lower-cased words of a text, split on white space, without
    empty words."""
    parts = F.split(strip_ws(F.lower(_col(c))), WHITESPACE_CLASS + "+")
    return F.array_distinct(F.filter(parts, lambda w: w != ""))
