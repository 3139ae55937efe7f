"""Column expressions shared by the operators."""

from rankwise.functions.text import (
    NOT_SPECIFIED,
    WHITESPACE,
    clean_offer_text,
    is_decimal_number,
    normalize_wish,
    parse_cutoff,
    parse_rank,
    strip_ws,
    words,
)

__all__ = [
    "NOT_SPECIFIED",
    "WHITESPACE",
    "clean_offer_text",
    "is_decimal_number",
    "normalize_wish",
    "parse_cutoff",
    "parse_rank",
    "strip_ws",
    "words",
]
