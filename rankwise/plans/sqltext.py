"""Building blocks for the SQL statements that state, independently of the
DataFrame code, what several jobs return. They target DuckDB over the raw
tables registered as views under their own names (cutoff_sheet,
rank_requests, category_codes) and serve as test expectations."""

from __future__ import annotations

from rankwise.functions.text import NOT_SPECIFIED, WHITESPACE
from rankwise.sources.sheets import CATEGORY_CODES, rank_column

# White space as a SQL string expression built from code points.
WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

DECIMAL_SQL = "'[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'"

RANK_COLUMNS = [rank_column(c) for c in CATEGORY_CODES] + ["district"]


def parse_cell_sql(expr: str) -> str:
    s = f"trim(replace({expr}, ',', ''), {WS_SQL})"
    return f"CASE WHEN regexp_full_match({s}, {DECIMAL_SQL}) THEN CAST({s} AS DOUBLE) END"


def parse_rank_sql(expr: str) -> str:
    s = f"trim({expr}, {WS_SQL})"
    return f"CASE WHEN regexp_full_match({s}, {DECIMAL_SQL}) THEN CAST({s} AS DOUBLE) END"


def clean_text_sql(expr: str) -> str:
    return f"trim(CASE WHEN {expr} IS NULL OR {expr} = '' THEN '{NOT_SPECIFIED}' ELSE {expr} END, {WS_SQL})"


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {WS_SQL})"


def lines_sql() -> str:
    """Cleaned, parsed lines that have a college and a code."""
    cells = ",\n       ".join(f"{parse_cell_sql(c)} AS {c}" for c in RANK_COLUMNS)
    return (
        "SELECT year, college, " + clean_text_sql("branch") + " AS branch, "
        + clean_text_sql("location") + " AS location, cet_code,\n       " + cells
        + "\nFROM cutoff_sheet WHERE college IS NOT NULL AND cet_code IS NOT NULL"
    )


def averaged_sql() -> str:
    avgs = ", ".join(f"avg({c}) AS {c}" for c in RANK_COLUMNS)
    return f"SELECT college, branch, location, cet_code, {avgs}\nFROM ({lines_sql()}) l\nGROUP BY college, branch, location, cet_code"


def prepared_sql() -> str:
    meds = ", ".join(f"median({c}) AS m_{c}" for c in RANK_COLUMNS)
    fills = ", ".join(f"coalesce(a.{c}, m.m_{c}) AS {c}" for c in RANK_COLUMNS)
    return (
        f"WITH a AS ({averaged_sql()}),\nm AS (SELECT {meds} FROM a)\n"
        f"SELECT a.college, a.branch, a.location, a.cet_code, {fills} FROM a, m"
    )


def long_sql() -> str:
    """Prepared cutoffs, one row per course code and category value."""
    parts = [
        f"SELECT '{code}' AS category, {rank_column(code)} AS cutoff, college, branch, location, cet_code FROM p "
        f"WHERE {rank_column(code)} IS NOT NULL"
        for code in CATEGORY_CODES
    ]
    return "\nUNION ALL\n".join(parts)
