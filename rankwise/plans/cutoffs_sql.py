"""SQL statements (DuckDB, over the raw tables) stating what the sheet
preparation and audit jobs return; used as test expectations."""

from __future__ import annotations

from rankwise.plans.sqltext import (
    WS_SQL,
    averaged_sql,
    clean_text_sql,
    parse_cell_sql,
    prepared_sql,
)
from rankwise.sources.sheets import CATEGORY_CODES, rank_column

PREPARE_CUTOFFS_SQL = prepared_sql()

AVERAGE_CUTOFFS_SQL = averaged_sql()

PARSE_CUTOFF_RANKS_SQL = (
    "SELECT raw, "
    + parse_cell_sql("raw")
    + " AS value FROM (SELECT DISTINCT raw FROM ("
    + " UNION ALL ".join(f"SELECT {rank_column(c)} AS raw FROM cutoff_sheet" for c in CATEGORY_CODES)
    + ") WHERE raw IS NOT NULL)"
)

CLEAN_OFFER_TEXT_SQL = (
    "SELECT column_name, raw, "
    + clean_text_sql("raw")
    + " AS cleaned FROM (SELECT DISTINCT 'branch' AS column_name, branch AS raw FROM cutoff_sheet "
    "UNION SELECT DISTINCT 'location', location FROM cutoff_sheet)"
)

SHEET_INVENTORY_SQL = (
    "SELECT year, count(*) AS lines, count(DISTINCT cet_code) AS codes, count(DISTINCT college) AS colleges, concat_ws(',', "
    + ", ".join(f"CASE WHEN count({rank_column(c)}) = 0 THEN '{c}' END" for c in CATEGORY_CODES)
    + ") AS absent_categories FROM cutoff_sheet GROUP BY year"
)

REJECTED_SHEET_LINES_SQL = """SELECT year, reason, count(*) AS lines FROM (
  SELECT year, CASE WHEN college IS NULL THEN 'no_college' WHEN cet_code IS NULL THEN 'no_code' END AS reason
  FROM cutoff_sheet) WHERE reason IS NOT NULL GROUP BY year, reason"""


def _parse_report_part(code: str) -> str:
    c = rank_column(code)
    filled = f"({c} IS NOT NULL AND trim({c}, {WS_SQL}) <> '')"
    return (
        f"SELECT year, '{code}' AS category, count(*) FILTER (WHERE {filled}) AS filled, "
        f"count(*) FILTER (WHERE {filled} AND ({parse_cell_sql(c)}) IS NOT NULL) AS parsed FROM cutoff_sheet GROUP BY year"
    )


CUTOFF_PARSE_REPORT_SQL = (
    "SELECT year, category, filled, parsed, filled - parsed AS rejected FROM ("
    + " UNION ALL ".join(_parse_report_part(c) for c in CATEGORY_CODES)
    + ")"
)

_NAMES = ("college", "branch", "location")

REPAIR_SHEET_LINES_SQL = (
    "WITH cells AS ("
    + " UNION ALL ".join(
        f"SELECT year, cet_code, '{c}' AS column_name, nullif(trim({c}, {WS_SQL}), '') AS name FROM cutoff_sheet WHERE trim(cet_code, {WS_SQL}) <> ''"
        for c in _NAMES
    )
    + """),
names AS (SELECT cet_code, column_name, count(DISTINCT name) AS candidates, min(name) AS name FROM cells GROUP BY ALL)
SELECT c.year, c.cet_code, c.column_name, count(*) AS lines, n.candidates, CASE WHEN n.candidates = 1 THEN n.name END AS value
FROM cells c JOIN names n USING (cet_code, column_name) WHERE c.name IS NULL GROUP BY ALL"""
)

SUSPECT_CUTOFFS_SQL = (
    "WITH cells AS ("
    + " UNION ALL ".join(f"SELECT year, cet_code, '{c}' AS category, {parse_cell_sql(rank_column(c))} AS value FROM cutoff_sheet" for c in CATEGORY_CODES)
    + """),
known AS (SELECT * FROM cells WHERE value IS NOT NULL AND cet_code IS NOT NULL),
judged AS (SELECT DISTINCT year, cet_code, category FROM known),
expected AS (
  SELECT j.year, cet_code, category, median(k.value) AS expected
  FROM judged j JOIN known k USING (cet_code, category) WHERE k.year <> j.year
  GROUP BY ALL HAVING count(DISTINCT k.year) > 1
)
SELECT year, cet_code, category, value, expected, count(*) AS lines FROM known JOIN expected USING (year, cet_code, category)
WHERE 5 * value < expected OR value > 5 * expected GROUP BY ALL"""
)
