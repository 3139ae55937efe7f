"""SQL statements (DuckDB, over the raw tables) stating what the per-request
eligibility jobs return: every valid request joined with every row of its
category, the brute-force reading of the bucketed Spark lookups."""

from __future__ import annotations

from rankwise.plans.recommend_sql import checked_requests_sql
from rankwise.plans.sqltext import long_sql, prepared_sql

_BASE = f"WITH p AS ({prepared_sql()}),\nlong AS ({long_sql()}),\n{checked_requests_sql()}"

ELIGIBLE_OFFER_COUNTS_SQL = (
    _BASE
    + """
SELECT k.request_id,
       CAST(count(DISTINCT CASE WHEN g.cutoff IS NOT NULL THEN (g.college, g.branch, g.location) END) AS BIGINT) AS offers,
       CAST(count(g.cutoff) AS BIGINT) AS codes
FROM checked k LEFT JOIN long g ON g.category = k.category AND g.cutoff >= k.rank
WHERE k.category IS NOT NULL AND k.rank IS NOT NULL
GROUP BY k.request_id"""
)

ELIGIBLE_LOCATIONS_SQL = (
    _BASE
    + """
SELECT k.request_id,
       coalesce(list_sort(list(DISTINCT g.location) FILTER (WHERE g.location IS NOT NULL)), []) AS locations
FROM checked k LEFT JOIN long g ON g.category = k.category AND g.cutoff >= k.rank
WHERE k.category IS NOT NULL AND k.rank IS NOT NULL
GROUP BY k.request_id"""
)
