"""SQL statements (DuckDB, over the raw tables) stating what the request and
recommendation jobs return. They join every request with every row of its
category, the plain brute-force reading, and serve as test expectations for
the bucketed Spark jobs."""

from __future__ import annotations

from rankwise.functions.text import WHITESPACE_CLASS
from rankwise.plans.sqltext import RANK_COLUMNS, WS_SQL, lines_sql, long_sql, parse_rank_sql, prepared_sql, strip_sql


def wish_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR {expr} = '' OR lower({expr}) = 'skip' THEN NULL ELSE trim(lower({expr}), {WS_SQL}) END"


def words_sql(expr: str) -> str:
    return (
        f"list_distinct(list_filter(string_split_regex(trim(lower({expr}), {WS_SQL}), '{WHITESPACE_CLASS}+'), lambda w: w <> ''))"
    )


def score_sql(query: str, location: str) -> str:
    return (
        f"len(list_filter(flatten(list_transform({words_sql(query)}, lambda qw: list_transform({words_sql(location)}, "
        f"lambda lw: contains(lw, qw) OR contains(qw, lw)))), lambda b: b))"
    )


def checked_requests_sql() -> str:
    """CTEs: req (one row per request_id), checked (parsed with ``invalid``)."""
    return f"""req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM rank_requests) WHERE rn = 1
),
parsed AS (
  SELECT r.request_id, r.session_id, r.submitted_at, c.code AS category, {parse_rank_sql('r.rank_text')} AS rank,
         {wish_sql('r.branch_text')} AS bp, {wish_sql('r.location_text')} AS lq, r.selected_location AS sel,
         r.category_text, r.location_text
  FROM req r LEFT JOIN category_codes c ON r.category_text = c.code
),
checked AS (
  SELECT *, CASE WHEN category IS NULL THEN 'invalid_category'
                 WHEN rank IS NULL THEN 'invalid_rank'
                 WHEN bp IS NOT NULL AND try(regexp_matches('', bp)) IS NULL THEN 'invalid_pattern' END AS invalid
  FROM parsed
)"""


def batch_ctes_sql() -> str:
    """CTEs up to ``results`` (request_id, position, ...) and ``status``."""
    return f"""WITH p AS ({prepared_sql()}),
long AS ({long_sql()}),
locmax AS (SELECT category, location, max(cutoff) AS mx FROM long GROUP BY category, location),
{checked_requests_sql()},
cands AS (
  SELECT k.request_id, l.location, lower(l.location) = k.lq AS exact, {score_sql('k.lq', 'l.location')} AS score
  FROM checked k JOIN locmax l ON l.category = k.category AND l.mx >= k.rank
  WHERE k.invalid IS NULL AND k.lq IS NOT NULL AND k.sel IS NULL
),
chosen AS (
  SELECT request_id, location FROM (
    SELECT request_id, location, row_number() OVER (PARTITION BY request_id ORDER BY exact DESC, score DESC, location) AS rn
    FROM cands WHERE exact OR score > 0) WHERE rn = 1
  UNION ALL
  SELECT k.request_id, k.sel FROM checked k JOIN locmax l ON l.category = k.category AND l.location = k.sel AND l.mx >= k.rank
  WHERE k.invalid IS NULL AND k.lq IS NOT NULL AND k.sel IS NOT NULL
),
ready AS (
  SELECT k.*, c.location AS chosen FROM checked k LEFT JOIN chosen c USING (request_id)
  WHERE k.invalid IS NULL AND (k.lq IS NULL OR c.location IS NOT NULL)
),
hits AS (
  SELECT r.request_id, g.cutoff, g.college, g.branch, g.location, g.cet_code
  FROM ready r JOIN long g ON g.category = r.category AND g.cutoff >= r.rank
  WHERE (r.lq IS NULL OR g.location = r.chosen) AND (r.bp IS NULL OR regexp_matches(lower(g.branch), r.bp))
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, college, branch, location ORDER BY cutoff, cet_code) AS rn FROM hits)
  WHERE rn = 1
),
results AS (
  SELECT request_id, CAST(position AS BIGINT) AS position, college, branch, location, cutoff AS Cutoff_Rank, cet_code FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY cutoff, college, branch, location, cet_code) AS position FROM best)
  WHERE position <= 10
),
status AS (
  SELECT k.request_id, k.rank,
         coalesce(k.invalid,
                  CASE WHEN k.lq IS NOT NULL AND c.location IS NULL THEN 'no_location' END,
                  CASE WHEN a.request_id IS NULL THEN 'no_result' END,
                  'ok') AS status,
         CASE WHEN k.invalid IS NULL THEN c.location END AS chosen_location
  FROM checked k LEFT JOIN chosen c USING (request_id)
  LEFT JOIN (SELECT DISTINCT request_id FROM results) a USING (request_id)
)"""


RECOMMEND_BATCH_SQL = batch_ctes_sql() + "\nSELECT * FROM results"

REQUEST_STATUS_SQL = batch_ctes_sql() + "\nSELECT request_id, rank, status, chosen_location FROM status"

REQUEST_OUTCOME_SUMMARY_SQL = (
    batch_ctes_sql()
    + """
SELECT k.category, s.status, count(*) AS requests FROM status s JOIN checked k USING (request_id) GROUP BY k.category, s.status"""
)

LOCATION_DEMAND_SQL = (
    batch_ctes_sql()
    + """
SELECT chosen_location, count(*) AS requests, count(*) FILTER (WHERE status = 'ok') AS answered
FROM status WHERE chosen_location IS NOT NULL GROUP BY chosen_location"""
)

# The sample applicant: rank 25000, general merit, branch wish 'science',
# location wish 'varunapura'.
RECOMMEND_COURSES_SQL = f"""WITH p AS ({prepared_sql()}),
e AS (SELECT college, branch, location, cet_code, cutoff_gm AS cutoff FROM p WHERE cutoff_gm >= 25000),
c AS (
  SELECT location FROM (
    SELECT location, lower(location) = 'varunapura' AS exact, {score_sql("'varunapura'", 'location')} AS score
    FROM (SELECT DISTINCT location FROM e))
  WHERE exact OR score > 0 ORDER BY exact DESC, score DESC, location LIMIT 1
),
h AS (SELECT e.* FROM e JOIN c USING (location) WHERE regexp_matches(lower(branch), 'science')),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY college, branch, location ORDER BY cutoff, cet_code) rn FROM h) WHERE rn = 1)
SELECT CAST(0 AS BIGINT) AS request_id, CAST(position AS BIGINT) AS position, college, branch, location, cutoff AS Cutoff_Rank, cet_code
FROM (SELECT *, row_number() OVER (ORDER BY cutoff, college, branch, location, cet_code) AS position FROM b)
WHERE position <= 10"""

REACH_COURSES_SQL = (
    batch_ctes_sql()
    + f""",
lines AS ({lines_sql()}),
yearly AS (
  SELECT name, branch, location, cet_code, year, upper(replace(rank_column, 'cutoff_', '')) AS category, avg(cutoff) AS cutoff
  FROM (UNPIVOT (SELECT * EXCLUDE (college, district), {strip_sql('college')} AS name FROM lines) ON {', '.join(RANK_COLUMNS[:-1])} INTO NAME rank_column VALUE cutoff)
  GROUP BY ALL
),
courses AS (
  SELECT *, {strip_sql('college')} AS name, max(cutoff) OVER (PARTITION BY category, {strip_sql('college')}, branch, location) AS top FROM long
),
near AS (
  SELECT r.request_id, r.rank, c.*
  FROM ready r JOIN courses c ON c.category = r.category AND c.top < r.rank
  WHERE (r.lq IS NULL OR c.location = r.chosen) AND (r.bp IS NULL OR regexp_matches(lower(c.branch), r.bp))
),
tried AS (
  SELECT n.request_id, n.name, n.college, n.branch, n.location, n.cet_code, n.cutoff, count(*) AS years,
         count(*) FILTER (WHERE y.cutoff >= n.rank) AS admitted, max(y.year) FILTER (WHERE y.cutoff >= n.rank) AS last_admitted
  FROM near n JOIN yearly y USING (category, name, branch, location, cet_code) GROUP BY ALL
),
offers AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, name, branch, location ORDER BY cutoff DESC, college, cet_code) AS of_offer
  FROM tried WHERE admitted > 0
)
SELECT * FROM (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY cutoff DESC, college, branch, location, cet_code) AS position,
         college, branch, location, cet_code, cutoff AS Cutoff_Rank, years, admitted, last_admitted
  FROM offers WHERE of_offer = 1)
WHERE position <= 10"""
)
