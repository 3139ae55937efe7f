"""Jobs against SQL statements that state what they return, over the sample
tables (DuckDB on the same Parquet files)."""

import pytest

from conftest import sf_dir
from oracle import assert_same
from rankwise.plans import cutoffs, recommend, requests
from rankwise.plans import cutoffs_sql as csql
from rankwise.plans import recommend_sql as rsql
from rankwise.plans import requests_sql as qsql

CASES = [
    ("prepare_cutoffs", cutoffs.prepare_cutoffs, csql.PREPARE_CUTOFFS_SQL),
    ("average_cutoffs", cutoffs.average_cutoffs, csql.AVERAGE_CUTOFFS_SQL),
    ("parse_cutoff_ranks", cutoffs.parse_cutoff_ranks, csql.PARSE_CUTOFF_RANKS_SQL),
    ("clean_offer_text", cutoffs.clean_offer_text, csql.CLEAN_OFFER_TEXT_SQL),
    ("sheet_inventory", cutoffs.sheet_inventory, csql.SHEET_INVENTORY_SQL),
    ("rejected_sheet_lines", cutoffs.rejected_sheet_lines, csql.REJECTED_SHEET_LINES_SQL),
    ("cutoff_parse_report", cutoffs.cutoff_parse_report, csql.CUTOFF_PARSE_REPORT_SQL),
    ("repair_sheet_lines", cutoffs.repair_sheet_lines, csql.REPAIR_SHEET_LINES_SQL),
    ("suspect_cutoffs", cutoffs.suspect_cutoffs, csql.SUSPECT_CUTOFFS_SQL),
    ("recommend_courses", recommend.recommend_courses, rsql.RECOMMEND_COURSES_SQL),
    ("recommend_batch", recommend.recommend_batch, rsql.RECOMMEND_BATCH_SQL),
    ("request_status", recommend.request_status, rsql.REQUEST_STATUS_SQL),
    ("reach_courses", recommend.reach_courses, rsql.REACH_COURSES_SQL),
    ("eligible_offer_counts", requests.eligible_offer_counts, qsql.ELIGIBLE_OFFER_COUNTS_SQL),
    ("eligible_locations", requests.eligible_locations, qsql.ELIGIBLE_LOCATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    d = sf_dir(scale)
    assert_same(job(spark, d), sql, d)


def test_batch_matches_sql_at_larger_scale(spark):
    d = sf_dir("sf0.01")
    assert_same(recommend.recommend_batch(spark, d), rsql.RECOMMEND_BATCH_SQL, d)
