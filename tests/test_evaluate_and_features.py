"""Metrics, count-at-least lookups, splits and the incremental refresh on
small hand-built inputs (made up for the tests), against brute force."""

import random

import pytest
from pyspark.sql import functions as F
from rankwise.operators.prepare import prepare_cutoffs
from rankwise.operators.ranking import suffix_totals
from rankwise.operators.stats import dense_rank_values, exact_medians
from rankwise.streaming import refresh

SCORED = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    rows = [("g", lab, s, 1 if s >= 0.5 else 0) for lab, s in SCORED]
    return spark.createDataFrame(rows, "g string, label bigint, score double, prediction bigint")


def test_suffix_totals_brute_force(spark):
    rnd = random.Random(7)
    vals = [(rnd.choice("ab"), float(rnd.randint(-50, 3000)) + rnd.choice([0, 0.5]), 1) for _ in range(400)]
    qs = [(i, rnd.choice("ab"), float(rnd.randint(-100, 3200))) for i in range(150)]
    v = spark.createDataFrame(vals, "k string, value double, w long")
    q = spark.createDataFrame(qs, "query_id long, k string, rank double")
    got = {r["query_id"]: r["w"] for r in suffix_totals(v, q, ["k"], ["w"], width=16.0).collect()}
    for qid, k, rank in qs:
        assert got[qid] == sum(1 for kk, x, _ in vals if kk == k and x >= rank)


def test_dense_rank_and_medians(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("a", 3.0), ("b", 10.0), ("b", 2.0), ("b", None)], "g string, x double")
    ranks = {r["value"]: r["dense_rank"] for r in dense_rank_values(df, "x").collect()}
    assert ranks == {1.0: 1, 2.0: 2, 3.0: 3, 10.0: 4}
    med = {r["g"]: r["median"] for r in exact_medians(df, ["g"], "x").collect()}
    assert med == {"a": 3.0, "b": 6.0}


def test_incremental_refresh_equals_full(spark, scratch_dir):
    lines = [
        ("2019", "A", "b", "l", "E1", "10", None),
        ("2019", "A", "b", "l", "E1", "10", "5"),
        ("2020", "A", "b", "l", "E1", "40", None),
        ("2020", "B", "c", "m", "E2", "--", "7"),
        ("2021", "B", "c", "m", "E2", "30", None),
        ("2021", None, "c", "m", "E3", "1", "1"),
    ]
    raw = spark.createDataFrame(
        lines, "year string, college string, branch string, location string, cet_code string, cutoff_gm string, cutoff_1g string"
    )
    cols = ["cutoff_gm", "cutoff_1g"]
    store = scratch_dir + "/store"
    for y in ("2019", "2020", "2021"):
        assert refresh.merge_year(spark, store, y, raw.where(F.col("year") == y), cols)
    assert not refresh.merge_year(spark, store, "2019", raw.where(F.col("year") == "2019"), cols)
    got = sorted(tuple(r) for r in refresh.current_cutoffs(spark, store, cols).collect())
    want = sorted(tuple(r) for r in prepare_cutoffs(raw, cols).select("college", "branch", "location", "cet_code", *cols).collect())
    assert got == want
