"""Jobs that store what they return, and the lookups behind lists of locations,
labels and ROC points. Hand-built rows are made up for the tests."""

import random
import time

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F
from rankwise.operators import requests as rq
from rankwise.operators.ranking import number_in_order
from rankwise.plans import cutoffs, recommend, requests
from rankwise.session import materialize, stored
from rankwise.sources.sheets import read_rank_requests


def rows(df):
    return sorted(map(repr, df.collect()))


def test_jobs_store_their_tables(spark, scratch_dir):
    data = sf_dir("sf0.001")
    for name, job in (("cutoffs", cutoffs.prepare_cutoffs), ("answers", recommend.recommend_batch)):
        path = f"{scratch_dir}/{name}"
        returned = job(spark, data, path)
        assert returned.count() > 0
        assert rows(spark.read.parquet(path)) == rows(returned)


def test_prepared_cutoffs_are_stored_by_column(spark):
    files = cutoffs.prepared(spark, sf_dir("sf0.001")).inputFiles()
    assert files and all("/prepared-" in file and file.endswith(".parquet") for file in files)


def test_backtest_prepares_earlier_years_once(spark, monkeypatch):
    class Asked(Exception):
        pass

    def answer(earlier, requests, codes):
        raise Asked(earlier.inputFiles())

    monkeypatch.setattr(recommend, "answer_requests", answer)
    with pytest.raises(Asked) as asked:
        recommend.backtest_recommendations(spark, sf_dir("sf0.001"))
    files = asked.value.args[0]
    assert files and all("/earlier-cutoffs-" in file for file in files)


def test_rejected_lines_are_kept(spark, scratch_dir):
    counts = cutoffs.rejected_sheet_lines(spark, sf_dir("odd"), f"{scratch_dir}/lines")
    kept = spark.read.parquet(f"{scratch_dir}/lines")
    assert kept.count() == counts.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0] > 0


def test_valid_and_quarantined_requests_make_up_the_log(spark, scratch_dir):
    data = sf_dir("odd")
    quarantine = requests.validate_requests(spark, data, scratch_dir + "/split")
    valid = spark.read.parquet(scratch_dir + "/split/valid")
    log = read_rank_requests(spark, data)
    assert valid.columns == log.columns
    assert quarantine.count() > 0 and valid.count() > 0
    assert quarantine.count() + valid.count() == rq.distinct_requests(log).count()
    assert valid.join(quarantine, "request_id").count() == 0


def test_reachable_locations(spark):
    maxima = spark.createDataFrame(
        [("GM", "Hill", 50.0), ("GM", "Bay", 50.0), ("GM", "Airport", 90.0), ("1G", "Bay", 10.0)],
        "category string, location string, max_cutoff double",
    )
    asked = [(1, "GM", 50.0), (2, "GM", 50.5), (3, "GM", 91.0), (4, "1G", 0.0), (5, "XX", 1.0)]
    found = requests.reachable_locations(spark.createDataFrame(asked, "request_id long, category string, rank double"), maxima)
    assert {r["request_id"]: r["locations"] for r in found.collect()} == {
        1: ["Airport", "Bay", "Hill"], 2: ["Airport"], 3: [], 4: ["Bay"], 5: [],
    }


def test_number_in_order(spark):
    names = [f"College {i * 7919 % 1000}" for i in range(1000)] + ["", "Ünal", "\U0001f393", "\uff21"]
    numbered = number_in_order(spark.createDataFrame([(n,) for n in names], "name string").repartition(7), "name", "label")
    assert {r["name"]: r["label"] for r in numbered.collect()} == {n: i for i, n in enumerate(sorted(names))}


def test_stored_tables_leave_no_shuffle_files(spark, scratch_dir):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffled():
        found = files.getAllFiles()
        return {found.apply(i).getName() for i in range(found.size()) if found.apply(i).getName().startswith("shuffle_")}

    totals = spark.range(1000).repartition(4).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("total"))
    before = shuffled()
    kept = [stored(totals, f"{scratch_dir}/totals"), materialize(totals)]
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:  # files are removed in the background
        time.sleep(0.2)
    assert not shuffled() - before
    assert rows(kept[0]) == rows(kept[1]) == rows(totals)
