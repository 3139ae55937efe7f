"""Yearly reports, and stores and wishes that go wrong."""

import os

import pytest
from pyspark.sql import functions as F

from rankwise.operators.recommend import filter_branch
from rankwise.operators.requests import regex_compiles
from rankwise.plans import cutoffs, profile, requests
from rankwise.session import path_exists
from rankwise.sources.sheets import CATEGORY_CODES, rank_column
from rankwise.streaming import refresh


def write_sheet(spark, folder, lines):
    """lines: (year, college, branch, location, code, GM cutoff as typed)."""
    named = "year string, college string, branch string, location string, cet_code string, cutoff_gm string"
    sheet = spark.createDataFrame(lines, named).withColumn("district", F.lit(None).cast("string"))
    for code in CATEGORY_CODES:
        if code != "GM":
            sheet = sheet.withColumn(rank_column(code), F.lit(None).cast("string"))
    sheet.write.parquet(os.path.join(folder, "cutoff_sheet.parquet"))
    return folder


def test_trend_and_availability(spark, scratch_dir):
    lines = [
        ("2019", "A", "civil", "X", "E0000001", "100"),
        ("2019", "A", "civil", "X", "E0000001", "300"),
        ("2019", "B", "civil", "X", "E0000002", "1,000"),
        ("2020", "A ", "civil", "X", "E0000001", "50"),
        ("2021", "A", "civil", "X", "E0000001", "--"),
        ("2021", None, "civil", "X", "E0000001", "1"),
    ]
    folder = write_sheet(spark, scratch_dir, lines)
    trend = {tuple(r) for r in cutoffs.category_trend_by_year(spark, folder).collect()}
    assert trend == {("GM", "2019", 2, 600.0, None), ("GM", "2020", 1, 50.0, -550.0)}
    years = {r["college"]: (r["years"], r["first_year"], r["last_year"]) for r in cutoffs.offer_availability_by_year(spark, folder).collect()}
    assert years == {"A": (["2019", "2020", "2021"], "2019", "2021"), "B": (["2019"], "2019", "2019")}


def test_inventory_fails_without_a_years_sheet(spark, scratch_dir):
    folder = write_sheet(spark, scratch_dir, [(y, "A", "b", "X", "E0000001", "1") for y in ("2019", "2021")])
    with pytest.raises(ValueError, match="2020"):
        cutoffs.sheet_inventory(spark, folder)


def test_colleges_per_location_are_exact_for_small_towns(spark, scratch_dir):
    lines = [("2019", f"C{i % 10} ", "b", f"town {i // 10}", f"E{i:07}", "5") for i in range(3000)]
    lines += [("2019", f"C{i}", "b", "city", f"F{i:07}", "5") for i in range(2000)]
    got = {r["location"]: r["colleges"] for r in profile.approx_colleges_per_location(spark, write_sheet(spark, scratch_dir, lines)).collect()}
    assert got.pop("city") == pytest.approx(2000, rel=0.05)
    assert len(got) == 300 and set(got.values()) == {10}


def test_request_deciles_are_ranks_that_occur(spark, scratch_dir):
    rows = [(i, str(10 * i), "GM") for i in range(1, 11)] * 2 + [(50 + i, "7", "SCG") for i in range(3)] + [(99, "x", "GM"), (98, "5", "??")]
    log = spark.createDataFrame(rows, "request_id long, rank_text string, category_text string")
    for column in ("branch_text", "location_text", "selected_location", "channel"):
        log = log.withColumn(column, F.lit(None).cast("string"))
    log.write.parquet(os.path.join(scratch_dir, "rank_requests.parquet"))
    spark.createDataFrame([("GM", 1), ("SCG", 2)], "code string, list_order long").write.parquet(os.path.join(scratch_dir, "category_codes.parquet"))
    got = {(r["category"], round(r["q"] * 10)): r["rank"] for r in requests.request_rank_distribution(spark, scratch_dir).collect()}
    assert got == {**{("GM", k): 10.0 * k for k in range(1, 10)}, **{("SCG", k): 7.0 for k in range(1, 10)}}


@pytest.mark.parametrize("wish, works", [("civil {evening}", False), ("(?<x>civil)", True), ("(comp", False)])
def test_typed_wishes_never_fail_the_job(spark, wish, works):
    offers = spark.createDataFrame([("Civil",), ("Mech",)], "branch string")
    assert offers.select(regex_compiles(F.lit(wish))).first()[0] == works
    if works:
        assert [r["branch"] for r in filter_branch(offers, wish).collect()] == ["Civil"]
    else:
        with pytest.raises(ValueError):
            filter_branch(offers, wish)


def test_an_unreadable_store_is_not_an_empty_one(spark, scratch_dir):
    assert not path_exists(spark, f"{scratch_dir}/years") and refresh.merged_years(spark, scratch_dir) == []
    os.mkdir(f"{scratch_dir}/years")
    with open(f"{scratch_dir}/years/part-0.parquet", "w") as file:
        file.write("damaged")  # made up for the test
    with pytest.raises(Exception):
        refresh.merged_years(spark, scratch_dir)
