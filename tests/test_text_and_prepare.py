"""Cell parsing, text cleaning and the preparation pipeline on small
hand-built sheets (the values are made up for the tests)."""

import os

import pytest
from pyspark.sql import functions as F

from rankwise.functions.text import clean_offer_text, normalize_wish, parse_cutoff, parse_rank, words
from rankwise.operators.prepare import average_cutoffs, column_medians, detect_rank_columns, prepare_cutoffs
from rankwise.sources.sheets import read_yearly_sheets


def test_parse_cutoff_cells(spark):
    cases = [
        ("24744", 24744.0), ("24,744", 24744.0), ("1,02,118", 102118.0), ("58578.0", 58578.0),
        (" 27,505 ", 27505.0), ("0", 0.0), ("4521*", None), ("--", None), ("-", None), ("—", None),
        ("NA", None), ("N/A", None), ("nan", None), ("null", None), ("NIL", None), ("*", None), ("", None),
        (None, None), (" 12\t", 12.0), ("inf", None), ("1e3", 1000.0), ("-5", -5.0),
    ]
    df = spark.createDataFrame(cases, "raw string, want double")
    got = df.select("raw", "want", parse_cutoff("raw").alias("got")).collect()
    for r in got:
        assert r["got"] == r["want"], r


def test_parse_rank_keeps_commas_invalid(spark):
    cases = [("25000", 25000.0), (" 25000 ", 25000.0), ("25,000", None), ("2.5e4", 25000.0), ("1_000", None),
             ("٣٤", None), ("-3", -3.0), ("0", 0.0), ("12.5", 12.5), ("twenty", None), (None, None)]
    df = spark.createDataFrame(cases, "raw string, want double")
    for r in df.select("want", parse_rank("raw").alias("got")).collect():
        assert r["got"] == r["want"], r


def test_clean_and_wishes(spark):
    df = spark.createDataFrame(
        [(None,), ("",), ("  ",), (" Mechanical ",), ("\tCivil ",), ("skip",), (" skip ",), ("SKIP",), ("A b",)],
        "t string",
    )
    rows = df.select("t", clean_offer_text("t").alias("c"), normalize_wish("t").alias("w")).collect()
    got = {r["t"]: (r["c"], r["w"]) for r in rows}
    assert got[None] == ("Not Specified", None)
    assert got[""] == ("Not Specified", None)
    assert got["  "] == ("", "")
    assert got[" Mechanical "] == ("Mechanical", "mechanical")
    assert got["\tCivil "] == ("Civil", "civil")
    assert got["skip"][1] is None and got["SKIP"][1] is None
    assert got[" skip "][1] == "skip"
    assert got["A b"] == ("A b", "a b")


def test_words_drop_empty(spark):
    df = spark.createDataFrame([("  a  a b ",), (" ",)], "t string")
    got = [r[0] for r in df.select(words("t")).collect()]
    assert sorted(got[0]) == ["a", "b"]
    assert got[1] == []


def test_detect_rank_columns_matches_substrings():
    cols = ["year", "college", "branch", "location", "cet_code", "district", "cutoff_1g", "cutoff_gm", "notes"]
    assert detect_rank_columns(cols) == ["district", "cutoff_1g", "cutoff_gm"]


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture()
def golden_prepared(spark, scratch_dir):
    # Two made-up yearly sheets; the second reorders columns and adds one.
    a = os.path.join(scratch_dir, "y2019.csv")
    b = os.path.join(scratch_dir, "y2020.csv")
    _write(a, 'college,branch,location,cet_code,cutoff_gm,cutoff_1g\n'
              'Alpha,Computer Science,Bangalore,E001,"1,000","2,000"\n'
              'Alpha,Computer Science,Bangalore,E002,5000,--\n'
              'Beta, Civil ,Mysore,E003,8000,9000\n'
              'Gamma,,Bangalore Rural,E004,--,4000\n'
              'Delta,Computer Science (AI),K R Pet,E005,0,\n'
              'Ghost,Civil,Mysore,,100,100\n')
    _write(b, 'cet_code,college,branch,location,cutoff_1g,cutoff_gm,cutoff_scg\n'
              'E001,Alpha,Computer Science,Bangalore,3000,2001,7000\n'
              'E003,Beta,Civil,Mysore,,"10,000",\n'
              'E005,Delta,Computer Science (AI),K R Pet,6000,6000,9000\n')
    raw = read_yearly_sheets(spark, {"2019": a, "2020": b})
    return raw, prepare_cutoffs(raw)


def test_yearly_sheets_align_by_name(golden_prepared):
    raw, _ = golden_prepared
    assert raw.columns[0] == "year"
    e001 = raw.where(F.col("cet_code") == "E001").orderBy("year").select("year", "cutoff_gm", "cutoff_scg").collect()
    assert [tuple(r) for r in e001] == [("2019", "1,000", None), ("2020", "2001", "7000")]


def test_golden_prepared_table(golden_prepared):
    _, prep = golden_prepared
    got = {r["cet_code"]: r for r in prep.collect()}
    assert sorted(got) == ["E001", "E002", "E003", "E004", "E005"]
    assert got["E001"]["cutoff_gm"] == 1500.5 and got["E001"]["cutoff_1g"] == 2500 and got["E001"]["cutoff_scg"] == 7000
    assert got["E002"]["cutoff_gm"] == 5000 and got["E002"]["cutoff_1g"] == 5000 and got["E002"]["cutoff_scg"] == 8000
    assert got["E003"]["branch"] == "Civil" and got["E003"]["cutoff_gm"] == 9000
    assert got["E004"]["branch"] == "Not Specified" and got["E004"]["cutoff_gm"] == 4000
    assert got["E005"]["cutoff_gm"] == 3000


def test_median_even_count_and_all_null(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)], "a double, b double")
    got = {r["column_name"]: (r["median"], r["filled"]) for r in column_medians(df, ["a", "b"]).collect()}
    assert got["a"] == (2.5, 1)
    assert got["b"] == (None, 0)


def test_average_counts_repeated_lines(spark):
    raw = spark.createDataFrame(
        [("2019", "A", "b", "l", "E1", "10"), ("2019", "A", "b", "l", "E1", "10"), ("2020", "A", "b", "l", "E1", "40")],
        "year string, college string, branch string, location string, cet_code string, cutoff_gm string",
    )
    assert average_cutoffs(raw).collect()[0]["cutoff_gm"] == 20.0
