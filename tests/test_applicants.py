"""Applicants' answers explained, weighed by past years, and tried on the latest
one. Sheets and requests are made up for the tests."""

import pytest
from conftest import sf_dir
from oracle import assert_same, rows
from pyspark.sql import functions as F
from rankwise.functions.similarity import similarity_pairs
from rankwise.operators.prepare import prepare_cutoffs
from rankwise.plans import cutoffs, recommend, requests
from rankwise.plans.cutoffs_sql import PREPARE_CUTOFFS_SQL
from rankwise.sources.sheets import CSV_OPTIONS, read_cutoff_sheet, read_yearly_sheets

REQUEST = "request_id long, session_id long, submitted_at timestamp, received_at timestamp, rank_text string, category_text string, branch_text string, location_text string, selected_location string"


def sheet(spark, lines):
    """lines: (year, college, branch, location, code, GM cutoff)."""
    return spark.createDataFrame(lines, "year string, college string, branch string, location string, cet_code string, cutoff_gm string")


def asked(spark, wishes):
    """wishes: (request_id, rank, branch, location)."""
    return spark.createDataFrame([(i, i, None, None, str(rank), "GM", branch, at, None) for i, rank, branch, at in wishes], REQUEST)


def codes(spark):
    return spark.createDataFrame([("GM",)], "code string")


def test_a_wish_of_any_length_is_matched(spark):
    long, many = "ab" * 25_000 + "bang", " ".join(f"w{i}" for i in range(20_000))
    wishes = spark.createDataFrame([(long,), (many,), ("bang",)], "query string")
    places = spark.createDataFrame([("Bangalore Rural",), ("ab",), ("w1",), ("bang" * 100,)], "location string")
    found = {(len(r["query"]), r["location"]): r["score"] for r in similarity_pairs(wishes, places).collect()}
    assert found == {(50_004, "ab"): 1, (len(many), "w1"): 11_111, (4, "Bangalore Rural"): 1, (4, "bang" * 100): 1}


def test_explanations_agree_with_eligible_offers(spark):
    explained = recommend.explain_empty_answers(spark, sf_dir("odd"))
    counted = requests.eligible_offer_counts(spark, sf_dir("odd"))
    assert explained.count() > 0
    assert explained.join(counted, "request_id").filter("without_both <> offers or without_both < greatest(without_branch, without_location)").count() == 0


def test_messages_shuffle_whole_rows(spark):
    """Lists of lines built before the shuffle would mix courses and take more room."""
    answers = spark.createDataFrame([(1, 1, "A", "b", "X", 100.0, "E1")], "request_id long, position long, college string, branch string, location string, Cutoff_Rank double, cet_code string")
    plan = requests.format_messages(answers, asked(spark, [(1, 90, None, None)]))._jdf.queryExecution().executedPlan().toString()
    assert "partial_collect_list" in plan and plan.index("partial_collect_list") < plan.rindex("Exchange hashpartitioning(request_id")


def test_backtest_needs_an_earlier_year(spark, scratch_dir):
    lines = read_cutoff_sheet(spark, sf_dir("sf0.001"))
    for years, some in ((["2019"], False), (["2019", "2020"], True)):
        folder = f"{scratch_dir}/{len(years)}"
        lines.where(F.col("year").isin(years)).write.parquet(f"{folder}/cutoff_sheet.parquet")
        for table in ("rank_requests", "category_codes"):
            spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        tried = recommend.backtest_recommendations(spark, folder)
        assert (tried.count() > 0) == some
        assert tried.where("requests < placed or recommended < known or known < admitted or hit_rate > 1").count() == 0


def test_cells_survive_yearly_files(spark, scratch_dir):
    lines = read_cutoff_sheet(spark, sf_dir("odd")).unionByName(
        spark.createDataFrame([("2019", 'say "hi", \\ you', " a\r\nb\n", "", None, "NA")], "year string, college string, branch string, location string, cet_code string, district string"),
        allowMissingColumns=True,
    )
    paths = {}
    for year in sorted(r[0] for r in lines.select("year").distinct().collect()):
        paths[year] = f"{scratch_dir}/{year}"
        columns = [c for c in lines.columns if c not in ("year", "cutoff_stk")]
        lines.where(F.col("year") == year).select(columns[:: -1 if year > "2020" else 1]).write.options(**CSV_OPTIONS).csv(paths[year])
    back = read_yearly_sheets(spark, paths, columns=[c for c in lines.columns if c != "year"])
    expected = lines.withColumn("cutoff_stk", F.lit(None).cast("string"))
    assert back.columns == ["year", *[c for c in lines.columns if c != "year"]]
    assert back.select(lines.columns).exceptAll(expected).count() == 0 and expected.exceptAll(back.select(lines.columns)).count() == 0
    with pytest.raises(FileNotFoundError, match="2031"):
        read_yearly_sheets(spark, paths | {"2031": f"{scratch_dir}/2031"})


def test_cutoffs_from_files_equal_the_stacked_table(spark, scratch_dir):
    lines, paths = read_cutoff_sheet(spark, sf_dir("sf0.001")), {}
    for year in sorted(r[0] for r in lines.select("year").distinct().collect()):
        paths[year] = f"{scratch_dir}/{year}"
        lines.where(F.col("year") == year).drop("year").write.options(**CSV_OPTIONS).csv(paths[year])
    assert_same(cutoffs.prepare_from_files(spark, paths), PREPARE_CUTOFFS_SQL, sf_dir("sf0.001"))


def test_new_sheets_are_noticed(spark, scratch_dir):
    lines = read_cutoff_sheet(spark, sf_dir("sf0.001"))
    path = f"{scratch_dir}/cutoff_sheet.parquet"
    lines.where("year = '2019'").write.parquet(path)
    first = cutoffs.prepared(spark, scratch_dir)
    assert cutoffs.prepared(spark, scratch_dir) is first
    lines.where("year = '2020'").write.mode("append").parquet(path)
    assert cutoffs.prepared(spark, scratch_dir).count() > first.count()
