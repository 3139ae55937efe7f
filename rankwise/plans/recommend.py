"""Recommendation jobs: one applicant, a table of requests, and the
building blocks (eligibility, deduplication, filters) as standalone jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators import chances
from rankwise.operators import recommend as rec
from rankwise.operators.batch import BatchAnswer, CutoffIndex, answer_from, answer_requests, explain_empty, index_cutoffs
from rankwise.operators.prepare import prepare_cutoffs
from rankwise.operators.reach import reach_courses as courses_in_reach
from rankwise.operators.requests import parse_requests
from rankwise.plans.cutoffs import prepared
from rankwise.session import kept, materialize, new_path, stored
from rankwise.sources.sheets import KEY_COLUMNS, read_category_codes, read_cutoff_sheet, read_rank_requests

# The sample question the single-applicant jobs answer: "with rank 25,000 in
# general merit, which science courses near Varunapura are the most
# selective I qualify for?"
SAMPLE_RANK = 25000.0
SAMPLE_CATEGORY = "GM"
SAMPLE_BRANCH = "science"
SAMPLE_LOCATION = "varunapura"


def recommend_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most selective courses for the sample applicant."""
    return rec.recommend(
        prepared(spark, data_dir), SAMPLE_RANK, SAMPLE_CATEGORY, branch=SAMPLE_BRANCH, location=SAMPLE_LOCATION
    )


def eligible_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every course-code row rank 25,000 qualifies for in general merit."""
    return rec.eligible_offers(prepared(spark, data_dir), SAMPLE_CATEGORY, SAMPLE_RANK)


def dedupe_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One code per offer and general-merit cutoff value: the lowest."""
    return rec.dedupe_offers(prepared(spark, data_dir), SAMPLE_CATEGORY)


def best_per_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer's most selective code that rank 25,000 qualifies for."""
    elig = rec.eligible_offers(prepared(spark, data_dir), SAMPLE_CATEGORY, SAMPLE_RANK)
    return rec.best_per_offer(elig, "cutoff_gm").select(*KEY_COLUMNS, "cutoff_gm")


def filter_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying rows at exactly the location 'Varunapura'."""
    elig = rec.eligible_offers(prepared(spark, data_dir), SAMPLE_CATEGORY, SAMPLE_RANK)
    return rec.filter_location(elig, "Varunapura")


def filter_branch_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows whose branch matches the wish 'Civil|MECH'."""
    rows = prepared(spark, data_dir).select(*KEY_COLUMNS, "cutoff_gm")
    return rec.filter_branch(rows, rec.branch_pattern("Civil|MECH"))


def top_courses_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most selective offers of every seat category."""
    return rec.top_courses_by_category(prepared(spark, data_dir))


def cutoff_index(spark: SparkSession, data_dir: str) -> CutoffIndex:
    """What batch answers read of the cutoffs, worked out once for each state of
    the sheets."""
    return kept(spark, "index", data_dir, ["cutoff_sheet"], lambda: index_cutoffs(prepared(spark, data_dir)))


def batch_answer(spark: SparkSession, data_dir: str) -> BatchAnswer:
    """Answers and statuses for the request table; worked out once for each
    state of the tables, then shared by the jobs that report on them."""

    def answer() -> BatchAnswer:
        return answer_from(cutoff_index(spark, data_dir), read_rank_requests(spark, data_dir), read_category_codes(spark, data_dir))

    return kept(spark, "answers", data_dir, ["cutoff_sheet", "rank_requests", "category_codes"], answer)


def recommend_batch(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ten most selective qualifying courses for every answerable request, by
    request_id and position. Stored as Parquet at ``path``, or in a new folder
    of the shared one."""
    return stored(batch_answer(spark, data_dir).results, path or new_path(spark, "recommendations"))


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rank, outcome status and chosen location per request."""
    return batch_answer(spark, data_dir).status


def request_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request outcomes counted per seat category and status."""
    status = request_status(spark, data_dir)
    reqs = read_rank_requests(spark, data_dir).dropDuplicates(["request_id"])
    codes = F.broadcast(read_category_codes(spark, data_dir).select(F.col("code").alias("category")))
    cats = reqs.join(codes, reqs["category_text"] == codes["category"], "left").select("request_id", "category")
    return (
        status.join(cats, "request_id")
        .groupBy("category", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each location is chosen, and how many of those got courses."""
    status = request_status(spark, data_dir)
    return (
        status.where(F.col("chosen_location").isNotNull())
        .groupBy("chosen_location")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") == "ok", 1)).alias("answered"),
        )
    )


def explain_empty_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid request without courses: how many offers remain without
    its branch wish, without its location wish, and without both."""
    status = request_status(spark, data_dir)
    return explain_empty(cutoff_index(spark, data_dir), status, read_rank_requests(spark, data_dir), read_category_codes(spark, data_dir))


def admission_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recommended course with the share of past years that would have
    admitted the applicant, and the values as a chart shows them."""
    return chances.admission_chances(batch_answer(spark, data_dir).ranked, chances.yearly_cutoffs(read_cutoff_sheet(spark, data_dir)))


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seat category: how many courses recommended from earlier years would
    have admitted the applicants in the latest year. No rows for a single year."""
    codes, requests = read_category_codes(spark, data_dir), read_rank_requests(spark, data_dir)
    sheet = read_cutoff_sheet(spark, data_dir)
    latest = sheet.agg(F.max("year")).first()[0]
    # The index reads the earlier years' cutoffs several times.
    earlier = stored(prepare_cutoffs(sheet.where(F.col("year") < latest)), new_path(spark, "earlier-cutoffs"))
    answer = answer_requests(earlier, requests, codes)
    return chances.backtest(answer.ranked, chances.yearly_cutoffs(sheet.where(F.col("year") == latest)))


def reach_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every request that could be answered: up to ten courses whose average
    cutoff is below the rank, though some past year would have admitted it."""
    codes, requests = read_category_codes(spark, data_dir), read_rank_requests(spark, data_dir)
    placed = request_status(spark, data_dir).where(F.col("status").isin("ok", "no_result")).select("request_id", F.col("chosen_location").alias("at"))
    pattern = F.when(F.col("branch_pattern") != "", F.col("branch_pattern")).alias("pattern")
    asks = materialize(parse_requests(requests, codes).select("request_id", "category", "rank", pattern).join(placed, "request_id"))
    history = materialize(chances.yearly_cutoffs(read_cutoff_sheet(spark, data_dir)))
    return courses_in_reach(cutoff_index(spark, data_dir), history, asks)
