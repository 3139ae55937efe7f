"""Jobs over the applicant request log: validation, wishes, location
matching, eligibility counts, delivery lateness and session activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.similarity import similarity_pairs
from rankwise.functions.text import NOT_SPECIFIED
from rankwise.operators import requests as rq
from rankwise.operators.batch import location_maxima, match_locations as match_eligible_locations
from rankwise.operators.ranking import suffix_totals
from rankwise.operators.recommend import long_cutoffs
from rankwise.operators.spelling import correct_wishes
from rankwise.plans.cutoffs import prepared
from rankwise.plans.recommend import batch_answer
from rankwise.session import materialize, new_path, stored
from rankwise.sources.sheets import KEY_COLUMNS, OFFER_COLUMNS, read_category_codes, read_rank_requests

NO_RESULT_MESSAGE = "No courses found matching your criteria."


def _valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests with a known category and a parsable rank."""
    parsed = rq.parse_requests(read_rank_requests(spark, data_dir), read_category_codes(spark, data_dir))
    return parsed.where(F.col("category").isNotNull() & F.col("rank").isNotNull())


def validate_requests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Split the request log into two Parquet tables below ``folder``, or below
    a new one in the shared folder: ``valid`` holds the requests that can be
    answered, unchanged, and ``quarantine`` those with an unknown category or
    an unreadable rank, with the reason and the texts as received. Returns the
    quarantine."""
    folder = folder or new_path(spark, "requests")
    valid, quarantined = rq.validate_requests(read_rank_requests(spark, data_dir), read_category_codes(spark, data_dir))
    stored(valid, f"{folder}/valid")
    return stored(quarantined, f"{folder}/quarantine")


def normalize_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's branch search pattern and location query (null = no
    filter)."""
    return rq.normalize_preferences(read_rank_requests(spark, data_dir))


def location_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity of every typed location wish with every campus location,
    for pairs sharing a word fragment."""
    reqs = read_rank_requests(spark, data_dir)
    wishes = reqs.where(rq.normalize_wish("location_text").isNotNull()).select(F.col("location_text").alias("query"))
    locations = prepared(spark, data_dir).select("location")
    return similarity_pairs(wishes, locations).select("query", "location", F.col("score").cast("bigint"))


def correct_location_wishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct location wish with its misspelled words corrected, and how
    many requests typed it."""
    known = prepared(spark, data_dir).select("location").where(F.col("location") != NOT_SPECIFIED).distinct()
    return correct_wishes(rq.normalize_preferences(read_rank_requests(spark, data_dir)), known)


def match_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request with a location wish: eligible locations that match
    the wish, with their score."""
    locmax = materialize(location_maxima(long_cutoffs(prepared(spark, data_dir))))
    return match_eligible_locations(_valid_requests(spark, data_dir), locmax).select(
        "request_id", "location", F.col("score").cast("bigint")
    )


def eligible_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: sorted locations with a course the rank qualifies
    for."""
    maxima = location_maxima(long_cutoffs(prepared(spark, data_dir)))
    return reachable_locations(_valid_requests(spark, data_dir), maxima)


def reachable_locations(requests: DataFrame, maxima: DataFrame) -> DataFrame:
    """(request_id, locations) for requests with a category and a rank.

    A location is reached when its largest cutoff in the category is at least
    the rank. So a category has one list for each distinct maximum, built once,
    and a request takes the list of the smallest maximum that reaches its rank.
    """
    falling = Window.partitionBy("category").orderBy(F.desc("max_cutoff"))
    reached = F.array_sort(F.collect_set("location").over(falling))
    lists = maxima.select("category", F.col("max_cutoff").alias("least"), reached.alias("locations")).dropDuplicates(["category", "least"])
    steps = maxima.groupBy("category").agg(F.collect_set("max_cutoff").alias("steps"))
    least = F.array_min(F.filter("steps", lambda step: step >= F.col("rank")))
    placed = requests.select("request_id", "category", "rank").join(steps, "category", "left").withColumn("least", least)
    return placed.join(lists, ["category", "least"], "left").select(
        "request_id", F.coalesce("locations", F.array().cast("array<string>")).alias("locations")
    )


def eligible_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: distinct offers and course codes its rank qualifies
    for in its category, before any wish filter.

    An offer qualifies when its largest cutoff reaches the rank, a code when
    its own cutoff does; both become "count of values >= rank" lookups."""
    courses = prepared(spark, data_dir)
    ranks = [c for c in courses.columns if c not in KEY_COLUMNS]
    largest = courses.groupBy(*OFFER_COLUMNS).agg(F.min("cet_code").alias("cet_code"), *[F.max(c).alias(c) for c in ranks])
    codes = long_cutoffs(courses).select("category", F.col("cutoff").alias("value"), F.lit(1).alias("codes"), F.lit(0).alias("offers"))
    offers = long_cutoffs(largest).select("category", F.col("cutoff").alias("value"), F.lit(0).alias("codes"), F.lit(1).alias("offers"))
    valid = _valid_requests(spark, data_dir).select(F.col("request_id").alias("query_id"), "category", "rank")
    counts = suffix_totals(codes.unionByName(offers), valid, ["category"], ["offers", "codes"])
    return counts.select(F.col("query_id").alias("request_id"), "offers", "codes")


def _epoch_day(ts: F.Column) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission day: requests, those over an hour late, those received
    before they were sent, and the largest delay in seconds."""
    reqs = rq.distinct_requests(read_rank_requests(spark, data_dir)).where(F.col("submitted_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1_000_000.0)
    return reqs.groupBy(_epoch_day(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(delay > 3600, 1)).alias("late"),
        F.count(F.when(delay < 0, 1)).alias("ahead"),
        F.max(delay).alias("max_delay_seconds"),
    )


def approx_sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions per submission day (HyperLogLog++,
    about 1% relative error), a mergeable sketch with no exact shuffle."""
    reqs = read_rank_requests(spark, data_dir).where(F.col("submitted_at").isNotNull())
    return reqs.groupBy(_epoch_day(F.col("submitted_at")).alias("day")).agg(
        F.approx_count_distinct("session_id", rsd=0.01).alias("sessions")
    )


def branch_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch wishes applicants type most, with distinct requests and
    sessions per normalized pattern."""
    reqs = rq.distinct_requests(read_rank_requests(spark, data_dir))
    pats = reqs.select("request_id", "session_id", rq.normalize_wish("branch_text").alias("branch_pattern"))
    return (
        pats.where(F.col("branch_pattern").isNotNull())
        .groupBy("branch_pattern")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("session_id").alias("sessions"))
    )


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: distinct requests, first and last submission, and how
    many of its requests were answered."""
    status = batch_answer(spark, data_dir).status.select("request_id", (F.col("status") == "ok").alias("ok"))
    reqs = rq.distinct_requests(read_rank_requests(spark, data_dir)).select("request_id", "session_id", "submitted_at")
    return (
        reqs.join(status, "request_id", "left")
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("submitted_at").alias("first_submitted"),
            F.max("submitted_at").alias("last_submitted"),
            F.count(F.when(F.col("ok"), 1)).alias("answered"),
        )
    )


def format_messages(results: DataFrame, requests: DataFrame) -> DataFrame:
    """One readable message per distinct request: a numbered line per
    recommended course, or a no-result line."""
    cutoff = F.bround(F.col("Cutoff_Rank"), 0).cast("bigint").cast("string")
    line = F.concat_ws(
        " | ",
        F.concat(F.col("position").cast("string"), F.lit(". "), F.col("college")),
        F.col("branch"),
        F.col("location"),
        F.col("cet_code"),
        cutoff,
    )
    # Rows come in order of courses, so names repeat and take little room in the shuffle.
    msgs = results.repartition("request_id").groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("ls"))
    msgs = msgs.select("request_id", F.array_join(F.transform("ls", lambda x: x["line"]), "\n").alias("message"))
    return (
        rq.distinct_requests(requests).select("request_id")
        .join(msgs, "request_id", "left")
        .select("request_id", F.coalesce(F.col("message"), F.lit(NO_RESULT_MESSAGE)).alias("message"))
    )


def format_recommendation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's recommendations rendered for the chat or menu."""
    return format_messages(batch_answer(spark, data_dir).results, read_rank_requests(spark, data_dir))


def request_rank_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of the ranks that valid requests send, per seat category. Each
    decile is a rank that occurs. Equal ranks are counted before they are put
    in order, so a popular category costs no more than its distinct ranks."""
    ranks = _valid_requests(spark, data_dir).groupBy("category", "rank").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("category")
    counted = ranks.withColumns({"upto": F.sum("n").over(whole.orderBy("rank")), "total": F.sum("n").over(whole)})
    deciles = counted.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(9))))
    reached = F.col("k") * F.col("total")
    return deciles.where((F.col("upto") * 10 >= reached) & ((F.col("upto") - F.col("n")) * 10 < reached)).select(
        "category", (F.col("k") / 10).alias("q"), "rank"
    )
