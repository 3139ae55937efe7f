"""Recommending courses from the prepared cutoffs.

A cutoff is the worst rank admitted, so a rank qualifies for a course code
when the code's cutoff in the category is at least the rank, and a lower
cutoff is a more selective course. Results are ordered by the total order
(cutoff, college, branch, location, cet_code); each offer (college, branch,
location) is shown once, with its first row in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.similarity import similarity_score
from rankwise.functions.text import WHITESPACE, words
from rankwise.operators.requests import regex_compiles
from rankwise.sources.sheets import CATEGORY_CODES, KEY_COLUMNS, OFFER_COLUMNS, rank_column

RESULT_ORDER = ("cutoff", "college", "branch", "location", "cet_code")
TOP_K = 10


def category_column(category: str, codes: Sequence[str] = CATEGORY_CODES) -> str:
    if category not in codes:
        raise ValueError(f"unknown seat category: {category!r}")
    return rank_column(category)


def long_cutoffs(prepared: DataFrame, codes: Sequence[str] = CATEGORY_CODES) -> DataFrame:
    """One row per course code and category with a value:
    (category, cutoff, college, branch, location, cet_code). A single Expand
    over the wide table."""
    present = [c for c in codes if rank_column(c) in prepared.columns]
    wide = prepared.select(*KEY_COLUMNS, *[F.col(rank_column(c)).alias(c) for c in present])
    return (
        wide.unpivot(list(KEY_COLUMNS), present, "category", "cutoff")
        .where(F.col("cutoff").isNotNull())
        .select("category", "cutoff", *KEY_COLUMNS)
    )


def eligible_offers(prepared: DataFrame, category: str, rank: float) -> DataFrame:
    """Course-code rows the rank qualifies for (inclusive bound; a null
    cutoff never qualifies), with their cutoff in the category."""
    col = category_column(category)
    return prepared.where(F.col(col) >= F.lit(float(rank))).select(*KEY_COLUMNS, col)


def dedupe_offers(prepared: DataFrame, category: str) -> DataFrame:
    """One row per offer and cutoff value (null included) with the lowest
    course code: a partial aggregate, no sort."""
    col = category_column(category)
    return prepared.groupBy(*OFFER_COLUMNS, col).agg(F.min("cet_code").alias("cet_code")).select(*KEY_COLUMNS, col)


def best_per_offer(df: DataFrame, cutoff_col: str) -> DataFrame:
    """Each offer's most selective row: smallest cutoff, then smallest code."""
    best = df.groupBy(*OFFER_COLUMNS).agg(F.min(F.struct(F.col(cutoff_col).alias("c"), F.col("cet_code").alias("k"))).alias("b"))
    return best.select(*OFFER_COLUMNS, F.col("b.k").alias("cet_code"), F.col("b.c").alias(cutoff_col))


def filter_location(df: DataFrame, location: str) -> DataFrame:
    """Rows at exactly this location (case and every character count)."""
    return df.where(F.col("location") == F.lit(location))


def branch_pattern(wish: str) -> str:
    """A typed branch wish as a search pattern: lower-cased and stripped."""
    return wish.lower().strip(WHITESPACE)


def filter_branch(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose lower-cased branch contains a match of the pattern (a
    regular-expression search). A pattern that the search engine would refuse
    raises ValueError here, before any job starts on the rows."""
    if not df.sparkSession.range(1).select(regex_compiles(F.lit(pattern))).first()[0]:
        raise ValueError(f"invalid branch pattern {pattern!r}")
    if pattern == "":
        return df
    return df.where(F.regexp(F.lower(F.col("branch")), F.lit(pattern)))


def top_offers(df: DataFrame, cutoff_col: str, k: int = TOP_K) -> DataFrame:
    """The k most selective offers, one code each, numbered from 1.

    Deduplication happens after all filters, so the surviving code depends on
    the rank. The final ordering is a take-ordered over at most one row per
    offer.
    """
    best = best_per_offer(df, cutoff_col).withColumnRenamed(cutoff_col, "cutoff")
    top = best.orderBy(*RESULT_ORDER).limit(k)
    w = Window.orderBy(*RESULT_ORDER)
    return top.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        *OFFER_COLUMNS,
        F.col("cutoff").alias("Cutoff_Rank"),
        "cet_code",
    )


def choose_location(eligible: DataFrame, query: str) -> DataFrame:
    """The single location a wish settles on among the eligible rows'
    distinct locations: the one equal to the wish ignoring case, else the best
    similarity score (ties to the smallest name); none when all scores are 0.
    Returns at most one row with column ``location``."""
    q_words = words(F.lit(query))
    cands = (
        eligible.select("location").distinct()
        .withColumn("exact", F.lower(F.col("location")) == F.lit(query))
        .withColumn("score", similarity_score(q_words, words(F.col("location"))))
        .where(F.col("exact") | (F.col("score") > 0))
    )
    return cands.orderBy(F.col("exact").desc(), F.col("score").desc(), F.col("location")).limit(1).select("location")


def recommend(
    prepared: DataFrame,
    rank: float,
    category: str,
    branch: str | None = None,
    location: str | None = None,
    selected_location: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """The k most selective courses one applicant qualifies for.

    ``branch`` and ``location`` are typed wishes: None, empty or 'skip' in
    any case turn the filter off. A location wish settles on one eligible
    location (see ``choose_location``); ``selected_location`` overrides that
    choice when given and must exactly equal an eligible location. An empty
    result is an empty DataFrame.
    """
    col = category_column(category)
    rows = prepared.where(F.col(col) >= F.lit(float(rank))).select(*KEY_COLUMNS, F.col(col).alias("cutoff"))
    if location is not None and location != "" and location.lower() != "skip":
        if selected_location is not None:
            chosen = rows.select("location").where(F.col("location") == F.lit(selected_location)).distinct()
        else:
            chosen = choose_location(rows, location.lower().strip(WHITESPACE))
        rows = rows.join(F.broadcast(chosen), "location", "left_semi")
    if branch is not None and branch != "" and branch.lower() != "skip":
        rows = filter_branch(rows, branch_pattern(branch))
    return top_offers(rows, "cutoff", k).select(F.lit(0).cast("bigint").alias("request_id"), "*")


def top_courses_by_category(prepared: DataFrame, k: int = TOP_K, codes: Sequence[str] = CATEGORY_CODES) -> DataFrame:
    """For every category, its k most selective offers overall.

    Best row per (category, offer) is an aggregate; the per-category top k is
    a ranking window whose filter Spark turns into a partial per-partition
    limit before the shuffle, so each category's task receives only k rows
    from every input partition.
    """
    long = long_cutoffs(prepared, codes)
    best = long.groupBy("category", *OFFER_COLUMNS).agg(
        F.min(F.struct(F.col("cutoff").alias("c"), F.col("cet_code").alias("k"))).alias("b")
    ).select("category", *OFFER_COLUMNS, F.col("b.c").alias("cutoff"), F.col("b.k").alias("cet_code"))
    w = Window.partitionBy("category").orderBy(*RESULT_ORDER)
    return (
        best.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= k)
        .select("category", "position", *OFFER_COLUMNS, F.col("cutoff").alias("Cutoff_Rank"), "cet_code")
    )
