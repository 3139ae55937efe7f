"""Applicant requests: deduplication, parsing, validation and wishes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.functions.text import normalize_wish, parse_rank


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id. Redelivered copies are identical rows, so
    keeping any copy is exact."""
    return requests.dropDuplicates(["request_id"])


def regex_compiles(pattern: F.Column) -> F.Column:
    """True when the JVM regular-expression engine (the one that later runs
    the search) accepts the pattern; evaluated without failing the job."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return compiled.isNotNull()


def parse_requests(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct requests with their parsed fields and a validation status.

    Adds: rank (double or null), category (the typed text when it is exactly
    a known code, else null), branch_pattern and location_query (null = no
    filter), pattern_ok, and ``invalid`` = the first failing check among
    invalid_category, invalid_rank, invalid_pattern (null when valid).
    The code list is fixed and tiny, so it is broadcast.
    """
    known = F.broadcast(codes.select(F.col("code").alias("__code")).distinct())
    req = distinct_requests(requests)
    parsed = (
        req.join(known, req["category_text"] == known["__code"], "left")
        .withColumn("category", F.col("__code"))
        .drop("__code")
        .withColumn("rank", parse_rank("rank_text"))
        .withColumn("branch_pattern", normalize_wish("branch_text"))
        .withColumn("location_query", normalize_wish("location_text"))
        .withColumn("pattern_ok", F.col("branch_pattern").isNull() | regex_compiles(F.col("branch_pattern")))
    )
    return parsed.withColumn(
        "invalid",
        F.when(F.col("category").isNull(), F.lit("invalid_category"))
        .when(F.col("rank").isNull(), F.lit("invalid_rank"))
        .when(~F.col("pattern_ok"), F.lit("invalid_pattern")),
    )


def validate_requests(requests: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into (valid, quarantined).

    Quarantined rows carry request_id, reason ('invalid_category' or
    'invalid_rank') and the texts as received. Valid rows pass on unchanged
    (one per request_id).
    """
    parsed = parse_requests(requests, codes)
    reason = F.when(F.col("category").isNull(), F.lit("invalid_category")).when(F.col("rank").isNull(), F.lit("invalid_rank"))
    flagged = parsed.withColumn("reason", reason)
    quarantined = flagged.where(F.col("reason").isNotNull()).select("request_id", "reason", "rank_text", "category_text")
    valid = flagged.where(F.col("reason").isNull()).select(*requests.columns)
    return valid, quarantined


def normalize_preferences(requests: DataFrame) -> DataFrame:
    """Per distinct request: branch_pattern and location_query, null meaning
    no filter."""
    return distinct_requests(requests).select(
        "request_id",
        normalize_wish("branch_text").alias("branch_pattern"),
        normalize_wish("location_text").alias("location_query"),
    )
