"""Faults of sheet lines that other lines of the same course code give away:
names left out, and cutoffs that look mistyped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.functions.text import parse_cutoff, strip_ws
from rankwise.sources.sheets import CATEGORY_CODES, OFFER_COLUMNS, rank_column

MISTYPED = 5  # times too large or too small, as when a digit is lost or added


def _filled(column: str) -> F.Column:
    """The text without surrounding white space; null if nothing is left."""
    return F.when(strip_ws(column) != "", strip_ws(column))


def missing_names(raw: DataFrame) -> DataFrame:
    """Where lines with a course code lack their college, branch or location, and
    what the code's other lines say: (year, cet_code, column_name, lines,
    candidates, value). ``candidates`` counts the distinct names over all years;
    ``value`` is the name if there is just one."""
    named = raw.where(_filled("cet_code").isNotNull()).select("year", "cet_code", *[_filled(c).alias(c) for c in OFFER_COLUMNS])
    cells = named.unpivot(["year", "cet_code"], list(OFFER_COLUMNS), "column_name", "value")
    counts = cells.groupBy("year", "cet_code", "column_name", "value").agg(F.count(F.lit(1)).alias("lines"))
    gaps = counts.where(F.col("value").isNull()).drop("value")
    names = counts.where(F.col("value").isNotNull()).groupBy("cet_code", "column_name").agg(
        F.countDistinct("value").alias("candidates"), F.min("value").alias("value")
    )
    return gaps.join(names, ["cet_code", "column_name"], "left").select(
        "year", "cet_code", "column_name", "lines",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("value")).alias("value"),
    )


def repair_lines(raw: DataFrame, missing: DataFrame) -> DataFrame:
    """All lines, with the missing names that ``missing`` knows filled in.

    Only lines with a gap and a code are looked up; the others, which are nearly
    all, aren't shuffled."""
    fills = missing.where(F.col("value").isNotNull()).groupBy("cet_code").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_{c}") for c in OFFER_COLUMNS]
    )
    gap = F.lit(False)
    for column in OFFER_COLUMNS:
        gap = gap | _filled(column).isNull()
    broken = gap & _filled("cet_code").isNotNull()
    mended = raw.where(broken).join(fills, "cet_code", "left").withColumns(
        {c: F.when(_filled(c).isNull(), F.coalesce(F.col(f"_{c}"), F.col(c))).otherwise(F.col(c)) for c in OFFER_COLUMNS}
    )
    return raw.where(~broken).unionByName(mended.select(raw.columns))


def suspect_cutoffs(raw: DataFrame) -> DataFrame:
    """Cutoffs over five times above or below what the course's other years make
    expect: (year, cet_code, category, value, expected, lines).

    ``expected`` is the exact median of the course's cells of the category in all
    other years, of which there must be two at least. Only courses whose largest
    cutoff is over five times their smallest are looked at closer, so the cells of
    all others are neither laid out one by one nor shuffled."""
    codes = [code for code in CATEGORY_CODES if rank_column(code) in raw.columns]
    cells = raw.where(F.col("cet_code").isNotNull()).select("year", "cet_code", *[parse_cutoff(rank_column(code)).alias(code) for code in codes])
    wide = [F.when((F.max(code) > MISTYPED * F.min(code)) | (F.min(code) < 0), F.lit(code)) for code in codes]
    uneven = cells.groupBy("cet_code").agg(F.array_compact(F.array(*wide)).alias("uneven")).where(F.size("uneven") > 0)
    values = (
        cells.join(uneven, "cet_code").unpivot(["year", "cet_code", "uneven"], codes, "category", "value")
        .where(F.col("value").isNotNull() & F.array_contains("uneven", F.col("category")))
        .groupBy("cet_code", "category", "year", "value").agg(F.count(F.lit(1)).alias("lines"))
    )
    course = ["cet_code", "category"]
    doubtful = values.groupBy(*course).agg(F.collect_set("year").alias("years")).where(F.size("years") > 2)
    judged = values.join(doubtful.select(*course, "years"), course)
    expected = (
        judged.select(*course, "value", "lines", F.explode(F.array_remove("years", F.col("year"))).alias("year"))
        .groupBy(*course, "year").agg(F.expr("percentile(value, 0.5, lines)").alias("expected"))
    )
    off = (MISTYPED * F.col("value") < F.col("expected")) | (F.col("value") > MISTYPED * F.col("expected"))
    return judged.drop("years").join(expected, [*course, "year"]).where(off).select("year", *course, "value", "expected", "lines")
