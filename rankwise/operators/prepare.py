"""Preparing the cutoffs table from raw sheet lines.

raw lines -> detect rank columns -> parse cells, clean text -> drop lines
without college or code -> mean per course code -> fill gaps with medians.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.text import clean_offer_text, parse_cutoff
from rankwise.sources.sheets import CATEGORY_CODES, KEY_COLUMNS


def detect_rank_columns(columns: Sequence[str], codes: Sequence[str] = CATEGORY_CODES) -> list[str]:
    """Columns whose upper-cased name contains a category code, in table
    order. Matching is by substring, so a text column such as ``district``
    (which contains ``STR``) is detected too; it parses to nulls."""
    return [c for c in columns if any(code in c.upper() for code in codes)]


def output_rank_order(rank_cols: Sequence[str]) -> list[str]:
    """Category columns first (``cutoff_*``, in table order), then any other
    detected column."""
    first = [c for c in rank_cols if c.startswith("cutoff_")]
    return first + [c for c in rank_cols if c not in first]


def parse_rank_columns(df: DataFrame, rank_cols: Sequence[str]) -> DataFrame:
    """Every rank cell parsed to a double; junk becomes null."""
    return df.withColumns({c: parse_cutoff(c) for c in rank_cols})


def clean_categoricals(df: DataFrame, cols: Sequence[str] = ("branch", "location")) -> DataFrame:
    """Null or empty branch and location become 'Not Specified', then
    surrounding white space is stripped. ``college`` is kept as printed."""
    return df.withColumns({c: clean_offer_text(c) for c in cols})


def reject_reason() -> F.Column:
    """Why a line cannot be averaged: no college, else no course code."""
    return (
        F.when(F.col("college").isNull(), F.lit("no_college"))
        .when(F.col("cet_code").isNull(), F.lit("no_code"))
    )


def clean_lines(raw: DataFrame, rank_cols: Sequence[str] | None = None) -> DataFrame:
    """Parsed and cleaned sheet lines (rejected lines still included)."""
    rank_cols = list(rank_cols) if rank_cols is not None else detect_rank_columns(raw.columns)
    keep = ["year", *KEY_COLUMNS, *rank_cols] if "year" in raw.columns else [*KEY_COLUMNS, *rank_cols]
    return clean_categoricals(parse_rank_columns(raw.select(*keep), rank_cols))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """The quarantine: lines dropped before averaging, with their reason."""
    return raw.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def average_cutoffs(raw: DataFrame, rank_cols: Sequence[str] | None = None) -> DataFrame:
    """Mean of every rank column per course code, before any gap filling.

    Lines lacking a college or a code are dropped; the mean skips nulls and
    runs over lines, so a repeated line counts each time. The aggregation is
    a hash aggregate with a map-side partial step, shuffling on the four keys.
    """
    rank_cols = list(rank_cols) if rank_cols is not None else detect_rank_columns(raw.columns)
    lines = clean_lines(raw, rank_cols).where(reject_reason().isNull())
    ordered = output_rank_order(rank_cols)
    return lines.groupBy(*KEY_COLUMNS).agg(*[F.avg(c).alias(c) for c in ordered])


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact median of each column (mean of the two middle values for an even
    count) and how many nulls it would fill.

    Computed as an order statistic over distinct values: the table is
    unpivoted, values are counted per (column, value) with a partial
    aggregate, and a running count over each column's distinct values finds
    the middle. No task ever holds raw rows, only one column's distinct
    values. One row per column: column_name, median, filled.
    """
    cols = list(cols)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("column_name")
    ranked = (
        counts.where(F.col("value").isNotNull())
        .withColumn("cum", F.sum("cnt").over(w))
        .withColumn("n", F.sum("cnt").over(wall))
        .withColumn("prev", F.col("cum") - F.col("cnt"))
        .withColumn("lo_pos", F.floor((F.col("n") + 1) / 2))
        .withColumn("hi_pos", F.floor(F.col("n") / 2) + 1)
    )
    mids = ranked.groupBy("column_name").agg(
        F.max(F.when((F.col("prev") < F.col("lo_pos")) & (F.col("lo_pos") <= F.col("cum")), F.col("value"))).alias("lo"),
        F.max(F.when((F.col("prev") < F.col("hi_pos")) & (F.col("hi_pos") <= F.col("cum")), F.col("value"))).alias("hi"),
    )
    nulls = counts.where(F.col("value").isNull()).select("column_name", F.col("cnt").alias("nulls"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(mids, "column_name", "left")
        .join(nulls, "column_name", "left")
        .select(
            "column_name",
            ((F.col("lo") + F.col("hi")) / 2).alias("median"),
            F.when(F.col("lo").isNotNull(), F.coalesce(F.col("nulls"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("filled"),
        )
    )


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its exact median; an all-null column
    stays null. The medians form a single row, broadcast to every task."""
    cols = list(cols)
    medians = column_medians(df, cols)
    one_row = medians.groupBy().agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(f"__median_{i}") for i, c in enumerate(cols)]
    )
    filled = df.crossJoin(F.broadcast(one_row))
    return filled.select(
        *[F.col(c) for c in df.columns if c not in cols],
        *[F.coalesce(F.col(c), F.col(f"__median_{i}")).alias(c) for i, c in enumerate(cols)],
    ).select(*df.columns)


def prepare_cutoffs(raw: DataFrame, rank_cols: Sequence[str] | None = None) -> DataFrame:
    """The cleaned cutoffs table: one row per (college, branch, location,
    cet_code) with the mean of every rank column, gaps filled by medians."""
    rank_cols = list(rank_cols) if rank_cols is not None else detect_rank_columns(raw.columns)
    averaged = average_cutoffs(raw, rank_cols)
    return impute_median(averaged, output_rank_order(rank_cols))
