"""Readers for the cutoff sheets, the category list and the request log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.session import path_exists

# The 24 seat-category codes an exam authority publishes ranks for, in the
# order its sheets list them. A sheet column holds ranks when its upper-cased
# name contains one of these tokens.
CATEGORY_CODES = (
    "1G", "1K", "1R", "2AG", "2AK", "2AR", "2BG", "2BK", "2BR",
    "3AG", "3AK", "3AR", "3BG", "3BK", "3BR", "GM", "GMK", "GMR",
    "SCG", "SCK", "SCR", "STG", "STK", "STR",
)

# Columns that identify a course code row; every other column is either a
# rank column or dropped.
KEY_COLUMNS = ("college", "branch", "location", "cet_code")
OFFER_COLUMNS = ("college", "branch", "location")


def rank_column(code: str) -> str:
    """Name of the sheet column holding the ranks of a category code."""
    return "cutoff_" + code.lower()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, keeping names and order."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that was planned into fewer splits than the
    cluster has task slots (a small file of one row group), so the per-row
    work after it runs in parallel. A large table already arrives in many
    splits and is returned as it is."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_cutoff_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """All yearly sheet lines, stacked, every column as text.

    The stacked table already carries each line's ``year``.
    """
    return spread(as_text(spark.read.parquet(table_path(data_dir, "cutoff_sheet"))))


# How cells are kept apart in comma-separated sheets: a quote within quotes is
# doubled, cells may hold line breaks and outer blanks, and an empty cell is null
# unless it is quoted.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_yearly_sheets(
    spark: SparkSession,
    sheets: Mapping[str, str],
    fmt: str = "csv",
    columns: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read the sheet registered for each year and stack them.

    Each sheet is read on its own with an all-text schema (no inference), so
    a column that moves between years is still matched by name, a column
    missing from a year is null for its lines, and every line is tagged with
    its year. ``columns`` are there even if no sheet has them. A registered
    sheet that doesn't exist raises FileNotFoundError; it is never skipped.
    """
    if not sheets:
        raise ValueError("no sheets given")
    if missing := [f"{year}: {path}" for year, path in sheets.items() if not path_exists(spark, path)]:
        raise FileNotFoundError(f"no sheet for {', '.join(missing)}")
    # Cells without anything between commas read as this mark, which no one
    # types, and so as null; quoted ones read as empty text.
    opts = CSV_OPTIONS | {"inferSchema": "false", "nullValue": "\0"} | options
    frames = []
    for year, path in sheets.items():
        df = as_text(spark.read.format(fmt).options(**opts).load(path))
        frames.append(df.withColumn("year", F.lit(str(year))))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    stacked = stacked.withColumns({c: F.lit(None).cast("string") for c in columns if c not in stacked.columns})
    return stacked.select("year", *columns, *[c for c in stacked.columns if c != "year" and c not in columns])


def read_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seat categories: code, seat_group, quota, list_order."""
    return spark.read.parquet(table_path(data_dir, "category_codes"))


def read_rank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant requests as received, redelivered copies included."""
    return spread(spark.read.parquet(table_path(data_dir, "rank_requests")))
