"""Keeping the prepared cutoffs current as yearly sheets arrive.

The stored table keeps, per course code and rank column, the running sum
and count of parsed values, plus the list of merged years. Merging a year
adds that year's sums and counts (a full outer join on the four keys), so a
course code's mean over all merged years is exact without rereading earlier
years. Every merge also stores the prepared cutoffs, with medians over the new
means in the gaps, so readers find them complete after any year. A year
already merged is skipped, so re-merging is a no-op. Each merge writes a new
version folder and the newest complete version is the current table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators import prepare as prep
from rankwise.session import path_exists
from rankwise.sources.sheets import KEY_COLUMNS


def _year_sums(lines: DataFrame, rank_cols: Sequence[str]) -> DataFrame:
    clean = prep.clean_lines(lines, rank_cols).where(prep.reject_reason().isNull())
    aggs = []
    for c in rank_cols:
        aggs.append(F.sum(c).alias(f"{c}__sum"))
        aggs.append(F.count(c).alias(f"{c}__n"))
    return clean.groupBy(*KEY_COLUMNS).agg(*aggs)


def _versions(spark: SparkSession, store: str) -> list[int]:
    if not path_exists(spark, f"{store}/years"):
        return []
    years = spark.read.parquet(f"{store}/years")
    return sorted(r[0] for r in years.select("version").distinct().collect())


def merged_years(spark: SparkSession, store: str) -> list[str]:
    versions = _versions(spark, store)
    if not versions:
        return []
    years = spark.read.parquet(f"{store}/years").where(F.col("version") == versions[-1])
    return sorted(r[0] for r in years.select("year").collect())


def merge_year(spark: SparkSession, store: str, year: str, lines: DataFrame, rank_cols: Sequence[str]) -> bool:
    """Merge one year's raw lines into the store; returns False when the year
    was merged before (nothing changes)."""
    if year in merged_years(spark, store):
        return False
    versions = _versions(spark, store)
    new = _year_sums(lines, rank_cols)
    if versions:
        old = spark.read.parquet(f"{store}/sums/version={versions[-1]}")
        joined = old.alias("o").join(new.alias("n"), list(KEY_COLUMNS), "full_outer")
        cols = []
        for c in rank_cols:
            for part in ("sum", "n"):
                name = f"{c}__{part}"
                o, n = F.col(f"o.{name}"), F.col(f"n.{name}")
                zero = F.lit(0) if part == "n" else F.lit(None)
                merged = F.when(o.isNull(), n).when(n.isNull(), o).otherwise(o + n) if part == "sum" else F.coalesce(o, zero) + F.coalesce(n, zero)
                cols.append(merged.alias(name))
        new = joined.select(*KEY_COLUMNS, *cols)
    version = (versions[-1] + 1) if versions else 0
    new.write.mode("overwrite").parquet(f"{store}/sums/version={version}")
    filled(spark, store, version, rank_cols).write.mode("overwrite").parquet(f"{store}/cutoffs/version={version}")
    years = merged_years(spark, store) + [year]
    spark.createDataFrame([(y, version) for y in years], "year string, version int").write.mode("append").parquet(f"{store}/years")
    return True


def filled(spark: SparkSession, store: str, version: int, rank_cols: Sequence[str]) -> DataFrame:
    """Means from a version's sums and counts, gaps filled with exact column
    medians."""
    sums = spark.read.parquet(f"{store}/sums/version={version}")
    means = sums.select(
        *KEY_COLUMNS,
        *[F.when(F.col(f"{c}__n") > 0, F.col(f"{c}__sum") / F.col(f"{c}__n")).alias(c) for c in rank_cols],
    )
    return prep.impute_median(means, list(rank_cols))


def current_cutoffs(spark: SparkSession, store: str, rank_cols: Sequence[str]) -> DataFrame:
    """The prepared cutoffs over every merged year, as the last merge stored
    them."""
    stored = spark.read.parquet(f"{store}/cutoffs/version={_versions(spark, store)[-1]}")
    return stored.select(*KEY_COLUMNS, *rank_cols)
