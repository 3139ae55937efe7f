"""Exact order statistics and histograms that stay distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.operators.ranking import suffix_totals


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for
    an even count; null when the group has no value): (*keys, median).

    Values are first counted per (group, value) with a partial aggregate; the
    running count then walks each group's distinct values only.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*keys)
    ranked = (
        counts.withColumn("cum", F.sum("cnt").over(w))
        .withColumn("n", F.sum("cnt").over(wall))
        .withColumn("prev", F.col("cum") - F.col("cnt"))
    )
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    mids = ranked.groupBy(*keys).agg(
        F.max(F.when((F.col("prev") < lo_pos) & (lo_pos <= F.col("cum")), F.col("value"))).alias("lo"),
        F.max(F.when((F.col("prev") < hi_pos) & (hi_pos <= F.col("cum")), F.col("value"))).alias("hi"),
    )
    groups = df.select(*keys).distinct()
    return groups.join(mids, keys, "left").select(*keys, ((F.col("lo") + F.col("hi")) / 2).alias("median"))


def dense_rank_values(df: DataFrame, value: str) -> DataFrame:
    """Dense rank (1 = smallest) of every distinct non-null value, without a
    single-partition window: the rank of v is the number of distinct values
    <= v, counted as values >= v after reflecting them around the maximum.
    Returns (value, dense_rank)."""
    distinct = df.where(F.col(value).isNotNull()).select(F.col(value).alias("v")).distinct()
    top = distinct.agg(F.max("v")).first()[0]
    if top is None:
        return distinct.select(F.col("v").alias("value"), F.lit(None).cast("bigint").alias("dense_rank"))
    reflected = distinct.select(F.lit(0).alias("g"), (F.lit(top) - F.col("v")).alias("value"), F.lit(1).alias("w"))
    queries = distinct.select(F.col("v").alias("query_id"), F.lit(0).alias("g"), (F.lit(top) - F.col("v")).alias("rank"))
    ranks = suffix_totals(reflected, queries, ["g"], ["w"])
    return ranks.select(F.col("query_id").alias("value"), F.col("w").alias("dense_rank"))


def equal_width_histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int = 50) -> DataFrame:
    """Histogram of ``value`` per group in ``bins`` equal-width bins spanning
    the group's own min..max, the last bin closed; a constant group puts every
    value in bin 0. Every bin appears, empty ones with rows 0.
    Returns (*keys, bin, lower, upper, rows)."""
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("x"))
    bounds = vals.groupBy(*keys).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    span = F.col("hi") - F.col("lo")
    b = F.when(span == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("x") - F.col("lo")) * bins / span), F.lit(bins - 1)))
    joined = vals.join(F.broadcast(bounds), keys) if keys else vals.crossJoin(F.broadcast(bounds))
    counts = joined.groupBy(*keys, b.cast("bigint").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = bounds.crossJoin(F.broadcast(df.sparkSession.range(bins).withColumnRenamed("id", "bin")))
    return (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            F.col("bin").cast("bigint").alias("bin"),
            (F.col("lo") + F.col("bin") * span / bins).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * span / bins).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )
