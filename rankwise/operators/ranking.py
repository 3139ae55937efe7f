"""Exact "how many values are at least my rank" lookups for many queries.

Values are bucketed by ``floor(value / width)``; every aligned power-of-two
range of buckets carries its weight totals. A query adds (a) the values of
its own bucket that are >= its rank and (b) the totals of the right siblings
along its bucket's path to the root, which together tile everything above
its bucket. The work per query is bounded by one bucket's distinct values
plus log2(range) lookups, and no task ever sees all values of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import materialize

BUCKET_WIDTH = 8.0  # a query meets every distinct value of its bucket, so buckets are narrow


def _bucket(c, width: float):
    return F.greatest(F.floor(c / F.lit(width)), F.lit(0)).cast("bigint")


def suffix_totals(
    values: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    width: float = BUCKET_WIDTH,
) -> DataFrame:
    """For each query (query_id, *keys, rank): the sum of every weight column
    over values rows (*keys, value, *weights) with the same keys and
    value >= rank. Queries without any such value get 0."""
    keys, weights = list(keys), list(weights)
    vals = materialize(
        values.groupBy(*keys, "value").agg(*[F.sum(w).alias(w) for w in weights]).withColumn("u", _bucket(F.col("value"), width))
    )
    top_bucket = vals.agg(F.max("u")).first()[0]
    levels = max(1, int(top_bucket or 0).bit_length())
    top = (1 << levels) - 1

    buckets = vals.groupBy(*keys, "u").agg(*[F.sum(w).alias(w) for w in weights])
    blocks = (
        buckets.select(*keys, "u", *weights, F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
        .withColumn("block", F.expr("shiftright(u, level)"))
        .groupBy(*keys, "level", "block")
        .agg(*[F.sum(w).alias(w) for w in weights])
    )
    q = queries.select("query_id", *keys, "rank").withColumn("u", F.least(_bucket(F.col("rank"), width), F.lit(top)))
    own = (
        q.join(vals, [*keys, "u"])
        .where(F.col("value") >= F.col("rank"))
        .select("query_id", *weights)
    )
    steps = (
        q.select("query_id", *keys, "u", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
        .withColumn("node", F.expr("shiftright(u, level)"))
        .where(F.col("node") % 2 == 0)
        .select("query_id", *keys, "level", (F.col("node") + 1).alias("block"))
    )
    above = steps.join(blocks, [*keys, "level", "block"]).select("query_id", *weights)
    sums = own.unionByName(above).groupBy("query_id").agg(*[F.sum(w).alias(w) for w in weights])
    return (
        q.select("query_id")
        .join(sums, "query_id", "left")
        .select("query_id", *[F.coalesce(F.col(w), F.lit(0)).cast("bigint").alias(w) for w in weights])
    )


def number_in_order(df: DataFrame, column: str, name: str) -> DataFrame:
    """Adds ``name``: the row's place, from 0, when rows are sorted by
    ``column``. Rows are sorted over all partitions, and each partition starts
    where the ones before it end; only partition sizes meet in one task."""
    rows = df.repartitionByRange(column).sortWithinPartitions(column).withColumn("_row", F.monotonically_increasing_id())
    placed = materialize(rows).withColumn("_part", F.shiftright("_row", 33))  # the partition stands above 33 bits
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(starts, "_part").withColumn(name, place).select(*df.columns, name)
