"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.session import materialize


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` for every linked node but the roots themselves; the
    root is the smallest node of the component. Nodes are whole numbers; null
    ends and links from a node to itself are ignored.

    Every node hangs its larger neighbours, then its smaller ones, on the
    smallest neighbour that it knows, until nothing changes: the number of
    rounds grows with the logarithm of a chain's length, and links never
    multiply.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    now = materialize(links.filter(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("root")).distinct())
    state = _state(now)
    while True:
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        hung = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        lower = hung.join(least, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        now = materialize(lower.union(least).distinct())
        before, state = state, _state(now)
        if state == before:
            return now
