"""Exact search for the largest inner products.

Vectors are sorted by falling length (norm) and cut into blocks; queries are
cut into blocks too, and Spark deals out pairs of blocks. A shared rotation,
from the eigenvectors of all vectors' second moments, moves most of each
vector's length into its first components. So the product of the first few
components, plus the product of the remaining lengths (Cauchy-Schwarz), bounds
the whole product closely. Only vectors whose bound reaches a query's score to
beat are multiplied in full, with whole numbers, and a block that is too short
for all queries of another block is never paired with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import materialize

BLOCK = 2048  # vectors or queries packed into one row
CHUNK = 128  # vectors that a query block is compared with at once
SLACK = 1e-6  # relative room for rounding in bounds
BLOCKS = "top double, least double, ids binary, parts binary, beat binary"
LIST = pa.list_(pa.int64())


def whole_numbers(vector: Column | str, scale: int) -> Column:
    """Each component x as floor(scale * x) in double precision; null for a
    vector that is null or holds a null, NaN or infinite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    lengths = np.asarray(lists.value_lengths())
    rows = np.zeros((len(lists), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal matrix whose first columns hold the most length. Tasks send
    sums of products: ``width`` squared numbers, however many vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch["vector"], width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], ["at", "total"])

    sums = vectors.select("vector").mapInArrow(moments, "at bigint, total double").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.zeros(width**2)
    for row in sums.collect():
        total[row["at"]] = row["total"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of each row number, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    first = np.searchsorted(rows[order], rows[order])
    return order[np.arange(len(order)) - first < k]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of paired rows, as long as they fit 64 bits."""
    return np.concatenate([np.empty(0, np.int64), *(np.einsum("ij,ij->i", a[i : i + 65536], b[i : i + 65536]) for i in range(0, len(a), 65536))])


class Rotated:
    """A block of vectors with rotated first components and remaining lengths."""

    def __init__(self, ids: bytes, parts: bytes, width: int, turn: np.ndarray):
        self.ids = np.frombuffer(ids, dtype=np.int64)
        self.parts = np.frombuffer(parts, dtype=np.int64).reshape(-1, width)
        turned = self.parts @ turn
        self.head = turned[:, : max(1, width // 4)]
        self.rest = np.linalg.norm(turned[:, max(1, width // 4) :], axis=1)
        self.norm = np.linalg.norm(turned, axis=1)


def search(queries: Rotated, vectors: Rotated, beat: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's k best in one block.
    ``beat``: score that each query's results reach at least."""
    beat, found = beat.copy(), (np.empty(0, np.int64),) * 3  # query row, vector id, score
    for at in range(0, len(vectors.ids), CHUNK):
        part = slice(at, at + CHUNK)
        if (queries.norm * vectors.norm[at] * (1 + SLACK) < beat).all():
            break  # all later vectors are shorter still
        bound = queries.head @ vectors.head[part].T + np.outer(queries.rest, vectors.rest[part])
        bound += SLACK * (1 + np.outer(queries.norm, vectors.norm[part]))
        rows, columns = np.nonzero((bound >= beat[:, None]) & (queries.ids[:, None] != vectors.ids[part]))
        scores = products(queries.parts[rows], vectors.parts[part][columns])
        found = tuple(map(np.concatenate, zip(found, (rows, vectors.ids[part][columns], scores))))
        kept = best(*found, k)
        found = tuple(x[kept] for x in found)
        full = np.flatnonzero(np.arange(len(kept)) - np.searchsorted(found[0], found[0]) == k - 1)
        beat[found[0][full]] = np.maximum(beat[found[0][full]], found[2][full])
    return queries.ids[found[0]], found[1], found[2]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each row
    where ``is_query`` holds, the k other vectors with the highest inner
    product, ties to the smaller id; all of them if there are fewer.

    ``vector`` holds whole numbers as ``array<bigint>``. Rows with a null id or
    vector take no part; a shorter vector counts as ending in zeros; repeated
    rows each count, but never for a query of their own id.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = materialize(
        vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .dropna()
        .withColumn("length", F.sqrt(length))
    )
    width = max(1, usable.agg(F.max(F.size("vector"))).first()[0] or 1)
    turn = rotation(usable, width)
    longest = usable.orderBy(F.desc("length"), "vec_id").limit(BLOCK).select("vec_id", "vector").toArrow().combine_chunks()
    seed_ids, seeds = np.asarray(longest["vec_id"]), matrix(pa.concat_arrays(longest["vector"].chunks or [pa.array([], LIST)]), width)

    def to_beat(ids: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """The k-th highest score among the longest vectors of all."""
        if len(seeds) <= k:
            return np.full(len(ids), -np.inf)
        scores = np.where(ids[:, None] == seed_ids, -np.inf, parts.astype(float) @ seeds.T)
        last = np.partition(scores, -k, axis=1)[:, -k]
        return last - SLACK * np.abs(last, where=np.isfinite(last), out=np.zeros(len(last)))

    def pack(asking: bool):
        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), BLOCK):
                    rows = batch.slice(at, BLOCK)
                    ids, parts = np.asarray(rows["vec_id"]), matrix(rows["vector"], width)
                    beat = to_beat(ids, parts) if asking else np.zeros(1)
                    values = np.asarray(rows["length"]).max(), beat.min(), ids.tobytes(), parts.tobytes(), beat.tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["top", "least", "ids", "parts", "beat"])

        return packed

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                ids, parts, beat, other_ids, other_parts = (batch[c][pair].as_py() for c in ("ids", "parts", "beat", "v_ids", "v_parts"))
                queries, others = Rotated(ids, parts, width, turn), Rotated(other_ids, other_parts, width, turn)
                found = search(queries, others, np.frombuffer(beat), k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    queries, falling = usable.filter("asks"), (F.desc("length"), "vec_id")
    n_blocks = queries.count() // BLOCK + 1
    query_blocks = queries.repartition(n_blocks).mapInArrow(pack(True), BLOCKS)
    blocks = usable.repartitionByRange(*falling).sortWithinPartitions(*falling).mapInArrow(pack(False), BLOCKS)
    # A grid of cells: a block of queries goes to all cells of its row, a block of vectors to all of its column.
    cells = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    height = min(n_blocks, math.isqrt(cells))
    breadth = cells // height
    line = lambda ids, lines: F.pmod(F.xxhash64(ids), F.lit(lines)).cast("int")
    steps = lambda lines: F.explode(F.sequence(F.lit(0), F.lit(lines - 1)))
    query_blocks = query_blocks.select("*", steps(breadth).alias("x")).withColumn("cell", line("ids", height) * breadth + F.col("x"))
    blocks = blocks.select(F.col("top").alias("v_top"), F.col("ids").alias("v_ids"), F.col("parts").alias("v_parts"), steps(height).alias("y"))
    blocks = blocks.withColumn("v_cell", F.col("y") * breadth + line("v_ids", breadth))
    reaches = F.col("top") * F.col("v_top") * (1 + SLACK) >= F.col("least")
    pairs = query_blocks.join(blocks, (F.col("cell") == F.col("v_cell")) & reaches)
    found = pairs.select("ids", "parts", "beat", "v_ids", "v_parts").mapInArrow(match, "query_id bigint, vec_id bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
