"""How document filters interact: what each removes, alone and after others.

All documents of a part are counted once by which filters they fail, as a
tensor with an axis of length two (pass, fail) for each filter. Whatever the
order in which filters run, what a step keeps or removes is a sum over this
tensor: filters that ran before are at "pass", the step's own is at "fail", and
later ones are free. So 120 orders of five filters cost no further pass over
the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PASS, FAIL, ALL = [1, 0], [0, 1], [1, 1]


@F.arrow_udf(StructType([StructField("total", LongType()), StructField("distinct", LongType())]))
def word_counts(texts: pa.Array) -> pa.Array:
    """Words between ASCII white space, and distinct ones, case-sensitive;
    zeros for null."""
    found = [text.as_buffer().to_pybytes().split() if text.is_valid else [] for text in texts]
    return pa.StructArray.from_arrays([pa.array([len(w) for w in found], pa.int64()), pa.array([len(set(w)) for w in found], pa.int64())], ["total", "distinct"])


def repeated_texts(docs: DataFrame, doc_id: str, digest: str, name: str) -> DataFrame:
    """Adds ``name``: whether a row with a smaller id has the same digest. Rows
    without an id aren't repeated, and rows with equal ids don't repeat each other.

    Each digest's smallest id is found first. Rows look themselves up by id and
    digest together, so a text with many copies doesn't meet in one task."""
    firsts = docs.groupBy(digest).agg(F.min(doc_id).alias(doc_id)).withColumn("_first", F.lit(True))
    return docs.join(firsts, [doc_id, digest], "left").withColumn(name, F.col("_first").isNull() & F.col(doc_id).isNotNull()).drop("_first")


def contract(tensors: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """For each tensor and each row of ``choices`` (pass, fail or all for every
    axis): the sum of the chosen entries."""
    axes = "abcdefghijklmnop"[: choices.shape[1]]
    return np.einsum(f"y{axes},{','.join('z' + a for a in axes)}->yz", tensors, *np.moveaxis(choices, 1, 0))


def interactions(rows: DataFrame, part: Column, fails: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """One row for each part, order of filters and step, zeros included.

    ``fails`` names boolean columns, one for each filter; null counts as
    passing. Null parts are one part. Columns: ``part``, ``filter_order`` (filter names
    joined), ``step`` (from 1), ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter, but removed before), ``unique_fails`` (failing no other filter),
    ``shapley`` (what its filter removes, summed over all orders), and for each of the
    boolean columns ``marks`` the removed rows that carry it, as ``<mark>_lost``. No rows,
    no parts.
    """
    fails, marks, size = list(fails), list(marks), len(fails)
    orders = list(permutations(range(size)))
    steps = [(order, step) for order in orders for step in range(size)]
    own = np.array([order[step] for order, step in steps])

    def chosen(before: list[int], here: list[int], after: list[int]) -> np.ndarray:
        places = [[order.index(axis) - step for axis in range(size)] for order, step in steps]
        return np.array([[before if p < 0 else after if p > 0 else here for p in row] for row in places])

    kept, removed, failing, unique = chosen(PASS, PASS, ALL), chosen(PASS, FAIL, ALL), chosen(ALL, FAIL, ALL), chosen(PASS, FAIL, PASS)
    names = pa.array(["".join(fails[axis] for axis in order) for order, _ in steps])
    numbers = pa.array([step + 1 for _, step in steps], pa.int32())
    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{mark}_lost" for mark in marks), "shapley"]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, cells in zip(batch["part"], batch["cells"].to_pylist()):
                tensors = np.zeros((1 + len(marks), 2**size), dtype=np.int64)
                for cell in cells:
                    tensors[:, cell["pattern"]] = cell["counts"]
                tensors = tensors.reshape(-1, *[2] * size)
                gone, counts = contract(tensors, removed), tensors[:1]
                by_filter = np.array([gone[0, own == axis].sum() for axis in range(size)])
                values = [contract(counts, kept)[0], gone[0], contract(counts, failing)[0] - gone[0], contract(counts, unique)[0], *gone[1:], by_filter[own]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(steps), pa.string()), names, numbers, *map(pa.array, values)], ["part", "filter_order", "step", *columns]
                )

    pattern = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * 2 ** (size - 1 - i) for i, f in enumerate(fails)), F.lit(0))
    counts = F.array(F.count("*"), *[F.count_if(F.col(mark)) for mark in marks])
    cells = rows.groupBy(part.cast("string").alias("part"), pattern.alias("pattern")).agg(counts.alias("counts"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("pattern", "counts")).alias("cells"))  # a cell for each pattern that occurs
    return parts.mapInArrow(expand, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in columns))
