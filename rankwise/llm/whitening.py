"""Whitening of embeddings by their leading principal directions.

The directions are eigenvectors of the covariance matrix, which is never
formed: Spark multiplies it with a few vectors at a time, by centring every
embedding and adding up its share. The driver holds only ``dims`` times a few
dozen numbers. Directions are found by the Jacobi-Davidson method: the best
ones within a search space are tested, those at rounding error are locked, and
the space grows by corrections for the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.session import new_path, stored

BLOCK_BYTES = 1 << 20  # embeddings packed into one row
LARGEST = 1 << 30  # entries beyond it would overflow exact sums
INNER_STEPS = 4  # products spent on each round of corrections

Product = Callable[[np.ndarray], np.ndarray]


def divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, and 0 where b is 0."""
    return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b != 0)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right`` for all columns side by
    side, each with the smallest residual that ``steps`` products allow."""
    size = np.linalg.norm(right, axis=0)
    v, v_old = divided(right, size), np.zeros_like(right)
    w, w_old, found = (np.zeros_like(right) for _ in range(3))
    cos, cos_old, sin, sin_old = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    off, left = np.zeros_like(size), size
    for _ in range(steps):
        image = product(v)
        diagonal = np.sum(v * image, axis=0)
        image = image - diagonal * v - off * v_old
        off_next = np.linalg.norm(image, axis=0)
        turned = cos * diagonal - cos_old * sin * off
        pivot = np.hypot(turned, off_next)
        w, w_old = divided(v - sin_old * off * w_old - (sin * diagonal + cos_old * cos * off) * w, pivot), w
        cos, cos_old, sin, sin_old = divided(turned, pivot), cos, divided(off_next, pivot), sin
        found += cos * left * w
        left = -sin * left
        v, v_old, off = divided(image, off_next), v, off_next
    return found


def outside(block: np.ndarray, *spaces: np.ndarray) -> np.ndarray:
    """The part of each column that is orthogonal to all ``spaces``."""
    for _ in range(2):  # once more, as the first pass leaves rounding errors
        for space in spaces:
            block = block - space @ (space.T @ block)
    return block


def leading_pairs(product: Product, dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors
    as columns, of the symmetric matrix that ``product`` multiplies with.
    Residuals end within rounding error of the largest eigenvalue."""
    random = np.random.default_rng(0)
    space = np.linalg.qr(random.standard_normal((dims, min(dims, 2 * wanted))))[0]
    image, locked, largest = product(space), np.empty((dims, 0)), 0.0
    while locked.shape[1] < wanted:
        values, turn = np.linalg.eigh(space.T @ image)
        values, space, image = values[::-1], space @ turn[:, ::-1], image @ turn[:, ::-1]
        largest = max(largest, values[0])
        asked = min(wanted - locked.shape[1], space.shape[1])
        residuals = outside(image[:, :asked] - space[:, :asked] * values[:asked], locked)
        good = np.linalg.norm(residuals, axis=0) <= max(dims, 100) * np.finfo(float).eps * largest
        searched = locked.shape[1] + space.shape[1] == dims  # nothing is left outside the space
        done = asked if searched or good.all() else int(np.argmin(good))
        locked, space, image = np.hstack([locked, space[:, :done]]), space[:, done:], image[:, done:]
        if done == asked:
            continue
        targets, shifts = space[:, : asked - done], values[done:asked]

        def shifted(block: np.ndarray) -> np.ndarray:
            block = outside(block, locked, targets)
            return outside(product(block) - block * shifts, locked, targets)

        corrections = minres(shifted, -residuals[:, done:], INNER_STEPS)
        space, image = space[:, : 4 * wanted], image[:, : 4 * wanted]
        corrections = outside(divided(corrections, np.linalg.norm(corrections, axis=0)), locked, space)
        if np.linalg.norm(corrections) < 1e-8:  # none leads out of the space
            corrections = outside(random.standard_normal(targets.shape), locked, space)
        left, sizes, _ = np.linalg.svd(corrections, full_matrices=False)
        room = dims - locked.shape[1] - space.shape[1]
        new = np.linalg.qr(outside(left[:, sizes > 1e-8 * sizes[0]][:, :room], locked, space))[0]
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    locked = np.linalg.qr(locked)[0]
    values, turn = np.linalg.eigh(locked.T @ product(locked))
    return values[::-1], locked @ turn[:, ::-1]


def packed(vectors: pa.Array) -> np.ndarray:
    """Lists of one length as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Whitening:
    """Fitted directions (columns) with their variances, over ``n`` distinct
    vectors that add up to ``sums``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, vector: Column | str) -> Column:
        """A struct: ``deviation``, the sum over dimensions of (n * x - S)^2,
        exact, or null if it doesn't fit 64 bits; and ``whitened``, the centred
        vector's place along each direction in standard deviations."""
        n, sums, scaled = self.n, self.sums, self.directions / np.sqrt(self.variances)

        @F.arrow_udf("deviation bigint, whitened array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            away = packed(vectors) * n - sums
            fits = np.square(away.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.square(away).sum(axis=1), mask=~fits)
            places = (away / n) @ scaled
            ends = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
            return pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel()))], ["deviation", "whitened"])

        return whiten(vector)


def summed(blocks: DataFrame, share: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all blocks of what ``share`` makes of a block's vectors. Each
    task adds up its own blocks first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block, rows in zip(batch["vectors"], batch["rows"].to_pylist()):
                total = total + share(np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(rows, -1)).ravel()
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])

    parts = blocks.mapInArrow(add_up, f"at bigint, total {kind}").groupBy("at").agg(F.sum("total").alias("total"))
    return np.array([total for _, total in sorted(parts.collect())])  # as many as one share has


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = packed(batch["vector"])
        size = max(1, BLOCK_BYTES // (8 * max(1, rows.shape[1])))
        for part in (rows[i : i + size] for i in range(0, len(rows), size)):
            yield pa.RecordBatch.from_arrays([pa.array([len(part)]), pa.array([part.tobytes()])], ["rows", "vectors"])


def fit(vectors: DataFrame, vector: str, components: int) -> Whitening | None:
    """Directions of the largest variance over the distinct ones of ``vectors``,
    whole numbers of one length; None if all are equal or there are none.
    Directions without any variance are left out."""
    distinct = vectors.select(F.col(vector).alias("vector")).distinct()
    blocks = stored(distinct.mapInArrow(in_blocks, "rows bigint, vectors binary"), new_path(vectors.sparkSession, "whitening"))
    counted = summed(blocks, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if len(counted) == 0:
        return None
    n, sums = int(counted[-1]), counted[:-1]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n  # whole numbers up to the division

    def product(block: np.ndarray) -> np.ndarray:
        return summed(blocks, lambda x: centred(x).T @ (centred(x) @ block), "double").reshape(block.shape) / n

    total = float(summed(blocks, lambda x: np.square(centred(x)).sum(axis=0), "double").sum()) / n
    if total == 0:
        return None
    variances, directions = leading_pairs(product, len(sums), min(components, len(sums)))
    varied = variances > max(len(sums), 100) * np.finfo(float).eps * variances[0]
    variances, directions = variances[varied], directions[:, varied]
    scaled = directions / np.sqrt(variances)
    spread = summed(blocks, lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled), "double").reshape(len(variances), -1) / n
    return Whitening(n, sums, directions, variances, total, float(np.abs(spread - np.eye(len(variances))).max()))


def whitened(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector", components: int = 16) -> DataFrame:
    """One row for each vector and direction: ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` (distinct vectors), ``deviation``, ``whitened``,
    ``explained`` (share of all variance) and ``identity_error``, by which the
    whitened vectors' covariance differs from the identity matrix at most.

    ``vector`` holds whole numbers as ``array<bigint>``. Rows whose vector is
    null, holds a null or an entry beyond ``LARGEST``, or differs in length from most
    take no part; equal rows each have their result, but count once in the fit.
    There are no rows if all vectors are equal, as nothing varies.
    """
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).filter(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)) & (F.size("vector") > 0)
    )
    lengths = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    usable = usable.filter(F.size("vector") == (lengths["dims"] if lengths else 0))
    model = fit(usable, "vector", components)
    if model is None:
        schema = f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    placed = usable.select("vec_id", model.apply("vector").alias("found")).select(
        "vec_id", "found.deviation", F.posexplode(F.arrays_zip(F.col("found.whitened").alias("whitened"), shares.alias("explained")))
    )
    return placed.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "col.whitened",
        "col.explained",
        F.lit(model.identity_error).alias("identity_error"),
    )
