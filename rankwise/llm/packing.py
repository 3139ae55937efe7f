"""Pack token pieces into as few sequences of a fixed length as possible.

Best fit decreasing, in bulk. Spark sorts all pieces by falling length over
its partitions, so every piece has a rank. Sequences with room left are kept
in order of their gaps. One step takes all pieces of one length: the tightest
gap that holds them is their successor, pieces that want the same gap are told
apart by rank, the gaps shrink, and the next length follows; pieces that no
gap holds open new sequences. Equal gaps that were filled alike stay together
as one run, so a step handles runs and not pieces: their number depends on the
sequence length alone, however many pieces there are, and the tasks that hold
the pieces look their places up in the runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.session import materialize, new_path

PLACE = "sequence_id bigint, offset bigint"
ROW_BITS = 33  # monotonically_increasing_id: the partition stands above these bits


def cut_pieces(docs: DataFrame, ids: str, max_tokens: int) -> DataFrame:
    """One row for each piece of at most ``max_tokens`` ids, with ``piece``
    (from 0), ``start`` (ids before it) and ``length``; ``ids`` is binary,
    four bytes an id. A document without ids has no piece."""
    count = (F.length(ids) / 4).cast("bigint")
    cuts = F.when(count > 0, F.sequence(F.lit(0).cast("bigint"), count - 1, F.lit(max_tokens).cast("bigint")))
    rest = [c for c in docs.columns if c not in (ids, "piece", "start", "length")]
    pieces = docs.select(*rest, ids, F.posexplode(cuts).alias("piece", "start"))
    part = F.col(ids).substr((F.col("start") * 4 + 1).cast("int"), F.lit(max_tokens * 4))
    return pieces.withColumn(ids, part).withColumn("length", (F.length(ids) / 4).cast("bigint"))


class Runs:
    """Runs of pieces with consecutive ranks and equal length, and where they go."""

    def __init__(self, counts: dict[int, int], max_tokens: int):
        """``counts``: number of pieces of each length."""
        self.max_tokens = max_tokens
        self.rows = [(0, 0, 1, 0, 0)]  # rank, first sequence, pieces in each, offset, length; the first row serves an empty table
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, sequences)
        self.sequences = self.rank = 0
        for length in sorted(counts, reverse=True):
            self._place(length, counts[length])
        self.table = np.array(self.rows, dtype=np.int64)

    def _place(self, length: int, pieces: int) -> None:
        for gap in sorted(g for g in self.gaps if g >= length):
            for first, sequences in self.gaps.pop(gap):
                if pieces:
                    pieces = self._fill(gap, first, sequences, length, pieces)
                else:
                    self.gaps[gap].append((first, sequences))
            if not pieces:
                return
        sequences = -(-pieces // (self.max_tokens // length))
        self.sequences += sequences
        self._fill(self.max_tokens, self.sequences - sequences, sequences, length, pieces)

    def _fill(self, gap: int, first: int, sequences: int, length: int, pieces: int) -> int:
        """Fill equal gaps one after another; the number of pieces left over."""
        each = gap // length
        placed = min(pieces, each * sequences)
        self.rows.append((self.rank, first, each, self.max_tokens - gap, length))
        self.rank += placed
        full, more = divmod(placed, each)
        for start, count, left in (
            (first, full, gap - each * length),
            (first + full, int(more > 0), gap - more * length),
            (first + full + (more > 0), sequences - full - (more > 0), gap),
        ):
            if count and left:
                self.gaps[left].append((start, count))
        return pieces - placed

    def places(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks."""
        run = self.table[np.searchsorted(self.table[:, 0], ranks, side="right") - 1]
        after = ranks - run[:, 0]
        return run[:, 1] + after // run[:, 2], run[:, 3] + after % run[:, 2] * run[:, 4]


def place_by_rank(runs: Runs, before: np.ndarray) -> Callable[..., Column]:
    """``before``: pieces in earlier partitions, for each partition."""

    @F.arrow_udf(PLACE)
    def place(row: pa.Array) -> pa.Array:
        at = row.to_numpy(zero_copy_only=False)
        sequence, offset = runs.places(before[at >> ROW_BITS] + (at & (1 << ROW_BITS) - 1))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return place


def pack(pieces: DataFrame, max_tokens: int, ties: list[str], length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset``: the place of
    each piece, without gaps between the pieces of a sequence.

    ``ties`` orders pieces of equal length and also spreads them over
    partitions, so it should tell rows apart; repeated rows each get a place
    of their own. A null length or one below 1 takes no room: both new columns
    are null. A length over ``max_tokens`` is an error. Columns of the two new
    names are replaced; an empty table stays empty.
    """
    size = F.col(length).cast("bigint")
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    order = [F.coalesce(size, F.lit(0)).desc(), *ties]
    # Finding the ranges reads the pieces once more, so they are stored first; Parquet keeps ids small.
    spark = pieces.sparkSession
    path = new_path(spark, "pieces")
    pieces.select(kept).write.option("compression", "zstd").parquet(path)
    ranked = materialize(
        spark.read.parquet(path)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    counts = {r[0]: r[1] for r in ranked.filter(size >= 1).groupBy(size).count().collect()}
    if max(counts, default=0) > max_tokens:
        raise ValueError(f"a piece of {max(counts)} tokens does not fit into {max_tokens}")
    shares = ranked.groupBy(F.shiftright("_row", ROW_BITS).alias("part")).count().collect()
    rows = np.zeros(max((r["part"] for r in shares), default=0) + 2, dtype=np.int64)
    for r in shares:
        rows[r["part"] + 1] = r["count"]
    place = place_by_rank(Runs(counts, max_tokens), np.cumsum(rows))
    placed = ranked.withColumn("_place", F.when(size >= 1, place("_row")))
    return placed.select(*kept, "_place.sequence_id", "_place.offset")
