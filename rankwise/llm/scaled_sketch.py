"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A hash is kept if it lies below a fixed threshold, whatever else the text
holds. So a long text keeps more hashes than a short one, the sketch of two
texts together is the union of their sketches, and the share of a short
text's hashes found in a long one estimates how much of it the long one
contains. A text with few hashes below the threshold keeps its smallest ones
beyond it too, up to ``LEAST`` in all. Every sketch states up to which hash it is
complete, and two sketches are compared or merged in the range that both cover.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION = 0.25  # of the range of hashes that every sketch covers
LEAST = 64  # hashes kept of any text that has so many
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd: each position of a shingle counts differently
SKETCH = "upto bigint, kept array<bigint>"


def scatter(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


@lru_cache(maxsize=2)  # rows of pairs name a text again in the next row
def sketch_text(text: str, words: int, fraction: float) -> tuple[int, np.ndarray]:
    """The hash up to which the sketch is complete, and the sorted distinct hashes
    up to it: all below ``fraction`` of their range, and at least the ``LEAST`` smallest,
    or all if there are fewer. A text with fewer words than a shingle is one
    shingle, as is a long text without white space; one without words has none."""
    found = text.split()
    if not found:
        return 2**63 - 1, np.empty(0, dtype=np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    width = min(words, len(found))
    shingles = np.zeros(len(found) - width + 1, dtype=np.uint64)
    for i in range(width):
        shingles = shingles * STEP + hashes[i : i + len(shingles)]
    shingles = scatter(shingles) >> np.uint64(1)  # 63 bits, so that they fit a bigint
    upto = int(fraction * 2**63) - 1
    kept = np.unique(shingles[shingles <= np.uint64(upto)])
    if len(kept) < LEAST:
        kept = np.unique(shingles)
        upto = int(kept[LEAST - 1]) if len(kept) > LEAST else 2**63 - 1
        kept = kept[:LEAST]
    return upto, kept.astype(np.int64)


def sketches(texts: Iterable[str], words: int = 5, fraction: float = FRACTION) -> pa.StructArray:
    found = [sketch_text(text, words, fraction) for text in texts]
    ends = np.cumsum([0, *(len(kept) for _, kept in found)], dtype=np.int32)
    kept = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *(kept for _, kept in found)])))
    return pa.StructArray.from_arrays([pa.array([upto for upto, _ in found], pa.int64()), kept], ["upto", "kept"])


def sketch(words: int = 5, fraction: float = FRACTION) -> Callable[[Column | str], Column]:
    """A column function: text -> a struct of ``upto`` and ``kept``, the hashes in
    rising order. Null counts as empty.
    """

    @F.arrow_udf(SKETCH)
    def of_text(texts: pa.Array) -> pa.Array:
        return sketches((t.as_py() or "" for t in texts), words, fraction)

    return of_text


def with_sketches(batches: Iterable[pa.RecordBatch], columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Batches of a task whose text ``columns`` are replaced by their sketches, for
    tasks that make these texts themselves: they then needn't leave the task."""
    for batch in batches:
        made = sketches(text for row in zip(*(batch[c].to_pylist() for c in columns)) for text in row)
        turned = {c: made.take(pa.array(np.arange(i, len(made), len(columns)))) for i, c in enumerate(columns)}
        yield pa.RecordBatch.from_arrays([turned.get(name, batch[name]) for name in batch.schema.names], batch.schema.names)


def _upto(sketch: Column, end: Column) -> Column:
    return F.filter(sketch["kept"], lambda h: h <= end)


def in_common_range(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """Both sketches' hashes up to where both are complete."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    end = F.least(a["upto"], b["upto"])
    return _upto(a, end), _upto(b, end)


def merged(a: Column | str, b: Column | str) -> Column:
    """The sketch of both texts together, complete as far as both are."""
    some, others = in_common_range(a, b)
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.struct(F.least(a["upto"], b["upto"]).alias("upto"), F.array_sort(F.array_union(some, others)).alias("kept"))


def resemblance(a: Column | str, b: Column | str) -> Column:
    """Estimated share of all their shingles that both texts have; 1 for two
    texts without words."""
    a, b = in_common_range(a, b)
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has, however
    much longer it is; 1 for a part without words. Null if a short part has no
    hash in the range that the sketch of a long text covers, as nothing is known
    then."""
    some, others = in_common_range(part, whole)
    part = F.col(part) if isinstance(part, str) else part
    size = F.size(some)
    return F.when(F.size(part["kept"]) == 0, 1.0).when(size > 0, F.size(F.array_intersect(some, others)) / size)


def as_text(sketch: Column | str) -> Column:
    """A sketch's hashes as one string: 16 hexadecimal digits for each."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.array_join(F.transform(sketch["kept"], lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
