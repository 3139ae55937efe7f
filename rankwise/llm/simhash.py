"""Near-duplicate texts by SimHash fingerprints.

Each bit of a fingerprint says whether that bit is set in more than half of
the hashes of the text's word shingles, so texts that share most shingles
differ in few bits. To find all pairs within ``k`` bits without comparing all
pairs, a fingerprint is cut into ``k // 2 + 1`` segments: one of them then
differs by at most one bit. Every segment is indexed once for each of its bits
with that bit left out, and two segments that differ in one bit or none share
such a variant. Variants meet in an equality join that checks the whole
distance at once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm.components import connected_components
from rankwise.session import materialize

BITS = 64


def fingerprint_text(text: str, words: int, seed: int = 42) -> int:
    """The signed 64-bit fingerprint of the text's shingles, repeats included.
    A-Z count as a-z, words are parted by ASCII white space; fewer words than
    a shingle has make one shingle, and a text without words has fingerprint 0."""
    found = text.encode().lower().split()
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    if not found:
        return 0
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), dtype=np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(words: int) -> Callable[[Column | str], Column]:
    """A column function: text -> fingerprint (bigint); null counts as empty."""

    @F.arrow_udf("bigint")
    def of_text(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(t.as_py() or "", words) for t in texts], pa.int64())

    return of_text


def near_pairs(fingerprints: DataFrame, max_distance: int, column: str = "fingerprint") -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in 1 to
    ``max_distance`` bits. The input should hold each fingerprint once."""
    width = -(-BITS // (max_distance // 2 + 1))
    segments = [((1 << width) - 1) << low & (1 << BITS) - 1 for low in range(0, BITS, width)]
    variants = [
        F.struct(F.lit(bit).alias("bit"), F.col(column).bitwiseAND(_signed(segments[bit // width] & ~(1 << bit))).alias("rest"))
        for bit in range(BITS)
    ]
    index = fingerprints.select(F.col(column).alias("a"), F.inline(F.array(*variants)))
    other = index.toDF("b", "other_bit", "other_rest")
    alike = (F.col("bit") == F.col("other_bit")) & (F.col("rest") == F.col("other_rest"))
    near = F.expr(f"a < b AND bit_count(a ^ b) <= {int(max_distance)}")
    # Equal segments share all their variants, of which the first is enough.
    segment = F.element_at(F.array(*map(_signed, segments)), F.floor(F.col("bit") / width).cast("int") + 1)
    once = (F.col("bit") % width == 0) | (F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(segment) != 0)
    # The index has 64 rows for each fingerprint, many more than Spark expects of it,
    # so neither side may be sent whole to every executor.
    return index.hint("merge").join(other, alike & near & once).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int, max_distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id``: the smallest
    id that a document reaches over links between fingerprints at most
    ``max_distance`` bits apart, its own included.

    Documents of one fingerprint are one node, so thousands of copies cost no
    more than one. Null text counts as empty, and empty texts are copies of
    each other. Repeated ids keep their rows; null ids never name a component
    unless it has no other.
    """
    marked = materialize(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(words)(text).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(near_pairs(distinct, max_distance), "a", "b")
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> BITS - 1 else mask).cast("bigint")
