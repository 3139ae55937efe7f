"""Language of a text: the nearest of several centroids for each language.

A text becomes a vector of its letter pairs and triples, weighted by TF-IDF
and scaled to length one. A sample of labelled texts of each language is
clustered by direction, so a language may have several kinds of text; a new
text gets the language of the centroid with the highest cosine. A text that is
clearly further from its nearest centroid than texts of that kind are is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import materialize

SLOTS = 1 << 14  # entries of a vector; letter groups share them by hash
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")  # no fractions, raised numbers or Roman numeral signs
#: Bytes of UTF-8 text: ASCII letters and all others stay, the rest is a space.
PLAIN = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the letter pairs and triples of a text, and how often each occurs."""
    codes = PLAIN[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    pairs = codes[:-1] << np.uint32(8) | codes[1:]
    triples = pairs[:-1] << np.uint32(8) | codes[2:]
    mixed = np.concatenate([pairs + np.uint32(1 << 25), triples]) * np.uint32(2654435761)
    counts = np.bincount(mixed >> np.uint32(18), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    return slots, counts[slots]


def weigh(slots: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one text, of length one."""
    weights = (1 + np.log(counts)) * idf[slots]
    return weights / max(np.linalg.norm(weights), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """At most k centroids of length one, and the cosine below which each rejects
    a text: three quarters of what all but a fiftieth of its own vectors reach, as
    new texts lie a little further away. Centroids start at vectors evenly spaced from the least to the most typical; one
    that ends up with under a twentieth of the vectors goes, as a few odd texts
    say little about a language."""
    typical = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    centres = vectors[typical[(np.arange(k) * 2 + 1) * len(vectors) // (2 * k)]]
    for at in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        enough = np.flatnonzero(sizes * 20 >= len(vectors) if at == rounds // 2 else sizes > 0)
        centres = np.stack([vectors[nearest == c].sum(axis=0) for c in enough])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centres.T
    nearest = cosines.argmax(axis=1)
    used = np.unique(nearest)
    return centres[used], np.array([0.75 * np.quantile(cosines[nearest == c, c], 0.02) for c in used])


class Languages(NamedTuple):
    """What was learned: a bounded table, sent to executors with the task."""

    names: list[str]  # of each centroid
    centres: np.ndarray
    floors: np.ndarray  # cosine below which a centroid rejects a text
    idf: np.ndarray


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id", per_language: int = 500, centroids: int = 4) -> Languages:
    """Fit on at most ``per_language`` labelled texts of each language, picked
    by a hash of ``order``; rows without a label or letters are left out. Rows that
    share a picked id and language are all used. Hashes beyond the range in which a language has some four times as
    many texts go before any are compared, so a common one sends no more than a
    rare one."""
    picked = Window.partitionBy("lang").orderBy("at", "id")
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(order).alias("id"))
    known = known.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    near = known.groupBy("lang").agg((4.0 * per_language / F.count("*")).alias("near"))
    at = F.xxhash64("id") / F.lit(2.0**64) + 0.5  # even between 0 and 1
    placed = known.select("id", "lang").join(near, "lang").withColumn("at", at).filter(F.col("at") <= F.col("near"))
    chosen = placed.distinct().withColumn("n", F.row_number().over(picked)).filter(F.col("n") <= per_language)
    sample = known.join(F.broadcast(chosen.select("id", "lang")), ["id", "lang"])  # per_language ids a language

    @F.arrow_udf("struct<slots: array<int>, counts: array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        found = [groups(t.as_py()) for t in texts]
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array([f[i].tolist() for f in found], kind) for i in (0, 1)], ["slots", "counts"])

    vectors = materialize(sample.select("lang", counted("text").alias("v")).select("lang", "v.*"))
    having = np.zeros(SLOTS)
    for row in vectors.select(F.explode("slots").alias("slot")).groupBy("slot").count().collect():
        having[row["slot"]] = row["count"]
    idf = np.log((1 + vectors.count()) / (1 + having)) + 1

    def centres_of(rows: pd.DataFrame) -> pd.DataFrame:
        dense = np.zeros((len(rows), SLOTS), dtype=np.float32)
        for i, (slots, counts) in enumerate(zip(rows["slots"], rows["counts"])):
            dense[i, slots] = weigh(slots, counts, idf)
        centres, floors = cluster(dense, centroids)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.astype(np.float32).tobytes() for c in centres], "floor": floors})

    found = vectors.groupBy("lang").applyInPandas(centres_of, "lang string, centre binary, floor double").orderBy("lang", "centre").collect()
    centres = np.array([np.frombuffer(r["centre"], dtype=np.float32) for r in found]).reshape(-1, SLOTS)
    return Languages([r["lang"] for r in found], centres, np.array([r["floor"] for r in found]), idf)


def identify(languages: Languages, text: Column | str) -> Column:
    """Struct of ``lang`` (a learned one; ``und`` for null, text without a
    letter, or if nothing was learned), ``score`` (cosine to the nearest
    centroid, 0 for ``und``) and ``accepted`` (false for null, for text without
    a letter and for text too far from its nearest centroid). If nothing was
    learned, there is nothing to reject by: every text with a letter is accepted."""
    names, centres, floors, idf = languages
    by_slot = np.ascontiguousarray(centres.T)

    def nearest(value: str | None) -> tuple[str, float, bool]:
        if not value or not LETTER.search(value):
            return UNKNOWN, 0.0, False
        if not names:
            return UNKNOWN, 0.0, True
        slots, counts = groups(value)
        cosines = weigh(slots, counts, idf) @ by_slot[slots]
        best = int(cosines.argmax())
        return names[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= floors[best])

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def of_text(texts: pa.Array) -> pa.Array:
        found = [nearest(t.as_py()) for t in texts]
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

    return of_text(text)
