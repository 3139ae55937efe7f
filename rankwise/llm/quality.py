"""Text quality from its lines, by a linear-chain conditional random field.

Every line is good or bad. How bad it looks depends on what it and the lines
next to it are made of: capitals, symbols, separators, repeated words. Whether
it is bad also depends on whether its neighbours are, since junk comes in
blocks. Forward and backward sums over the chain give each line's probability
of being bad; the average over all lines, weighted by their length, tells how
likely the document is a good one.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = 6  # of characters: lower case and other letters, capitals, digits, white space, punctuation, symbols
PLAIN_MARKS = ".,;:?'\"()-"
FEATURES = 3 * 9 + 1


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The kind of each character."""
    table = np.full(0x110000, 5, dtype=np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        if category[0] in "LM":
            table[code] = category in ("Lu", "Lt")
        elif category[0] in "NZ":
            table[code] = 2 if category[0] == "N" else 3
    table[[9, 10, 11, 12, 13]] = 3
    table[[ord(c) for c in PLAIN_MARKS]] = 4
    return table


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that holds more than white space, and their lengths."""
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    if not lines:
        return np.zeros((0, FEATURES)), np.zeros(0)
    lengths = np.array([len(line) for line in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), dtype="<u4")
    cells = np.repeat(np.arange(len(lines)) * KINDS, lengths) + kinds()[codes]
    shares = np.bincount(cells, minlength=len(lines) * KINDS).reshape(-1, KINDS) / lengths[:, None]
    words = [line.split() for line in lines]
    counts = np.array([len(w) for w in words])
    own = np.column_stack(
        [
            np.sqrt(shares),
            [1 - len(set(w)) / len(w) for w in words],  # words seen before in the line
            np.log1p(counts) / 5,
            np.minimum(lengths / counts, 30) / 10,
        ]
    )
    before, after = np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])
    return np.hstack([own, before, after, np.ones((len(lines), 1))]), lengths.astype(float)


class Chains:
    """Lines of many documents, the documents with most lines first."""

    def __init__(self, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.starts = (np.cumsum(sizes) - sizes)[self.order]
        falling = -sizes[self.order]
        self.live = [int(np.searchsorted(falling, -at)) for at in range(int(sizes.max(initial=0)))]

    def marginals(self, scores: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good and bad, and the expected
        number of neighbours of each pair of labels. ``scores``: log odds of
        bad for each line; ``links``: weights of label pairs."""
        weights = np.column_stack([-scores / 2, scores / 2])
        weights = np.exp(weights - weights.max(axis=1, keepdims=True))
        step = np.exp(links)
        ahead, behind = np.ones_like(weights), np.ones_like(weights)
        for at, live in enumerate(self.live):
            now = self.starts[:live] + at
            come = weights[now] * (ahead[now - 1] @ step if at else 1)
            ahead[now] = come / come.sum(axis=1, keepdims=True)
        for at in range(len(self.live) - 2, -1, -1):
            now = self.starts[: self.live[at + 1]] + at
            come = (weights[now + 1] * behind[now + 1]) @ step.T
            behind[now] = come / come.sum(axis=1, keepdims=True)
        both = ahead * behind
        pairs = np.zeros((2, 2))
        for at in range(1, len(self.live)):
            now = self.starts[: self.live[at]] + at
            joint = ahead[now - 1][:, :, None] * step * (weights[now] * behind[now])[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return both / both.sum(axis=1, keepdims=True), pairs


class Field(NamedTuple):
    """What was learned: a few dozen numbers."""

    weights: np.ndarray  # of features, for "bad"
    links: np.ndarray  # of label pairs of neighbouring lines
    slope: float  # from the share of bad text to the log odds of a good document
    base: float


def ascend(start: np.ndarray, slope, rounds: int, rate: float) -> np.ndarray:
    """Climb along a gradient, each number at its own pace (Adam)."""
    at, mean, spread = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, rounds + 1):
        g = slope(at)
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        at = at + rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return at


def fit(documents: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3, rounds: int = 120) -> Field:
    """``documents``: features and lengths of the lines, and 1 for a good
    document, 0 for a bad one. All lines of a good document count as good.
    Lines of a bad one start as bad; after each pass those that look good
    become so, but for the worst line of each document."""
    documents = [d for d in documents if len(d[1])]
    if not documents:
        return Field(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, 0.0)
    sizes = np.array([len(d[1]) for d in documents])
    features, lengths = np.vstack([d[0] for d in documents]), np.concatenate([d[1] for d in documents])
    good, owner = np.array([d[2] for d in documents]), np.repeat(np.arange(len(sizes)), sizes)
    chains, bad = Chains(sizes), (good[owner] == 0).astype(int)
    inner = np.append(owner[1:] == owner[:-1], False)
    numbers = np.zeros(FEATURES + 4)
    for _ in range(passes):
        seen = np.bincount((bad[:-1] * 2 + bad[1:])[inner[:-1]], minlength=4)

        def slope(at: np.ndarray, bad=bad, seen=seen) -> np.ndarray:
            likely, pairs = chains.marginals(features @ at[:FEATURES], at[FEATURES:].reshape(2, 2))
            return np.append(features.T @ (bad - likely[:, 1]), seen - pairs.ravel()) / len(bad) - 1e-4 * at

        numbers = ascend(numbers, slope, rounds, 0.1)
        likely = chains.marginals(features @ numbers[:FEATURES], numbers[FEATURES:].reshape(2, 2))[0][:, 1]
        worst = np.maximum.reduceat(likely, np.cumsum(sizes) - sizes)[owner]
        bad = ((good[owner] == 0) & ((likely > 0.5) | (likely == worst))).astype(int)
    share = np.bincount(owner, likely * lengths) / np.bincount(owner, lengths)
    curve = lambda at: np.array([((r := good - 1 / (1 + np.exp(-at[0] - at[1] * share))) * 1).mean(), (r * share).mean()])
    base, slope_ = ascend(np.array([3.0, -10.0]), curve, 600, 0.05)
    return Field(numbers[:FEATURES], numbers[FEATURES:].reshape(2, 2), float(slope_), float(base))


def learn(docs: DataFrame, labels: DataFrame, most: int = 4000, doc_id: str = "doc_id", text: str = "text", quality: str = "quality") -> Field:
    """Fit on at most ``most`` labelled documents, picked by a hash of their
    id. Labels other than 0 and 1, and null text, are left out."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(quality).cast("int").alias("good")).filter("good IN (0, 1)")
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(most))  # at most `most` pairs of numbers

    @F.arrow_udf("struct<features: binary, lengths: binary>")
    def described(texts: pa.Array) -> pa.Array:
        found = [line_features(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1)], ["features", "lengths"])

    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna().join(chosen, "id")
    rows = sample.select("id", "good", described("text").alias("lines")).select("id", "good", "lines.*").collect()
    rows.sort(key=lambda r: r["id"])
    return fit([(np.frombuffer(r["features"]).reshape(-1, FEATURES), np.frombuffer(r["lengths"]), r["good"]) for r in rows])


def score(field: Field, text: Column | str) -> Column:
    """Probability that a document is a good one. Null and text without a word
    have no bad line and get the score of a clean document."""

    @F.arrow_udf("double")
    def of_text(texts: pa.Array) -> pa.Array:
        found = [line_features(t.as_py() or "") for t in texts]
        sizes, lengths = np.array([len(n) for _, n in found], dtype=np.int64), np.concatenate([np.zeros(0), *(n for _, n in found)])
        scores = np.concatenate([np.zeros(0), *(f @ field.weights for f, _ in found)])
        likely = Chains(sizes).marginals(scores, field.links)[0][:, 1]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        bad, whole = (np.bincount(owner, w, minlength=len(sizes)) for w in (likely * lengths, lengths))
        return pa.array(1 / (1 + np.exp(-field.base - field.slope * bad / np.maximum(whole, 1))))

    return of_text(text)
