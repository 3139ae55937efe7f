"""How likely texts are under a hierarchical Pitman-Yor language model.

The model is a family of Chinese restaurants. Every context (the word before,
by a hash that spreads all words over ``CONTEXTS`` restaurants) seats the words
that follow it as customers at tables, each table serving one word. Whoever
opens a table orders its word from the parent restaurant, which all contexts
share and which orders from an even choice of all words. Gibbs sampling sends
all customers of one word in one restaurant away and seats them anew, given
everyone else; a word's probability is the average over several seatings. Each
seating predicts with its own totals, so the words of a context, with one more for
all unknown ones, have probabilities that add up to 1.

Work is dealt out by word, so a task has all customers of its words and their
whole part of the parent restaurant. Restaurant totals, of a fixed number, are
summed over all tasks between passes. Words so common that they would fill a
task are found first, over all texts; they are dealt out by word and context,
and their counts are summed likewise.
Occurrences travel packed, once, and come back as one sum for each document
and task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.session import materialize

CONTEXTS = 1 << 16
DISCOUNT, STRENGTH = 0.8, 1.0  # of every restaurant
SEATINGS = 5  # drawn for each group of customers, to pick one
END = 0x5851F42D4C957F2D  # stands for the end of a text, and for the word before the first
DOCUMENTS = 6000  # packed together, at most 65536
PACKED = "batch bigint, part int, data binary"
SUMS = ["sample", "kind", "key", "a", "b"]
DISTINCT = 1 << 18  # words that a task counts before it hands the counts on
#: A document's sums travel as whole numbers of these fractions: score, word-count score, known words.
UNITS = np.array([1e7, 1e9, 1.0])
#: Rows of sums: by context (customers, tables), by common word (customers in
#: all contexts, tables there), and one row of totals each for words and the parent.
CONTEXT, COMMON, WORDS, PARENT = range(4)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays; equal bytes of neighbouring numbers stand together."""
    sizes = np.array([a.nbytes for a in arrays], dtype=np.int64)
    planes = (np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays)
    return zstandard.compress(sizes.tobytes() + b"".join(planes), 1)


def unpack(data: bytes, *kinds: str) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    sizes = raw[: 8 * len(kinds)].view(np.int64)
    parts = np.split(raw[8 * len(kinds) :], np.cumsum(sizes)[:-1])
    return [np.ascontiguousarray(x.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel() for x, kind in zip(parts, kinds)]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: batches of (text) -> word hashes and how often each
    occurs. A word can come in several rows; the end of a text counts as one."""

    def counted() -> pa.RecordBatch:
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
        counts = np.fromiter(found.values(), dtype=np.int64, count=len(found))
        columns = np.append(words, np.uint64(END)).view(np.int64), np.append(counts, texts)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n"])

    found, texts = Counter(), 0
    for batch in batches:
        for text in batch["text"]:
            found.update((text.as_py() or "").encode().lower().split())
            texts += 1
            if len(found) > DISTINCT:
                yield counted()
                found, texts = Counter(), 0
    yield counted()


def common_words(texts: DataFrame, parts: int) -> np.ndarray:
    """Words that make up over a quarter of an even part of all texts, ascending;
    there are fewer than ``4 * parts``."""
    counts = materialize(texts.mapInArrow(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    tokens = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.filter(F.col("n") > max(64, tokens // (4 * parts))).collect()
    return np.sort(np.array([r["word"] for r in found], dtype=np.int64).view(np.uint64))


def deal(parts: int, common: np.ndarray):
    """Task function: batches of (doc_id, text, held_out) -> one packed row for
    each part with the occurrences of its words, and one (part -1) with the
    documents. Documents to learn from come first in a batch. ``common`` words
    are dealt out by context too, in every batch alike."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, len(whole), DOCUMENTS):
                docs, number = whole.slice(at, DOCUMENTS), number + 1
                held = np.asarray(docs["held_out"].to_numpy(zero_copy_only=False), dtype=bool)
                docs = docs.take(pa.array(np.argsort(held, kind="stable")))
                texts = [np.fromiter(map(xxhash.xxh3_64_intdigest, (t.as_py() or "").encode().lower().split()), dtype=np.uint64) for t in docs["text"]]
                end = np.array([END], dtype=np.uint64)
                tokens = np.concatenate([x for t in texts for x in (t, end)])
                sizes = np.array([len(t) + 1 for t in texts])
                before = (np.concatenate([end, tokens[:-1]]) >> np.uint64(48)).astype(np.uint16)
                owner = np.repeat(np.arange(len(texts), dtype=np.uint16), sizes)
                words, which = np.unique(tokens, return_inverse=True)
                spread = np.isin(words, common)[which]
                tokens[spread] += before[spread] * np.uint64(0x9E3779B1)
                part = (tokens % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part * len(words) + which, kind="stable")
                part, which = part[order], which[order]
                edges = np.searchsorted(part, np.arange(parts + 1))
                rows = [(number, -1, pack(np.asarray(docs["doc_id"].fill_null(0)), sizes, np.flatnonzero(docs["doc_id"].is_null())))]
                for p in np.flatnonzero(np.diff(edges)):
                    cut = slice(edges[p], edges[p + 1])
                    own, runs = np.unique(which[cut], return_counts=True)
                    learned = np.array([len(held) - held.sum()])
                    data = pack(words[own], runs.astype(np.uint32), before[order[cut]], owner[order[cut]], learned)
                    rows.append((number, int(p), data))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary()))], ["batch", "part", "data"])

    return dealt


class Totals(NamedTuple):
    """Sums over all tasks; their number doesn't grow with the corpus."""

    customers: np.ndarray  # of each context
    tables: np.ndarray
    common: np.ndarray  # common words, ascending
    seen: np.ndarray  # how often each occurs
    ordered: np.ndarray  # their tables in all contexts
    tokens: float
    words: float
    parent_customers: float
    parent_tables: float


def seat(customers: np.ndarray, share: np.ndarray, tables: np.ndarray, luck: np.random.Generator) -> np.ndarray:
    """Tables that each group of customers with one word takes.

    ``share``: the parent's probability of the word; ``tables``: those of other
    words in the restaurant. Customers come in one by one and join a table or
    open one; once a group is large, a thirtieth of it at a time. Of several such
    seatings one is taken in proportion to its weight, since the chances of a
    seating are not quite those of its steps.
    """
    order = np.argsort(-customers, kind="stable")
    size, share, tables = np.tile(customers[order], (SEATINGS, 1)), share[order], tables[order]
    taken, weight = np.ones(size.shape), np.zeros(size.shape)
    falling, seated = -size[0], 1
    while live := int(np.searchsorted(falling, -seated)):
        now = taken[:, :live]
        come = np.minimum(max(1, seated // 30), size[:, :live] - seated)
        opens, joins = share[:live] * (STRENGTH + DISCOUNT * (tables[:live] + now)), seated - DISCOUNT * now
        weight[:, :live] += come * np.log(opens + joins)
        chance = opens / (opens + joins)
        now += luck.random(now.shape) < chance if seated < 60 else luck.binomial(come.astype(np.int64), chance)
        seated += max(1, seated // 30)
    chosen = (weight + luck.gumbel(size=weight.shape)).argmax(axis=0)
    result = np.empty(len(order))
    result[order] = taken[chosen, np.arange(len(order))]
    return result


class Share:
    """The words of one task and all their occurrences."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        rows = [(b, unpack(d, "<u8", "<u4", "<u2", "<u2", "<i8")) for x in batches for b, p, d in zip(x["batch"].to_pylist(), x["part"].to_pylist(), x["data"].to_pylist()) if p >= 0]
        join = lambda arrays, kind: np.concatenate([np.empty(0, kind), *arrays])
        self.words, which = np.unique(join([r[0] for _, r in rows], np.uint64), return_inverse=True)
        which = np.repeat(which, join([r[1] for _, r in rows], np.uint32))
        pairs = which * CONTEXTS + join([r[2] for _, r in rows], np.uint16)
        self.batches, batch = np.unique(np.array([b for b, _ in rows], dtype=np.int64), return_inverse=True)
        self.doc = np.repeat(batch << 16, [len(r[3]) for _, r in rows]) + join([r[3] for _, r in rows], np.uint16)
        learned = join([r[3] < r[4][0] for _, r in rows], bool)
        pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.customers = np.bincount(self.pair, learned, minlength=len(pairs))
        self.word, self.context = pairs // CONTEXTS, pairs % CONTEXTS
        self.tables = np.minimum(self.customers, 1.0)
        self.seen = np.bincount(self.word, self.customers, minlength=len(self.words))
        self.held = np.minimum(self.seen, 1.0)  # each word's tables in the parent restaurant

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, minlength=len(self.words))

    def adopt(self, totals: Totals) -> None:
        """Take the counts of common words from all tasks."""
        self.at = np.minimum(np.searchsorted(totals.common, self.words), max(0, len(totals.common) - 1))
        self.common = totals.common[self.at] == self.words if len(totals.common) else np.zeros(len(self.words), dtype=bool)
        if self.common.any():
            self.seen = np.where(self.common, totals.seen[self.at], self.seen)

    def parent(self, totals: Totals) -> np.ndarray:
        """The parent restaurant's probability of each word."""
        ordered, held = self.by_word(self.tables), self.held
        if self.common.any():  # a common word keeps a single table in the parent
            ordered, held = np.where(self.common, totals.ordered[self.at], ordered), np.where(self.common, self.seen > 0, held)
        left = (STRENGTH + DISCOUNT * totals.parent_tables) / (totals.words + 1)
        return (ordered - DISCOUNT * held + left) / (STRENGTH + totals.parent_customers)

    def sweep(self, totals: Totals, luck: np.random.Generator) -> None:
        """Seat everyone anew, in all contexts and then in the parent restaurant."""
        share, many = self.parent(totals), self.customers > 1
        elsewhere = np.maximum(totals.tables[self.context[many]] - self.tables[many], 0)
        self.tables[many] = seat(self.customers[many], share[self.word[many]], elsewhere, luck)
        ordered = self.by_word(self.tables)
        some = (ordered > 0) & ~self.common
        elsewhere = np.maximum(totals.parent_tables - self.held[some], 0)
        self.held[some] = seat(ordered[some], np.full(some.sum(), 1 / (totals.words + 1)), elsewhere, luck)

    def likely(self, totals: Totals) -> np.ndarray:
        """The probability of each pair's word in its context. ``totals`` must be those
        of the present seating: only then do a context's words add up to 1."""
        left = (STRENGTH + DISCOUNT * totals.tables[self.context]) * self.parent(totals)[self.word]
        return (self.customers - DISCOUNT * self.tables + left) / (STRENGTH + totals.customers[self.context])

    def sums(self, common: np.ndarray, sample: int = 0) -> pa.RecordBatch:
        """This task's part of the totals of its present seating."""
        shared = np.isin(self.words, common)
        own, seen, ordered = ~shared, self.by_word(self.customers), self.by_word(self.tables)
        contexts = np.bincount(self.context, self.customers, minlength=CONTEXTS), np.bincount(self.context, self.tables, minlength=CONTEXTS)
        used = np.flatnonzero(contexts[0])
        columns = (
            np.concatenate([np.full(len(used), CONTEXT), np.full(shared.sum(), COMMON), [WORDS, PARENT]]),
            np.concatenate([used, self.words[shared].view(np.int64), [0, 0]]),
            np.concatenate([contexts[0][used], seen[shared], [seen[own].sum(), ordered[own].sum()]]),
            np.concatenate([contexts[1][used], ordered[shared], [(seen[own] > 0).sum(), self.held[own].sum()]]),
        )
        typed = [pa.array(c.astype(k)) for c, k in zip(columns, (int, int, float, float))]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), sample)), *typed], SUMS)


def totals_of(sums: DataFrame, common: np.ndarray, samples: int = 1) -> list[Totals]:
    """The totals of each sample's seating."""
    rows = sums.groupBy(*SUMS[:3]).agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
    columns = [np.asarray(rows[c]) for c in SUMS]
    return [total(*(c[columns[0] == i] for c in columns[1:]), common) for i in range(samples)]


def total(kind: np.ndarray, key: np.ndarray, a: np.ndarray, b: np.ndarray, common: np.ndarray) -> Totals:
    customers, tables = np.zeros(CONTEXTS), np.zeros(CONTEXTS)
    customers[key[kind == CONTEXT]], tables[key[kind == CONTEXT]] = a[kind == CONTEXT], b[kind == CONTEXT]
    seen, ordered = np.zeros(len(common)), np.zeros(len(common))
    at = np.searchsorted(common, key[kind == COMMON].view(np.uint64))
    seen[at], ordered[at] = a[kind == COMMON], b[kind == COMMON]
    some = (seen > 0).sum()  # each common word has a single table in the parent
    return Totals(
        customers, tables, common, seen, ordered,
        a[kind == WORDS].sum() + seen.sum(), b[kind == WORDS].sum() + some,
        a[kind == PARENT].sum() + ordered.sum(), b[kind == PARENT].sum() + some,
    )


def score_texts(
    docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", burn_in: int = 1, samples: int = 3, seed: int = 1
) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_tokens`` (words and the end
    of the text), ``n_known`` (those seen in learning), ``train_tokens`` (in
    all texts learned from), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text: by smoothed word
    counts alone, and by the model. The model learns from documents where
    ``held_out`` is false, and scores all. A-Z count as a-z and words are
    parted by ASCII white space. Null text is empty: its end is its only token.
    Repeated rows each count. ``docs`` must give the same rows in the same
    order when a task is run again, as files do.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    # Documents' own rows are spread by batch, the others go to their part.
    place = F.when(F.col("part") < 0, F.xxhash64("batch")).otherwise(F.col("part"))
    common = common_words(rows.select("text"), parts)
    packed = materialize(rows.mapInArrow(deal(parts, common), PACKED).repartition(parts // 4, place))
    sums = "sample bigint, kind bigint, key bigint, a double, b double"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield Share(batches).sums(common)

    (unseated,) = totals_of(packed.mapInArrow(count, sums), common)

    def settle(batches: Iterator[pa.RecordBatch]) -> tuple[Share, np.random.Generator]:
        """A task's words after burning in. Chance is the same in every pass, so each
        pass takes up the seating where the one before left it."""
        own, chance = Share(batches), np.random.default_rng([seed, TaskContext.get().partitionId()])
        own.adopt(unseated)
        for _ in range(burn_in):
            own.sweep(unseated, chance)
        return own, chance

    def burn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield settle(batches)[0].sums(common)

    settled = totals_of(packed.mapInArrow(burn, sums), common)[0] if burn_in else unseated

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, chance = settle(batches)
        for sample in range(samples):
            own.sweep(settled, chance)
            yield own.sums(common, sample)

    drawn = totals_of(packed.mapInArrow(draw, sums), common, samples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[int, bytes]] = []

        def passed() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept.extend((b, d) for b, p, d in zip(batch["batch"].to_pylist(), batch["part"].to_pylist(), batch["data"].to_pylist()) if p < 0)
                yield batch

        own, chance = settle(passed())
        likely = np.zeros(len(own.word))
        for totals in drawn:
            own.sweep(settled, chance)
            likely += own.likely(totals) / samples
        base = np.log10((own.seen + 0.1) / (settled.tokens + 0.1 * (settled.words + 1)))
        docs, which = np.unique(own.doc, return_inverse=True)
        by_doc = lambda values: np.bincount(which, values[own.pair], minlength=len(docs))
        sums = by_doc(np.log10(likely)), by_doc(base[own.word]), by_doc((own.seen > 0)[own.word])
        columns = [np.rint(x * unit).astype(np.int64) for x, unit in zip(sums, UNITS)]
        edges = np.searchsorted(docs, np.arange(len(own.batches) + 1) << 16)
        data = [pack((docs[a:b] & 0xFFFF).astype(np.uint16), *(c[a:b] for c in columns)) for a, b in zip(edges, edges[1:])]
        numbers = [b for b, _ in kept] + own.batches.tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int64()), pa.array([True] * len(kept) + [False] * len(data)), pa.array([d for _, d in kept] + data, pa.binary())], ["batch", "names", "data"]
        )

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, nulls = unpack(rows["data"][rows["names"]].iloc[0], "<i8", "<i8", "<i8")
        sums = np.zeros((3, len(ids)), dtype=float)
        for data in rows["data"][~rows["names"]]:
            docs, *values = unpack(data, "<u2", "<i8", "<i8", "<i8")
            sums[:, docs] += values
        sums /= UNITS[:, None]
        names = pd.Series(ids, dtype="Int64")
        names[nulls] = pd.NA
        return pd.DataFrame({"doc_id": names, "n_tokens": sizes, "n_known": sums[2].astype(np.int64), "train_tokens": int(settled.tokens), "base_score": sums[1], "score": sums[0]})

    scored = packed.mapInArrow(score, "batch bigint, names boolean, data binary").groupBy("batch")
    return scored.applyInPandas(gather, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
