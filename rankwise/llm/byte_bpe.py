"""Byte-level BPE: text to token ids and back, by a file of ranks.

A text is cut into pre-tokens by a pattern. A pre-token that is in the
vocabulary is one token: a minimal perfect hash finds its id with one probe a
level and one comparison. Any other pre-token starts as a chain of single
bytes, and a heap gives the neighbouring pair of lowest rank to merge next.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.batches import in_slices
from rankwise.llm.recent import Recent

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in front of a run of anything else. No pre-token crosses from
#: other characters into white space, so each of these is cut on its own.
SPACE = r"\t-\r \x85\xa0  -     　"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank. Each line holds a token in
    base 64 and its rank; ranks run from 0 without gaps."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} have gaps or repeat")
    return [token for _, token in ranked]


class PerfectHash:
    """Maps each of n known keys to its own number below n.

    One hash puts a key into a bucket and gives it two numbers; the bucket's
    shift combines them so that no two keys meet. Buckets choose their shifts
    in turn, the fullest first, and a key alone in its bucket takes a place
    that is still free. An unknown key gets some number too, so callers
    compare the key that they find there.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.shifts = [0] * (self.size // 2 + 1)
        buckets: dict[int, list[tuple[int, int]]] = {}
        for key in keys:
            bucket, *numbers = self._numbers(key)
            buckets.setdefault(bucket, []).append(tuple(numbers))
        free = set(range(self.size))
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                places = {free.pop()}
                self.shifts[bucket] = -1 - min(places)
            else:
                shift = 0
                while len(places := {self._place(a, b, shift) for a, b in members} & free) < len(members):
                    shift += 1
                self.shifts[bucket] = shift
                free -= places

    def _numbers(self, key: bytes) -> tuple[int, int, int]:
        hashed = xxhash.xxh3_64_intdigest(key)
        return hashed % len(self.shifts), hashed >> 40, hashed >> 16 & 0xFFFFFF | 1

    def _place(self, a: int, b: int, shift: int) -> int:
        return ((a + shift * b) * 0x9E3779B97F4A7C15 >> 20 & 0xFFFFFFFFFF) % self.size

    def __call__(self, key: bytes) -> int:
        bucket, a, b = self._numbers(key)
        shift = self.shifts[bucket]
        return self._place(a, b, shift) if shift >= 0 else -1 - shift


class ByteBPE:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes]):
        self.number = PerfectHash(tokens)
        self.by_number = [(b"", -1)] * len(tokens)
        self.merges = {}
        for rank, token in enumerate(tokens):
            self.by_number[self.number(token)] = (token, rank)
            self.merges[token] = rank
        self.single = {token[0]: rank for token, rank in self.merges.items() if len(token) == 1}
        self.pairs = {tuple(token): rank for token, rank in self.merges.items() if len(token) == 2}
        self.cut = regex.compile(PATTERN).findall
        self.words = Recent(self.encode_word)

    def whole(self, piece: bytes) -> int:
        """The id of a pre-token that is a token, else -1."""
        token, rank = self.by_number[self.number(piece)]
        return rank if token == piece else -1

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself: of all neighbours, the
        pair with the lowest rank merges first, the leftmost if several have it."""
        size, rank_of, pop, push = len(piece), self.merges.get, heapq.heappop, heapq.heappush
        ids = list(map(self.single.__getitem__, piece))  # of the part that starts here
        end = list(range(1, size + 1))  # where that part ends; 0: now within an earlier part
        before = list(range(-1, size))  # where the part in front starts
        heap = [(rank, i, i + 2) for i, rank in enumerate(map(self.pairs.get, zip(piece, piece[1:]))) if rank is not None]
        heapq.heapify(heap)
        while heap:
            merged, start, stop = pop(heap)
            middle = end[start]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two has merged since
            ids[start], end[start], end[middle], before[stop] = merged, stop, 0, start
            if stop < size and (rank := rank_of(piece[start : end[stop]])) is not None:
                push(heap, (rank, start, end[stop]))
            left = before[start]
            if left >= 0 and (rank := rank_of(piece[left:stop])) is not None:
                push(heap, (rank, left, stop))
        return [rank for rank, stop in zip(ids, end) if stop]

    def encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.whole(raw)
        return array("I", [rank] if rank >= 0 else self.merge(raw)).tobytes()

    def encode_word(self, word: str) -> bytes:
        """A word's pre-tokens are looked up in the table of words too: cut on its own, a
        pre-token stays whole. A second table would hold most of them twice."""
        if word.isascii() and word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            return self.encode_piece(word)
        pieces = self.cut(word)
        return self.encode_piece(word) if len(pieces) == 1 else b"".join(map(self.words.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))


def join(values: pa.Array) -> bytes:
    """All values of a binary array in one."""
    ends = np.frombuffer(values.buffers()[1], dtype=np.int32)[values.offset : values.offset + len(values) + 1]
    return values.buffers()[2][ends[0] : ends[-1]].to_pybytes() if len(values) else b""


@lru_cache(maxsize=1)
def _bpe(tokens: tuple[bytes, ...]) -> ByteBPE:
    """Kept by a worker from one task to the next."""
    return ByteBPE(list(tokens))


class Codec:
    """Column functions for one rank file, whose tokens (under a megabyte)
    are sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str):
        self.tokens: Broadcast = spark.sparkContext.broadcast(tuple(read_ranks(path)))

    def encode(self, text: Column | str) -> Column:
        """``array<int>`` of token ids; null counts as empty text, which has none."""
        tokens = self.tokens

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _bpe(tokens.value)
            for texts in in_slices(batches):
                packed = [bpe.encode(t.as_py() or "") for t in texts]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for; null for null."""
        tokens = self.tokens

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = pa.array(tokens.value, pa.binary())
            for lists in in_slices(batches):
                yield pa.array([join(vocabulary.take(x.values)) if x.is_valid else None for x in lists], pa.binary())

        return decode(ids)
