"""Allow and block rules over web addresses, all matched in one pass.

Rules are glob patterns over a canonical address: a dot, the host in lower
case, and the path. In a pattern ``*`` stands for any run of characters
without a slash, ``**`` for any run at all, ``?`` for one character other
than a slash. All patterns together form one automaton whose states are the
bits of a few 64-bit words; reading a character is a shift, two masks and an
"or" for every pattern at once, and numpy does it for a whole batch of
addresses.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``;
    both may hold wildcards."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"*.{self.host.lower()}{self.path}**"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of an address; both are empty
    for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


class GlobAutomaton:
    """Shift-And over packed patterns. Each pattern owns one bit for "nothing
    read yet" and one for each character it asks for; a wildcard run is a bit
    that may stay set."""

    def __init__(self, patterns: list[str]):
        self.alphabet = np.unique(np.array([ord("/"), *(ord(c) for p in patterns for c in p)], dtype=np.uint32))
        slash, other = int(np.searchsorted(self.alphabet, ord("/"))), len(self.alphabet)
        begins, ends, steps, loops = [], [], [], []
        bit = 0
        for pattern in patterns:
            begins.append(bit)
            at = 0
            while at < len(pattern):
                if pattern[at] == "*":
                    run = len(pattern[at:]) - len(pattern[at:].lstrip("*"))
                    loops += [(bit, s) for s in range(other + 1) if run > 1 or s != slash]
                    at += run
                    continue
                bit += 1
                if pattern[at] == "?":
                    steps += [(bit, s) for s in range(other + 1) if s != slash]
                else:
                    steps.append((bit, int(np.searchsorted(self.alphabet, ord(pattern[at])))))
                at += 1
            ends.append(bit)
            bit += 1
        self.words = max(1, -(-bit // 64))
        self.begin = self._masks([(b, 0) for b in begins], 1)[0]
        self.step, self.loop = self._masks(steps, other + 1), self._masks(loops, other + 1)
        self.ends = np.array(ends, dtype=np.int64)

    def _masks(self, bits: list[tuple[int, int]], rows: int) -> np.ndarray:
        masks = np.zeros((rows, self.words), dtype=np.uint64)
        for bit, row in bits:
            masks[row, bit // 64] |= np.uint64(1 << bit % 64)
        return masks

    def matches(self, texts: list[str]) -> np.ndarray:
        """One row for each text, one boolean column for each pattern."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        longest_first = np.argsort(-lengths, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
        symbols = np.searchsorted(self.alphabet, codes)
        known = self.alphabet[np.minimum(symbols, len(self.alphabet) - 1)] == codes
        symbols = np.where(known, symbols, len(self.alphabet))
        starts = (np.cumsum(lengths) - lengths)[longest_first]
        falling = -lengths[longest_first]
        state = np.tile(self.begin, (len(texts), 1))
        for at in range(int(lengths.max(initial=0))):
            live = np.searchsorted(falling, -at)  # texts longer than `at` stand first
            now, read = state[:live], symbols[starts[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[read]) | (now & self.loop[read])
        found = np.empty((len(texts), len(self.ends)), dtype=bool)
        found[longest_first] = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its
    ``verdict``.

    Among rules of one length the first given wins. An address that no rule
    fits, a null and text that is no address get a null rule and ``default``.
    Columns of these four names are replaced; all others and repeated rows
    stay as they are.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    automaton = GlobAutomaton([r.pattern for r in ranked])
    names = pa.array([r.text for r in ranked], pa.string())

    @F.arrow_udf("string")
    def longest_rule(address: pa.Array) -> pa.Array:
        found = automaton.matches(address.to_pylist())
        first = found.argmax(axis=1) if len(ranked) else np.zeros(len(address), dtype=np.int64)
        return names.take(pa.array(first, mask=~found.any(axis=1)))

    host, path = host_and_path(F.col(url))
    verdict = F.lit(default)
    for rule in reversed(ranked):
        verdict = F.when(F.col("rule") == rule.text, rule.verdict).otherwise(verdict)
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", longest_rule(F.concat(F.lit("."), "host", "path")))
    return judged.withColumn("verdict", verdict)
