"""Token ids of whole texts by a word-level BPE file of the ``tokenizers``
library.

Such a tokenizer drops white space and never joins words, so the ids of a text
are the ids of its words in turn. Each distinct word is encoded once by the
library and then looked up; texts repeat their words so often that this is
many times faster than encoding them in full.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankwise.llm.batches import in_slices
from rankwise.llm.recent import Recent

#: The white space of Python's split() that the tokenizer counts as text, or may.
DOUBTFUL_SPACE = re.compile("[\x1c-\x1f\x85]")
#: Words of ASCII marks and Latin letters, which no normal form changes.
LATIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
#: Pieces of such a word in lower case, as the tokenizer cuts them.
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")
#: Bytes that the vocabulary writes as characters from U+0100 on, in order.
HIDDEN = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.pieces, self.words = Recent(self.encode_piece), Recent(self.encode_word)

    def encode_piece(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(HIDDEN)
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()

    def encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.encode_piece(word.lower())
        if LATIN.fullmatch(word):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        words = [text] if DOUBTFUL_SPACE.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def tokenizer(tokenizer_json: str) -> WordTokenizer:
    """Kept by a worker from one task to the next."""
    return WordTokenizer(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text: about two megabytes, sent to executors with
    the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class packed_ids:
    """Text -> binary ids (little-endian unsigned 32-bit), ``end_id`` last. Null
    counts as empty text, which is the end id alone. Called with a column, it
    returns a column; ``slices`` does the same within a task of the caller's."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer_json, self.end = tokenizer_json, np.array([end_id], dtype="<u4").tobytes()

    def slices(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        words = tokenizer(self.tokenizer_json)
        for texts in in_slices(batches):
            yield pa.array([words.encode(t.as_py() or "") + self.end for t in texts], pa.binary())

    def __call__(self, text: Column | str) -> Column:
        slices = self.slices

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from slices(batches)

        return encode(text)
