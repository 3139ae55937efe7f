"""Token ids, token files and packing against the public tokenizer libraries
and against plain Python."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankwise.llm import byte_bpe, orc_tokens, packing, word_tokens
from rankwise.llm.recent import Recent
from rankwise.session import new_path

FOLDER = os.environ.get("TOKENIZER_DIR", "")
LETTERS = "aab 's 're  \n\t\x85\x1c\xa0éßñİΣ,.!?1²漢字ا̈😀_-theing\u2003<|endoftext|>"
# Made up to hold every odd case: empty, white space alone, one very long word, repeated texts.
TEXTS = [None, "", "  \n ", "The end.", "The end.", "a" * 30_000, "don't STOP  now\n\n 'tis 42", "Straße élan İstanbul ΑΣ ñandú", "漢字 and 😀"]


def random_texts(n):
    rnd = random.Random(7)
    return ["".join(rnd.choice(LETTERS) for _ in range(rnd.randint(0, 25))) for _ in range(n)]


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_byte_bpe_equals_the_library_and_decodes_back(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = TEXTS + random_texts(3000)
    codec = byte_bpe.Codec(spark, path)
    rows = table(spark, texts).withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids")).collect()
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_byte_bpe_holds_each_looked_up_string_once():
    bpe = byte_bpe.ByteBPE(byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")))
    bpe.encode("la mañana, la mañana está aquí; está 12 mañana's")
    held = [key for table in vars(bpe).values() if isinstance(table, Recent) for key in table]
    assert " mañana" in held and len(held) == len(set(held))


def test_perfect_hash_numbers_every_key_once():
    keys = [f"key {i}".encode() for i in range(5000)]
    number = byte_bpe.PerfectHash(keys)
    assert sorted(map(number, keys)) == list(range(5000))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_word_ids_equal_the_library(library):
    own = word_tokens.WordTokenizer(library.to_str())
    for text in [t or "" for t in TEXTS] + random_texts(5000):
        assert own.encode(text) == packed(library.encode(text, add_special_tokens=False).ids)


def test_token_files_hold_all_ids_in_document_order(spark, library):
    docs = table(spark, TEXTS * 20).orderBy(F.rand(1))
    path = new_path(spark, "token-files")
    orc_tokens.write_token_files(docs, word_tokens.packed_ids(library.to_str(), 1), path)
    rows = orc_tokens.read_token_files(spark, path).withColumn("crc", F.crc32(orc_tokens.as_packed("ids"))).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS * 20, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_ids"], row["ids"], row["crc"]) == (start, len(ids), ids, zlib.crc32(packed(ids)))
        start += len(ids)


def test_pieces_cover_each_document(spark):
    docs = spark.createDataFrame([(1, packed(range(10))), (2, packed([5])), (3, b""), (4, None)], "doc_id long, ids binary")
    rows = packing.cut_pieces(docs, "ids", 4).orderBy("doc_id", "piece").collect()
    assert [(r["doc_id"], r["piece"], r["start"], r["length"]) for r in rows] == [(1, 0, 0, 4), (1, 1, 4, 4), (1, 2, 8, 2), (2, 0, 0, 1)]
    assert b"".join(bytes(r["ids"]) for r in rows[:3]) == packed(range(10))


def best_fit(lengths, room):
    """Best fit decreasing, one piece at a time."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, gap in enumerate(gaps) if gap >= length]
        if fits:
            gaps[min(fits, key=lambda i: gaps[i])] -= length
        else:
            gaps.append(room - length)
    return len(gaps)


def test_packing_is_gapless_and_as_tight_as_best_fit(spark):
    rnd = random.Random(3)
    lengths = [rnd.choice([1, 1, 2, 7, 30, 33, 50, 51, 64, 100]) for _ in range(3000)]
    # A third of the pieces are equal, ids repeat, and old columns have the new names.
    pieces = spark.createDataFrame([(i // 2, n, "old") for i, n in enumerate(lengths + [1] * 1500)] + [(None, None, None)], "id long, length long, offset string")
    rows = packing.pack(pieces, 100, ["id"]).collect()
    assert len(rows) == 4501 and [r["sequence_id"] for r in rows if r["length"] is None] == [None]
    by_sequence = {}
    for row in rows:
        if row["length"]:
            by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(by_sequence) == best_fit(lengths + [1] * 1500, 100)


def test_packing_refuses_long_pieces_and_keeps_empty_tables(spark):
    pieces = spark.createDataFrame([(1, 101)], "id long, length long")
    with pytest.raises(ValueError):
        packing.pack(pieces, 100, ["id"])
    assert packing.pack(pieces.filter("id > 1"), 100, ["id"]).count() == 0
