"""Whitening, filter interactions and web archives against plain Python."""

import gzip
import hashlib
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from rankwise.llm import filter_audit, queries, warc, whitening


def test_leading_pairs_match_a_dense_solver():
    random = np.random.default_rng(3)
    for dims, falling in [(3, 1.0), (64, 1.0), (200, 0.97)]:
        rows = random.standard_normal((900, dims)) * falling ** np.arange(dims)
        matrix = rows.T @ rows
        values, vectors = whitening.leading_pairs(lambda block: matrix @ block, dims, min(16, dims))
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], rtol=1e-12)
        assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_whitened_vectors(spark):
    random = np.random.default_rng(4)
    vectors = [[int(x) for x in row] for row in random.integers(-60, 60, (70, 20)) * np.arange(1, 21) + 1_000_000]
    rows = [(i, v, "old") for i, v in enumerate(vectors + vectors[:9])] + [(900, None, ""), (901, [None] * 20, ""), (902, [1, 2], ""), (903, [], ""), (904, [2**40] * 20, "")]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, component string").repartition(5)
    found = whitening.whitened(table, components=4).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 79 * 4 and set(found["n"]) == {70}

    x = np.array(vectors)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))[[*range(70), *range(9)]]
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(79, 4)), np.abs(expected), atol=1e-9)
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    sums = x.sum(axis=0).tolist()
    assert found["deviation"].tolist()[::4] == [sum((70 * a - s) ** 2 for a, s in zip(v, sums)) for v in vectors + vectors[:9]]
    assert found["identity_error"].max() < 1e-12

    flat = spark.createDataFrame([(1, [5, i % 2]) for i in range(6)], "vec_id bigint, vector array<bigint>")
    assert {r["component"] for r in whitening.whitened(flat).collect()} == {1}  # one dimension never varies
    for same in (flat.limit(0), flat.limit(1)):
        empty = whitening.whitened(same)
        assert empty.count() == 0 and empty.columns == list(found.columns)


def test_filters_in_every_order(spark):
    random = np.random.default_rng(5)
    rows = [(["x", "y", None][i % 3], *(bool(b) if random.random() < 0.9 else None for b in random.integers(0, 2, 4))) for i in range(200)]
    table = spark.createDataFrame(rows + [("calm", False, False, None, None)], "part string, A boolean, B boolean, C boolean, good boolean")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.interactions(table, F.col("part"), "ABC", ["good"]).collect()}
    assert len(found) == 4 * 6 * 3
    for part in ("x", "y", None, "calm"):
        docs = [dict(zip("ABCg", r[1:])) for r in rows if r[0] == part] if part != "calm" else [{}]
        removed_in_all = dict.fromkeys("ABC", 0)
        for order in permutations("ABC"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d.get(name)]
                redundant = sum(bool(d.get(name)) for d in docs) - len(gone)
                left = [d for d in left if not d.get(name)]
                removed_in_all[name] += len(gone)
                row = found[part, "".join(order), step]
                assert (row["kept"], row["removed"], row["redundant"], row["good_lost"]) == (len(left), len(gone), redundant, sum(bool(d["g"]) for d in gone))
                assert row["unique_fails"] == sum(d.get(name) is True and sum(bool(d.get(f)) for f in "ABC") == 1 for d in docs)
        assert all(found[part, "ABC", i]["shapley"] == removed_in_all[name] for i, name in enumerate("ABC", 1))
    assert filter_audit.interactions(table.limit(0), F.col("part"), "AB").count() == 0


def test_words_and_repeats(spark):
    texts = ["a b\x0ba A b", "", None, " \t", "x " * 30_000]
    counts = spark.createDataFrame([(t,) for t in texts], "text string").select(filter_audit.word_counts("text").alias("w")).select("w.*")
    assert [tuple(r) for r in counts.collect()] == [(4, 3), (0, 0), (0, 0), (0, 0), (30_000, 1)]
    rows = [(5, "a"), (3, "a"), (3, "a"), (4, "b"), (None, "a"), (None, "c"), (9, "a")]
    found = filter_audit.repeated_texts(spark.createDataFrame(rows, "doc_id bigint, digest string"), "doc_id", "digest", "copy")
    assert {(r["doc_id"], r["digest"]) for r in found.filter("copy").collect()} == {(5, "a"), (9, "a")} and found.count() == len(rows)


def test_pages_survive_archives(spark, scratch_dir):
    long, copy = "é" * 300_000, "<p>" + "same " * 40
    rows = [(7, "http://a/?q=1 2\r\nX: y", copy), (3, "http://b", copy), (9, None, copy), (1, "c", "short"), (2, "c", "short"), (4, "d", None), (5, "é", long), (6, "f", "WARC/1.1\r\n\r\n" * 20)]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id bigint, url string, html string, payload string")
    warc.write_archives(pages, scratch_dir + "/archives")
    records = warc.read_archives(spark, scratch_dir + "/archives")
    found = {int(r["record_id"]): r for r in records.collect()}
    assert len(found) == len(rows) and not any(r["fault"] for r in found.values())
    for page_id, url, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        again = html == copy and page_id != 3
        assert (row["record_type"], row["refers_to"]) == (("revisit", "3") if again else ("response", None))
        assert row["payload_digest"] == "sha256:" + hashlib.sha256(payload).hexdigest() and row["payload_bytes"] == len(payload)
        assert row["payload"] == (None if again else payload)
    assert found[7]["uri"] == "http://a/?q=1%202%0D%0AX:%20y" and found[9]["uri"] is None
    for file in Path(scratch_dir, "archives").glob("part-*"):  # ordinary gzip tools read them
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")

    warc.write_archives(pages.limit(0), scratch_dir + "/none")
    assert warc.read_archives(spark, scratch_dir + "/none").count() == 0


@pytest.mark.parametrize("zipped", [True, False])
def test_reader_goes_on_after_damage(spark, scratch_dir, zipped):
    # The damage below is made up for this test.
    payloads = [b"page %d " % i * 50 for i in range(9)]
    plain = [warc.record(str(i), None, p, hashlib.sha256(p).hexdigest(), None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    parts = [bytearray(gzip.compress(r, mtime=0) if zipped else r) for r in plain]
    parts[2][len(parts[2]) // 2] ^= 0xFF  # a flipped byte
    parts[4] = parts[4][:-40]  # lost bytes
    parts[5] = bytearray(b"noise \x1f\x8b\x08 WARC/1.1 noise")
    parts[8] = parts[8][:70]  # a file that ends too soon
    starts = np.cumsum([0, *map(len, parts)]).tolist()
    Path(scratch_dir, "damaged").write_bytes(b"".join(parts))
    rows = warc.read_archives(spark, scratch_dir).orderBy("start").collect()
    assert [int(r["record_id"]) for r in rows if not r["fault"]] == [0, 1, 3, 6, 7]
    assert all(r["payload"] == payloads[int(r["record_id"])] for r in rows if not r["fault"])
    assert [(r["start"], r["end"]) for r in rows if r["fault"]] == [(starts[2], starts[3]), (starts[4], starts[6]), (starts[8], starts[9])]


def test_foreign_digests():
    assert warc.is_digest("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", b"") and not warc.is_digest("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", b"x")
    assert warc.is_digest("unknown:1", b"")


def test_jobs_over_odd_tables(spark):
    data_dir = sf_dir("odd")
    whitened = queries.whitened_embeddings(spark, data_dir).agg(F.max("identity_error"), F.count_distinct("component")).first()
    assert whitened[0] < 1e-10 and whitened[1] == 16
    audit = queries.filter_interactions(spark, data_dir)
    documents = queries.table(spark, data_dir, "documents")
    assert audit.count() == 600 * documents.select(F.coalesce("source", F.lit(""))).distinct().count()
    assert audit.filter("filter_order = 'ABCDE' and step = 1").agg(F.sum(F.col("kept") + F.col("removed"))).first()[0] == documents.count()
    assert queries.archived_pages(spark, data_dir).count() == queries.table(spark, data_dir, "pages").count()
