"""Fingerprints, near copies, languages, quality and likelihood of texts."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import functions as F

from rankwise.llm import language, pitman_yor, quality, scaled_sketch, simhash
from rankwise.llm.components import connected_components

# Words made up for the tests, with letters typical of each language.
WORDS = {"en": "the thing with other weather then when white", "de": "der schön über nicht zwischen größe schule", "es": "el niño año señor qué mañana llave"}


def prose(rnd, lang, n):
    return " ".join(rnd.choice(WORDS[lang].split()) for _ in range(n)) + "."


def slow_fingerprint(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    base = [" ".join(str(rnd.randint(0, 99)) for _ in range(400)) for _ in range(6)]
    texts = [None, "", " ", "One", "one", "Two words"] + base * 3
    texts += [t.replace(rnd.choice(t.split()), "X", 1) for t in base * 15]
    docs = spark.createDataFrame([(1000 - i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs, 3, 3).collect()}
    marks = {1000 - i: slow_fingerprint(t or "", 3) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == marks
    smallest = {i: i for i in marks}
    while True:
        new = {i: min(smallest[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
        if new == smallest:
            break
        smallest = new
    assert {i: r["component_id"] for i, r in found.items()} == smallest
    assert simhash.near_duplicates(docs.limit(0), 3, 3).count() == 0


def test_near_pairs_for_each_distance(spark):
    rnd = random.Random(2)
    marks = {rnd.getrandbits(64) for _ in range(20)}
    for _ in range(300):
        marks.add(rnd.choice(sorted(marks)) ^ 1 << rnd.randrange(64))
    signed = [m - (m >> 63 << 64) for m in marks]
    table = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    for most in (1, 2, 3, 5):
        expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= most}
        assert {tuple(r) for r in simhash.near_pairs(table, most).collect()} == expected


def test_the_index_of_fingerprints_is_not_sent_whole_to_every_executor(spark, capsys):
    simhash.near_pairs(spark.range(100).withColumnRenamed("id", "fingerprint"), 3).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(7, 7), (None, 3)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 180)}}


def test_sketches_estimate_resemblance_and_containment(spark):
    rnd = random.Random(1)
    words = [str(rnd.random()) for _ in range(8000)]
    whole, half, part = " ".join(words), " ".join(words[:4000]), " ".join(words[1000:1400])
    rows = [(0, whole, half), (1, part, whole), (2, whole, whole), (3, None, " "), (4, "a b", "a b"), (5, "", "a b")]
    sketch = scaled_sketch.sketch()
    table = spark.createDataFrame(rows, "id long, a string, b string").select("id", sketch("a").alias("a"), sketch("b").alias("b"))
    got = [tuple(r) for r in table.select(scaled_sketch.resemblance("a", "b"), scaled_sketch.containment("a", "b")).collect()]
    assert abs(got[0][0] - 0.5) < 0.05 and abs(got[1][1] - 1) < 0.01 and got[1][0] < 0.1
    assert got[2:] == [(1, 1), (1, 1), (1, 1), (0, 1)]


def test_merged_sketches_stay_comparable(spark):
    words = [str(random.Random(2).random() * i) for i in range(1, 6001)]
    rows = [(" ".join(words[:5000]), " ".join(words[5000:5030]), " ".join(words[2000:2400]))]
    sketch = scaled_sketch.sketch()
    table = spark.createDataFrame(rows, "long string, short string, part string").select(*[sketch(c).alias(c) for c in ("long", "short", "part")])
    both = scaled_sketch.merged("long", "short")
    got = table.select(scaled_sketch.containment("part", both), scaled_sketch.resemblance(both, "long"), scaled_sketch.resemblance(both, scaled_sketch.merged("short", "long"))).first()
    assert got[0] == 1 and got[1] > 0.98 and got[2] == 1


def test_sketches_of_short_texts_find_edited_copies(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(200):
        words = [str(rnd.random()) for _ in range(rnd.randint(8, 60) if i % 2 else rnd.randint(100, 250))]
        kept = len(words) * 3 // 4
        rows.append((" ".join(words), " ".join(words[:kept]), (kept - 4) / (len(words) - 4)))
    sketch = scaled_sketch.sketch()
    table = spark.createDataFrame(rows, "a string, b string, share double").select(sketch("a").alias("a"), sketch("b").alias("b"), "share")
    got = table.select("share", scaled_sketch.resemblance("a", "b").alias("near"), scaled_sketch.containment("b", "a").alias("part")).collect()
    assert all(abs(r["near"] - r["share"]) < (1e-9 if i % 2 else 0.25) for i, r in enumerate(got))
    assert all(r["part"] == 1 for r in got)


def test_language_of_held_out_and_odd_texts(spark):
    rnd = random.Random(4)
    rows = [(i, prose(rnd, lang, rnd.randint(3, 40)), lang) for i in range(100) for lang in WORDS]
    docs = spark.createDataFrame(rows + [(-1, None, "en"), (-2, "a text", None)], "doc_id long, text string, lang string")
    learned = language.learn(docs.filter("doc_id < 70"))
    got = docs.filter("doc_id >= 70").withColumn("found", language.identify(learned, "text")).collect()
    assert np.mean([r["found"]["lang"] == r["lang"] for r in got]) > 0.98 and all(r["found"]["accepted"] for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !? ½ ² Ⅷ",), ("Привет как дела сегодня",)], "text string")
    found = [tuple(r["f"]) for r in odd.select(language.identify(learned, "text").alias("f")).collect()]
    assert found[:3] == [("und", 0.0, False)] * 3 and not found[3][2]
    nothing = language.learn(docs.limit(0))
    assert odd.select(language.identify(nothing, "text")["lang"]).distinct().collect() == [("und",)]


def test_texts_with_letters_stay_if_no_text_has_a_label(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "12 !?", None), (3, None, None)], "doc_id long, text string, lang string")
    found = docs.select("doc_id", language.identify(language.learn(docs), "text").alias("f")).collect()
    assert {r["doc_id"]: tuple(r["f"]) for r in found} == {1: ("und", 0.0, True), 2: ("und", 0.0, False), 3: ("und", 0.0, False)}


def test_texts_of_a_language_left_out_of_learning_are_rejected(spark):
    """The languages share half of their words, as related ones do."""
    rnd = random.Random(7)
    mixed = lambda lang: " ".join(rnd.choice([prose(rnd, lang, 1), "radio taxi hotel"]) for _ in range(rnd.randint(8, 40)))
    docs = spark.createDataFrame([(i, mixed(lang), lang) for i in range(100) for lang in WORDS], "doc_id long, text string, lang string")
    for left_out in WORDS:
        learned = language.learn(docs.filter((F.col("lang") != left_out) & (F.col("doc_id") < 70)))
        got = docs.filter("doc_id >= 70").select("lang", language.identify(learned, "text")["accepted"].alias("accepted")).collect()
        assert np.mean([r["accepted"] for r in got if r["lang"] != left_out]) > 0.95
        assert np.mean([r["accepted"] for r in got if r["lang"] == left_out]) < 0.05


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(6)
    clean = lambda: [prose(rnd, "en", rnd.randint(5, 20)) for _ in range(rnd.randint(1, 6))]
    junk = lambda: [prose(rnd, "en", 12).upper().replace(" ", "!! ") for _ in range(rnd.randint(2, 6))]
    rows = [(i, "\n".join(clean() if i % 3 else clean()[:1] + junk()), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = quality.learn(docs.filter("doc_id < 200").drop("quality"), docs.select("doc_id", "quality"))
    got = docs.filter("doc_id >= 200").withColumn("score", quality.score(field, "text")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in got]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), (" \n\n ",)], "text string").select(quality.score(field, "text").alias("s"))
    assert all(r["s"] > 0.5 for r in odd.collect())


def test_likelihood_learns_which_word_follows(spark):
    rnd = random.Random(8)
    pairs = [("red", "apple"), ("green", "pear"), ("blue", "plum")]
    text = lambda: " ".join(w for _ in range(20) for w in rnd.choice(pairs))
    rows = [(i, text(), i % 10 == 0, "old") for i in range(400)] + [(1000, None, True, "old"), (1001, "red APPLE unheard", True, "old"), (1002, "apple red plum green pear blue", True, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score string").coalesce(2)
    got = {r["doc_id"]: r for r in pitman_yor.score_texts(docs, F.col("held_out")).collect()}
    assert len(got) == 403 and got[0]["n_tokens"] == 41 and got[0]["train_tokens"] == 360 * 41
    assert got[1000]["n_tokens"] == 1 and (got[1001]["n_tokens"], got[1001]["n_known"]) == (4, 3)
    held = [got[i] for i in range(0, 400, 10)]
    # Every second word is certain, every other one is one of three.
    assert abs(np.mean([r["score"] for r in held]) / (20 * np.log10(1 / 3)) - 1) < 0.25
    assert all(r["score"] > r["base_score"] + 5 for r in held)
    assert got[1002]["score"] < got[0]["score"] / 4
    assert pitman_yor.score_texts(docs.limit(0), F.col("held_out")).count() == 0


def test_likelihood_does_not_depend_on_how_texts_are_batched(spark):
    """Each topic fills a few neighbouring texts, so its words are common in
    some small batches and rare in others."""
    rnd = random.Random(3)
    word = lambda i: rnd.choice([f"topic{i // 50}", f"topic{rnd.randrange(8)}", *(f"w{rnd.randrange(30)}" for _ in range(3))])
    rows = [(i, " ".join(word(i) for _ in range(40)), i % 10 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    assert docs.rdd.getNumPartitions() > 1
    small, large = ({r["doc_id"]: r["score"] for r in pitman_yor.score_texts(d, F.col("held_out")).collect()} for d in (docs, docs.coalesce(1)))
    assert max(abs(small[i] - large[i]) for i in small) < 1e-4


def test_seatings_match_the_exact_distribution():
    """Four customers of one word, all ways to seat them counted out."""
    share, others, d, s = 0.3, 5, pitman_yor.DISCOUNT, pitman_yor.STRENGTH
    ways = {(1,): 1.0}
    for _ in range(3):
        more = {}
        for tables, weight in ways.items():
            for i, size in enumerate(tables):
                key = tuple(sorted(tables[:i] + (size + 1,) + tables[i + 1 :]))
                more[key] = more.get(key, 0) + weight * (size - d)
            key = tuple(sorted((*tables, 1)))
            more[key] = more.get(key, 0) + weight * share * (s + d * (others + len(tables)))
        ways = more
    exact = sum(len(t) * w for t, w in ways.items()) / sum(ways.values())
    n = 200_000
    drawn = pitman_yor.seat(np.full(n, 4.0), np.full(n, share), np.full(n, float(others)), np.random.default_rng(1))
    assert abs(drawn.mean() - exact) < 0.03


def test_words_of_a_context_add_up_to_one(spark, monkeypatch):
    rnd = random.Random(8)
    vocabulary = [f"w{i}" for i in range(25)]
    texts = [" ".join(rnd.choices(vocabulary, [1 / (i + 1) for i in range(25)], k=rnd.randint(0, 30))) for _ in range(300)]
    monkeypatch.setattr(pitman_yor, "TaskContext", type("Task", (), {"get": lambda: type("Got", (), {"partitionId": lambda self: 0})()}))
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": texts, "held_out": [i % 5 == 0 for i in range(300)]})
    frequent = np.array([xxhash.xxh3_64_intdigest(b"w0")], dtype=np.uint64)
    packed = list(pitman_yor.deal(3, frequent)(iter([docs])))
    tasks = [pitman_yor.Share(iter([b.filter(pa.compute.equal(b["part"], p)) for b in packed])) for p in range(3)]
    frame = lambda: spark.createDataFrame(pa.Table.from_batches([t.sums(frequent) for t in tasks]))
    (totals,) = pitman_yor.totals_of(frame(), frequent)
    luck = np.random.default_rng(0)
    for task in tasks:
        task.adopt(totals)
    for _ in range(3):
        for task in tasks:
            task.sweep(totals, luck)
        (totals,) = pitman_yor.totals_of(frame(), frequent)
    shares = {w: p for t in tasks for w, p in zip(t.words.tolist(), t.parent(totals))}
    unknown = (pitman_yor.STRENGTH + pitman_yor.DISCOUNT * totals.parent_tables) / (totals.words + 1) / (pitman_yor.STRENGTH + totals.parent_customers)
    assert abs(sum(shares.values()) + unknown - 1) < 1e-9
    for context in np.flatnonzero(totals.customers):
        likely = {w: p for t in tasks for w, c, p in zip(t.words[t.word].tolist(), t.context, t.likely(totals)) if c == context}
        new = (pitman_yor.STRENGTH + pitman_yor.DISCOUNT * totals.tables[context]) / (pitman_yor.STRENGTH + totals.customers[context])
        rest = sum(p for w, p in shares.items() if w not in likely) + unknown
        assert abs(sum(likely.values()) + new * rest - 1) < 1e-9
