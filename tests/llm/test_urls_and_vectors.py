"""URL rules and inner-product search against plain Python."""

import random

import numpy as np
from pyspark.sql import functions as F

from rankwise.llm import inner_products
from rankwise.llm.url_filter import GlobAutomaton, Rule, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def test_longest_rule_wins(spark):
    cases = {
        "https://www.Example.com/en/1?x=/en/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/x.net/es/": ("a.net", "/x.net/es/", None, "allow"),
        "http://net/es/#top": ("net", "/es/", "net/es/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://a.com/" + "é" * 5000: ("a.com", "/" + "é" * 5000, "com/", "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, rule string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == cases[row["url"]]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def fits(pattern, text):
    if not pattern:
        return not text
    if pattern.startswith("**"):
        return any(fits(pattern[2:], text[i:]) for i in range(len(text) + 1))
    if pattern[0] == "*":
        return any(fits(pattern[1:], text[i:]) for i in range(len(text) + 1) if "/" not in text[:i])
    return bool(text) and (text[0] == pattern[0] or pattern[0] == "?" and text[0] != "/") and fits(pattern[1:], text[1:])


def test_automaton_equals_backtracking():
    rnd = random.Random(9)
    patterns = ["".join(rnd.choice(["a", "b", "/", "*", "**", "?"]) for _ in range(rnd.randint(1, 8))).replace("***", "**") for _ in range(80)]
    patterns = [p for p in patterns if "***" not in p]
    texts = ["".join(rnd.choice("ab/é") for _ in range(rnd.randint(0, 10))) for _ in range(300)]
    found = GlobAutomaton(patterns).matches(texts)
    assert found.tolist() == [[fits(p, t) for p in patterns] for t in texts]


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), (rng.normal(size=8) * rng.exponential()).tolist()) for i in rng.permutation(3000)]
    rows += [(5000 + i, [0.5] * 8) for i in range(900)]  # many ties
    rows += [(9000, None), (9010, [1.0, None]), (9020, [float("nan")] * 8), (9030, [float("inf")] * 8), (9040, [2.0]), (9050, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", inner_products.whole_numbers("embedding", 256).alias("vector"), F.lit(1).alias("length"))
    got = {tuple(r) for r in inner_products.top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5).collect()}
    usable = [(i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    ids, parts = np.array([i for i, _ in usable]), np.array([[np.floor(256 * x) for x in v] + [0] * (8 - len(v)) for _, v in usable], dtype=np.int64)
    expected = set()
    for query in np.flatnonzero(ids % 50 == 0):
        scores = parts @ parts[query]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[query]][:5]
        expected |= {(int(ids[query]), rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(best)}
    assert got == expected
    few = vectors.filter("vec_id IN (0, 1, 2)")
    assert inner_products.top_inner_products(few, F.col("vec_id") == 0, 5).count() == 2
    assert inner_products.top_inner_products(few.limit(0), F.col("vec_id") == 0, 5).count() == 0
