"""Location similarity: how many word pairs of a typed wish and a campus
location overlap, where a pair overlaps when either word contains the other.

Two forms are provided. ``similarity_score`` is a column expression for
scoring a handful of locations against one wish. ``similarity_pairs`` scores
every distinct wish against every distinct location without forming all
pairs: words are cut into the pieces that have the length of some word on the
other side, and the two containment directions become equi-joins on (word =
piece of the other word). So the work grows with the text typed and with the
number of matches, not with wishes x locations, and a wish of any length costs
no more than a few pieces for each of its characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.text import words


def similarity_score(query_words: Column, location_words: Column) -> Column:
    """Number of (query word, location word) pairs where either contains the
    other, for two arrays of distinct non-empty words."""
    hits = F.transform(
        query_words,
        lambda q: F.size(F.filter(location_words, lambda w: F.contains(w, q) | F.contains(q, w))),
    )
    return F.aggregate(hits, F.lit(0), lambda acc, x: acc + x).cast("bigint")


# Characters of a long word that are cut into pieces together.
CHUNK = 256


def _digest(text: Column) -> Column:
    """Stands for a text of any length in joins and shuffles."""
    return F.sha2(text, 256)


def containing(words_: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs (outer, inner) of digests: every word of ``words_`` with every one of
    ``parts`` that it contains. Both tables have one column, ``word``, of distinct
    non-empty words."""
    sizes = parts.agg(F.collect_set(F.length("word")).alias("sizes"), F.max(F.length("word")).alias("longest"))
    starts = F.explode(F.sequence(F.lit(1), F.length("word"), F.lit(CHUNK)))
    chunks = (
        words_.join(F.broadcast(sizes), F.col("longest").isNotNull())  # one row
        .select("*", starts.alias("start"))
        .select(
            _digest(F.col("word")).alias("outer"),
            F.expr(f"substring(word, start, {CHUNK} + longest - 1)").alias("chunk"),
            F.explode("sizes").alias("size"),
        )
    )
    last = F.least(F.length("chunk") - F.col("size") + 1, F.lit(CHUNK))
    pieces = (
        chunks.where(F.length("chunk") >= F.col("size"))
        .select("outer", "chunk", "size", F.explode(F.sequence(F.lit(1), last)).alias("at"))
        .select("outer", F.expr("substring(chunk, at, size)").alias("word"))
    )
    return pieces.join(parts, "word").select("outer", _digest(F.col("word")).alias("inner")).distinct()


def _word_rows(df: DataFrame, text_col: str, key: str) -> DataFrame:
    """(key, word): the distinct words of every distinct text, by its digest."""
    texts = df.select(F.col(text_col).alias(key)).where(F.col(key).isNotNull()).distinct()
    return texts.select(_digest(F.col(key)).alias(key), F.explode(words(F.col(key))).alias("word"))


def similarity_pairs(queries: DataFrame, locations: DataFrame, query_col: str = "query", location_col: str = "location") -> DataFrame:
    """Score > 0 pairs of distinct queries and distinct locations.

    Returns (query, location, score). A blank query has no words and scores
    nothing.
    """
    query_words, location_words = _word_rows(queries, query_col, "query"), _word_rows(locations, location_col, "location")
    typed, known = query_words.select("word").distinct(), location_words.select("word").distinct()
    pairs = containing(typed, known).unionByName(containing(known, typed).toDF("inner", "outer")).distinct()
    scores = (
        pairs.join(query_words.withColumn("outer", _digest(F.col("word"))).drop("word"), "outer")
        .join(location_words.withColumn("inner", _digest(F.col("word"))).drop("word"), "inner")
        .groupBy("query", "location")
        .agg(F.count(F.lit(1)).alias("score"))
    )

    def texts(df: DataFrame, column: str, key: str) -> DataFrame:
        text = df.select(F.col(column).alias(f"{key}_text")).distinct()
        return text.withColumn(key, _digest(F.col(f"{key}_text")))

    named = scores.join(texts(queries, query_col, "query"), "query").join(texts(locations, location_col, "location"), "location")
    return named.select(F.col("query_text").alias("query"), F.col("location_text").alias("location"), "score")
