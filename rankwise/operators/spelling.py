"""Correcting typed location wishes by the words of known locations.

A typed word with at most d letters wrong, cut into d + 1 pieces, keeps one of
them whole. So candidates come from an equi-join of pieces, and only they are
compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.similarity import containing
from rankwise.functions.text import WHITESPACE_CLASS, words

LETTERS_PER_FAULT = 3


def _digest(text: str) -> Column:
    return F.sha2(F.col(text), 256)


def _corrections(typed: DataFrame, known: DataFrame) -> DataFrame:
    """(word, known): the nearest known word for every typed one that no known word
    contains, if it is near enough. Both tables have distinct words."""
    right = containing(known, typed).select(F.col("inner").alias("digest")).distinct()
    longest = known.agg(F.max(F.length("word")).alias("longest"))  # one row
    # A word much longer than all known ones is near none of them.
    faults = F.floor(F.length("word") / LETTERS_PER_FAULT)
    wrong = (
        typed.withColumn("digest", _digest("word")).join(right, "digest", "left_anti")
        .join(F.broadcast(longest), F.length("word") - faults <= F.col("longest"))
        .select("word", faults.cast("int").alias("faults")).where(F.col("faults") > 0)
    )
    cut = "transform(sequence(0, faults), i -> substring(word, int(i * length(word) div (faults + 1)) + 1, int((i + 1) * length(word) div (faults + 1) - i * length(word) div (faults + 1))))"
    pieces = wrong.select("word", "faults", F.explode(F.array_distinct(F.expr(cut))).alias("piece"))
    holders = containing(known, pieces.select(F.col("piece").alias("word")).distinct())
    near = (
        pieces.withColumn("inner", _digest("piece")).join(holders, "inner").select("word", "faults", "outer").distinct()
        .join(known.select(F.col("word").alias("known"), _digest("word").alias("outer")), "outer")
        .where(F.abs(F.length("known") - F.length("word")) <= F.col("faults"))
        .withColumn("distance", F.levenshtein("word", "known"))
        .where(F.col("distance") <= F.col("faults"))
    )
    return near.groupBy("word").agg(F.min(F.struct("distance", "known"))["known"].alias("known"))


def correct_wishes(wishes: DataFrame, locations: DataFrame) -> DataFrame:
    """Every distinct ``location_query`` with its misspelled words replaced:
    (location_query, corrected, replaced, requests). ``wishes`` has one row a
    request; nulls are left out.

    A word that is part of a known word stays, as applicants type parts of names.
    Any other gives way to the known word with the fewest letters to change, if
    they are at most a third of its own; ties go to the smallest."""
    asked = wishes.where(F.col("location_query").isNotNull()).groupBy("location_query").agg(F.count(F.lit(1)).alias("requests"))
    listed = F.filter(F.split("location_query", WHITESPACE_CLASS + "+"), lambda word: word != "")
    placed = asked.select(_digest("location_query").alias("wish"), F.posexplode(listed).alias("at", "word"))
    known = locations.select(F.explode(words("location")).alias("word")).distinct()
    fixed = placed.join(_corrections(placed.select("word").distinct(), known), "word", "left")
    joined = fixed.groupBy("wish").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("known", "word").alias("word")))).alias("words"),
        F.count("known").alias("replaced"),
    )
    return asked.withColumn("wish", _digest("location_query")).join(joined, "wish", "left").select(
        "location_query",
        F.coalesce(F.array_join(F.col("words")["word"], " "), F.lit("")).alias("corrected"),
        F.coalesce("replaced", F.lit(0)).cast("bigint").alias("replaced"),
        "requests",
    )
