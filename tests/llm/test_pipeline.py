"""The corpus pipeline, stage by stage and from end to end."""

import random

import corpus_pipeline
from conftest import sf_dir
from pyspark.sql import functions as F
from rankwise.llm import queries


def test_near_copies_go_and_other_texts_stay(spark):
    rnd = random.Random(6)
    x, y = (" ".join(str(rnd.randint(0, 999)) for _ in range(300)) for _ in range(2))
    rows = [(3, x), (5, x), (5, y), (7, y + " "), (8, "alone"), (8, "alone"), (None, x), (None, "no id"), (9, None), (10, "")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, _note string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect()), key=str) == sorted([(3, x), (5, y), (8, "alone"), (0, x), (0, "no id"), (9, None)], key=str)


def test_pipeline_packs_what_its_stages_keep(spark):
    folder = sf_dir("odd")
    pieces = corpus_pipeline.run(spark, folder)
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert sequences and all(r["n"] == r["end"] <= queries.SEQUENCE_TOKENS for r in sequences)
    known = queries.table(spark, folder, "documents").select("doc_id").distinct()
    assert pieces.select("doc_id").distinct().join(known, "doc_id", "left_anti").count() == 0
    assert pieces.select("doc_id").distinct().count() > known.count() / 2
