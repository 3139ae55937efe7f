"""From raw documents to packed training sequences.

Each stage takes the session, the rows that the stage before kept, and the
folder of the source tables. It returns the rows that it keeps, with all their
columns; the last returns token pieces and their places in sequences. Between
stages the rows are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import language, packing, quality, queries, simhash
from rankwise.session import new_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than bad, by their lines."""
    field = quality.learn(docs, queries.table(spark, sf_dir, "labels"))
    return docs.filter(quality.score(field, "text") >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus has labels for; those without a
    letter, or unlike every such language, go. Without any label, all documents
    with a letter stay."""
    return docs.filter(language.identify(language.learn(docs), "text")["accepted"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id,
    once if its row is repeated. Rows that share an id are told apart by their
    texts. Rows without an id stay, one for each text."""
    groups = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.NEAR_BITS)
    copies = groups.filter("doc_id <> component_id").groupBy("doc_id").agg(F.collect_set("fingerprint").alias("_copies"))
    # Only texts whose id names a copy have their fingerprint looked at again.
    own = simhash.fingerprint(queries.SHINGLE_WORDS)(F.when(F.col("_copies").isNotNull(), F.col("text")))
    kept = docs.join(copies, "doc_id", "left").withColumn("_own", own)
    kept = kept.filter(F.col("_copies").isNull() | ~F.array_contains("_copies", F.col("_own")))
    return kept.select(docs.columns).dropDuplicates(["doc_id", "text"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into training sequences."""
    return packing.pack(queries.token_pieces(docs), queries.SEQUENCE_TOKENS, ["doc_id", "piece"])


STAGES = [
    ("quality classifier", keep_good_text),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
