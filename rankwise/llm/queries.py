"""Jobs over the corpus tables, with the settings used in production.

Each takes the session and the folder that holds the tables as Parquet, and
reads its table in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import (
    byte_bpe,
    filter_audit,
    inner_products,
    language,
    orc_tokens,
    packing,
    pitman_yor,
    quality,
    simhash,
    url_filter,
    warc,
    whitening,
    word_tokens,
)
from rankwise.session import new_path, stored

#: Ids per training sequence, and the id that ends a document in one.
SEQUENCE_TOKENS, SEQUENCE_END = 2048, 0
#: The id that ends a document in token files.
FILE_END = 1
#: Shingle length and largest bit distance of near-duplicate texts.
SHINGLE_WORDS, NEAR_BITS = 3, 3

#: Which addresses to crawl: international pages, English ones of one domain
#: only from its main host, and no Spanish or French ones under .net.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def share(doc_id: str, parts: int) -> Column:
    """A number below ``parts`` for each document, to hold some of them out."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model that learned from nine
    tenths of them, beside that of plain word counts."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", share("doc_id", 10) == 0)
    scored = pitman_yor.score_texts(docs, F.col("held_out"))
    return scored.withColumn("held_out", share("doc_id", 10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", share("doc_id", 5) == 0)
    found = language.identify(language.learn(docs.filter(~F.col("held_out"))), "text")
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (share("doc_id", 3) == 1).alias("held_out"))
    field = quality.learn(docs, table(spark, data_dir, "labels").filter(share("doc_id", 3) != 1))
    scored = docs.select("doc_id", "held_out", quality.score(field, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes
    that they decode to."""
    codec = byte_bpe.Codec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = table(spark, data_dir, "documents").select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read them back: place, size and
    checksum of every document's ids."""
    encode = word_tokens.packed_ids(word_tokens.read_tokenizer(tokenizer_file("word_bpe_49k.json")), FILE_END)
    path = new_path(spark, "token-files")
    orc_tokens.write_token_files(table(spark, data_dir, "documents"), encode, path)
    return orc_tokens.read_token_files(spark, path).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32(orc_tokens.as_packed("ids")).alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near copies."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"), SHINGLE_WORDS, NEAR_BITS)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_pieces(docs: DataFrame) -> DataFrame:
    """Each document's ids with the end id, cut to fit a training sequence."""
    encode = word_tokens.packed_ids(word_tokens.read_tokenizer(tokenizer_file("word_bpe_49k.json")), SEQUENCE_END)
    return packing.cut_pieces(docs.select("doc_id", encode("text").alias("ids")), "ids", SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    pieces = token_pieces(table(spark, data_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece"])


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl verdict for the address of every page."""
    judged = url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", inner_products.whole_numbers("embedding", 256).alias("vector"))
    return inner_products.top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every embedding along the 16 directions in which embeddings vary
    most, in standard deviations."""
    whole = F.transform(inner_products.whole_numbers("embedding", 64), lambda x: F.least(x, F.lit(2**62)) + 1_000_000)
    return whitening.whitened(table(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector")))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order, for each source.

    A: fewer than 50 words. B: under 65 % of the words are distinct. C: over 5 % of
    the characters are capitals. D: holds a mark common in code and tables. E: a copy
    of a document with a smaller id."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select("doc_id", "source", text.alias("text")).select(
        "doc_id", "source", "text", filter_audit.word_counts("text").alias("words")
    )
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    judged = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        (F.col("words.total") < 50).alias("A"),
        (100 * F.col("words.distinct") < 65 * F.col("words.total")).alias("B"),
        (100 * capitals > 5 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    judged = filter_audit.repeated_texts(stored(judged, new_path(spark, "filter-audit")), "doc_id", "digest", "E")
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.interactions(judged.join(labels, "doc_id", "left"), F.col("part"), "ABCDE", ["good", "toxic"])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and read them back: size, digest and kind
    of every page's record."""
    path = new_path(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path).filter("fault is null")
    return records.select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )
