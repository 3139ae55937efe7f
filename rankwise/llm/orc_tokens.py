"""Token ids of a corpus as ORC files, in document order.

ORC stores whole numbers run-length encoded in stripes. Each stripe can be
read on its own, and its row index and Bloom filter on the document id tell
readers which rows they can skip, so one document is found without reading
the corpus. ``offset`` counts the ids before a document within its file; a
reader adds the ids of all earlier files, which it gets from one aggregate
over the files.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rankwise.llm.batches import in_slices
from rankwise.llm.word_tokens import packed_ids

SCHEMA = "doc_id bigint, offset bigint, n_ids bigint, ids array<int>"


def write_token_files(
    docs: DataFrame, encode: packed_ids, path: str, doc_id: str = "doc_id", text: str = "text", stripe_bytes: int = 16 << 20, index_rows: int = 1000
) -> None:
    """Write one row for each document, in ascending order of ``doc_id`` within
    and across files. ``encode`` turns texts into packed ids (``word_tokens.packed_ids``).
    Null text counts as empty; repeated ids each keep their row, nulls come first.
    """
    in_order = (
        docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )

    def with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, waiting = 0, deque()

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                waiting.append(batch["doc_id"])
                yield batch["text"]

        at = 0
        for packed in encode.slices(texts()):
            if at == len(waiting[0]):
                waiting.popleft()
                at = 0
            ids = waiting[0].slice(at, len(packed))
            at += len(packed)
            ends = np.cumsum([0, *(len(x.as_buffer()) // 4 for x in packed)], dtype=np.int64)
            flat = np.frombuffer(b"".join(x.as_buffer() for x in packed), dtype="<i4")
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([ids, pa.array(before + ends[:-1]), pa.array(np.diff(ends)), lists], ["doc_id", "offset", "n_ids", "ids"])
            before += int(ends[-1])

    (
        in_order.mapInArrow(with_offsets, SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", str(index_rows))
        .option("orc.stripe.size", str(stripe_bytes))
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_ids`` and ``ids``. A
    filter on ``doc_id`` reaches the files' indexes and Bloom filters."""
    rows = spark.read.schema(SCHEMA).orc(path).withColumn("file", F.col("_metadata.file_name"))
    # A row for each file; part files are numbered in document order.
    files = rows.groupBy("file").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    placed = rows.join(F.broadcast(files), "file")  # two values for each file
    return placed.select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_ids", "ids")


@F.arrow_udf(BinaryType())
def as_packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Lists of ids as little-endian unsigned 32-bit integers."""
    for ids in in_slices(batches):
        flat, ends = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
        yield pa.array([flat[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
