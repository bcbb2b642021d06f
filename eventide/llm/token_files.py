"""Documents as files of compressed token ids, and back.

Documents are put in order of their ids and encoded in that order. Every task writes one
file, a Parquet table whose rows are blocks of about ``BLOCK_IDS`` ids (see ``range_coder``)
with the ids and lengths of the documents inside. So Spark commits the files, a repeated
task replaces its own, any reader can skip to a block, and a damaged block is noticed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .common import release_memory, slices
from .range_coder import decode_block, encode_block
from .tokenizer import task_tokenizer

END_OF_DOCUMENT = 2
#: A block is closed by the document with which it reaches this many ids; documents are never cut.
BLOCK_IDS = 1 << 20
#: Texts are encoded in slices of about this many characters; longer ones repeat more of their words.
SLICE_CHARS = 4_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = END_OF_DOCUMENT, block_ids: int = BLOCK_IDS) -> None:
    """Encode all texts, each closed by the id ``end``, in ascending order of ``doc_id`` into files at ``path``.

    A null text counts as empty. Rows without an id come first, and rows that share one are
    in the order of a hash of their texts.
    """
    closing = np.array([end], "<u4").tobytes()
    names = ["file", "block", "n_ids", "doc_ids", "lengths", "data"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, blocks, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(ids) // 4 for ids in texts]
            data = encode_block(np.frombuffer(b"".join(texts), "<u4"))
            row = [[file], [blocks], [sum(lengths)], [doc_ids], [lengths], [data]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row, kinds)], names)

        with task_tokenizer(tokenizer) as ids_of:
            for batch in batches:
                for part in slices(batch, chars=SLICE_CHARS):
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), ids_of(part.column("text"))):
                        doc_ids.append(doc_id)
                        texts.append(ids + closing)
                        size += len(ids) // 4 + 1
                        if size >= block_ids:
                            yield block()
                            blocks, doc_ids, texts, size = blocks + 1, [], [], 0
            if texts:
                yield block()

    order = ["doc_id", "tie"]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(encode, "file int, block int, n_ids long, doc_ids array<long>, lengths array<long>, data binary")
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files at ``path``: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` (little-endian 32-bit integers as bytes)."""
    blocks = spark.read.schema("file int, block int, n_ids long, doc_ids array<long>, lengths array<long>, data binary").parquet(path)
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("n"))  # one row per file
    files = files.select("file", (F.sum("n").over(W.orderBy("file")) - F.col("n")).alias("file_start"))
    inside = F.sum("n_ids").over(W.partitionBy("file").orderBy("block")) - F.col("n_ids")
    starts = (blocks.select("file", "block", "n_ids").withColumn("inside", inside).join(files, "file")
              .select("file", "block", (F.col("file_start") + F.col("inside")).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, lengths, data = (batch.column(c)[i] for c in ("start", "doc_ids", "lengths", "data"))
                ids = decode_block(data.as_py())
                ends = np.cumsum([0, *lengths.as_py()])
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                for a in range(0, len(texts), 1000):
                    yield pa.RecordBatch.from_arrays([doc_ids.values[a:a + 1000], pa.array(start.as_py() + ends[:-1][a:a + 1000]),
                                                      texts[a:a + 1000].cast(pa.binary())], ["doc_id", "start", "ids"])
        release_memory()

    return (blocks.drop("n_ids").join(starts, ["file", "block"]).select("start", "doc_ids", "lengths", "data")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))
