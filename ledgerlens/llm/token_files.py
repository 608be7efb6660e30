"""Token ids of a corpus in files of word-aligned blocks.

``write_token_files`` deals the documents out by ranges of ``doc_id``, encodes
their texts and packs the ids of whole documents into blocks with Simple-8b.
``read_token_files`` unpacks the blocks again.  A block is a row of a Parquet
table, so Spark commits and reads the files on any store:

=============  =============================================================
part           number of the range; ranges ascend with ``doc_id``
ids_before     ids in this range before the block
doc_ids        the block's documents in ascending order
doc_ends       end of each document within the block, in ids
words          the packed ids, 64-bit little-endian words
escapes        (place, value) pairs of ids over 60 bits
=============  =============================================================

A null or empty text has only the end id.  A null ``doc_id`` comes first,
repeated ids and rows stay side by side, and an empty table gives no blocks.
Columns besides ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.simple8b import pack, unpack
from ledgerlens.llm.tokens import word_tokenizer

BLOCK = "part long, ids_before long, doc_ids array<long>, doc_ends array<long>, words binary, escapes binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      block_ids: int = 65536) -> None:
    """Encode ``docs`` into a new folder ``path``; each document ends with ``end_id``.

    A block is closed after the document that brings it to ``block_ids``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(tokenizer_file), TaskContext.get().partitionId()
        schema = pa.schema([("part", pa.int64()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("doc_ends", pa.list_(pa.int64())), ("words", pa.binary()), ("escapes", pa.binary())])
        before, held, names, size = 0, [], [], 0

        def block() -> pa.RecordBatch:
            ends = list(accumulate(len(x) // 4 for x in held))
            words, escapes = pack(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_pylist([{"part": part, "ids_before": before, "doc_ids": names, "doc_ends": ends,
                                                "words": words, "escapes": escapes}], schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.encode(text.as_py()) + end
                held.append(ids)
                names.append(doc_id)
                size += len(ids) // 4
                if size >= block_ids:
                    yield block()
                    before, held, names, size = before + size, [], [], 0
        if held:
            yield block()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(blocks, BLOCK).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = unpack(block["words"], block["escapes"]).astype("<u4")
                ends = np.array(block["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "part": pa.array([block["part"]] * len(ends), pa.int64()),
                    "start": starts + block["ids_before"],
                    "n_tokens": ends - starts,
                    "ids_crc32": pa.array([crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                })

    blocks = spark.read.parquet(path)
    parts = blocks.select("part", (F.col("ids_before") + F.element_at("doc_ends", -1)).alias("ids"))
    # One row for each range that was written: a few thousand at most, whatever the corpus holds.
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    bases = parts.groupBy("part").agg(F.max("ids").alias("ids")).select("part", before.alias("base"))
    return (blocks.mapInArrow(documents, "doc_id long, part long, start long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32"))
