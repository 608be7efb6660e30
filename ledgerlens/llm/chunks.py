"""Asking the whole corpus about small items, a chunk of documents at a time.

Some operators need to know for each line or passage of a document who else has
it.  Joining such items with documents would send every copy of a common item
to one task.  Instead

1. documents are grouped into chunks of about a thousand;
2. each chunk names its distinct items, dealt out over shards by their hash, as
   one packed row per shard;
3. a shard compares what the chunks sent and answers each of them;
4. each chunk applies the answers to its documents.

An item that a third of all documents share reaches its shard once per chunk.
Texts are shuffled once, as both visits to a chunk read the same exchange.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A packed row: sorted hashes, and where asked for a small number with each.
NOTE = pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("hashes", pa.binary()), ("numbers", pa.binary())])
NOTE_SQL = "chunk long, shard long, hashes binary, numbers binary"


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit integers as differences, each in as few bytes as the largest needs."""
    steps = np.diff(values, prepend=np.uint64(0))
    width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    width = packed[0]
    steps = np.zeros(((len(packed) - 1) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, width)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def pack_near(values: np.ndarray) -> bytes:
    """64-bit integers as what they exceed the smallest by, each in as few bytes as the largest needs."""
    base = int(values.min(initial=2**63 - 1))
    above = values.view(np.uint64) - np.uint64(base % 2**64)
    width = max(1, (int(above.max(initial=0)).bit_length() + 7) // 8)
    return np.int64(base).tobytes() + bytes([width]) + above.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_near(packed: bytes) -> np.ndarray:
    width = packed[8]
    above = np.zeros(((len(packed) - 9) // width, 8), np.uint8)
    above[:, :width] = np.frombuffer(packed, np.uint8, offset=9).reshape(-1, width)
    return (above.view("<u8").ravel() + np.frombuffer(packed, np.uint64, 1)).view(np.int64)


def notes(chunk: int, shard: np.ndarray, hashes: np.ndarray, numbers: np.ndarray | None = None) -> pa.Table:
    """Packed rows of distinct ascending ``hashes``, one for each shard that gets any."""
    order = np.argsort(shard, kind="stable")
    borders = np.flatnonzero(np.diff(shard[order], prepend=-1))
    rows = [{"chunk": chunk, "shard": int(shard[own[0]]), "hashes": pack_sorted(hashes[own]),
             "numbers": None if numbers is None else pack_near(numbers[own])}
            for own in np.split(order, borders[1:]) if len(own)]
    return pa.Table.from_pylist(rows, NOTE)


def ask_corpus(docs: DataFrame, chunk: Column, name: Callable[[int, pa.Table], pa.Table],
               answer: Callable[[pa.Table], pa.Table], apply: Callable[[pa.Table, pa.Table], pa.Table],
               result: StructType) -> DataFrame:
    """Run the four steps; ``docs`` reach the functions as tables with their own columns.

    ``name(chunk, docs)`` and ``answer(notes of a shard)`` return notes, and
    ``apply(docs, notes)`` the chunk's rows of ``result``.
    """
    whole = docs.select(chunk.alias("chunk"), F.struct(*docs.columns).alias("doc"))

    def own(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([pa.RecordBatch.from_struct_array(x) for x in table["doc"].chunks])

    named = whole.groupBy("chunk").applyInArrow(lambda t: name(t["chunk"][0].as_py(), own(t)), NOTE_SQL)
    answers = named.groupBy("shard").applyInArrow(lambda t: answer(t), NOTE_SQL)

    def visit(left: pa.Table, right: pa.Table) -> pa.Table:
        return apply(own(left), right)

    return whole.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(visit, result)
