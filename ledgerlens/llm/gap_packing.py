"""Packing documents into sequences of fixed length.

A document is cut only when it is longer than a sequence.  Full pieces are
sequences of their own; the rest are placed by sum of squares: of all open
sequences with room, a piece goes where the squared numbers of open sequences
per remaining gap add up to least afterwards.  Even numbers of all gaps keep a
fitting gap at hand for whatever length comes next.

Pieces are dealt evenly into packs of a few thousand that are packed apart, so
the work spreads over any number of executors; each pack leaves at most a few
sequences part-filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import word_tokenizer

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of at most ``length`` ids of each document's text and ``end_id``.

    Of a document that is cut, all pieces but the first are full.  A null or
    empty text has only the end id.  Null and repeated ``doc_id`` stay as they
    are: every row of ``docs`` gives its own pieces.  Only ``doc_id`` and
    ``text`` are read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(tokenizer.encode(text.as_py()) + end)
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % length + 1, n + 1, length)]
                rows += [(doc_id, k, a, b - a, crc32(ids[4 * a : 4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECE)


def place_by_squares(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; ``lengths`` are from 1 to ``room``.

    Long pieces are placed first, and a new sequence is opened only when none
    has room.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(room + 1)]
    count = np.zeros(room + 1, np.int64)  # of open sequences by gap; gap 0 is closed and never counts
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum of squares by 2 * (count[g - size] - count[g] + 1).
        change = count[: room + 1 - size] - count[size:]
        change[0] = -count[size]  # a sequence that becomes full leaves the sum altogether
        fits = np.flatnonzero(count[size:])
        if len(fits):
            gap = size + int(fits[np.argmin(change[fits])])
            place = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, place, opened = room, opened, opened + 1
        sequence[i], offset[i] = place, room - gap
        if gap > size:
            open_by_gap[gap - size].append(place)
            count[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, n_pieces: int, length: int = 1024, pack_size: int = 3000) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there; offsets run without gaps from 0.

    ``n_pieces`` (about how many there are, as from ``count_pieces``) sets the number of packs.
    """
    packs = max(1, round(n_pieces / pack_size))

    def place(pack: pa.Table) -> pa.Table:
        sequence, offset = place_by_squares(pack["length"].to_numpy(), length)
        return (pack.drop_columns(["pack"]).append_column("sequence_id", pa.array(pack["pack"].to_numpy() * (1 << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("pack", F.pmod(F.monotonically_increasing_id(), F.lit(packs)))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack").applyInArrow(place, f"{columns}, sequence_id long, offset long")


def count_pieces(docs: DataFrame, length: int = 1024) -> int:
    """About how many pieces ``token_pieces`` makes, taking 3 bytes for an id."""
    pieces = 1 + F.coalesce(F.octet_length("text"), F.lit(0)) / (3 * length)
    return int(docs.agg(F.sum(pieces)).first()[0] or 0)
