"""Removing lines that many documents share, such as menus, notices and licences.

The distinct lines of the corpus are dealt over shards by their hash.  Each
shard builds a minimal perfect hash over its lines, which indexes two compact
arrays: a fingerprint and the number of documents.  Documents look their lines
up in these arrays; lines are never joined with documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.llm.chunks import NOTE, ask_corpus, notes, unpack_near, unpack_sorted
from ledgerlens.llm.perfect_hash import PerfectHash

_BLANK = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """What lines are compared by: no white space at the ends, A-Z as a-z."""
    return line.strip(_BLANK).lower()


def _hash(key: bytes) -> int:
    return int.from_bytes(blake2b(key, digest_size=8).digest(), "little")


def _texts(docs: pa.Table) -> list[bytes]:
    return [(t.as_py() or "").encode() for t in docs["text"]]


class LineCounts:
    """One shard: in how many documents each of its lines occurs."""

    def __init__(self, hashes: np.ndarray, documents: np.ndarray | None):
        """``documents`` has the number for each of ``hashes``, which can repeat; without it each stands for one."""
        lines, own = np.unique(hashes, return_inverse=True)
        self.index = PerfectHash(lines)
        place = self.index.places(lines)
        self.fingerprints = np.zeros(len(lines), np.uint16)
        self.fingerprints[place] = lines >> np.uint64(48)
        self.counts = np.zeros(len(lines), np.uint32)
        self.counts[place] = np.minimum(np.bincount(own, documents, len(lines)), 2**32 - 1)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Documents that have each line; 0 for lines of no document."""
        place = self.index.places(hashes)
        known = (place >= 0) & (self.fingerprints[place] == hashes >> np.uint64(48))
        return np.where(known, self.counts[place], 0)


def _held(texts: list[bytes], holders: list[int], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lines, ascending, each with a holder that has it: all of them, or ``most``."""
    held: dict[bytes, set[int]] = {}
    for text, own in set(zip(texts, holders)):
        for key in set(map(line_key, text.split(b"\n"))):
            if key and len(found := held.setdefault(key, set())) < most:
                found.add(own)
    lines = np.repeat(np.fromiter(map(_hash, held), np.uint64, len(held)), [len(x) for x in held.values()])
    order = np.argsort(lines, kind="stable")
    return lines[order], np.array([x for own in held.values() for x in own], np.int64)[order]


def _visit_frequent(docs: DataFrame, holder: str | None, min_docs: int, chunk_docs: int,
                    apply: Callable[[pa.Table, set[int]], pa.Table], result: StructType) -> DataFrame:
    """Apply a function to each chunk of ``docs`` and the hashes of its frequent lines."""
    n = docs.count()
    chunks, shards = max(1, n // chunk_docs), max(32, n // (8 * chunk_docs))

    def name(chunk: int, own: pa.Table) -> pa.Table:
        if holder:
            hashes, numbers = _held(_texts(own), own[holder].to_pylist(), min_docs)
        else:
            count = Counter(chain.from_iterable(set(map(line_key, text.split(b"\n"))) for text in _texts(own)))
            count.pop(b"", None)
            hashes = np.fromiter(map(_hash, count), np.uint64, len(count))
            order = np.argsort(hashes)
            hashes, numbers = hashes[order], np.array([*count.values()], np.int64)[order]
        return notes(chunk, (hashes % np.uint64(shards)).astype(np.int64), hashes, numbers)

    def answer(sent: pa.Table) -> pa.Table:
        rows = sent.to_pylist()
        hashes = [unpack_sorted(r["hashes"]) for r in rows]
        every, numbers = np.concatenate(hashes), np.concatenate([unpack_near(r["numbers"]) for r in rows])
        if holder:  # several chunks may have lines of one holder
            every, numbers = np.unique(np.stack([every, numbers.view(np.uint64)], 1), axis=0).T[0], None
            hashes = [np.unique(x) for x in hashes]
        lines = LineCounts(every, numbers)
        replies = []
        for r, own in zip(rows, hashes):
            frequent = own[lines.look_up(own) >= min_docs]
            if len(frequent):
                replies.append(notes(r["chunk"], np.full(len(frequent), r["shard"]), frequent))
        return pa.concat_tables(replies) if replies else NOTE.empty_table()

    def visit(own: pa.Table, answers: pa.Table) -> pa.Table:
        return apply(own, {h for x in answers["hashes"] for h in unpack_sorted(x.as_py()).tolist()})

    return ask_corpus(docs, F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)), name, answer, visit, result)


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, chunk_docs: int = 1024,
                        holder: str | None = None) -> DataFrame:
    """``docs`` without the lines whose key stands in at least ``min_docs`` rows, wherever they are.

    Texts are split at line feeds.  Keys under ``min_chars`` code points always
    stay.  Rows that are equal in the column ``holder`` (a long, never null) count as
    one; ``line_holders`` makes one that tells copies from unrelated documents.  A
    null text counts as one empty line and becomes an empty text.  New columns
    ``n_lines`` (before) and ``n_dropped`` replace any of those names; all other
    columns and rows, repeated ones too, stay as they are.
    """
    docs = docs.drop("n_lines", "n_dropped")
    result = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

    def apply(own: pa.Table, frequent: set[int]) -> pa.Table:
        texts, lines, dropped = [], [], []
        for text in _texts(own):
            each = text.split(b"\n")
            kept = [x for x in each if not _drops(x, frequent, min_chars)] if frequent else each
            texts.append(b"\n".join(kept).decode())
            lines.append(len(each))
            dropped.append(len(each) - len(kept))
        own = own.set_column(own.schema.get_field_index("text"), "text", pa.array(texts, own.schema.field("text").type))
        return own.append_column("n_lines", pa.array(lines, pa.int64())).append_column("n_dropped", pa.array(dropped, pa.int64()))

    return _visit_frequent(docs, holder, min_docs, chunk_docs, apply, result)


def line_holders(docs: DataFrame, name: str, min_docs: int = 10, chunk_docs: int = 1024) -> DataFrame:
    """``docs`` with a long column ``name`` that is equal for most copies and near copies of a document.

    Lines are counted over different texts first.  A text that is mostly made of
    lines which ``min_docs`` texts have is taken for one of many near copies, and
    named by the one of these lines with the smallest hash, which nearly all the
    copies have.  Any other text stands for itself, so lines that it shares with
    unrelated documents count in full.
    """
    by_text = docs.withColumn(name, F.xxhash64(F.coalesce("text", F.lit(""))))

    def apply(own: pa.Table, frequent: set[int]) -> pa.Table:
        names = own[name].to_pylist()
        for i, text in enumerate(_texts(own) if frequent else ()):
            shared = [(h, len(line)) for line in text.split(b"\n") if (key := line_key(line)) and (h := _hash(key)) in frequent]
            if 2 * sum(size for _, size in shared) > len(text):
                names[i] = min(shared)[0] >> 1
        return own.set_column(own.schema.get_field_index(name), name, pa.array(names, pa.int64()))

    return _visit_frequent(by_text, name, min_docs, chunk_docs, apply, by_text.schema)


def _drops(line: bytes, frequent: set[int], min_chars: int) -> bool:
    key = line_key(line)
    return bool(key) and _hash(key) in frequent and (min_chars <= 1 or len(key.decode()) >= min_chars)
