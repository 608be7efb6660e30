"""Removing passages that an earlier document already has.

The text behind each word of the corpus is a suffix.  Suffixes that begin alike
meet in one group, and a group's suffix tree has an inner node for every passage
that several suffixes begin with; nodes at least ``length`` words deep with
suffixes from several documents are the repeats.

* Prefixes that lead to a group vary in length: a rare word is a group of its
  own, a common word needs its successors, so no group outgrows memory.
* Trees are only needed down to ``length`` words: a longer repeat is a row of
  neighbouring nodes, which the documents join again.  A node is known by the
  64-bit hash of the words that lead to it, so a group holds a sorted array of
  nodes for each chunk of documents that has them.
* Chunks are ranges of ``doc_id`` with about as many documents each, so the first chunk that has a node also has
  the earliest document, and nodes need no document lists.

Hashes of two different passages agree with a chance of n / 2**64 for n
passages in the corpus; a passage is then removed wrongly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.llm.chunks import NOTE, ask_corpus, notes, unpack_sorted
from ledgerlens.llm.id_ranges import range_of, range_starts
from ledgerlens.llm.words import mix, run_hashes, whole_runs, word_hashes

#: A word that makes up less of the corpus than this counts as rare.
RARE = 1 / 2000


def common_words(docs: DataFrame) -> dict[int, float]:
    """Share in all words of the corpus of each common word, by the word's hash.

    Every task names the words that are common among its own, which covers each
    that is common overall; as shares add up to 1, there are few.
    """

    def count(batches):
        for batch in batches:
            words, times = np.unique(word_hashes(batch["text"])[0], return_counts=True)
            often = times > RARE / 2 * times.sum()
            yield pa.RecordBatch.from_pydict({"word": words[often].view(np.int64), "times": times[often],
                                              "total": np.full(often.sum(), 0)})
            yield pa.RecordBatch.from_pydict({"word": pa.array([None], pa.int64()), "times": [0], "total": [int(times.sum())]})

    counted = docs.select("text").mapInArrow(count, "word long, times long, total long")
    summed = counted.groupBy("word").agg(F.sum("times").alias("times"), F.sum("total").alias("total"))
    total = (summed.where("word is null").first() or {"total": 0})["total"] or 1
    rows = summed.where("word is not null").where(F.col("times") >= RARE * total).collect()  # 2,000 at most
    return {r["word"] % 2**64: r["times"] / total for r in rows}


def prefix_groups(words: np.ndarray, length: int, shares: dict[int, float], groups: int) -> np.ndarray:
    """The group of the suffix at each place, by a prefix just long enough to be rarer than one in ``16 * groups``."""
    n = max(0, len(words) - length + 1)
    known = np.array(sorted(shares), np.uint64)
    bits = np.full(len(words), -math.log2(RARE))
    if len(known):
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        common = known[at] == words
        bits[common] = -np.log2([shares[int(k)] for k in known])[at[common]]
    prefix, seen, need = np.zeros(n, np.uint64), np.zeros(n), math.log2(16 * groups)
    open_ = np.arange(n)
    for k in range(length):
        prefix[open_] = mix(prefix[open_] + words[open_ + k])
        seen[open_] += bits[open_ + k]
        open_ = open_[seen[open_] < need]
    return (prefix % np.uint64(groups)).astype(np.int64)


def drop_repeated_passages(docs: DataFrame, length: int = 13, chunk_docs: int = 1024) -> DataFrame:
    """``docs`` with each word removed that lies in ``length`` words in a row that also begin in an earlier document.

    Earlier means a smaller ``doc_id``; rows with the same ``doc_id`` don't
    count as earlier than each other, and rows without one come last.  Words are
    separated by white space and compared unchanged; the words that stay are
    joined by one space.  A null text becomes an empty one.  New columns
    ``n_words`` (before) and ``n_removed`` replace any of those names; all other
    columns and rows stay as they are.
    """
    docs = docs.drop("n_words", "n_removed")
    groups = max(32, docs.count() // (8 * chunk_docs))
    starts = range_starts(docs.select(F.col("doc_id").cast("long")), chunk_docs)
    shares = common_words(docs)
    chunk = F.coalesce(range_of(F.col("doc_id").cast("long"), starts), F.lit(len(starts))).cast("long")
    result = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    last = 2**63 - 1

    def suffixes(own: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words, where texts begin, the place of each whole run of words, and its hash."""
        words, first = word_hashes(own["text"])
        places = np.flatnonzero(whole_runs(first, length))
        return words, first, places, run_hashes(words, length)[places]

    def name(chunk: int, own: pa.Table) -> pa.Table:
        words, _, places, runs = suffixes(own)
        nodes, at = np.unique(runs, return_index=True)
        return notes(chunk, prefix_groups(words, length, shares, groups)[places[at]], nodes)

    def answer(sent: pa.Table) -> pa.Table:
        """Tell each chunk which of its nodes an earlier chunk has."""
        replies = []
        rows = sorted(sent.to_pylist(), key=lambda r: r["chunk"])
        nodes = [unpack_sorted(r["hashes"]) for r in rows]
        every = np.concatenate(nodes)
        order = np.argsort(every, kind="stable")
        again = np.zeros(len(every), bool)
        again[order[1:]] = every[order[1:]] == every[order[:-1]]
        at = 0
        for r, own in zip(rows, nodes):
            repeated = own[again[at: at + len(own)]]
            at += len(own)
            if len(repeated):
                replies.append(notes(r["chunk"], np.full(len(repeated), r["shard"]), repeated))
        return pa.concat_tables(replies) if replies else NOTE.empty_table()

    def apply(own: pa.Table, answers: pa.Table) -> pa.Table:
        _, first, places, runs = suffixes(own)
        doc_ids = own["doc_id"].fill_null(last).to_numpy()
        owner = doc_ids[np.searchsorted(first, places, side="right") - 1]
        repeated = np.concatenate([unpack_sorted(x.as_py()) for x in answers["hashes"]] or [np.zeros(0, np.uint64)])
        # Within the chunk, a run is a repeat where an earlier document of the chunk has it.
        order = np.argsort(runs, kind="stable")
        borders = np.flatnonzero(np.diff(runs[order], prepend=runs[order[:1]] ^ np.uint64(1)))
        earliest = np.empty(len(runs), np.int64)
        if len(runs):
            earliest[order] = np.repeat(np.minimum.reduceat(owner[order], borders), np.diff([*borders, len(runs)]))
        found = places[(owner > earliest) | np.isin(runs, repeated)]
        cover = np.zeros(int(first[-1]) + 1, np.int64)
        np.add.at(cover, found, 1)
        np.add.at(cover, found + length, -1)
        removed = np.cumsum(cover[:-1]) > 0
        texts, gone = [], []
        for text, a, b in zip(own["text"], first, first[1:]):
            words, out = (text.as_py() or "").encode().split(), removed[a:b]
            gone.append(int(out.sum()))
            texts.append(b" ".join([w for w, x in zip(words, out.tolist()) if not x] if gone[-1] else words).decode())
        own = own.set_column(own.schema.get_field_index("text"), "text", pa.array(texts, own.schema.field("text").type))
        return own.append_column("n_words", pa.array(np.diff(first), pa.int64())).append_column("n_removed", pa.array(gone, pa.int64()))

    return ask_corpus(docs, chunk, name, answer, apply, result)
