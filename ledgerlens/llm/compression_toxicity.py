"""Toxicity of documents by how well they compress.

Text compresses better with a dictionary that holds its words.  One dictionary is
trained on ordinary documents and holds their frequent words.  The other is trained
on toxic documents: it holds the beginnings of words that are typical of them, and
then the same frequent words, so that these make no difference.  Every text is cut into short windows, and each is compressed with both:
the bytes that the toxic dictionary saves are its evidence.  A logistic curve over a
document's windows, calibrated on the labelled documents, turns that into a score
from 0 to 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, takewhile
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlens.llm.words import run_hashes, word_hashes
from ledgerlens.session import materialize

WINDOW, OVERLAP, LEVEL = 48, 12, 5
#: Bytes of typical beginnings in the toxic dictionary, and of frequent words in both.
TOXIC_BYTES, ORDINARY_BYTES = 4000, 6000
#: Goes before each window: without something that always compresses, short windows are often stored as they are.
_LEAD = b" " * 24
#: What tells the texts of a training sample apart; ``place`` orders those with one id.
_NAME = ("toxic", "doc_id", "place")


def _words(text: str) -> set[bytes]:
    return {w.strip(b".,;:!?") for w in text.lower().encode().split()}


def _beginnings(text: str) -> set[bytes]:
    """Beginnings of 4 to 12 bytes of the words in a text."""
    return {w[:k] for w in _words(text) for k in range(4, min(12, len(w)) + 1)}


def _sketches(texts: pa.StringArray, size: int = 8) -> list[list[int]]:
    """The smallest hashes of each text's 5-word runs."""
    hashes, first = word_hashes(texts)
    return [np.unique(run_hashes(hashes[a:b], min(5, max(1, b - a))))[:size].view(np.int64).tolist() for a, b in zip(first, first[1:])]


def _without_copies(sketches: list[tuple[tuple, list[int]]]) -> list[tuple]:
    """Names of texts but for those that share most of their 5-word runs with one before: copies would make any word look typical.

    Likeness is judged by the runs in the texts' sketches, each of which stands for
    the first text that has it.
    """
    holder: dict[int, tuple] = {}
    kept = []
    for name, runs in sketches:
        shared = Counter(holder[run] for run in runs if run in holder)
        if not shared or 2 * max(shared.values()) <= len(runs):
            kept.append(name)
        for run in runs:
            holder.setdefault(run, name)
    return kept


def _typical(own: dict[bytes, int], n_own: int, other: dict[bytes, int], n_other: int) -> list[bytes]:
    """Beginnings that toxic texts have more often than chance explains, the most telling first.

    A beginning counts when its log-likelihood ratio, against equal frequency in both
    kinds, is higher than that of the luckiest of as many beginnings without meaning.
    """
    expected = n_own / max(1, n_own + n_other)

    def ratio(n: int, m: int) -> float:
        share = n / (n + m)
        return 0 if share <= expected else n * log(share / expected) + (m * log((1 - share) / (1 - expected)) if m else 0)

    rated = {b: ratio(n, other[b]) for b, n in own.items()}
    found: list[bytes] = []
    for b in sorted((b for b in rated if rated[b] > log(len(own)) + 3), key=lambda b: (-rated[b], -len(b), b)):
        if not any(b.startswith(x) or x.startswith(b) for x in found):
            found.append(b)
    return found


def _joined(best_first: list[bytes], most_bytes: int) -> bytes:
    """As much as fits, with the best at the end."""
    fitting = takewhile(lambda x: x[1] <= most_bytes, zip(best_first, accumulate(len(w) + 1 for w in best_first)))
    return b" ".join([w for w, _ in fitting][::-1])


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights of the calibrated curve."""

    toxic: bytes
    ordinary: bytes
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @cached_property
    def _compress(self) -> list:
        return [zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for d in (self.toxic, self.ordinary)]

    def __getstate__(self) -> dict:
        """Compressors can't travel to the executors; each process makes its own."""
        return {k: v for k, v in vars(self).items() if k != "_compress"}

    def evidence(self, text: str | None) -> np.ndarray:
        """What the windows of a text show: bytes saved at most, on average and by the best three, and shares of windows."""
        data = (text or "").lower().encode()
        windows = [data[i: i + WINDOW] for i in range(0, max(1, len(data) - OVERLAP), WINDOW - OVERLAP)]
        toxic, ordinary = self._compress
        saved = np.array([len(ordinary(_LEAD + w)) - len(toxic(_LEAD + w)) for w in windows])
        best = np.sort(saved)[::-1][:3]
        return np.array([saved.max(), saved.mean(), (saved >= 2).mean(), (saved >= 4).mean(),
                         np.log(len(saved)), min(5, (saved >= 5).sum()), best.mean()])

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """From 0 to 1; higher is more likely toxic."""
        x = np.column_stack([np.ones(len(evidence)), (evidence - self.center) / self.scale]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrate(model: ToxicityModel, seen: np.ndarray, label: np.ndarray) -> None:
    """Fit the curve to the evidence ``seen`` in texts with these labels."""
    model.center, model.scale = seen.mean(0), seen.std(0) + 1e-9
    x, ridge = np.column_stack([np.ones(len(seen)), (seen - model.center) / model.scale]), np.eye(8)
    model.weights = np.zeros(8)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        model.weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - label) + ridge @ model.weights)


def _each(sample: DataFrame, find: Callable[[pa.StringArray], list[list]], kind: str) -> dict[int, list[tuple[tuple, list]]]:
    """For toxic (1) and ordinary (0) texts, in order of their ids: the name of each and what ``find`` returns for it."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                yield pa.RecordBatch.from_arrays([*(part[c] for c in _NAME), pa.array(find(part["text"]), result)], [*_NAME, "found"])

    result = pa.list_({"long": pa.int64(), "double": pa.float64()}[kind])
    rows = sorted((tuple(r[:3]), r["found"]) for r in sample.mapInArrow(found, f"toxic int, doc_id long, place int, found array<{kind}>").collect())
    return {k: [r for r in rows if r[0][0] == k] for k in (0, 1)}


def _holders(sample: DataFrame, kept: set[tuple], parts: Callable[[str], set[bytes]]) -> DataFrame:
    """Each ``part`` of the texts named in ``kept``, with how many ``toxic`` and ``ordinary`` ones have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = zip(*(batch[c].to_pylist() for c in _NAME))
            found = Counter((name[0], part) for name, text in zip(names, batch["text"]) if name in kept for part in parts(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([part for _, part in found], pa.binary()),
                                              pa.array(found.values(), pa.int64())], ["toxic", "part", "n"])

    return (sample.mapInArrow(count, "toxic int, part binary, n long").groupBy("part")
            .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("ordinary")))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 1500, max_bytes: int = 32 << 20) -> ToxicityModel:
    """Fit a model on ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) mark; without toxic ones every score is low.

    The sample is bounded: at most ``max_docs`` toxic and four times as many ordinary
    documents, chosen by a hash of their ids, as long as the texts of a kind add up to
    ``max_bytes``, a sixteenth of it for each sixteenth of the ids.  Texts are read whole; rows without an id, a label or a text teach
    nothing.

    The texts stay on the executors.  Only a few numbers for each, the frequent words
    and the beginnings that toxic texts share come back.
    """
    named = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null").distinct()
    chosen = [named.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in ((1, max_docs), (0, 4 * max_docs))]
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
             .join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id"))  # 5 * max_docs ids
    part = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    before = Window.partitionBy("toxic", part).orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    sample = materialize(texts.withColumns({"size": F.sum(F.octet_length("text")).over(before), "place": F.row_number().over(before)})
                         .where(F.col("size") <= max_bytes // 16).select(*_NAME, "text"))

    sketches = _each(sample, _sketches, "long")
    toxic, ordinary = _without_copies(sketches[1]), _without_copies(sketches[0])
    kept = {*toxic, *ordinary}
    shared = _holders(sample, kept, _beginnings).where("toxic > 2").collect()
    typical = _typical({bytes(r["part"]): r["toxic"] for r in shared}, len(toxic), {bytes(r["part"]): r["ordinary"] for r in shared}, len(ordinary))
    frequent = _holders(sample, kept, _words).where("ordinary > 0").orderBy(F.desc("ordinary"), "part").limit(ORDINARY_BYTES)
    usual = _joined([bytes(r["part"]) for r in frequent.collect()], ORDINARY_BYTES)
    model = ToxicityModel(_joined(typical, TOXIC_BYTES) + b" " + usual, usual, np.zeros(7), np.ones(7), np.array([-3.0] + [0.0] * 7))
    if toxic and ordinary:
        evidence = _each(sample, lambda own: [model.evidence(t.as_py()).tolist() for t in own], "double")
        seen = [[x for name, x in evidence[k] if name in kept] for k in (1, 0)]
        _calibrate(model, np.array(seen[0] + seen[1]), np.repeat([1.0, 0.0], [len(toxic), len(ordinary)]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a new column ``toxicity`` from 0 to 1, which replaces any of that name.

    Whole texts are scored, and nothing but the text; null and empty texts get
    the score of no evidence.  All rows and other columns stay as they are.
    """
    rest = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.evidence(t.as_py()) for t in batch["text"]]).reshape(-1, 7)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(found), pa.float64())], [*batch.schema.names, "toxicity"])

    return rest.mapInArrow(score, StructType([*rest.schema, StructField("toxicity", DoubleType())]))
