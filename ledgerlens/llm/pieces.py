"""SentencePiece encoding and decoding with the pieces of a trained model file.

An Aho-Corasick automaton over all pieces reads a text once.  At each position
it names the pieces that end there, longest first; a piece extends the best
segmentation of the text before it when the two stand up to the model's own
merge order, and exactly one piece does.  That gives the ids of byte-pair
merging without ever searching for the next merge.

Two neighbouring pieces stand up to the merge order unless some merge across
their border would have come before the merges that built them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
_NONE, _FRESH = -1, -2  # in place of a last piece: none found yet; nothing before it that merges with what follows
#: Bytes that a worker's caches of words and of neighbours may take, a third of it for neighbours.
_CACHE_BYTES = 96 << 20
#: Bytes of text, or of ids, that are worked on at a time.
_PORTION_BYTES = 4 << 20


def _spellings(model: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes that each id stands for, without control and unknown ids."""
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).encode() for i in ids}


def _word_pattern(pieces: list[str]) -> re.Pattern:
    """Words with the spaces before them; letters apart from other characters, if no piece has both."""
    letter = re.compile(r"[^\W\d_]")
    pieces = [t for t in (piece.strip(SPACE) for piece in pieces) if len(t) > 1]
    beside = "".join({c for t in pieces if not all(map(letter.match, t)) for c in t if letter.match(c)})  # such as a superscript 2
    other = re.compile(rf"[^\w{SPACE}]|[\d_{re.escape(beside)}]")
    if len(beside) > 100 or any(len({bool(other.match(c)) for c in t}) > 1 for t in pieces):
        return _WORD
    return re.compile(rf"{SPACE}*[^\W\d_{re.escape(beside)}]+|{SPACE}*(?:{other.pattern})+|{SPACE}+$")


class _Words(dict):
    """Ids of words; when they take ``most`` bytes, the dict starts anew and keeps the former one behind it."""

    def __init__(self, encode: Callable[[str], list[int]], most: int):
        super().__init__()
        self._encode, self._most, self._room = encode, most, most
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if self._room < 0:
            self._older, self._room = dict(self), self._most
            self.clear()
        ids = self[word] = self._older.get(word) or array("i", self._encode(word)).tobytes()
        self._room -= 150 + 2 * len(word) + len(ids)
        return ids


class PieceCodec:
    """Encodes texts with a byte-pair model file; caches of words and neighbours are bounded in bytes."""

    def __init__(self, model_file: str, cache_bytes: int = _CACHE_BYTES):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        spelling = _spellings(model)
        self._byte = {spelling[i][0]: i for i in spelling if model.is_byte(i)}
        self._text = {i: t.decode() for i, t in spelling.items() if not model.is_byte(i)}
        self._id = {t: i for i, t in self._text.items()}
        plain = list(self._text)
        self._order = {i: -model.get_score(i) for i in plain}  # merges with a higher score come first
        self._left: dict[int, tuple] = {}   # pieces that stand at a piece's left edge while it is built, and when each is merged away
        self._right: dict[int, tuple] = {}
        for i in sorted(plain, key=lambda i: (len(self._text[i]) > 1, self._order[i])):
            self._build(i)
        self._automaton = ahocorasick.Automaton()
        for t, i in self._id.items():
            self._automaton.add_word(t, (i, len(t)))
        self._automaton.make_automaton()
        runs = sorted(len(t) for t in self._id if t.strip(SPACE) == "")
        self._next_run = {self._id[SPACE * n]: longer for n, longer in zip(runs, [*runs[1:], float("inf")])}
        self._word_of = _word_pattern(list(self._id))
        self._neighbours: dict[int, bool] = {}
        self._most_neighbours = cache_bytes // 3 // 120
        self._words = _Words(self._word, cache_bytes // 3)

    def _build(self, i: int) -> None:
        """Find the merge that makes piece ``i``, and from it what stands at the piece's edges meanwhile."""
        text, when = self._text[i], self._order[i]
        self._left[i] = self._right[i] = ((i, float("inf")),)
        for k in range(1, len(text)):
            a, b = self._id.get(text[:k]), self._id.get(text[k:])
            if a in self._left and b in self._left and a != i and b != i and self._stands(a, b, when):
                self._left[i] += tuple((x, min(t, when)) for x, t in self._left[a])
                self._right[i] += tuple((x, min(t, when)) for x, t in self._right[b])
                return

    def _stands(self, a: int, b: int, until: float = float("inf")) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` comes first (before ``until``)."""
        for x, x_gone in self._right[a]:
            for y, y_gone in self._left[b]:
                merged = self._id.get(self._text[x] + self._text[y])
                # Of two equal merges the left one comes first.
                if merged is not None and (when := self._order[merged]) < min(x_gone, until) and when <= y_gone:
                    return False
        return True

    def _joined(self, a: int, b: int) -> bool:
        """Whether ``b`` follows ``a`` once all merges are done."""
        if len(self._neighbours) > self._most_neighbours:
            self._neighbours.clear()
        if a in self._next_run and b in self._next_run:  # runs of spaces are merged last, the longest first
            found = self._next_run[a] > len(self._text[a]) + len(self._text[b])
        else:
            found = self._stands(a, b)
        self._neighbours[a << 32 | b] = found
        return found

    def _word(self, word: str) -> list[int]:
        """Ids of a word with the spaces before it."""
        n, at, known = len(word), 0, self._neighbours.get
        last, begin = [_FRESH] + [_NONE] * n, [0] * (n + 1)  # the last piece of the text up to here, and where it starts
        for end, (i, length) in self._automaton.iter(word):
            while at < end:  # no piece ended at the characters in between: they are spelled in bytes
                at += 1
                if last[at] == _NONE:
                    last[at] = _FRESH
            if last[end + 1] == _NONE:
                start = end + 1 - length
                before = last[start]
                if before >= 0:
                    joined = known(before << 32 | i)
                    if joined is None:
                        joined = self._joined(before, i)
                else:
                    joined = before == _FRESH
                if joined:
                    last[end + 1], begin[end + 1] = i, start
        ids: list[int] = []
        while n:
            if last[n] >= 0:
                ids.append(last[n])
                n = begin[n]
            else:
                ids += [self._byte[b] for b in reversed(word[n - 1].encode())]
                n -= 1
        return ids[::-1]

    def encode(self, text: str | None) -> array:
        """The ids of ``text``; None and empty texts have none."""
        words = self._word_of.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return array("i", b"".join(map(self._words.__getitem__, words)))


@lru_cache(1)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with the ids of each ``text`` in a new column ``piece_ids`` in its place.

    A null text has no ids, as an empty one; all other columns and rows stay as
    they are.  A column that is called ``piece_ids`` already is replaced.
    """
    rest = docs.drop("piece_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in _portions(batches, "text"):
            ids = [codec.encode(t.as_py()) for t in batch["text"]]
            yield _with_column(batch.drop_columns(["text"]), "piece_ids", _lists(ids))

    kept = StructType([f for f in rest.schema if f.name != "text"])
    return rest.mapInArrow(encode, StructType([*kept, StructField("piece_ids", ArrayType(IntegerType()))]))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the text that its ``piece_ids`` spell in a new column ``text``; null ids spell no text."""
    rest = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = _spellings(sentencepiece.SentencePieceProcessor(model_file=model_file)).__getitem__
        for batch in _portions(batches, "piece_ids"):
            texts = [b"".join(map(spelled, ids.values.to_pylist())).decode(errors="replace").replace(SPACE, " ")[1:] if ids.is_valid else ""
                     for ids in batch["piece_ids"]]
            yield _with_column(batch, "text", pa.array(texts, pa.string()))

    return rest.mapInArrow(decode, StructType([*rest.schema, StructField("text", StringType())]))


def _portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few bytes, but for single long ones."""
    for batch in batches:
        values = batch[column]
        sizes = pc.binary_length(values) if pa.types.is_string(values.type) else pc.multiply(pc.list_value_length(values), 4)
        ends, at = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _PORTION_BYTES, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def _lists(ids: list[array]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
