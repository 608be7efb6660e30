"""Words of many texts at once, as arrays.

A word is a run of bytes without white space (space, tab, line feed, vertical
tab, form feed, carriage return) in the UTF-8 of a text.  Words are compared by
64-bit hashes, which are computed for a whole column of texts together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; different ones stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    return values


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse from 0 to ``size``."""
    with np.errstate(over="ignore"):
        return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, x))]) for x in (_STEP, _BACK))


def word_hashes(texts: pa.StringArray | pa.ChunkedArray, fold_case: bool = False,
                block_bytes: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin (with the end as last entry).

    Null and empty texts have no words.  ``fold_case`` takes A-Z as a-z.  Texts
    are read about ``block_bytes`` at a time, which bounds the memory used.
    """
    found, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        part = part.cast(pa.large_string()).fill_null("")
        if not len(part) or not part.buffers()[2]:
            first.append(np.full(len(part), first[-1][-1]))
            continue
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset: part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)
        at = 0
        while at < len(part):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + block_bytes, side="right")) - 1)
            words, begins = _hash_block(data[ends[at]: ends[stop]], ends[at: stop + 1] - ends[at], fold_case)
            found.append(words)
            first.append(begins[1:] + first[-1][-1])
            at = stop
    return np.concatenate(found), np.concatenate(first)


def _hash_block(data: np.ndarray, ends: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = ~_IS_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    border = np.zeros(len(data) + 1, bool)  # a new text begins here
    border[ends] = True
    begins[1:] &= ~inside[:-1] | border[1:-1]
    stops[:-1] &= ~inside[1:] | border[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, back = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * back[starts]), np.searchsorted(starts, ends)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on; the last places have none."""
    n = max(0, len(words) - length + 1)
    found = np.zeros(n, np.uint64)
    for k in range(length):
        found = found * _STEP + words[k: k + n]
    return mix(found)


def whole_runs(first: np.ndarray, length: int) -> np.ndarray:
    """Whether the run of ``length`` words from each place on lies within one text; ``first`` as from word_hashes."""
    whole = np.ones(max(0, int(first[-1]) - length + 1), bool)
    ends = first[1:-1]
    for k in range(1, length):
        at = ends - k
        whole[at[(at >= 0) & (at < len(whole))]] = False
    return whole
