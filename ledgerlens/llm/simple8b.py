"""Simple-8b: 64-bit words that each hold as many ids as fit.

The top 4 bits of a word (the selector) say how many ids it holds and how
wide they are; the other 60 bits hold them, the first id lowest.  Ids that
need more than 60 bits are escapes: their place in the words holds 0, and a
list of (place, value) follows.  Everything runs on whole arrays, so packing
and unpacking cost a few nanoseconds an id.
"""

from __future__ import annotations

import numpy as np

#: Selector 1, 2, ...: ids in a word; each is 60 // count bits wide.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)


def _longest_fit(widths: np.ndarray) -> np.ndarray:
    """For each place, the selector that packs the most ids from there on."""
    n = len(widths)
    selector = np.full(n, len(COUNTS), np.uint8)
    spans = {1: widths}  # widest id of so many from each place on, by powers of two
    size = 1
    while size * 2 <= min(n, COUNTS[0]):
        last = spans[size]
        spans[size * 2] = np.maximum(last[: len(last) - size], last[size:])
        size *= 2
    for s in range(len(COUNTS) - 1, 0, -1):
        count = COUNTS[s - 1]
        if count <= n:
            size = 1 << (count.bit_length() - 1)
            span = spans[size]
            widest = np.maximum(span[: n - count + 1], span[count - size : count - size + n - count + 1])
            selector[: n - count + 1][widest <= 60 // count] = s
    return selector


def pack(ids: np.ndarray) -> tuple[bytes, bytes]:
    """The words that hold ``ids`` (unsigned 64-bit) and the escapes, both little-endian."""
    ids = ids.astype(np.uint64)
    large = np.flatnonzero(ids >> np.uint64(60))
    escapes = np.stack([large.astype(np.uint64), ids[large]], 1)
    ids[large] = 0
    widths = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)  # bits; rounding can only make it one more
    widths[widths > 60] = 60
    selector = _longest_fit(widths).tobytes()
    places, at, n = [], 0, len(ids)
    while at < n:
        places.append(at)
        at += COUNTS[selector[at] - 1]
    starts = np.array(places, np.int64)
    chosen = np.frombuffer(selector, np.uint8)[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        own, count = np.flatnonzero(chosen == s), COUNTS[s - 1]
        for k in range(count):
            words[own] |= ids[starts[own] + k] << np.uint64(k * (60 // count))
    return words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()


def unpack(words: bytes, escapes: bytes = b"") -> np.ndarray:
    """The ids that ``pack`` was given, as unsigned 64-bit integers."""
    packed = np.frombuffer(words, "<u8")
    chosen = (packed >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(np.array((0, *COUNTS))[chosen])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for s in np.unique(chosen):
        own, count = np.flatnonzero(chosen == s), COUNTS[s - 1]
        width = 60 // count
        mask, starts = np.uint64((1 << width) - 1), ends[own] - count
        for k in range(count):
            ids[starts + k] = (packed[own] >> np.uint64(k * width)) & mask
    large = np.frombuffer(escapes, "<u8").reshape(-1, 2)
    ids[large[:, 0].astype(np.int64)] = large[:, 1]
    return ids
