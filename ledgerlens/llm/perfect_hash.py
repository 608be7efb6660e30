"""A minimal perfect hash: n keys get the places 0 to n - 1, in about three bits a key.

Keys fall on the bits of a first level; those that share a bit try again on the
next.  A key's place is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.words import mix


class PerfectHash:
    """Places of distinct 64-bit keys; other keys get any place or -1, so a fingerprint must tell them apart."""

    def __init__(self, keys: np.ndarray, spread: float = 1.6):
        self.levels: list[np.ndarray] = []
        while len(keys):
            size = max(64, int(spread * len(keys)))
            at = self._bit(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(alone)
            keys = keys[~alone[at]]
        self.before = [np.cumsum(x) - x for x in self.levels]
        self.first = np.cumsum([0, *(int(x.sum()) for x in self.levels)])

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for k, bits in enumerate(self.levels):
            at = self._bit(keys[open_], k, len(bits))
            hit = bits[at]
            found[open_[hit]] = self.first[k] + self.before[k][at[hit]]
            open_ = open_[~hit]
        return found
