"""A shard of a minimal perfect hash with fingerprints and counts of its keys."""

from __future__ import annotations

import numpy as np

from skerry.llm.shingles import mix

ROOM = 1.6  # bits per key that a level offers


class LineIndex:
    """Maps 128-bit keys (two uint64 arrays) to slots 0..n-1 without collisions.

    Each level has a bit array. Keys that are alone at their bit are placed there;
    the others go on to the next level. The slot of a key is the number of set bits
    before its own. Keys outside the index meet another key's fingerprint."""

    def __init__(self, low: np.ndarray, high: np.ndarray, counts: np.ndarray):
        self.levels: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        self.fingerprints = np.zeros(len(low), np.uint64)
        self.counts = np.zeros(len(low), np.uint32)
        left, before = np.arange(len(low)), 0
        while len(left):
            size = 64 * (int(len(left) * ROOM) // 64 + 1)
            spot = self._spots(low[left], high[left], len(self.levels), size)
            alone = np.bincount(spot, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((size, before, words, ranks))
            placed = alone[spot]
            slot = before + (np.cumsum(alone) - 1)[spot[placed]]
            self.fingerprints[slot] = high[left[placed]]
            self.counts[slot] = np.minimum(counts[left[placed]], 2**32 - 1)
            before += int(alone.sum())
            left = left[~placed]

    @staticmethod
    def _spots(low: np.ndarray, high: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(low ^ (high * np.uint64(2 * level + 1))) % np.uint64(size)).astype(np.int64)

    def lookup(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The counts of keys; 0 for those that the index does not hold."""
        found, left = np.zeros(len(low), np.uint32), np.arange(len(low))
        for level, (size, before, words, ranks) in enumerate(self.levels):
            spot = self._spots(low[left], high[left], level, size)
            word, bit = words[spot >> 6], (spot & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slot = (before + ranks[spot >> 6] + below)[here]
            at = left[here]
            same = self.fingerprints[slot] == high[at]
            found[at[same]] = self.counts[slot[same]]
            left = left[~here]
        return found
