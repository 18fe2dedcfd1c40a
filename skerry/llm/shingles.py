"""Hashes of the five-word shingles of whole texts, computed over byte arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RNG = np.random.default_rng(20_240_601)
# A random number per byte; A-Z have those of a-z, and all white space is a space.
CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
CODES[65:91] = CODES[97:123]
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
CODES[9:14] = CODES[32]
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(BASE), run(pow(BASE, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: list[bytes], words: int = 5) -> list[np.ndarray]:
    """For each UTF-8 text the sorted distinct hashes of its runs of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text
    with fewer words has one shingle, all of them; one without words has none."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    white = WHITE[data]
    # Single spaces between words: a shingle is then a run of bytes, whose hash is a
    # difference of two prefix sums.
    keep = ~white
    keep[1:] |= white[1:] & ~white[:-1]
    packed, blank = data[keep], white[keep]
    if not len(packed):
        return [np.empty(0, np.uint64) for _ in texts]
    ups, downs = _powers(1 << max(22, int(len(packed)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[packed] * ups[:len(packed)], dtype=np.uint64)])
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    # The first word of each text.
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    origin = np.flatnonzero(keep)[starts]
    first = np.searchsorted(origin, bounds)
    result = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if low == high:
            result.append(np.empty(0, np.uint64))
            continue
        last = max(high - words + 1, low + 1)
        begin, end = starts[low:last], ends[min(low + words, high) - 1:high]
        result.append(np.unique(mix((sums[end] - sums[begin]) * downs[begin])))
    return result
