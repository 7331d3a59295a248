"""Vectorised 64-bit hashes of words and byte windows in many texts at once."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
BITS = 16
BLOCK = 1 << BITS  # bytes hashed at a time
VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@functools.lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """base**i for i below size, modulo 2**64."""
    table = np.ones(size, dtype=np.uint64)
    table[1:] = base
    return np.multiply.accumulate(table)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for each pair, from one running sum.

    The sum goes through the data in blocks, so that the tables of powers stay small however long the data is.
    """
    inverse, blocks = pow(BASE, -1, 1 << 64), 1 << (len(data) >> BITS).bit_length()
    near, far = _powers(BASE, BLOCK), _powers(pow(BASE, BLOCK, 1 << 64), blocks)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    for n, first in enumerate(range(0, len(data), BLOCK)):
        values = VALUES[data[first:first + BLOCK]]
        values *= near[:len(values)]
        values *= far[n]
        values[:1] += sums[first:first + 1]
        np.cumsum(values, out=sums[first + 1:first + 1 + len(values)])
    found = sums[ends]
    found -= sums[starts]
    found *= _powers(inverse, BLOCK)[starts & (BLOCK - 1)]
    found *= _powers(pow(inverse, BLOCK, 1 << 64), blocks)[starts >> BITS]
    return mix(found)


def word_shingles(texts: list[str], size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words; A-Z count as a-z.

    Words end at ASCII white space.  A text with fewer words has one run of all of them, and one without words has none.
    """
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = LOWER[np.frombuffer(b"\n".join(coded) + b"\n", dtype=np.uint8)]
    blank = BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    words = span_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(c) + 1 for c in coded]))
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs = (runs * np.uint64(BASE)) ^ mix(words[k:k + len(runs)] + np.uint64(k))
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= size:
            found = np.sort(runs[a:b - size + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mix(np.array([whole ^ word]))[0]
            out.append(np.array([whole], dtype=np.uint64))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out
