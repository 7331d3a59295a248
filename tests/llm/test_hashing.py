"""Hashes of spans in long data."""

from __future__ import annotations

import tracemalloc

import numpy as np

from pitwall.llm import hashing


def test_equal_spans_have_equal_hashes_wherever_they_stand():
    word = np.frombuffer(b"pole position", dtype=np.uint8)
    data = np.random.default_rng(1).integers(0, 256, 5 * hashing.BLOCK, dtype=np.uint8)
    starts = np.array([0, hashing.BLOCK - 5, 2 * hashing.BLOCK, 4 * hashing.BLOCK - 1, len(data) - len(word)])
    for start in starts:
        data[start:start + len(word)] = word
    found = hashing.span_hashes(data, np.append(starts, 100), np.append(starts, 100) + len(word))
    assert len(set(found[:-1])) == 1 and found[-1] != found[0]
    assert found[0] == hashing.span_hashes(word, np.array([0]), np.array([len(word)]))[0]


def test_long_data_is_hashed_in_little_memory():
    data = np.zeros(4_200_000, dtype=np.uint8)
    tracemalloc.start()
    hashing.span_hashes(data, np.arange(0, 1000), np.arange(5, 1005))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(data)  # eight bytes of running sum for each
