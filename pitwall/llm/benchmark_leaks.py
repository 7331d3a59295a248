"""Benchmark passages in documents, found although they were edited.

The CGK embedding walks through a string: at each step it puts out the symbol
under it and moves on, or not, by a random bit that depends on the step and the
symbol.  Two strings with few edits fall back into step, so their edit distance
becomes a small Hamming distance of the outputs.  A hash of sampled outputs is
then equal for near strings with good odds.

Every word of a document and of a benchmark item starts a window.  Windows of
both sides meet on equal hashes, from ``WALKS`` independent walks.  An edit
spoils only windows whose first symbols it touches, so an item of some dozen
words is missed only if it is edited all over.  Each meeting is verified: the
item must stand there with at most ``max_edits`` edits per character.

Items are taken in blocks of ``ITEM_BLOCK``, and each block meets all documents.

Odd input: null and empty texts of either side match nothing; items of fewer
than 8 characters are found only word for word at their start; repeated
items and documents are each reported; an empty table gives an empty result.
Letter case is ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import letter_grams as lg
from pitwall.llm.batches import by_length

WALKS = 2
LEVELS = (8, 16, 32, 64)  # steps after which a hash is taken; an item uses the longest that fits in it
ITEM_BLOCK = 20_000
MATCH_SCHEMA = "doc_id bigint, item_id bigint, start int, end int, edits int"


def _walk_rules(walk: int) -> tuple[np.ndarray, np.ndarray]:
    """Per step: how far each symbol moves the walk, and whether the step's output is sampled."""
    rng = np.random.default_rng(1000 + walk)
    return rng.integers(0, 2, (LEVELS[-1], lg.SIZE)).astype(np.int32), rng.random(LEVELS[-1]) < 0.4


RULES = [_walk_rules(w) for w in range(WALKS)]


def window_hashes(symbols: np.ndarray, starts: np.ndarray, walk: int) -> dict[int, np.ndarray]:
    """Per level the hash of the sampled outputs of each window; ``symbols`` must reach 64 beyond the last start."""
    moves, sampled = RULES[walk]
    at, key, out = starts.astype(np.int32), np.full(len(starts), walk + 1, dtype=np.uint64), {}
    for step in range(LEVELS[-1]):
        here = symbols[at]
        if sampled[step] or step < 2:
            key = (key ^ here) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        at += moves[step][here]
        if step + 1 in LEVELS:
            out[step + 1] = key ^ np.uint64(step)
    return out


def word_starts(symbols: np.ndarray) -> np.ndarray:
    inside = symbols != lg.SPACE
    return np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between the pattern and any part of the text, and where that part ends (bit-parallel)."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    size = len(pattern)
    full, high = (1 << size) - 1, 1 << (size - 1)
    up, down, edits, best, end = full, 0, size, size, 0
    for i, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        edits += bool(plus & high) - bool(minus & high)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        if edits < best:
            best, end = edits, i
    return best, end


class ItemIndex:
    """Windows of a block of items by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, text.lower()) for i, text in items if text and text.strip()]
        rows: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
        for n, (_, text) in enumerate(self.items):
            symbols = np.concatenate((lg.encode(text), np.zeros(LEVELS[-1] + 1, np.uint8)))
            level = max([s for s in LEVELS if s <= len(text)], default=LEVELS[0])
            starts = word_starts(symbols)
            starts = starts[(starts <= len(text) - level) | (starts == starts[0])]
            for walk in range(WALKS):
                rows[walk, level] += [(int(k), n, int(s)) for k, s in zip(window_hashes(symbols, starts, walk)[level], starts)]
        self.tables = {}
        for where, found in rows.items():
            found.sort()
            keys = np.array([k for k, _, _ in found], dtype=np.uint64)
            seen = np.zeros(1 << 22, dtype=bool)
            seen[keys >> np.uint64(42)] = True
            self.tables[where] = (seen, keys, np.array([(n, s) for _, n, s in found], dtype=np.int64))

    def candidates(self, symbols: np.ndarray) -> set[tuple[int, int]]:
        """(item, place where its start should be) for all windows of the text that meet one of the items."""
        starts, found = word_starts(symbols), set()
        for walk in range(WALKS):
            hashes = window_hashes(symbols, starts, walk)
            for (of, level), (seen, keys, places) in self.tables.items():
                if of != walk:
                    continue
                near = np.flatnonzero(seen[hashes[level] >> np.uint64(42)])
                low, high = (np.searchsorted(keys, hashes[level][near], side) for side in ("left", "right"))
                for start, a, b in zip(starts[near], low, high):
                    found.update((int(n), int(start - offset)) for n, offset in places[a:b])
        return found

    def matches(self, n: int, text: str, places: list[int], max_edits: float) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of the item near the expected places."""
        item = self.items[n][1]
        slack, last = math.ceil(len(item) * max_edits), -1
        for place in sorted(places):
            if place < last:
                continue
            if place >= 0 and text.startswith(item, place):
                last = place + len(item)
                yield place, last, 0
                continue
            low = max(0, place - slack, last)
            part = text[low:place + len(item) + slack]
            edits, end = nearest(item, part)
            if edits <= len(item) * max_edits:
                back = nearest(item[::-1], part[:end][::-1])[1]
                last = low + end
                yield last - back, last, edits


def find_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """Each place where a document holds a benchmark item: doc_id, item_id, start, end, edits."""
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null")
    blocks = max(1, math.ceil(items.count() / ITEM_BLOCK))
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in rows]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in by_length(batches):
                texts = [(t or "").lower() for t in batch["text"]]
                gap = " " * (LEVELS[-1] + 1)
                begins = np.cumsum([0] + [len(t) + len(gap) for t in texts])
                near: dict[tuple[int, int], list[int]] = defaultdict(list)
                for n, place in index.value.candidates(lg.encode(gap.join(texts) + gap)):
                    # An item whose start is cut off may be expected a little before its text.
                    row = int(np.searchsorted(begins, place + len(index.value.items[n][1]) // 2, "right")) - 1
                    if 0 <= row < len(texts):
                        near[row, n].append(place - int(begins[row]))
                ids = batch["doc_id"].tolist()
                out = [(ids[row], index.value.items[n][0], *match) for (row, n), places in near.items()
                       for match in index.value.matches(n, texts[row], places, max_edits)]
                frame = pd.DataFrame(out, columns=["doc_id", "item_id", "start", "end", "edits"])
                yield frame.astype({"doc_id": "Int64", "item_id": "Int64"})

        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(search, MATCH_SCHEMA)) if block else \
            docs.select("doc_id", "text").mapInPandas(search, MATCH_SCHEMA)
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All benchmark passages in the documents."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
