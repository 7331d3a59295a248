"""Counts of letter n-grams over a shared vocabulary of 40 symbols.

Text is lower-cased; a-z, the most common accented letters, the digits as one
symbol, sentence marks, other characters and white space are the vocabulary.
An n-gram is a number below 40**n, so a table of all n-grams has a fixed size
however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import by_length

SPACE, OTHER = 0, 1
SYMBOLS = ["0123456789", ".", ",", "!?;:", *"abcdefghijklmnopqrstuvwxyz", "àáâãä", "èéêë", "ìíîï", "òóôõö", "ùúûü", "ç", "ñ", "ß"]
SIZE = 40


def _table() -> np.ndarray:
    table = np.full(0x250, OTHER, dtype=np.uint8)
    table[[9, 10, 11, 12, 13, 32, 0x85, 0xA0]] = SPACE
    for code, letters in enumerate(SYMBOLS, start=2):
        for letter in letters + letters.upper():
            if ord(letter) < len(table):
                table[ord(letter)] = code
    return table


TABLE = _table()


def encode(text: str) -> np.ndarray:
    """The symbols of a text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return TABLE[np.minimum(points, len(TABLE) - 1)]


def encode_padded(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of many texts with order - 1 spaces before each, and where each text's own symbols begin."""
    parts, starts, at = [], [], 0
    pad = " " * (order - 1)
    for text in texts:
        parts.append(pad + text)
        starts.append(at + order - 1)
        at += order - 1 + len(text)
    return encode("".join(parts)), np.array(starts, dtype=np.int64)


def grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """The number of the n-gram that ends at each symbol from the order-th on."""
    n = max(0, len(symbols) - order + 1)
    codes = np.zeros(n, dtype=np.int32)
    for k in range(order):
        codes *= SIZE
        codes += symbols[k:k + n]
    return codes


def count_grams(texts: DataFrame, order: int, weights: list[str]) -> DataFrame:
    """(gram, one sum per weight column) over all texts of the column ``text``.

    Each task adds up its own table of 40**order counts and sends the n-grams it has seen.
    """
    size = SIZE ** order

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(weights), size), dtype=np.int64)
        for batch in by_length(batches):
            for values, rows in batch.groupby(weights, dropna=False):
                symbols, starts = encode_padded([t or "" for t in rows["text"]], order)
                codes = grams(symbols, order)
                inside = np.ones(len(codes), dtype=bool)
                for k in range(order - 1):  # n-grams that end in the spaces before a text
                    ends = starts - order - k
                    inside[ends[ends >= 0]] = False
                found = np.bincount(codes[inside], minlength=size)
                for k, value in enumerate(values):
                    if value:
                        sums[k] += found * int(value)
        seen = np.flatnonzero(sums.any(axis=0))
        yield pd.DataFrame({"gram": seen.astype(np.int32)} | {w: sums[k][seen] for k, w in enumerate(weights)})

    schema = "gram int, " + ", ".join(f"{w} long" for w in weights)
    counted = texts.select("text", *weights).mapInPandas(count, schema)
    return counted.groupBy("gram").agg(*[F.sum(w).alias(w) for w in weights])


def log_probabilities(counts: np.ndarray, order: int, strength: float = 2.0) -> np.ndarray:
    """log p(last symbol | symbols before it) for every n-gram, each order smoothed towards the next lower one."""
    lower = np.full(SIZE, 1.0 / SIZE)
    for n in range(1, order + 1):
        table = counts.reshape(SIZE ** (order - n), SIZE ** (n - 1), SIZE).sum(axis=0, dtype=np.float64)
        back = np.broadcast_to(lower.reshape(-1, SIZE), (max(1, SIZE ** (n - 2)), SIZE))
        back = np.tile(back, (table.shape[0] // back.shape[0], 1))
        lower = (table + strength * SIZE * back) / (table.sum(axis=1, keepdims=True) + strength * SIZE)
    return np.log(lower).ravel().astype(np.float32)
