"""Document fingerprints as invertible Bloom lookup sketches.

A text is cut into paragraphs (lines, their sentences, and pieces of long
sentences), and each distinct paragraph's 64-bit digest is added to three cells
of a small table.  Subtracting two tables cancels what both texts share;
peeling cells that hold a single digest then recovers the digests that differ.
If a table is too full to peel, both texts are sketched again with more cells,
at least twice as many.  Likeness is shared over all distinct paragraphs.

Odd input: a null text counts as empty; two empty texts are alike (1.0), an
empty and another text are not (0.0); an empty table gives an empty result;
null ids come first, and rows with one id are ordered by text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARAGRAPH = re.compile(r"[^\n.!?]{0,48}[\n.!?]+|[^\n.!?]{1,48}")
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
CHECK = np.uint64(0xD6E8FEB86659FD93)
CELL_BITS = 3


def digests(text: str) -> np.ndarray:
    """Sorted distinct digests of a text's paragraphs."""
    return np.array(sorted({xxhash.xxh3_64_intdigest(p) for p in PARAGRAPH.findall(text)}), dtype=np.uint64)


class Sketch:
    """Three sub-tables of 2**bits cells: count, xor of digests, xor of their check values."""

    def __init__(self, bits: int, size: int, counts: np.ndarray, keys: np.ndarray, checks: np.ndarray):
        self.bits, self.size, self.counts, self.keys, self.checks = bits, size, counts, keys, checks

    @staticmethod
    def cells(items: np.ndarray, bits: int) -> np.ndarray:
        places = (items[:, None] * ODD) >> np.uint64(64 - bits)
        return (places.astype(np.int64) + (np.arange(3) << bits)).ravel()

    @classmethod
    def of(cls, items: np.ndarray, bits: int = CELL_BITS) -> Sketch:
        sketch = cls(bits, len(items), np.zeros(3 << bits, np.int32), np.zeros(3 << bits, np.uint64),
                     np.zeros(3 << bits, np.uint64))
        sketch.toggle(items, np.ones(len(items), np.int32))
        return sketch

    def toggle(self, items: np.ndarray, signs: np.ndarray) -> None:
        places, thrice = self.cells(items, self.bits), np.repeat(items, 3)
        np.add.at(self.counts, places, np.repeat(signs, 3))
        np.bitwise_xor.at(self.keys, places, thrice)
        np.bitwise_xor.at(self.checks, places, thrice * CHECK >> np.uint64(32))

    def to_text(self) -> str:
        data = np.int32(self.size).tobytes() + self.counts.tobytes() + self.keys.tobytes() + self.checks.astype("<u4").tobytes()
        return base64.b64encode(data).decode()

    @classmethod
    def from_text(cls, text: str) -> Sketch:
        data = base64.b64decode(text)
        n = (len(data) - 4) // 16
        return cls((n // 3).bit_length() - 1, int(np.frombuffer(data, "<i4", 1)[0]), np.frombuffer(data, "<i4", n, 4),
                   np.frombuffer(data, "<u8", n, 4 + 4 * n), np.frombuffer(data, "<u4", n, 4 + 12 * n).astype(np.uint64))

    def difference(self, other: Sketch) -> np.ndarray | None:
        """The digests in one of the two texts only, or None if the tables are too small to tell."""
        left = Sketch(self.bits, 0, self.counts - other.counts, self.keys ^ other.keys, self.checks ^ other.checks)
        found = []
        while True:
            single = (np.abs(left.counts) == 1) & (left.keys * CHECK >> np.uint64(32) == left.checks)
            if not single.any():
                break
            items, first = np.unique(left.keys[single], return_index=True)
            left.toggle(items, -left.counts[single][first])
            found.append(items)
            if len(found) > 64 + len(left.counts):
                return None
        if left.counts.any() or left.keys.any():
            return None
        return np.concatenate(found) if found else np.empty(0, np.uint64)


def likeness(a: Sketch, b: Sketch, items_a: np.ndarray, items_b: np.ndarray) -> float:
    """Shared over all distinct digests of two texts, from their sketches; larger ones are made if these fail."""
    bits = a.bits
    while (differing := a.difference(b)) is None:
        # At least twice the cells, and enough for two texts that share nothing.
        bits = max(bits + 1, ((a.size + b.size) // 2).bit_length())
        a, b = Sketch.of(items_a, bits), Sketch.of(items_b, bits)
    total, apart = a.size + b.size, len(differing)
    return (total - apart) / (total + apart) if total else 1.0


def with_successor(docs: DataFrame, columns: list[str], order: str = "doc_id") -> DataFrame:
    """Deal rows into ranges of ``order`` so that each range ends with the row that follows it.

    Adds ``range`` and ``follows``, which marks that last row; after the very
    last row comes the first one.  Only the texts at the borders are sent twice.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(*columns).withColumn("place", F.coalesce(F.col(order).cast("double"), F.lit(float("-1e300"))))
    cuts = rows.where(F.col(order).isNotNull()).approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    if cuts:
        rows = Bucketizer(splits=[-float("inf"), *sorted(set(cuts)), float("inf")], inputCol="place", outputCol="range").transform(rows)
    else:
        rows = rows.withColumn("range", F.lit(0.0))
    # One line for each range: its first place, and the range before it.
    heads = rows.groupBy("range").agg(F.min("place").alias("head"))
    line, every = Window.orderBy("range"), Window.partitionBy()
    heads = heads.select(F.col("range").alias("of"), "head", F.coalesce(F.lag("range").over(line), F.max("range").over(every)).alias("earlier"))
    copies = F.when(F.col("place") == F.col("head"), F.array(F.struct(F.col("range"), F.lit(False).alias("follows")),
                                                            F.struct(F.col("earlier").alias("range"), F.lit(True).alias("follows"))))
    dealt = rows.join(F.broadcast(heads), F.col("range") == F.col("of")).select(
        *columns, F.explode(F.coalesce(copies, F.array(F.struct(F.col("range"), F.lit(False).alias("follows"))))).alias("copy"))
    return dealt.select(*columns, "copy.range", "copy.follows").repartition(n, "range")


FINGERPRINT_SCHEMA = ("doc_id bigint, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                      "near_edited double, near_next double")


def edited_text(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the following text's start."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited version, and compare them and the next document's."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the row that waits for its successor: range, doc_id, text, digests, sketch
        for batch in batches:
            out = []
            for doc_id, text, part, follows in zip(batch["doc_id"].astype(object), batch["text"], batch["range"], batch["follows"]):
                text = text or ""
                items = digests(text)
                sketch = Sketch.of(items)
                if last and last[0] == part:
                    _, of, old, old_items, old_sketch = last
                    edited = edited_text(old, text)
                    new_items = digests(edited)
                    new = Sketch.of(new_items)
                    out.append((of, len(old), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), old_sketch.to_text(), new.to_text(),
                                likeness(old_sketch, new, old_items, new_items), likeness(old_sketch, sketch, old_items, items)))
                last = None if follows else (part, None if pd.isna(doc_id) else int(doc_id), text, items, sketch)
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in FINGERPRINT_SCHEMA.split(", ")])
            yield frame.astype({"doc_id": "Int64"})

    dealt = with_successor(docs, ["doc_id", "text"])
    return dealt.sortWithinPartitions("range", "follows", "doc_id", "text").mapInPandas(compare, FINGERPRINT_SCHEMA)


def version_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprint_versions(spark.read.parquet(f"{sf_dir}/documents.parquet"))
