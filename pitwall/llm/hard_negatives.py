"""Hard negatives for contrastive training, from exact inner products.

For each anchor and each of its best rows of the same label, the hard negatives
are the best rows of other labels whose score lies in a window below the
positive's: close enough to be hard, far enough not to be a mislabelled positive.

Scores are inner products of whole-number vectors.  They are multiplied modulo
several small primes, in single precision, where every product and sum is still
exact, and put together again by the Chinese remainder theorem.  The number of
primes follows from the length of the vectors, so no score can overflow.

The anchors meet all rows in blocks: a task holds one block of each and hands on
only the best few rows for each anchor.  A label with most of the rows is spread
over all blocks.

Odd input: rows with a null label or id, and vectors that are null, or hold null,
NaN or infinite entries, or have another length than most, take no part; equal
scores go by the smaller id; of anchors with one id the smallest row counts; a
positive with a score of 0 or less has no window below it, except that 0 meets 0;
without anchors or rows the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.vectors import common_length, is_finite, quantised
from pitwall.session import run_folder

DEPTH = 1024  # entries multiplied at a time
ROWS, ANCHORS = 4096, 1024  # vectors in a block
BLOCK = "ids array<long>, labels array<long>, vectors array<long>, extra array<long>"


def primes_for(depth: int, bound: int) -> list[int]:
    """Odd primes whose residues add up exactly in single precision; their product is above 2 * bound."""
    largest, out, product = 2 * math.isqrt((1 << 24) // max(depth, 1)) + 1, [], 1
    candidate = largest - 1 + largest % 2
    while product <= 2 * bound:
        if candidate < 3:
            raise OverflowError(f"scores up to {bound} are too large")
        if all(candidate % k for k in range(3, math.isqrt(candidate) + 1, 2)):
            out.append(candidate)
            product *= candidate
        candidate -= 2
    return out


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime / 2 and prime / 2."""
    return x - prime * np.rint(x / prime)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two whole-number matrices; they must be below 2**50."""
    lengths = [math.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)) for m in (a, b)]
    bound = int(lengths[0] * lengths[1] * (1 + 1e-9)) + 1
    if bound >= 1 << 50 or max(lengths) >= 1 << 50:
        raise OverflowError(f"scores up to {bound} are too large")
    total, product = np.zeros((len(a), len(b))), 1
    for prime in primes_for(min(DEPTH, a.shape[1]), bound):
        residue = np.zeros((len(a), len(b)))
        for at in range(0, a.shape[1], DEPTH):
            left, right = (centred(m[:, at:at + DEPTH].astype(float), prime).astype(np.float32) for m in (a, b))
            residue += left @ right.T
        # The next digit of the score in the mixed base of the primes so far.
        digit = centred((centred(residue, prime) - centred(total, prime)) * pow(product, -1, prime), prime)
        total += product * digit
        product *= prime
    return total.astype(np.int64)


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors, in the order of their ids; ``extra`` is carried along."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            while len(held) >= size:
                yield block(held[:size])
                held = held[size:]
        if len(held):
            yield block(held)

    def block(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id", kind="stable")
        return pd.DataFrame({"ids": [part["vec_id"].to_numpy()], "labels": [part["label"].to_numpy()],
                             "vectors": [np.concatenate(part["vector"].to_numpy())],
                             "extra": [np.concatenate(part["extra"].to_numpy()).astype(np.int64)]})

    extra = "extra" if "extra" in rows.columns else F.array().cast("array<long>").alias("extra")
    return rows.select("vec_id", F.col("label").cast("long"), "vector", extra).mapInPandas(pack, BLOCK)


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``count`` highest allowed scores of each row: numbers of rows and columns, and the scores."""
    left, lines = np.where(allowed, scores, -np.inf), np.arange(len(scores))
    for _ in range(count):
        at = left.argmax(axis=1)
        top = left[lines, at]
        there = top > -np.inf
        if not there.any():
            return
        yield lines[there], at[there], top[there].astype(np.int64)
        left[lines, at] = -np.inf


def compare(anchors: DataFrame, rows: DataFrame, pick, schema: str) -> DataFrame:
    """What ``pick`` takes from each block of anchors and each block of rows, given their scores."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a_ids, a_labels, a_vectors, extra, ids, labels, vectors, _ in batch.itertuples(index=False, name=None):
                scores = inner_products(a_vectors.reshape(len(a_ids), -1), vectors.reshape(len(ids), -1))
                yield from pick(a_ids, a_labels, extra.reshape(len(a_ids), -1), ids, labels, scores)

    # A set of queries against all rows: each pair of blocks is one row here.
    other = rows.select(*[F.col(c).alias(f"row_{c}") for c in rows.columns])
    return anchors.crossJoin(other).mapInPandas(task, schema)


def first_rows(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    """The ``count`` rows of each key with the highest scores, the smaller id first, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: DataFrame, scratch: str, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Up to ``negatives`` rows for each anchor and each of its ``positives`` best rows of its label.

    A negative's score is between ``low`` and ``high`` per cent of the
    positive's.  Both tables have ``vec_id``, ``label`` and ``vector``, an array
    of longs.  ``scratch`` is a new folder for blocks and positives.
    """
    spark = rows.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") == common_length(rows))
    (anchors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
     .write.parquet(f"{scratch}/anchors"))
    anchors = spark.read.parquet(f"{scratch}/anchors")
    parts = max(1, math.ceil(anchors.count() / ANCHORS))

    def stored(blocks: DataFrame, name: str) -> DataFrame:
        blocks.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    blocks = stored(in_blocks(rows.where(usable), ROWS), "row_blocks")

    def same_label(a_ids, a_labels, _, ids, labels, scores):
        allowed = (a_labels[:, None] == labels) & (a_ids[:, None] != ids)
        for line, at, score in best(scores, allowed, positives):
            yield pd.DataFrame({"anchor_id": a_ids[line], "positive_id": ids[at], "positive_score": score})

    found = compare(stored(in_blocks(anchors.repartition(parts), ANCHORS), "anchor_blocks"), blocks, same_label, "anchor_id long, positive_id long, positive_score long")
    best_same = stored(first_rows(found, ["anchor_id"], "positive_score", "positive_id", positives), "positives")

    # Each anchor carries its positives' ids and scores, filled up with -1, which has no window.
    pairs = (best_same.groupBy("anchor_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("found")))
    filled = lambda field: F.concat(F.col("found")[field], F.array_repeat(F.lit(-1).cast("long"), F.lit(positives) - F.size("found")))
    carried = anchors.join(pairs, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", F.concat(filled("positive_id"), filled("positive_score")).alias("extra"))

    def in_window(a_ids, a_labels, extra, ids, labels, scores):
        other = a_labels[:, None] != labels
        for k in range(positives):
            positive, score = extra[:, k], extra[:, positives + k]
            fits = other & (low * score[:, None] <= 100 * scores) & (100 * scores <= high * score[:, None])
            for line, at, top in best(scores, fits, negatives):
                yield pd.DataFrame({"anchor_id": a_ids[line], "positive_id": positive[line], "negative_id": ids[at],
                                    "positive_score": score[line], "negative_score": top})

    found = compare(stored(in_blocks(carried.repartition(parts), ANCHORS), "window_blocks"), blocks, in_window,
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, in steps of 1/256; every seventh label is moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = (spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(is_finite(F.col("embedding")))
            .select("vec_id", label.alias("label"), quantised(F.col("embedding"), 256).alias("vector")))
    return hard_negatives(rows, rows.where("vec_id % 50 = 0"), run_folder(spark, "hard_negatives"))
