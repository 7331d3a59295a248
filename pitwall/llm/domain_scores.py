"""Cross-entropy difference: how much more a text looks like a target domain than like the background.

Two models of word pairs share one vocabulary: one counts the target texts, the
other all texts.  A document's score is the mean over its words of the target
model's loss minus the background model's: below 0 the text is nearer to the
target.  Both are smoothed by the same rule, so they differ in their counts only.

Words are runs of letters and digits in any script; punctuation marks and the
characters of scripts without spaces are words of their own.  The vocabulary has
an entry for each 32-bit hash, so a pair of words is one 64-bit key.

Most pairs occur once in a corpus.  Such a pair needs no table: it stands in the
very text being scored, so its counts are known there.  A text's loss is
therefore a sum of terms: one for each word, as if every pair were seen once,
and a correction for each pair seen more often.  Only those terms are kept.
Words and pairs that make up at least one in ``COMMON`` of their kind, which are
``COMMON`` of each at most, are looked up where the text is read; the others are
joined, and none of them is frequent.  Each of those sets one of ``MARKS`` bits,
a table of fixed size by which most pairs without a term are left out of the join.

Odd input: a null or empty text has no words and null losses; a table without
target texts gives a uniform target model; an empty table gives an empty
result; repeated rows are counted and scored each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import by_length
from pitwall.llm.hashing import mix, span_hashes
from pitwall.session import run_folder

COMMON = 1 << 20
MARKS = 1 << 27
BUCKETS = 1 << 10  # of keys, in each batch of texts
FEW_IDS = 1 << 20  # ids that are small enough to send to every task
STRENGTH = 10.0  # words' worth of trust in the single-word model
BLANK, WORD, ALONE = 0, 1, 2
ANY, START = 0, 1  # in a key: any word; the start of a text
HALF = 32


def _kinds() -> np.ndarray:
    """The kind of character that each first byte of UTF-8 begins."""
    kinds = np.full(256, WORD, dtype=np.uint8)
    kinds[:128] = [WORD if chr(c).isalnum() else BLANK if c <= 32 or c == 127 else ALONE for c in range(128)]
    kinds[0xE2:0xEA] = kinds[0xEE:] = ALONE  # general punctuation, kana and Chinese characters, symbols
    return kinds


KINDS = _kinds()


def word_pairs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts the number of its text, the word before it (``START`` for the first) and itself."""
    coded = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(coded) + b"\n", dtype=np.uint8)
    kinds = KINDS[data]
    kinds[:-1][(data[:-1] == 0xE0) & (data[1:] >= 0xB8)] = ALONE  # Thai and Lao
    later = np.flatnonzero((data & 0xC0) == 0x80)
    for _ in range(3):  # the other bytes of a character are of its kind
        kinds[later] = kinds[later - 1]
    begins = (kinds == ALONE) | ((kinds == WORD) & (np.concatenate(([BLANK], kinds[:-1])) != WORD))
    begins[later] = False
    edges = np.flatnonzero(begins | (kinds == BLANK))
    nth = np.flatnonzero(begins[edges])
    starts, ends = edges[nth], edges[nth + 1]
    words = np.maximum(span_hashes(data, starts, ends) >> np.uint64(HALF), np.uint64(START + 1))
    rows = np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), starts, side="right")
    before = np.concatenate((np.zeros(1, np.uint64), words))[:len(words)]
    before[np.flatnonzero(np.diff(rows, prepend=-1))] = START
    return rows, before, words


def term_keys(rows: np.ndarray, before: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the words, of the pairs and of the texts' starts, and the text of each."""
    starts, above = before == START, before << np.uint64(HALF)
    return np.concatenate((words, above | words, above[starts])).view(np.int64), np.concatenate((rows, rows, rows[starts]))


def count_terms(texts: DataFrame) -> DataFrame:
    """(key, target, background): how often each word and word pair stands in the target texts and in all.

    The keys travel in arrays, one for each batch of texts and bucket of keys.  There are as many
    buckets for a small corpus as for a large one, so the arrays grow in number with the texts alone,
    unless so many tasks count that they need more buckets.
    """
    buckets = max(BUCKETS, 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_length(batches, chars=1 << 21):
            keys, rows = term_keys(*word_pairs([t or "" for t in batch["text"]]))
            keys, place = np.unique(keys, return_inverse=True)
            target = np.bincount(place, batch["target"].to_numpy(dtype=float)[rows], len(keys))
            bucket = (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))  # short numbers are sorted fast
            order = np.argsort(bucket, kind="stable")
            total = np.bincount(place, minlength=len(keys))
            for flag in (0, 1, None):  # keys seen once need no counts beside them
                held = order[(total[order] == 1) & (target[order] == flag)] if flag is not None else order[total[order] > 1]
                if not len(held):
                    continue
                first = np.flatnonzero(np.diff(bucket[held].astype(np.int64), prepend=-1))
                some = bucket[held[first]].astype(np.int64)
                cut = lambda values: np.split(values[held], first[1:])
                none = [None] * len(some)
                yield pd.DataFrame({"bucket": some, "flag": pd.array([flag] * len(some), dtype="Int32"), "key": cut(keys),
                                    "target": cut(target.astype(np.int32)) if flag is None else none,
                                    "background": cut(total.astype(np.int32)) if flag is None else none})

    counted = texts.select("text", "target").mapInPandas(count, "bucket long, flag int, key array<long>, target array<int>, background array<int>")
    each = counted.repartition("bucket").select("bucket", "flag", "target", "background", F.posexplode("key").alias("nth", "key"))
    count_of = lambda column, once: F.sum(F.coalesce(F.get(column, F.col("nth")), once)).alias(column)
    return each.groupBy("bucket", "key").agg(count_of("target", F.col("flag")), count_of("background", F.lit(1))).drop("bucket")


def fit_models(texts: DataFrame, scratch: str) -> DataFrame:
    """(key, n, gain, gain_0, gain_1): the count of every term and what it adds to a text's losses (-log p).

    ``texts`` has a text and the flag ``target`` of 0 or 1; all rows make up the
    background, whose loss gets ``gain``.  The target model's loss gets ``gain_1`` in
    target texts and ``gain_0`` in others.
    A key with a word in its upper half alone is for that word as the one before
    another.  ``scratch`` is a new folder for the tables.
    """
    spark, models = texts.sparkSession, ("target", "background")
    before, word = F.shiftrightunsigned("key", HALF), F.col("key").bitwiseAND((1 << HALF) - 1)
    count_terms(texts).where((before == ANY) | (word == ANY) | (F.col("background") > 1)).write.parquet(f"{scratch}/counts")
    counts = spark.read.parquet(f"{scratch}/counts")
    words = counts.where(before == ANY)
    totals = words.agg(F.count("*").alias("size"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in models]).first()
    prior = {m: STRENGTH * (F.col(m) + 1) / F.lit(float(totals[m] + totals["size"])) for m in models}
    words = words.select(word.alias("word"), *models, *[prior[m].alias(f"{m}_prior") for m in models])
    common = F.col("background") >= totals["background"] / COMMON
    pairs = counts.where((before != ANY) & (word != ANY)).withColumn("word", word)
    frequent = F.broadcast(words.where(common).drop(*models))  # COMMON words at most
    rare = pairs.join(frequent, "word", "left_anti").join(words.where(~common).drop(*models), "word")
    seen = pairs.join(frequent, "word").unionByName(rare)

    b, t = F.col("background_prior"), F.col("target_prior")
    gain = lambda count, usual, prior: F.log(usual + prior) - F.log(F.col(count) + prior)
    follows = [F.log(F.col(m) + STRENGTH) for m in ("background", "target", "target")]
    once = [-F.log(1 + b), -F.log(t), -F.log(1 + t)]

    def terms(rows: DataFrame, key, values: list) -> DataFrame:
        named = zip(("gain", "gain_0", "gain_1"), values)
        return rows.select(key.alias("key"), F.col("background").alias("n"), *[v.cast("float").alias(name) for name, v in named])

    (terms(seen, F.col("key"), [gain("background", 1, b), gain("target", 0, t), gain("target", 1, t)])
     .unionByName(terms(words, F.col("word"), [x + y for x, y in zip(once, follows)]))
     .unionByName(terms(words, F.shiftleft("word", HALF), follows))
     .unionByName(terms(counts.where(word == ANY), F.col("key"), follows))
     .write.parquet(f"{scratch}/terms"))
    return spark.read.parquet(f"{scratch}/terms")


def mark_terms(terms: DataFrame) -> np.ndarray:
    """A table of ``MARKS`` bits, in which each term's key sets one."""
    mark = F.col("key").bitwiseXOR(F.shiftrightunsigned("key", HALF + 3)).bitwiseAND(F.lit(MARKS - 1))
    width = 1 << 15  # bits in one bitmap of Spark's
    rows = terms.groupBy(F.shiftright(mark, 15).alias("nth")).agg(F.bitmap_construct_agg(mark.bitwiseAND(width - 1)).alias("bits"))
    table = np.zeros((MARKS // width, width // 8), dtype=np.uint8)
    for nth, bits in rows.collect():  # MARKS / 8 bytes at most
        table[nth] = np.frombuffer(bits, dtype=np.uint8)
    return table.ravel()


def is_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.uint64)
    mark = (keys ^ (keys >> np.uint64(HALF + 3))) & np.uint64(MARKS - 1)
    return (table[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def score_texts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Mean loss of each text under both models, and their difference.

    ``texts`` (doc_id, text, target) are those that the models were fitted on, or some of them.
    """
    least = (terms.where(F.col("key").between(START + 1, (1 << HALF) - 1)).agg(F.sum("n")).first()[0] or 0) / COMMON
    common = terms.where(F.col("n") >= least).drop("n").toArrow().sort_by("key")
    rare = terms.where(F.col("n") < least).select("key", "gain", "gain_0", "gain_1")
    tables = [mark_terms(rare), *[common[c].to_numpy() for c in ("key", "gain", "gain_0", "gain_1")]]
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each text with the sums of its common terms, and one for each other key in it that may have a term."""
        marks, known, background, *target = shared.value
        for batch in by_length(batches):
            rows, before, words = word_pairs([t or "" for t in batch["text"]])
            ids, size, n_words = batch["row"].to_numpy(), len(batch), np.bincount(rows, minlength=len(batch))
            last = np.flatnonzero(np.diff(rows, append=size))
            ends = (words[last] << np.uint64(HALF)).view(np.int64)
            keys, of = term_keys(rows, before, words)
            times = np.repeat(np.array([1, -1], dtype=np.int32), (len(keys), len(ends)))  # no word follows the last
            keys, rows = np.concatenate((keys, ends)), np.concatenate((of, rows[last]))
            place = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
            found = known[place] == keys if len(known) else np.zeros(len(keys), dtype=bool)
            at, of = place[found], rows[found]
            gains = np.where(ids[of] % 2 == 1, target[1][at], target[0][at]) * times[found]
            yield pd.DataFrame({"row": ids, "key": mix(ids.view(np.uint64)).view(np.int64), "n": 0, "doc_id": batch["doc_id"].astype("Int64").array,
                                "n_symbols": n_words, "target": np.bincount(of, gains, size), "background": np.bincount(of, background[at] * times[found], size)})
            other = np.flatnonzero(~found)
            other = other[is_marked(marks, keys[other])]
            rest = pd.DataFrame({"row": ids[rows[other]], "key": keys[other], "n": times[other]})
            yield rest.assign(doc_id=pd.array([None] * len(rest), dtype="Int64"), n_symbols=0, target=0.0, background=0.0)

    schema = "row long, key long, n int, doc_id long, n_symbols long, target double, background double"
    numbered = texts.select("doc_id", "text", (F.monotonically_increasing_id() * 2 + F.col("target")).alias("row"))
    whole = F.when(F.col("n") == 0, F.struct("doc_id", "n_symbols", "target", "background")).alias("whole")
    parts = numbered.mapInPandas(read, schema).select("row", "key", "n", whole)
    joined = parts.join(rare, "key", "left").where("whole is not null or gain is not null")
    total = lambda m, gain: F.sum(F.when(F.col("n") == 0, F.col(f"whole.{m}")).otherwise(F.col("n") * gain))
    sums = joined.groupBy("row").agg(
        F.max("whole.doc_id").alias("doc_id"), F.max("whole.n_symbols").alias("n_symbols"),
        total("target", F.when(F.col("row") % 2 == 1, F.col("gain_1")).otherwise(F.col("gain_0"))).alias("t"), total("background", F.col("gain")).alias("b"))
    mean = lambda c: F.when(F.col("n_symbols") > 0, F.col(c) / F.col("n_symbols"))
    return sums.select("doc_id", "n_symbols", mean("t").alias("target_loss"), mean("b").alias("background_loss"), (mean("t") - mean("b")).alias("difference"))


def domain_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document against the texts that are labelled as being of good quality."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    good = F.broadcast(good) if good.count() <= FEW_IDS else good
    flagged = docs.select("doc_id", "text").join(good.withColumn("target", F.lit(1)), "doc_id", "left").fillna(0, ["target"])
    return score_texts(flagged, fit_models(flagged, run_folder(spark, "domain_scores")))
