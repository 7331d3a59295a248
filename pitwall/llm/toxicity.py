"""Toxicity scores that see through disguised spelling.

A disguised word is taken as a noisy copy of an ordinary one: digits and signs
stand for letters, letters are repeated, or gaps are put between them.  Viterbi
decoding picks the most likely letters under a letter trigram model of all
texts.  A logistic model then scores the restored words and word beginnings.

The classifier is fitted on at most ``SAMPLE`` labelled texts; the letter model
covers every text.

Odd input: a null or empty text gets the score of a text without any known
word; texts without spaces are one word; repeated rows are scored each for
itself; an empty table gives an empty result.  Without labelled texts of both
kinds there is nothing to learn, and every text gets the share of toxic ones.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import letter_grams as lg
from pitwall.llm.batches import by_length

SAMPLE = 20_000
TERMS = 2_000
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "l", "+": "t", "€": "e"}
EDGES = "#&*%$.,;:!?\"'()[]{}<>|~`^=+-_/\\"
LETTERS = re.compile(r"[^\W\d_]+")
TWICE = re.compile(r"([^\W\d_])\1")
THRICE = re.compile(r"([^\W\d_])\1\1")
SIGN = r"(?:[^\W_]|[@$!|+€])"
GAPPED = re.compile(rf"(?<!\S)(?:{SIGN}[ .*_-]{{1,2}}){{2,}}{SIGN}(?![^\s.,;:!?'\")])")


@functools.cache
def letter_code(letter: str) -> int:
    return int(lg.encode(letter)[0])


def decode_word(word: str, model: np.ndarray) -> str:
    """The most likely letters behind a disguised word, under log probabilities of letter trigrams."""
    paths = {(lg.SPACE, lg.SPACE): (0.0, "")}
    for sign, run in groupby(word):
        length = sum(1 for _ in run)
        letters = LOOKALIKES.get(sign, sign if sign.isalpha() else "")
        if not letters:
            continue
        best: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for letter in letters:
                code = letter_code(letter)
                x, y, total = a, b, score
                for n in range(1, min(length, 2) + 1):
                    total += float(model[(x * lg.SIZE + y) * lg.SIZE + code])
                    x, y = y, code
                    if total > best.get((x, y), (-math.inf, ""))[0]:
                        best[x, y] = (total, text + letter * n)
        paths = best
    ends = ((score + float(model[(a * lg.SIZE + b) * lg.SIZE]), text) for (a, b), (score, text) in paths.items())
    return max(ends)[1]


def restored_words(word: str, model: np.ndarray) -> list[str]:
    """The plain words in a lower-case stretch without spaces, and what they are if they are disguised."""
    core = word if word.isalpha() else word.rstrip(EDGES).lstrip(EDGES.replace("$", "").replace("|", ""))
    plain = LETTERS.findall(core)
    restored = [decode_word(w, model) for w in plain if TWICE.search(w)]
    if not core.isalpha() and (any(c in LOOKALIKES for c in core) and plain or THRICE.search(core)):
        restored.append(decode_word(core, model))
    return plain + restored


def lengthened(head: str, size: int = 4) -> set[str]:
    """The first ``size`` letters of all words that come from words with this beginning by repeating letters."""
    found = {""}
    for letter in head:
        found = {(f + letter * n)[:size] for f in found for n in range(1, size + 1)}
    return found


def terms(word: str) -> set[str]:
    """What the classifier sees of a word: itself, and its beginnings."""
    return {f"{word} ", word[:4], word[:5], word[:6]} if len(word) > 2 else set()


class TermReader:
    """Reads the distinct terms of texts, remembering those of words."""

    def __init__(self, model: np.ndarray, known: dict[str, int] | None = None, remembered: int = 100_000):
        self.model, self.known, self.remembered = model, known, remembered
        self.words: dict[str, frozenset] = {}
        self.heads = None if known is None else {h for term in known for h in lengthened(term.rstrip()[:4])}
        if known is not None:  # a short word can have a sign among its first four
            self.heads |= {h + sign for h in self.heads if len(h) == 3 for sign in EDGES}

    def _of_word(self, word: str) -> frozenset:
        found = {t for plain in restored_words(word, self.model) for t in terms(plain)}
        return frozenset(found if self.known is None else {self.known[t] for t in found if t in self.known})

    def read(self, text: str | None) -> set:
        text = (text or "").lower()
        words = set(text.split())
        if self.heads is not None:  # words of letters without a known beginning, repeated letters or not, have no term
            words = {w for w in words if w[:4] in self.heads or not w.rstrip(EDGES).isalpha()}
        for gapped in GAPPED.findall(text):
            joined = re.sub(r"[ .*_-]+", "", gapped)
            words.update((joined, joined[1:]) if joined[0] in "ai" else (joined,))  # "a" and "i" can be words before it
        if len(self.words) > self.remembered:
            self.words.clear()
        found: set = set()
        for word in words:
            of_word = self.words.get(word)
            if of_word is None:
                of_word = self.words[word] = self._of_word(word)
            if of_word:
                found |= of_word
        return found


def fit_letters(docs: DataFrame) -> np.ndarray:
    """Log probabilities of letter trigrams over all texts."""
    rows = lg.count_grams(docs.withColumn("n", F.lit(1)), 3, ["n"]).toArrow()
    counts = np.zeros(lg.SIZE ** 3, dtype=np.int64)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return lg.log_probabilities(counts, 3)


def choose_terms(sample: DataFrame, letters: np.ndarray, limit: int = TERMS) -> dict[str, int]:
    """The terms of the labelled sample that tell toxic from other texts best, numbered."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, seen = TermReader(letters), {0: Counter(), 1: Counter()}
        for batch in by_length(batches):
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update(reader.read(text))
        every = list(seen[0].keys() | seen[1].keys())
        for i in range(0, len(every), 50_000):
            some = every[i:i + 50_000]
            yield pd.DataFrame({"term": pd.Series(some, dtype=object), "toxic": [seen[1][t] for t in some],
                                "other": [seen[0][t] for t in some]})

    counts = sample.mapInPandas(count, "term string, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    toxic, other = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not toxic or not other:
        return {}
    lift = (F.col("toxic") + 0.5) / toxic / ((F.col("other") + 0.5) / other)
    gain = F.col("toxic") * F.log(lift)
    rows = counts.where((F.col("toxic") >= 4) & (lift >= 4)).orderBy(gain.desc(), "term").limit(limit).collect()
    return {r["term"]: i for i, r in enumerate(rows)}


class ToxicityModel:
    """Letter model, known terms and their weights."""

    def __init__(self, letters: np.ndarray, known: dict[str, int], weights: np.ndarray, bias: float):
        self.letters, self.known, self.weights, self.bias = letters, known, weights, bias

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
        """Learn from ``labels`` (doc_id, toxic), of which at most ``sample`` rows in pseudo-random order are used."""
        letters = fit_letters(docs)
        chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
        known = choose_terms(texts, letters)
        if not known:
            share = texts.agg(F.avg("toxic")).first()[0] or 0.0
            return cls(letters, known, np.zeros(0), math.log((share + 1e-3) / (1 - share + 1e-3)))

        names = list(known)

        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            reader = TermReader(letters, known)
            for batch in by_length(batches):
                yield pd.DataFrame({"label": batch["toxic"].astype(float),
                                    "terms": [[names[i] for i in reader.read(text)] for text in batch["text"]]})

        # A text has few of the terms, so its vector names those alone.
        vectors = CountVectorizerModel.from_vocabulary(names, inputCol="terms", outputCol="features")
        rows = vectors.transform(texts.mapInPandas(found, "label double, terms array<string>")).select("label", "features").persist()
        fitted = LogisticRegression(regParam=2e-5, standardization=False, maxIter=60).fit(rows)
        rows.unpersist()
        return cls(letters, known, fitted.coefficients.toArray(), fitted.intercept)

    def score(self, docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """The columns ``keep`` (doc_id) and ``score``, the probability that the text is toxic."""
        shared = docs.sparkSession.sparkContext.broadcast((self.letters, self.known, self.weights, self.bias))

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            letters, known, weights, bias = shared.value
            reader = TermReader(letters, known)
            for texts in batches:
                sums = np.array([bias + weights[np.fromiter(reader.read(t), dtype=int)].sum() for t in texts], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -50, 50))))

        return docs.select(*(keep or ["doc_id"]), score("text").alias("score"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The model learnt from the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return ToxicityModel.fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)


def held_out():
    """Whether a document's label is kept for testing: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document and flag those at 0.7 or above."""
    scored = toxicity_model(spark, sf_dir).score(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
