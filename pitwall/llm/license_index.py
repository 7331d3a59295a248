"""Licence notices in texts, by a positional index of rare words.

The notices are indexed as templates: for each word the templates and places
that hold it.  How rare a word is comes from all texts of the corpus.  Of each
text the rarest words of every template are looked up.  A word at place p of the
text and place q of a template votes for the template standing at p - q, so a
notice shows as several votes for one place.  There the template's mandatory
phrases are verified word by word.

Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.

Limits: only the licences in ``NOTICES`` are known, and a notice must hold its
mandatory phrases in the template's wording.

Odd input: a null or empty text has no words and no licence; a long text is read
in pieces; repeated rows give repeated results; an empty table an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[\x00-/:-@\[-`{-\x7f]")
PIECE = 1 << 20

# Names of licences: any place where all words of one stand in a row counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, notice as published, and the phrases of it that must stand in the text.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
     ["permission is hereby granted free of charge", "to deal in the software without restriction"]),
    ("apache", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
     ["except in compliance with the license"]),
    ("gpl", "licensed under the gnu general public license version", ["gnu general public license"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation",
     ["you can redistribute it and or modify it", "general public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", ["redistribution and use in source and binary forms", "are permitted provided that"]),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    *[(f"cc-{kind}", f"licensed under cc {words} {version} 0", [f"licensed under cc {words} {version}"])
      for kind, words in (("by", "by"), ("by-nc", "by nc"), ("by-sa", "by sa")) for version in (2, 3, 4)],
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution"]),
]


def pieces(text: str | None) -> Iterator[bytes]:
    """The text in lower case, in pieces that end between words."""
    data, at = (text or "").encode("utf-8", "surrogatepass"), 0
    while at < len(data):
        gap = GAP.search(data, at + PIECE)
        end = gap.end() if gap else len(data)
        yield data[at:end].lower()
        at = end


class NoticeIndex:
    """Places of the words of all notices, and the search for notices among a text's words."""

    def __init__(self, rarity: dict[bytes, float], depth: int = 4, votes: int = 2):
        self.depth, self.votes = depth, votes
        self.templates = [(label, notice.encode().split(), [p.encode().split() for p in phrases])
                          for label, notice, phrases in NOTICES]
        self.phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]
        self.postings = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            for place, word in enumerate(words):
                self.postings[word].append((number, place))
        self.ranked = [sorted(set(words), key=lambda w: (-rarity.get(w, math.inf), w)) for _, words, _ in self.templates]

    @staticmethod
    def words() -> set[bytes]:
        """All words of the notices and names."""
        return {w for text in [*(n[1] for n in NOTICES), *PHRASES] for w in text.encode().split()}

    def read(self, text: str | None) -> tuple[int, dict[int, bytes]]:
        """How many words a text has, and the places of those that the notices know."""
        count, found = 0, {}
        for piece in pieces(text):
            words = WORD.findall(piece)
            if not self.postings.keys().isdisjoint(words):
                found.update((count + i, w) for i, w in enumerate(words) if w in self.postings)
            count += len(words)
        return count, found

    def names(self, found: dict[int, bytes]) -> list[tuple[int, str]]:
        """Start and label of each place where a licence's name stands."""
        first = {words[0]: (words, label) for words, label in self.phrases}
        return [(at, first[w][1]) for at, w in found.items()
                if w in first and all(found.get(at + i) == v for i, v in enumerate(first[w][0]))]

    def notices(self, found: dict[int, bytes]) -> dict[str, float]:
        """Labels of the notices in a text, each with the largest part of a notice that stands in one place."""
        present, chosen = set(found.values()), defaultdict(set)
        for number, ranked in enumerate(self.ranked):
            for word in [w for w in ranked if w in present][:self.depth]:
                chosen[word].add(number)
        votes = Counter((number, at - place) for at, word in found.items() if word in chosen
                        for number, place in self.postings[word] if number in chosen[word])
        labels: dict[str, float] = {}
        for (number, start), count in votes.items():
            label, words, mandatory = self.templates[number]
            if count >= self.votes and all(self.stands(found, words, phrase, start) for phrase in mandatory):
                part = sum(found.get(start + i) == w for i, w in enumerate(words)) / len(words)
                labels[label] = max(part, labels.get(label, 0.0))
        return labels

    @staticmethod
    def stands(found: dict[int, bytes], words: list[bytes], phrase: list[bytes], start: int) -> bool:
        """Whether a phrase of a notice stands in the text where the notice would have it."""
        at = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        return all(found.get(start + at + i) == w for i, w in enumerate(phrase))


def word_rarity(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of each word of the notices, over all texts."""
    index = NoticeIndex({})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, texts = Counter(), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                held.update({w for piece in pieces(text) for w in index.postings.keys() & set(WORD.findall(piece))})
        yield pd.DataFrame({"word": ["", *(w.decode() for w in held)], "texts": [texts, *held.values()]})

    rows = docs.select("text").mapInPandas(count, "word string, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    counts = {r["word"]: r["texts"] for r in rows.collect()}  # one row for each word of the notices
    return {w.encode(): math.log((1 + counts.get("", 0)) / n) for w, n in counts.items() if w}


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per document its words, the places of licence names (``names``), and labels of notices with their scores."""
    index = NoticeIndex(word_rarity(docs))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                count, found = index.read(text)
                notices = index.notices(found) if found else {}
                out.append((doc_id, count, [{"start": at, "label": label} for at, label in index.names(found)],
                            [{"label": label, "score": part} for label, part in notices.items()]))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "names", "notices"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        search, "doc_id long, n_words long, names array<struct<start:long,label:string>>, "
                "notices array<struct<label:string,score:double>>")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, licence names and labels of every document; a name alone scores 1."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named = F.size("names") > 0
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"), F.array_max("names.start").alias("last_word"),
        listed(F.col("names.label")).alias("base_labels"),
        listed(F.concat("names.label", "notices.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"))
