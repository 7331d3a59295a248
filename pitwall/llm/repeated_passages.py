"""Removal of passages that stand earlier in the corpus, byte for byte.

Every byte covered by a string of ``WINDOW`` bytes that also starts earlier
(in a document with a smaller id, or earlier in the same one) is removed.

A window's anchor is its 16-byte string with the smallest hash, so equal windows
have equal anchors at equal places.  Neighbouring windows with one anchor form a
run, about one for each 45 bytes.  Runs with an anchor of their own hold nothing
repeated.  Of runs with the same bytes all but the first are repeats as a whole.
Only first runs that share an anchor with different bytes around it are compared
window by window.

Odd input: a null text counts as empty; texts shorter than a window keep all
bytes; rows with one id are one document, of which no row repeats another; null
ids come first and are one document too; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import by_length
from pitwall.llm.hashing import mix, span_hashes
from pitwall.session import run_folder

WINDOW, ANCHOR = 100, 16
RUN_SCHEMA = "place bigint, anchor bigint, content bigint, start int, n int"
RESULT_SCHEMA = "doc_id bigint, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and the last ends."""
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    return np.frombuffer(b"".join(coded), dtype=np.uint8), np.cumsum([0] + [len(c) for c in coded])


def window_runs(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Per run of windows with one anchor: the text's number, the hashes of the anchor and of all its bytes, its first window and their number."""
    data, bounds = _joined(texts)
    if len(data) < WINDOW:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    at = np.arange(len(data) - ANCHOR + 1)
    grams = span_hashes(data, at, at + ANCHOR)
    least, width, span = (grams & ~np.uint64((1 << 28) - 1)) | at.astype(np.uint64), 1, WINDOW - ANCHOR + 1
    while width < span:  # the smallest hash, the leftmost of equal ones, among the next ``width`` strings
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    anchors = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    starts = np.arange(len(anchors))
    text = np.searchsorted(bounds, starts, "right") - 1
    inside = starts + WINDOW <= bounds[text + 1]
    starts, text, anchors = starts[inside], text[inside], anchors[inside]
    if not len(starts):
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    first = np.flatnonzero(np.concatenate(([True], (np.diff(anchors) != 0) | (np.diff(text) != 0))))
    n = np.diff(np.concatenate((first, [len(starts)])))
    begin = starts[first]
    content = mix(span_hashes(data, begin, begin + n - 1 + WINDOW) ^ n.astype(np.uint64))
    return text[first], grams[anchors[first]].view(np.int64), content.view(np.int64), begin - bounds[text[first]], n


def find_runs(docs: DataFrame) -> DataFrame:
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_length(batches):
            text, anchor, content, start, n = window_runs(batch["text"].tolist())
            yield pd.DataFrame({"place": batch["place"].to_numpy()[text], "anchor": anchor, "content": content, "start": start, "n": n})

    return docs.select("place", "text").mapInPandas(runs, RUN_SCHEMA)


def compare_windows(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(place, start, n) of the windows in ``runs`` that an earlier run with the same anchor also holds."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_length(batches, chars=1 << 18):
            parts = []
            for place, text, anchor, start, n in zip(batch["place"], batch["text"], batch["anchors"], batch["starts"], batch["ns"]):
                data = text.encode("utf-8", "surrogatepass")
                held = [data[a:b] for a, b in zip(start.tolist(), (start + n - 1 + WINDOW).tolist())]
                parts.append(pd.DataFrame({"anchor": anchor, "place": place, "start": start, "n": n, "bytes": held}))
            yield pd.concat(parts)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, seen = None, np.empty(0, dtype=np.uint64)  # the windows so far of the anchor that a batch ends with
        for batch in batches:
            again = (batch[["anchor", "place", "start"]] == batch[["anchor", "place", "start"]].shift()).all(axis=1)
            batch = batch[~again]  # rows with one id
            if batch.empty:
                continue
            data, n = np.frombuffer(b"".join(batch["bytes"]), dtype=np.uint8), batch["n"].to_numpy().astype(np.int64)
            begin = np.concatenate(([0], np.cumsum(n + WINDOW - 1)))[:-1]
            row = np.repeat(np.arange(len(n)), n)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            anchor = batch["anchor"].to_numpy()
            hashes = mix(span_hashes(data, begin[row] + offset, begin[row] + offset + WINDOW) ^ anchor[row].view(np.uint64))
            repeated = np.ones(len(hashes), dtype=bool)
            repeated[np.unique(hashes, return_index=True)[1]] = False
            if anchor[0] == last:
                repeated |= (anchor[row] == last) & np.isin(hashes, seen)
            else:
                seen = seen[:0]
            of_last = np.unique(hashes[anchor[row] == anchor[-1]])
            seen = np.union1d(seen, of_last) if anchor[-1] == last else of_last
            last = anchor[-1]
            row, offset = row[repeated], offset[repeated]
            first = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(offset) != 1)))) if len(row) else row
            yield pd.DataFrame({"place": batch["place"].to_numpy()[row[first]], "start": batch["start"].to_numpy()[row[first]] + offset[first],
                                "n": np.diff(np.concatenate((first, [len(row)])))})

    wanted = runs.groupBy("place").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("r")).select(
        "place", F.col("r.anchor").alias("anchors"), F.col("r.start").alias("starts"), F.col("r.n").alias("ns"))
    parts = docs.select("place", "text").join(wanted, "place").mapInPandas(cut, "anchor bigint, place bigint, start int, n int, bytes binary")
    return (parts.repartition("anchor").sortWithinPartitions("anchor", "place", "start").mapInPandas(compare, "place bigint, start int, n int"))


def remove_repeats(docs: DataFrame, scratch: str) -> DataFrame:
    """Per document its bytes, the removed ones, their maximal runs, and the digest of what is left; ``scratch`` is a new folder."""
    spark = docs.sparkSession
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 62)))
    keyed = docs.select("doc_id", place.alias("place"), F.coalesce("text", F.lit("")).alias("text"))

    same, around = Window.partitionBy("anchor", "content").orderBy("place", "start"), Window.partitionBy("anchor")
    runs = (find_runs(keyed).repartition("anchor").withColumn("nth", F.rank().over(same))
            .withColumn("mixed", F.min("content").over(around) != F.max("content").over(around))
            .where("nth > 1 or mixed").select("place", "anchor", "start", "n", (F.col("nth") > 1).alias("whole")))
    runs.write.parquet(f"{scratch}/runs")
    runs = spark.read.parquet(f"{scratch}/runs")
    windows = runs.where("whole").select("place", "start", "n").union(compare_windows(keyed, runs.where("not whole")))
    covered = windows.groupBy("place").agg(F.collect_list(F.struct("start", "n")).alias("w")).select(
        "place", F.col("w.start").alias("starts"), F.col("w.n").alias("ns"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_length(batches):
            out = []
            for doc_id, text, start, n in zip(batch["doc_id"].astype(object), batch["text"], batch["starts"], batch["ns"]):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int32)
                if start is not None:
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n - 1 + WINDOW, -1)
                gone = np.cumsum(change[:-1]) > 0
                out.append((None if pd.isna(doc_id) else int(doc_id), len(data), int(gone.sum()),
                            int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0]), hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESULT_SCHEMA.split(", ")]).astype({"doc_id": "Int64"})

    return keyed.join(covered, "place", "left").select("doc_id", "text", "starts", "ns").mapInPandas(remove, RESULT_SCHEMA)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that the corpus holds earlier."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "repeated_passages"))
