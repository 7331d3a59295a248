"""Token-id shards stored as wavelet matrices.

A shard holds the token ids of consecutive documents as one bit-plane per id
bit.  Each plane orders its bits by the higher bits of the ids, so rank and
select on the planes give random access, counts and occurrence lookup without
unpacking the shard.

Shard bytes: the magic ``WMX1``; little-endian uint32 counts of documents,
tokens and planes; then the zstd-compressed document lengths (uint32 each) and
the zstd-compressed planes (each padded to whole bytes, highest bit first).
Shards are rows of a Parquet table, so any store that Spark writes can hold
them and a lost task is simply written again.

Odd input: a null or empty text holds the end id alone; repeated ids keep one
entry per row, ordered by text; null ids come first; an empty table gives no
shard.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.word_bpe import WordBpe
from pitwall.session import run_folder

MAGIC = b"WMX1"
SHARD_TOKENS = 1 << 20
SHARD_SCHEMA = "part int, seq int, part_start long, n_tokens long, doc_ids array<bigint>, payload binary"
INDEX_SCHEMA = "part int, doc_id bigint, part_start long, n_tokens long, ids_crc32 long"


class WaveletMatrix:
    """A sequence of unsigned integers as bit-planes with rank and select."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size
        self.zeros = [size - int(np.count_nonzero(p)) for p in planes]
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        values = np.ascontiguousarray(values, dtype=np.uint32)
        width = max(1, int(values.max()).bit_length()) if len(values) else 1
        if width <= 16:
            values = values.astype(np.uint16)
        planes = []
        for bit in range(width - 1, -1, -1):
            plane = (values >> bit) & 1 != 0
            planes.append(plane)
            values = np.concatenate((values[~plane], values[plane]))
        return cls(planes, len(values))

    @property
    def ones(self) -> list[np.ndarray]:
        """Ones before each position, per plane."""
        if self._ones is None:
            self._ones = [np.concatenate(([0], np.cumsum(p, dtype=np.int64))) for p in self.planes]
        return self._ones

    def access(self, i: int) -> int:
        """The value at position i."""
        value = 0
        for plane, ones, zeros in zip(self.planes, self.ones, self.zeros):
            bit = int(plane[i])
            value = value << 1 | bit
            i = zeros + int(ones[i]) if bit else i - int(ones[i])
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            if value >> (len(self.planes) - 1 - k) & 1:
                start, end = zeros + int(ones[start]), zeros + int(ones[end])
            else:
                start, end = start - int(ones[start]), end - int(ones[end])
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often value stands in positions start to end."""
        if value >> len(self.planes):
            return 0
        a, b = self._range(value, start, self.size if end is None else end)
        return b - a

    def locate(self, value: int, nth: int) -> int:
        """The position of the nth occurrence of value, from 0."""
        if not 0 <= nth < self.count(value):
            raise IndexError(f"{value} occurs {self.count(value)} times")
        i = self._range(value, 0, 0)[0] + nth
        for k in range(len(self.planes) - 1, -1, -1):
            ones, zeros = self.ones[k], self.zeros[k]
            if value >> (len(self.planes) - 1 - k) & 1:
                i = int(np.searchsorted(ones, i - zeros + 1)) - 1
            else:
                i = int(np.searchsorted(np.arange(self.size + 1) - ones, i + 1)) - 1
        return i

    def values(self) -> np.ndarray:
        """The whole sequence, undoing the planes from the lowest bit up."""
        out = np.zeros(self.size, dtype=np.uint32 if len(self.planes) > 16 else np.uint16)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            back = np.empty_like(out)
            back[~plane] = out[:zeros]
            back[plane] = out[zeros:] | out.dtype.type(1 << bit)
            out = back
        return out.astype(np.uint32)


def pack_shard(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    matrix = WaveletMatrix.build(ids)
    docs = zstandard.compress(np.asarray(lengths, dtype="<u4").tobytes(), 1)
    planes = zstandard.compress(b"".join(np.packbits(p).tobytes() for p in matrix.planes), 1)
    head = struct.pack("<4I", len(lengths), len(ids), len(matrix.planes), len(docs))
    return MAGIC + head + docs + planes


def open_shard(data: bytes) -> tuple[WaveletMatrix, np.ndarray]:
    """The matrix of a shard and the lengths of its documents."""
    if data[:4] != MAGIC:
        raise ValueError("not a token shard")
    _, size, width, docs_len = struct.unpack("<4I", data[4:20])
    lengths = np.frombuffer(zstandard.decompress(data[20:20 + docs_len]), dtype="<u4")
    raw = np.frombuffer(zstandard.decompress(data[20 + docs_len:]), dtype=np.uint8).reshape(width, -1)
    return WaveletMatrix([np.unpackbits(r, count=size).astype(bool) for r in raw], size), lengths


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text in ascending doc_id order and write the shards to the new folder ``path``.

    Documents are range-partitioned by id; each partition writes as many shards
    as its tokens need, so no task holds more than one shard and one document.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, part = WordBpe.shared(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        ids, pieces, lengths, held, seq, start = [], [], [], 0, 0, 0

        def shard() -> pd.DataFrame:
            payload = pack_shard(np.frombuffer(b"".join(pieces), dtype="<u4"), np.array(lengths))
            return pd.DataFrame({"part": [part], "seq": [seq], "part_start": [start], "n_tokens": [held],
                                 "doc_ids": [ids], "payload": [payload]})

        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for doc_id, data in zip(batch["doc_id"].astype(object), bpe.encode(texts)):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                pieces.append(data + end)
                lengths.append(len(data) // 4 + 1)
                held += lengths[-1]
                if held >= shard_tokens:
                    yield shard()
                    seq, start = seq + 1, start + held
                    ids, pieces, lengths, held = [], [], [], 0
        if ids:
            yield shard()

    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encode, SHARD_SCHEMA).write.parquet(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards in ``path``: place and number of its ids, and their checksum."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                matrix, lengths = open_shard(row.payload)
                ids = matrix.values().astype("<u4", copy=False)
                ends = np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                yield pd.DataFrame({
                    "part": row.part, "doc_id": pd.array(list(row.doc_ids), dtype="Int64"),
                    "part_start": row.part_start + starts, "n_tokens": lengths.astype(np.int64),
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    shards = spark.read.parquet(path)
    # One row per write partition, so ordering them in one task stays small.
    bases = (shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .withColumn("base", F.sum("total").over(Window.orderBy("part")) - F.col("total")))
    return (shards.select("part", "part_start", "doc_ids", "payload").mapInPandas(decode, INDEX_SCHEMA)
            .join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"))


def token_shards(spark: SparkSession, sf_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Write the documents' token ids as shards and report each document from the files."""
    path = run_folder(spark, "token_shards")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet") if docs is None else docs
    write_token_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_index(spark, path)
