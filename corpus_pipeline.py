"""The corpus pipeline: from raw documents to packed token shards.

Each stage takes the documents that the stage before it kept, and its result is
stored before the next one reads it.  All stages but the last return the columns
of the documents table.

Odd input: rows without an id or text stay until the last stage, which gives
each an entry; repeated rows are near duplicates of each other only if their ids
differ; an empty table gives an empty result.  Any other columns are kept, also
those named like a column that a stage works with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.benchmark_leaks import find_leaks
from pitwall.llm.near_duplicates import near_duplicate_groups
from pitwall.llm.source_mixing import mix_sources
from pitwall.llm.toxicity import toxicity_model
from pitwall.llm.wavelet_shards import token_shards
from pitwall.session import run_folder


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one, so that no name meets those that an operator adds."""
    return docs.select(*used, F.struct("doc_id", *[f"`{c}`" for c in docs.columns if c not in used]).alias("others"))


def restore(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7."""
    scored = toxicity_model(spark, sf_dir).score(set_aside(docs, "doc_id", "text"), keep=["doc_id", "text", "others"])
    return restore(scored.where("score < 0.7"), docs, "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.  Rows without an id stay."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), run_folder(spark, "near_duplicates"))
    others = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in their target mix: all of them, those of small sources up to twice."""
    used = ("doc_id", "text", "source")
    return restore(mix_sources(set_aside(docs, *used), run_folder(spark, "source_mixing")), docs, *used)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place and checksum of every document's token ids in the written shards."""
    return token_shards(spark, sf_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
