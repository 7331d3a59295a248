"""Merging the small files that repeated upserts leave in stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.storage.tables import Layer, TableSpec, swap_in

TARGET = 128 << 20


def data_files(layer: Layer, spec: TableSpec) -> DataFrame:
    """The files that hold rows of a table: partition (NULL without one), file, bytes and rows."""
    part = F.col(spec.partitioning.column).cast("string") if spec.partitioning else F.lit(None).cast("string")
    rows = layer.read(spec, keep_partition=True).select(
        part.alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    return rows.groupBy("part", "file", "bytes").agg(F.count(F.lit(1)).alias("rows"))


def _stored_files(layer: Layer, spec: TableSpec) -> int:
    """All Parquet files in the table's folder, with rows or without."""
    files = layer.spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(layer.path(spec))
    return files.select("path").count()


def compact_table(layer: Layer, spec: TableSpec, target: int = TARGET) -> tuple[int, int, int]:
    """Merges files until no two of a partition are together smaller than ``target``; rows, files before and after.

    Only partitions with such files are rewritten, as a swap that readers and
    the next writer see through if it is interrupted.  Files without rows go
    with a rewrite of the whole table.
    """
    if not layer.ready(spec):
        return 0, 0, 0
    figures = lambda: data_files(layer, spec).agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count(F.lit(1))).first()
    rows, before = figures()
    parts = data_files(layer, spec).groupBy("part").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.slice(F.sort_array(F.collect_list("bytes")), 1, 2).alias("least"))
    small = (F.col("files") > 1) & (F.aggregate("least", F.lit(0).cast("long"), lambda a, b: a + b) < target)
    empty_files = rows > 0 and _stored_files(layer, spec) > before
    chosen = parts if empty_files else parts.where(small)
    if rows == 0 or chosen.isEmpty():
        return rows, before, before
    # Each new file gets an equal share of its partition: at least the target, or all of it.
    wanted = chosen.select(F.col("part").alias("of"), F.least("files", F.greatest(F.lit(1), F.floor(F.col("bytes") / target))).alias("wanted"))
    stored = layer.read(spec, keep_partition=True)
    part = F.col(spec.partitioning.column).cast("string") if spec.partitioning else F.lit(None).cast("string")
    share = F.monotonically_increasing_id() % F.col("wanted")
    dealt = stored.join(wanted, part.eqNullSafe(F.col("of"))).withColumn("share", share).repartition("of", "share")
    swap_in(dealt.select(*stored.columns), layer, spec, whole=empty_files, arranged=True)
    return rows, before, figures()[1]
