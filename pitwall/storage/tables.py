"""Stored Parquet tables and the writes that keep them current.

A :class:`TableSpec` declares a table: its columns, merge keys and how it is
partitioned.  Tables live in folders under a layer root, so any file system
Spark can reach works.  Writes:

* :func:`write_overwrite` / :func:`write_partitioned` -- replace the whole table.
* :func:`overwrite_partitions` -- replace only the partitions present in the input.
* :func:`drop_partitions_append` -- delete every stored row sharing a match key
  with the input, then append the input.
* :func:`upsert_rows` -- matched rows are replaced, new rows added, others kept.
* :func:`keep_latest` -- per key the latest row stays, stored or new.
* :func:`upsert_columns` -- on a match only listed columns change; a new row
  gets the listed insert columns and NULL elsewhere.

Upserts are set-based Spark jobs: the stored rows of the touched partitions
are anti-joined (or outer-joined) with the input, the merged rows are staged
to a folder, and only then are the touched partitions swapped in with a
dynamic partition overwrite.  A failure before the swap leaves the table as
it was.  A marker names the complete staged rows for as long as the swap lasts.
If it is interrupted, readers take the staged rows in place of those they
replace, and the next writer finishes the swap.  Readers never write.  There is
one writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import latest_by_key
from pitwall.sources.landing import _fs, list_dir, path_exists

# Largest number of touched partitions listed in a partition filter; past it
# the stored side is pruned with a semi join instead.
MAX_LISTED_PARTITIONS = 5000

# Folder value of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from a source column.

    With ``width`` set, the value is ``source div width``: a bucket of ids, so
    every partition holds many entities and the key determines its partition.
    Without it the source value itself is the partition.
    """

    column: str
    source: str
    width: int | None = None
    hidden: bool = True

    def expr(self) -> Column:
        if self.width is None:
            return F.col(self.source)
        return F.floor(F.col(self.source) / F.lit(self.width)).cast("long")

    def data_type(self, schema: T.StructType) -> T.DataType:
        if self.width is None:
            return schema[self.source].dataType
        return T.LongType()


@dataclass(frozen=True)
class TableSpec:
    """A stored table: name, visible columns (DDL), merge keys and partitioning."""

    name: str
    ddl: str
    keys: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    audit: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> T.StructType:
        s = self.schema
        p = self.partitioning
        if p is None or p.column in s.fieldNames():
            return s
        return T.StructType(list(s.fields) + [T.StructField(p.column, p.data_type(s), True)])

    def conform(self, df: DataFrame, fill_missing: bool = False, partitioned: bool = False) -> DataFrame:
        """Casts to the declared columns in order and adds the partition column.

        With ``fill_missing``, declared columns absent from ``df`` become NULL.  With
        ``partitioned``, ``df`` has the partition column, and rows in its order need no sort to be written.
        """
        present = set(df.columns)
        cols = [
            (F.col(f.name) if (f.name in present or not fill_missing) else F.lit(None))
            .cast(f.dataType).alias(f.name)
            for f in self.schema.fields
        ]
        out = df.select(*cols)
        p = self.partitioning
        if p is not None and p.column not in self.columns:
            out = df.select(*cols, p.column) if partitioned else out.withColumn(p.column, p.expr())
        return out


class Layer:
    """A folder of stored tables (processed, presentation, ...)."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        # If set, called before each swap with the table's spec, the stored rows about to be replaced and the staged ones.
        self.before_swap: Callable[[TableSpec, DataFrame, DataFrame], None] | None = None

    def path(self, spec: TableSpec | str) -> str:
        name = spec if isinstance(spec, str) else spec.name
        return f"{self.root}/{name}"

    def exists(self, spec: TableSpec) -> bool:
        """Whether the table is stored."""
        return path_exists(self.spark, self.path(spec)) or bool(self.open_swaps(spec))

    def open_swaps(self, spec: TableSpec) -> list[tuple[str, bool]]:
        """Folders of complete staged rows whose swap has not ended, and whether they replace the whole table."""
        folder = f"{self.root}/_staging/{spec.name}"
        names = set(list_dir(self.spark, folder))
        marks = [name.partition(".") for name in sorted(names)]
        return [(f"{folder}/{run}", mode == "whole") for run, _, mode in marks
                if mode in ("whole", "parts") and run in names and f"{run}.done" not in names]

    def ready(self, spec: TableSpec) -> bool:
        """For writers: finishes a swap that was interrupted, then tells whether the table is stored.

        The folder of the staged rows stays: only the run that made a folder deletes it.
        """
        for stage, whole in self.open_swaps(spec):
            self.put_in_place(spec, stage, whole)
            self.mark(f"{stage}.done")
        return path_exists(self.spark, self.path(spec))

    def put_in_place(self, spec: TableSpec, stage: str, whole: bool, arranged: bool = False) -> None:
        """Replaces the table, or the partitions that were staged, with the staged rows; ``arranged`` keeps their files apart."""
        fs, path = _fs(self.spark, self.path(spec))
        if not fs.exists(path):
            if not fs.rename(_fs(self.spark, stage)[1], path):
                raise OSError(f"could not move {stage} to {self.path(spec)}")
            self.keep_schema(spec)
            return
        staged = self.spark.read.schema(spec.stored_schema).parquet(stage)
        if arranged:
            staged = staged.repartition(*[p.column for p in [spec.partitioning] if p], F.col("_metadata.file_path"))
        w = staged.write.mode("overwrite").format("parquet")
        if spec.partitioning is not None:
            w = w.option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(spec.partitioning.column)
        w.save(self.path(spec))
        self.keep_schema(spec)

    def keep_schema(self, spec: TableSpec) -> None:
        """A partitioned table without rows gets an empty file, so that readers without its spec find the columns."""
        p = spec.partitioning
        if p is not None and not any("=" in name for name in list_dir(self.spark, self.path(spec))):
            schema = T.StructType([f for f in spec.stored_schema.fields if f.name != p.column])
            empty = self.spark.createDataFrame([], schema).coalesce(1)
            empty.write.mode("overwrite").parquet(f"{self.path(spec)}/{p.column}={NULL_PARTITION}")

    def mark(self, path: str) -> None:
        fs, hpath = _fs(self.spark, path)
        fs.create(hpath, True).close()

    def read(self, spec: TableSpec, keep_partition: bool = False) -> DataFrame:
        """Reads a stored table with its declared schema (no type inference)."""
        load = self.spark.read.schema(spec.stored_schema).parquet
        if path_exists(self.spark, self.path(spec)):
            df = load(self.path(spec))
        else:
            df = self.spark.createDataFrame([], spec.stored_schema)
        for stage, whole in self.open_swaps(spec):
            if whole or spec.partitioning is None:
                df = load(stage)
            else:
                df = df.where(~self.is_staged(spec, stage)).unionByName(load(stage))
        if keep_partition:
            return df
        return df.select(*spec.columns)

    def is_staged(self, spec: TableSpec, stage: str) -> Column:
        """Whether a stored row lies in one of the partitions that were staged."""
        column = spec.partitioning.column
        staged = [unquote(name.partition("=")[2]) for name in list_dir(self.spark, stage) if name.startswith(f"{column}=")]
        return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION)).isin(staged)

    def staging_path(self, spec: TableSpec) -> str:
        return f"{self.root}/_staging/{spec.name}/{uuid.uuid4().hex}"

    def remove_staging(self, path: str) -> None:
        """Deletes a staging folder this module created during the same load."""
        if "/_staging/" not in path:
            raise ValueError(f"refusing to delete {path}: not a staging folder")
        fs, hpath = _fs(self.spark, path)
        fs.delete(hpath, True)


# ----------------------------------------------------------------- overwrites


def _writer(df: DataFrame, spec: TableSpec, arranged: bool = False):
    """An overwrite writer; rows of one partition value go to one task first,
    so each partition is written as few files instead of one per task."""
    if spec.partitioning is not None:
        col = spec.partitioning.column
        return (df if arranged else df.repartition(col)).write.mode("overwrite").format("parquet").partitionBy(col)
    return df.write.mode("overwrite").format("parquet")


def write_overwrite(df: DataFrame, layer: Layer, spec: TableSpec) -> None:
    """Creates or wholly replaces a table; partitions absent from ``df`` disappear."""
    swap_in(spec.conform(df), layer, spec, whole=True)


write_partitioned = write_overwrite


def overwrite_partitions(df: DataFrame, layer: Layer, spec: TableSpec) -> None:
    """Replaces only the partitions present in ``df``; creates the table if missing.

    Uses the per-write ``partitionOverwriteMode=dynamic`` option, so the
    session setting is left alone.
    """
    if spec.partitioning is None:
        raise ValueError(f"{spec.name} is not partitioned")
    if not layer.ready(spec):
        write_overwrite(df, layer, spec)
        return
    swap_in(spec.conform(df), layer, spec)


# --------------------------------------------------------------- key checks


class MergeKeyError(ValueError):
    """The input of an upsert has NULL or repeated merge keys."""


def _key_profile(df: DataFrame, keys: Sequence[str], partition: str | None):
    """One aggregation job: largest rows per key, keys with a NULL part, touched partitions.

    The touched-partition list has one entry per partition the input writes,
    so it stays small however many rows the input holds.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    cols = list(keys) + ([partition] if partition and partition not in keys else [])
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.max("n").alias("max_n"), F.count(F.when(any_null, 1)).alias("null_groups")]
    if partition:
        aggs.append(F.collect_set(partition).alias("parts"))
        aggs.append(F.max(F.col(partition).isNull().cast("int")).alias("null_part"))
    return groups.agg(*aggs).first()


def _raise_on_bad_keys(row, keys: Sequence[str], what: str) -> None:
    if row is None or row.max_n is None:
        return
    if row.null_groups:
        raise MergeKeyError(f"{what}: NULL in merge key {list(keys)}")
    if row.max_n > 1:
        raise MergeKeyError(f"{what}: several rows share one merge key {list(keys)}")


def check_merge_keys(df: DataFrame, keys: Sequence[str], what: str = "input") -> None:
    """Fails when a merge key is NULL or repeated in ``df``.

    A NULL key never matches, so it would be inserted again on every replay;
    a repeated key makes the match ambiguous.  One aggregation job.
    """
    _raise_on_bad_keys(_key_profile(df, keys, None), keys, what)


# ------------------------------------------------------------------- upserts


def _touched(layer: Layer, spec: TableSpec, source: DataFrame, parts: list | None = None,
             null_part: bool = False) -> DataFrame:
    """Stored rows of the partitions ``source`` touches, partition column kept.

    ``parts`` lists the touched partition values when the caller already has
    them; otherwise they are listed here.  A short list becomes a partition
    filter Spark prunes the scan with; a very long one a semi join.
    """
    target = layer.read(spec, keep_partition=True)
    p = spec.partitioning
    if p is None:
        return target
    if parts is None:
        rows = source.select(p.column).distinct().limit(MAX_LISTED_PARTITIONS + 1).collect()
        values = [r[0] for r in rows]
        parts = [v for v in values if v is not None]
        null_part = len(parts) < len(values)
    if len(parts) > MAX_LISTED_PARTITIONS:
        touched = source.select(F.col(p.column).alias("__touched")).distinct()
        return target.join(touched, F.col(p.column).eqNullSafe(F.col("__touched")), how="left_semi")
    cond = F.col(p.column).isin(parts) if parts else F.lit(False)
    if null_part:
        cond = cond | F.col(p.column).isNull()
    return target.where(cond)


def _parts_of(profile, spec: TableSpec) -> tuple[list, bool]:
    """The partitions a key profile lists, and whether the NULL partition is among them."""
    if spec.partitioning is None or profile is None:
        return [], False
    return list(profile.parts or []), bool(profile.null_part)


def stage_rows(merged: DataFrame, layer: Layer, spec: TableSpec, arranged: bool = False) -> str:
    """Writes merged rows to a new staging folder, which no reader looks at yet.

    ``arranged`` keeps the rows in the files that their present tasks make.
    """
    stage = layer.staging_path(spec)
    _writer(merged, spec, arranged).save(stage)
    return stage


def take_in(stage: str, layer: Layer, spec: TableSpec, whole: bool = False, arranged: bool = False) -> None:
    """Replaces the table or its touched partitions with the rows that :func:`stage_rows` wrote."""
    whole = not layer.ready(spec) or whole
    if layer.before_swap is not None:
        stored = layer.read(spec, keep_partition=True)
        replaced = stored if whole or spec.partitioning is None else stored.where(layer.is_staged(spec, stage))
        layer.before_swap(spec, replaced, layer.spark.read.schema(spec.stored_schema).parquet(stage))
    pending = f"{stage}.{'whole' if whole else 'parts'}"
    layer.mark(pending)
    layer.put_in_place(spec, stage, whole, arranged)
    layer.mark(f"{stage}.done")
    for path in (stage, pending, f"{stage}.done"):
        layer.remove_staging(path)


def swap_in(merged: DataFrame, layer: Layer, spec: TableSpec, whole: bool = False, arranged: bool = False) -> None:
    """Stages merged rows, then replaces the table or its touched partitions from the stage."""
    whole = not layer.ready(spec) or whole
    take_in(stage_rows(merged, layer, spec, arranged), layer, spec, whole, arranged)


def replace_table(df: DataFrame, layer: Layer, spec: TableSpec) -> None:
    """Replaces a whole table with ``df``, which may read the table itself.

    The rows are staged first, so the old files are only replaced once the
    new ones are complete.
    """
    swap_in(spec.conform(df), layer, spec)


def rewrite_table(df: DataFrame, layer: Layer, spec: TableSpec) -> None:
    """Replaces every partition of a table with ``df``, which may read the table.

    Unlike :func:`replace_table`, partitions absent from ``df`` disappear: the
    staged rows replace the table with a static overwrite.
    """
    swap_in(spec.conform(df), layer, spec, whole=True)


def upsert_rows(
    df: DataFrame, layer: Layer, spec: TableSpec, keys: Sequence[str] | None = None,
    check: bool = True,
) -> None:
    """Matched rows are replaced by the input's, new rows inserted, other rows kept.

    Matching is equality on every key column.  A missing table is created from
    the input.  The partition column must be a function of the keys, so the
    stored rows a key can match all lie in partitions the input touches.  With
    ``check`` a NULL or repeated key in the input stops the load before any
    write.  The conformed input is persisted for the duration of the merge, so
    the check, the partition listing and the merge read it once.
    """
    keys = list(keys or spec.keys)
    if not keys:
        raise ValueError(f"{spec.name}: an upsert needs merge keys")
    p = spec.partitioning
    if p is not None and p.source not in keys:
        raise ValueError(f"{spec.name}: partition source {p.source} must be a merge key")
    source = spec.conform(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profile = _key_profile(source, keys if check else [], p.column if p else None)
        if check:
            _raise_on_bad_keys(profile, keys, f"upsert into {spec.name}")
        if not layer.ready(spec):
            swap_in(source, layer, spec)
            return
        target = _touched(layer, spec, source, *_parts_of(profile, spec))
        kept = target.join(source.select(*keys).distinct(), on=keys, how="left_anti")
        swap_in(kept.unionByName(source), layer, spec)
    finally:
        source.unpersist()


def keep_latest(df: DataFrame, layer: Layer, spec: TableSpec, order: str) -> DataFrame:
    """Adds rows to a table that keeps, per key, only the row highest in ``order``.

    Returns the stored rows of the partitions that the new rows touch.  Adding
    rows again changes nothing, and older rows may come after newer ones.
    """
    source, part = spec.conform(df), spec.partitioning.column
    layer.ready(spec)
    both = _touched(layer, spec, source).unionByName(source).repartition(part)
    swap_in(latest_by_key(both, [part, *spec.keys], order), layer, spec, arranged=True)
    return _touched(layer, spec, source)


def replace_keys(removed: DataFrame, added: DataFrame, layer: Layer, spec: TableSpec) -> None:
    """Deletes the stored rows whose key is in ``removed`` and adds the rows of ``added``.

    Both may be derived from the table itself.  Only touched partitions are
    rewritten, unless one of them loses its last row: then the whole table is.
    """
    keys, source = list(spec.keys), spec.conform(added)
    if not layer.ready(spec):
        swap_in(source, layer, spec)
        return
    p = spec.partitioning
    gone = spec.conform(removed.select(*keys), fill_missing=True)
    touched = gone.unionByName(source)
    kept = _touched(layer, spec, touched).join(gone.select(*keys).distinct(), on=keys, how="left_anti")
    merged = kept.unionByName(source)
    whole = p is not None and touched.select(p.column).distinct().exceptAll(merged.select(p.column).distinct()).limit(1).count() > 0
    if whole:
        stored = layer.read(spec, keep_partition=True)
        merged = stored.join(gone.select(*keys).distinct(), on=keys, how="left_anti").unionByName(source)
    swap_in(merged, layer, spec, whole)


def drop_partitions_append(df: DataFrame, layer: Layer, spec: TableSpec, match: Sequence[str]) -> None:
    """Deletes every stored row sharing a ``match`` value with the input, then appends it.

    Input rows are not deduplicated: a race holds exactly the rows of the latest
    load that carried it.
    """
    source = spec.conform(df)
    if not layer.ready(spec):
        swap_in(source, layer, spec)
        return
    target = _touched(layer, spec, source)
    kept = target.join(source.select(*match).distinct(), on=list(match), how="left_anti")
    swap_in(kept.unionByName(source), layer, spec)


def upsert_columns(
    df: DataFrame,
    layer: Layer,
    spec: TableSpec,
    keys: Sequence[str],
    update: Sequence[str],
    insert: Sequence[str],
    updated_column: str | None = "updated_date",
    created_column: str | None = "created_date",
    as_of: Column | None = None,
) -> None:
    """Column-level merge.

    On a key match the ``update`` columns take the input's values (NULL
    included) and ``updated_column`` the load time; other columns stay.  An
    unmatched input row is inserted with its ``insert`` columns, the load time
    in ``created_column`` and NULL elsewhere.  Stored rows without a match stay.
    """
    keys = list(keys)
    stamp = as_of if as_of is not None else F.current_timestamp()
    source = spec.conform(df, fill_missing=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profile = _key_profile(source, keys, spec.partitioning.column if spec.partitioning else None)
        _raise_on_bad_keys(profile, keys, f"column upsert into {spec.name}")
        parts, null_part = _parts_of(profile, spec)
        layer.ready(spec)
        target = _touched(layer, spec, source, parts, null_part)
        swap_in(_merge_columns(target, source, spec, keys, update, insert, updated_column, created_column, stamp), layer, spec)
    finally:
        source.unpersist()


def _merge_columns(
    target: DataFrame, source: DataFrame, spec: TableSpec, keys: Sequence[str], update: Sequence[str],
    insert: Sequence[str], updated_column: str | None, created_column: str | None, stamp: Column,
) -> DataFrame:
    """Stored rows and input rows joined on the keys, each column taken from the side that decides it."""
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in source.columns], F.lit(True).alias("s__hit"))
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns], F.lit(True).alias("t__hit"))
    cond = None
    for k in keys:
        eq = F.col(f"s__{k}") == F.col(f"t__{k}")
        cond = eq if cond is None else cond & eq
    j = t.join(s, on=cond, how="full_outer")
    both = F.col("s__hit").isNotNull() & F.col("t__hit").isNotNull()
    only_s = F.col("s__hit").isNotNull() & F.col("t__hit").isNull()

    out = []
    for f in spec.schema.fields:
        c = f.name
        if c in keys:
            v = F.coalesce(F.col(f"t__{c}"), F.col(f"s__{c}"))
        elif c == updated_column:
            v = F.when(both, stamp).when(only_s, F.lit(None)).otherwise(F.col(f"t__{c}"))
        elif c == created_column:
            v = F.when(only_s, stamp).otherwise(F.col(f"t__{c}"))
        else:
            on_match = F.col(f"s__{c}") if c in update else F.col(f"t__{c}")
            on_insert = F.col(f"s__{c}") if c in insert else F.lit(None)
            v = F.when(both, on_match).when(only_s, on_insert).otherwise(F.col(f"t__{c}"))
        out.append(v.cast(f.dataType).alias(c))
    return spec.conform(j.select(*out))
