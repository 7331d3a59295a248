"""Where drops come from.

A *drop source* hands out the rows of one dataset for one drop, or for all
drops at once, always with the dataset's declared schema plus ``file_date``.
Two sources are provided:

* :class:`LandingTables` -- one columnar table per dataset that holds every
  drop, each row tagged with its ``file_date``.  Reading one drop is a filter
  that Spark pushes into the Parquet scan.
* :class:`DropFolders` -- the delivery layout of dated folders of CSV and JSON
  files, ``<root>/<file_date>/<dataset file or folder>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources import files
from pitwall.sources.schemas import DATASETS, RawDataset, dataset


def conform(df: DataFrame, spec: RawDataset) -> DataFrame:
    """Casts and orders the columns to the declared schema, then ``file_date``."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    return df.select(*cols, F.col("file_date").cast("string").alias("file_date"))


class DropSource:
    """Interface of a source of dated drops."""

    spark: SparkSession

    def read(self, name: str, file_date: str | None = None) -> DataFrame:
        """Rows of dataset ``name`` in drop ``file_date`` (all drops when None)."""
        raise NotImplementedError

    def drop_dates(self) -> list[str]:
        """Distinct drop dates over all datasets, ascending.

        The list has one entry per delivery, so it is small whatever the data volume.
        """
        dates = reduce(
            DataFrame.union,
            [self.read(d.name).select("file_date").distinct() for d in DATASETS],
        )
        rows = dates.where(F.col("file_date").isNotNull()).distinct().collect()
        return sorted(r.file_date for r in rows)


class LandingTables(DropSource):
    """Datasets stored as one Parquet table each, ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str, file_date: str | None = None) -> DataFrame:
        spec = dataset(name)
        df = conform(self.spark.read.parquet(self.path(name)), spec)
        if file_date is not None:
            df = df.where(F.col("file_date") == F.lit(file_date))
        return df


class DropFolders(DropSource):
    """Datasets delivered as CSV and JSON files, one folder per drop.

    Two layouts are read:

    * ``by_date`` -- ``<root>/<file_date>/<dataset file or folder>``, as drops are
      delivered;
    * ``by_dataset`` -- ``<root>/<dataset>/file_date=<file_date>/...`` (any
      depth below), which keeps each dataset's files together and lets a scan
      of one drop touch only that drop's folder.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "by_date"):
        if layout not in ("by_date", "by_dataset"):
            raise ValueError(f"unknown layout {layout!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout

    def _empty(self, spec: RawDataset, file_date: str) -> DataFrame:
        return self.spark.createDataFrame([], spec.schema).withColumn("file_date", F.lit(file_date))

    def read(self, name: str, file_date: str | None = None) -> DataFrame:
        spec = dataset(name)
        if self.layout == "by_dataset":
            base = f"{self.root}/{name}"
            path = base if file_date is None else f"{base}/file_date={file_date}"
            if not path_exists(self.spark, path):
                return self._empty(spec, file_date or "")
            df = files.scan_dataset(self.spark, path, spec, recursiveFileLookup=True)
            folder = F.regexp_extract(F.input_file_name(), r"file_date=(\d{4}-\d{2}-\d{2})", 1)
            return conform(df.withColumn("file_date", folder), spec)
        if file_date is None:
            return conform(files.scan_all_drops(self.spark, self.root, name), spec)
        path = files.dated_path(self.root, file_date, spec)
        if not path_exists(self.spark, path):
            return self._empty(spec, file_date)
        return conform(files.scan_dated_batch(self.spark, self.root, file_date, name), spec)

    def drop_dates(self) -> list[str]:
        if self.layout == "by_dataset":
            names = set()
            for d in DATASETS:
                for entry in list_dir(self.spark, f"{self.root}/{d.name}"):
                    if entry.startswith("file_date="):
                        names.add(entry.split("=", 1)[1])
            return sorted(names)
        names = list_dir(self.spark, self.root)
        return sorted(n for n in names if len(n) == 10 and n[4] == "-" and n[7] == "-")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on any file system Hadoop can reach."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]
