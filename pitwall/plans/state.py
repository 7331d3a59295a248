"""Stored tables as they stand after a run of drops, computed in one pass.

Loading drops one by one in date order -- overwrite the snapshots, upsert the
facts, upsert the derived tables -- leaves tables that can also be stated
set-wise over all drops at once:

* a snapshot table holds exactly the rows of the last drop;
* an upserted fact table holds, per merge key, the row of the latest drop
  that carried the key (after that drop's own deduplication);
* a derived batch joins each drop's facts to that same drop's snapshots, so
  all batches come from one join on ``(id, file_date)``;
* standings equal their figures over the final race results, because every
  change to a season's rows re-computes that season.

:class:`DropState` builds these DataFrames.  It serves two purposes: a
backfill that writes the state after many drops in a single job per table
instead of one merge per drop and table, and the "current" view that
analyses read.  Tests check it against the sequential pipeline.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from pitwall.functions import audit_timestamp
from pitwall.operators import latest_by_key
from pitwall.plans import derive, model
from pitwall.sources import DropSource, dataset
from pitwall.storage import Partitioning, TableSpec
from pitwall.storage.tables import MergeKeyError


class DropState:
    """Tables after loading every drop of ``source`` up to ``until`` (inclusive)."""

    def __init__(self, source: DropSource, until: str | None = None, source_label: str = "",
                 as_of: Column | None = None, drop_dates: list[str] | None = None):
        self.source = source
        self._until = until
        self._dates = drop_dates
        self.label = source_label
        self.as_of = as_of if as_of is not None else audit_timestamp()

    @property
    def until(self) -> str | None:
        """The last drop counted; listed from the source only when first needed."""
        if self._until is None:
            dates = self._dates if self._dates is not None else self.source.drop_dates()
            self._until = dates[-1] if dates else None
        return self._until

    # ------------------------------------------------------------- raw input

    def raw(self, name: str) -> DataFrame:
        """All rows of a dataset delivered up to ``until`` (every row when no bound was given)."""
        df = self.source.read(name)
        if self._until is not None:
            df = df.where(F.col("file_date") <= F.lit(self._until))
        return df

    def raw_last_drop(self, name: str) -> DataFrame:
        return self.source.read(name, self.until)

    def latest_listing(self, name: str) -> DataFrame:
        """Per entity, its row in the latest drop listing it (raw columns)."""
        return latest_by_key(self.raw(name), list(dataset(name).keys))

    # ------------------------------------------------- processed snapshots

    def circuits(self) -> DataFrame:
        return model.conform_circuits(self.raw_last_drop("circuits"), self.label, self.as_of)

    def races(self) -> DataFrame:
        return model.conform_races(self.raw_last_drop("races"), self.as_of)

    def constructors(self) -> DataFrame:
        return model.conform_constructors(self.raw_last_drop("constructors"), self.label, self.as_of)

    def drivers(self) -> DataFrame:
        return model.conform_drivers(self.raw_last_drop("drivers"), self.label, self.as_of)

    # Snapshots of every drop, tagged with their drop, for per-drop joins.
    def races_by_drop(self) -> DataFrame:
        return model.conform_races(self.raw("races"), self.as_of, keep_drop=True)

    def circuits_by_drop(self) -> DataFrame:
        return model.conform_circuits(self.raw("circuits"), self.label, self.as_of)

    def drivers_by_drop(self) -> DataFrame:
        return model.conform_drivers(self.raw("drivers"), self.label, self.as_of)

    def constructors_by_drop(self) -> DataFrame:
        return model.conform_constructors(self.raw("constructors"), self.label, self.as_of)

    # ------------------------------------------------------- processed facts

    def result_batches(self, keep: list[str] | None = None) -> DataFrame:
        """Each drop's results after its own deduplication, tagged with the drop."""
        return model.conform_results(self.raw("results"), self.label, self.as_of, keep)

    @staticmethod
    def _dealt(rows: DataFrame, bucket: Partitioning | None) -> tuple[DataFrame, list[str]]:
        """With ``bucket``, rows dealt out by the partition they will be stored in, and its column.

        A key's rows all lie in one partition, so picking the latest and storing it share one shuffle.
        """
        if bucket is None:
            return rows, []
        return rows.withColumn(bucket.column, bucket.expr()).repartition(bucket.column), [bucket.column]

    def results(self, bucket: Partitioning | None = None) -> DataFrame:
        rows, dealt = self._dealt(self.result_batches(), bucket)
        return latest_by_key(rows, [*dealt, "result_id", "race_id"])

    def results_by_race(self) -> DataFrame:
        """Whole-race reloads: per race, every row of the latest drop carrying it."""
        rows = model.conform_results_raw(self.raw("results"), self.label, self.as_of)
        latest = F.max("file_date").over(Window.partitionBy("race_id"))
        return rows.withColumn("__latest", latest).where(
            F.col("file_date") == F.col("__latest")
        ).drop("__latest")

    def _deliveries(self, name: str) -> DataFrame:
        """The rows of every drop of a fact table, repeats included, without the load time."""
        rows = getattr(model, f"conform_{name}")(self.raw(name), self.as_of, keep_drop=True, dedupe=False)
        return rows.drop("ingestion_date")

    def _current(self, name: str, keys: Sequence[str], columns: Sequence[str] = ()) -> DataFrame:
        """The latest delivery of each key.

        Rows are dealt out by race before any is compared, so they travel once:
        what follows for a race, a driver or a lap finds its rows together.
        """
        rows = self._deliveries(name)
        if columns:
            rows = rows.select(*keys, *columns, "file_date")
        current = latest_by_key(rows.repartition("race_id"), keys).drop("file_date")
        return current if columns else current.withColumn("ingestion_date", self.as_of)

    def pit_stops(self) -> DataFrame:
        return self._current("pit_stops", ["race_id", "driver_id", "stop"])

    def lap_times(self, *columns: str, lap_by_lap: bool = False) -> DataFrame:
        """The current laps; with ``columns``, only those beside the key, so the scan reads no others.

        A race's laps come driver by driver, or ``lap_by_lap``, so that a window in the same order need not sort them again.
        """
        keys = ["race_id", "lap", "driver_id"] if lap_by_lap else ["race_id", "driver_id", "lap"]
        return self._current("lap_times", keys, columns)

    def qualifying(self) -> DataFrame:
        return self._current("qualifying", ["qualify_id", "race_id"])

    def _per_drop(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Per drop and key its row, and in ``bad`` the drop if a part of the key is NULL or rows differ."""
        rest = F.struct(*[c for c in rows.columns if c not in (*keys, "file_date")])
        missing = " or ".join(f"{k} is null" for k in keys)
        per_key = rows.groupBy(*keys, "file_date").agg(F.min(rest).alias("low"), F.max(rest).alias("row"))
        return per_key.withColumn("bad", F.when((F.col("low") != F.col("row")) | F.expr(missing), F.coalesce("file_date", F.lit("")))).drop("low")

    def checked(self, spec: TableSpec) -> tuple[DataFrame, Callable[[], None]]:
        """The current rows of a fact table, a partition's in one task and in order, and a check of all drops' merge keys.

        The check holds once the rows have been written; it raises as :meth:`check_drop_keys` does.
        """
        bucket, keys = spec.partitioning, list(spec.keys)
        rows = self._deliveries(spec.name).withColumn(bucket.column, bucket.expr()).repartition(bucket.column)
        latest = self._per_drop(rows, [bucket.column, *keys]).groupBy(bucket.column, *keys).agg(
            F.max(F.struct("file_date", "row")).alias("last"), F.min("bad").alias("bad"))
        seen = Observation()
        current = latest.observe(seen, F.min("bad").alias("bad")).select(bucket.column, *keys, "last.row.*")

        def check() -> None:
            if (bad := seen.get.get("bad")) is not None:
                raise MergeKeyError(f"{spec.name}: NULL or conflicting merge key {keys} in drop {bad}")

        return current.withColumn("ingestion_date", self.as_of), check

    def check_drop_keys(self, name: str, keys: Sequence[str]) -> None:
        """Raises if a drop of a fact table has a NULL key, or different rows for one key."""
        rows = self.result_batches(["result_id", "race_id", "driver_id"]) if name == "results" else self._deliveries(name)
        for row in self._per_drop(rows, keys).where("bad is not null").take(1):
            raise MergeKeyError(f"{name}: NULL or conflicting merge key {list(keys)} in drop {row.file_date}")

    # ------------------------------------------------------ presentation

    def race_results(self, bucket: Partitioning | None = None) -> DataFrame:
        keep = ["race_id", "driver_id", "constructor_id", "grid", "fastest_lap", "time", "points",
                "position"]
        batches = derive.race_results_batch(
            self.result_batches(keep), self.races_by_drop(), self.circuits_by_drop(),
            self.drivers_by_drop(), self.constructors_by_drop(), self.as_of,
            drop_keys=["file_date"],
        )
        return derive.latest_race_results(*self._dealt(batches, bucket))

    def driver_standings(self) -> DataFrame:
        return derive.driver_standings(self.race_results())

    def constructor_standings(self) -> DataFrame:
        return derive.constructor_standings(self.race_results())

    def calculated_race_results(self, bucket: Partitioning | None = None) -> DataFrame:
        keep = ["race_id", "driver_id", "constructor_id", "position", "points"]
        batches = derive.calculated_batch(
            self.result_batches(keep), self.races_by_drop(), self.drivers_by_drop(),
            self.constructors_by_drop(), drop_keys=["file_date"],
        )
        rows, dealt = self._dealt(batches, bucket)
        return derive.latest_calculated(rows, self.as_of, dealt)

    def table(self, name: str) -> DataFrame:
        if name not in model.ALL_TABLES:
            raise ValueError(f"unknown table {name!r}")
        return getattr(self, name)()

    # ------------------------------------------------- current facts helpers

    def race_facts(self) -> DataFrame:
        """Per race, the values of its latest listing: season, date and circuit."""
        return self.latest_listing("races").select(
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
            F.col("date").alias("race_date"), F.col("circuitId").alias("circuit_id"),
        )

    def driver_facts(self) -> DataFrame:
        """Per driver, nationality and birth date of its latest listing."""
        return self.latest_listing("drivers").select(
            F.col("driverId").alias("driver_id"), "nationality", "dob"
        )

    def circuit_facts(self) -> DataFrame:
        """Per circuit, name and country of its latest listing."""
        return self.latest_listing("circuits").select(
            F.col("circuitId").alias("circuit_id"), "name", "country"
        )

    def current_results_with_races(self) -> DataFrame:
        """Current results with season, date and circuit of their race's latest listing.

        Results of races never listed are left out.
        """
        races = self.latest_listing("races").select(
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
            F.col("date").alias("race_date"), F.col("circuitId").alias("circuit_id"),
        )
        return self.results().join(races, on="race_id", how="inner")

    def current_laps_with_races(self, *columns: str) -> DataFrame:
        races = self.latest_listing("races").select(
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
            F.col("circuitId").alias("circuit_id"),
        )
        return self.lap_times(*columns).join(races, on="race_id", how="inner")
