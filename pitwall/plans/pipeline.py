"""The incremental load: ingest a drop, refresh the derived tables, and the
whole-history operations built on it (full reload, resume, replay).

A :class:`Lakehouse` owns one *generation* folder with a ``processed`` and a
``presentation`` layer and a durable log of finished drops.  A full reload
starts a new generation rather than deleting files, so a reader of the old
generation is never cut off and nothing outside this run is removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import audit_timestamp
from pitwall.plans import derive, history, model, quality
from pitwall.plans.state import DropState
from pitwall.sources import DropSource
from pitwall.sources.landing import list_dir, path_exists
from pitwall.storage import (
    Layer,
    TableSpec,
    drop_partitions_append,
    overwrite_partitions,
    replace_table,
    rewrite_table,
    stage_rows,
    swap_in,
    take_in,
    upsert_columns,
    upsert_rows,
    write_overwrite,
)
from pitwall.storage.compaction import TARGET, compact_table

PROCESSED = "processed"
PRESENTATION = "presentation"


def run_concurrently(tasks: Sequence, workers: int = 8) -> None:
    """Runs independent Spark jobs from a thread pool; the first failure is raised.

    Each task writes its own table, so the jobs share nothing but the
    cluster; Spark schedules them side by side.  Every task is waited for
    before an error is raised, so no write is left running.
    """
    if len(tasks) <= 1:
        for t in tasks:
            t()
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e


def new_generation(base: str) -> str:
    """A fresh, uniquely named generation folder under ``base``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/gen-{stamp}-{uuid.uuid4().hex[:8]}"


class Lakehouse:
    """Processed and presentation layers of one generation, fed from a drop source."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: DropSource,
        source_label: str = "",
        race_bucket_width: int = model.RACE_BUCKET_WIDTH,
        as_of: dt.datetime | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = source
        self.label = source_label
        self.as_of_value = as_of
        self.specs = {**model.table_specs(race_bucket_width), **model.EXTRA_SPECS}
        self.layers = {
            PROCESSED: Layer(spark, f"{self.root}/{PROCESSED}", PROCESSED),
            PRESENTATION: Layer(spark, f"{self.root}/{PRESENTATION}", PRESENTATION),
        }
        self._dates: list[str] | None = None

    # ---------------------------------------------------------------- basics

    @property
    def as_of(self) -> Column:
        return audit_timestamp(self.as_of_value)

    def layer_of(self, name: str) -> Layer:
        return self.layers[PRESENTATION if name in model.PRESENTATION_TABLES else PROCESSED]

    def table(self, name: str) -> DataFrame:
        """A stored table, read with its declared schema."""
        return self.layer_of(name).read(self.specs[name])

    def drop_dates(self) -> list[str]:
        if self._dates is None:
            self._dates = self.source.drop_dates()
        return self._dates

    def state(self, until: str | None = None) -> DropState:
        return DropState(self.source, until, self.label, self.as_of, self.drop_dates())

    # ------------------------------------------------------------ ingestion

    def ingest_circuits(self, file_date: str) -> DataFrame:
        raw = self.source.read("circuits", file_date)
        df = model.conform_circuits(raw, self.label, self.as_of)
        write_overwrite(df, self.layers[PROCESSED], self.specs["circuits"])
        return self.table("circuits")

    def ingest_races(self, file_date: str) -> DataFrame:
        """Static overwrite partitioned by season: seasons absent from the drop disappear."""
        df = model.conform_races(self.source.read("races", file_date), self.as_of)
        write_overwrite(df, self.layers[PROCESSED], self.specs["races"])
        return self.table("races")

    def ingest_constructors(self, file_date: str) -> DataFrame:
        raw = self.source.read("constructors", file_date)
        df = model.conform_constructors(raw, self.label, self.as_of)
        write_overwrite(df, self.layers[PROCESSED], self.specs["constructors"])
        return self.table("constructors")

    def ingest_drivers(self, file_date: str) -> DataFrame:
        raw = self.source.read("drivers", file_date)
        df = model.conform_drivers(raw, self.label, self.as_of)
        write_overwrite(df, self.layers[PROCESSED], self.specs["drivers"])
        return self.table("drivers")

    def ingest_results(self, file_date: str) -> DataFrame:
        """Lowest result id per race and driver, then upsert on (result_id, race_id).

        NULL or repeated merge keys stop the load before anything is written.
        """
        df = model.conform_results(self.source.read("results", file_date), self.label, self.as_of)
        upsert_rows(df, self.layers[PROCESSED], self.specs["results"])
        return self.table("results")

    def ingest_pit_stops(self, file_date: str) -> DataFrame:
        df = model.conform_pit_stops(self.source.read("pit_stops", file_date), self.as_of)
        upsert_rows(df, self.layers[PROCESSED], self.specs["pit_stops"])
        return self.table("pit_stops")

    def ingest_lap_times(self, file_date: str) -> DataFrame:
        df = model.conform_lap_times(self.source.read("lap_times", file_date), self.as_of)
        upsert_rows(df, self.layers[PROCESSED], self.specs["lap_times"])
        return self.table("lap_times")

    def ingest_qualifying(self, file_date: str) -> DataFrame:
        df = model.conform_qualifying(self.source.read("qualifying", file_date), self.as_of)
        upsert_rows(df, self.layers[PROCESSED], self.specs["qualifying"])
        return self.table("qualifying")

    def reload_result_partitions(self, file_date: str, table: str = "results_by_race") -> DataFrame:
        """Whole-race reload: drop every stored race the drop carries, then append
        the drop's rows without deduplication."""
        base = self.specs["results"]
        spec = TableSpec(table, base.ddl, (), base.partitioning)
        df = model.conform_results_raw(self.source.read("results", file_date), self.label, self.as_of)
        layer = self.layers[PROCESSED]
        drop_partitions_append(df, layer, spec, ["race_id"])
        return layer.read(spec)

    def ingest_results_with_quarantine(self, file_date: str) -> DataFrame:
        """Loads only the drop's acceptable results; stores the others with a reason.

        Returns the quarantine table, one partition per drop.
        """
        accepted, quarantined = quality.quarantine_results(self.source, file_date)
        overwrite_partitions(quarantined, self.layers[PROCESSED], self.specs["quarantined_results"])
        df = model.conform_results(accepted, self.label, self.as_of)
        upsert_rows(df, self.layers[PROCESSED], self.specs["results"])
        return self.table("quarantined_results")

    def build_history(self, dataset_name: str) -> DataFrame:
        """Versioned history of a snapshot dataset (constructors or drivers).

        Every drop but the last is folded set-wise; the last snapshot is then
        merged into the stored history, closing the versions it changes.
        """
        if dataset_name == "constructors":
            rows = history.constructor_rows(self.source.read("constructors"))
            name, id_col, values = "constructor_history", "constructor_id", history.CONSTRUCTOR_VALUES
        elif dataset_name == "drivers":
            rows = history.driver_rows(self.source.read("drivers"))
            name, id_col, values = "driver_history", "driver_id", history.DRIVER_VALUES
        else:
            raise ValueError(f"no history is kept for {dataset_name!r}")
        dates = sorted(r.file_date for r in rows.select("file_date").distinct().collect())
        spec, layer = self.specs[name], self.layers[PROCESSED]
        if len(dates) > 1:
            before = rows.where(F.col("file_date") < F.lit(dates[-1]))
            write_overwrite(history.history_from_snapshots(before, id_col, values), layer, spec)
        else:
            write_overwrite(self.spark.createDataFrame([], spec.schema), layer, spec)
        last = rows.where(F.col("file_date") == F.lit(dates[-1])) if dates else rows
        merged = history.merge_snapshot(self.table(name), last, dates[-1] if dates else "", id_col, values)
        replace_table(merged, layer, spec)
        return self.table(name)

    def load_datasets(self, file_date: str) -> None:
        """Runs the eight loads of a drop; they touch different tables, so they run side by side."""
        run_concurrently([
            (lambda n=name: getattr(self, f"ingest_{n}")(file_date)) for name in model.PROCESSED_TABLES
        ])

    def ingest_drop(self, file_date: str) -> DataFrame:
        """Loads all eight datasets of one drop; reports input and stored rows per dataset."""
        self.load_datasets(file_date)
        parts = []
        for name in model.PROCESSED_TABLES:
            parts.append(_tagged_count(self.source.read(name, file_date), name, "input_rows"))
            parts.append(_tagged_count(self.table(name), name, "stored_rows"))
        return _pivot_counts(parts, "dataset", ["input_rows", "stored_rows"], model.PROCESSED_TABLES)

    # ------------------------------------------------------- derived tables

    def refresh_race_results(self, file_date: str) -> DataFrame:
        """Joins the drop's results to its snapshots and upserts on (race_id, driver_name).

        Matching is plain equality, so a NULL driver name matches nothing and
        such rows are added again on every load of the drop.
        """
        results = self.table("results").where(F.col("file_date") == F.lit(file_date))
        batch = derive.race_results_batch(
            results, self.table("races"), self.table("circuits"), self.table("drivers"),
            self.table("constructors"), self.as_of,
        )
        upsert_rows(batch, self.layers[PRESENTATION], self.specs["race_results"], check=False)
        return self.table("race_results")

    def affected_season_rows(self, file_date: str) -> DataFrame:
        return derive.affected_season_rows(self.table("race_results"), file_date)

    def refresh_driver_standings(self, file_date: str) -> DataFrame:
        """Recomputes every season the drop touched, whole, and replaces only those seasons."""
        rows = self.affected_season_rows(file_date)
        overwrite_partitions(
            derive.driver_standings(rows), self.layers[PRESENTATION], self.specs["driver_standings"]
        )
        return self.table("driver_standings")

    def refresh_constructor_standings(self, file_date: str) -> DataFrame:
        rows = self.affected_season_rows(file_date)
        overwrite_partitions(
            derive.constructor_standings(rows), self.layers[PRESENTATION],
            self.specs["constructor_standings"],
        )
        return self.table("constructor_standings")

    def refresh_calculated_race_results(self, file_date: str, cutoff: int = 10) -> DataFrame:
        """Scores the drop's top-ten finishes and merges them column-wise.

        A match updates position, points, score and ``updated_date``; names,
        season and ``created_date`` stay.  A new finish is inserted with its score.
        """
        spec = self.specs["calculated_race_results"]
        layer = self.layers[PRESENTATION]
        if not layer.exists(spec):
            write_overwrite(self.spark.createDataFrame([], spec.schema), layer, spec)
        results = self.table("results").where(F.col("file_date") == F.lit(file_date))
        batch = derive.calculated_batch(
            results, self.table("races"), self.table("drivers"), self.table("constructors"), cutoff
        ).drop("file_date")
        upsert_columns(
            batch, layer, spec, keys=["driver_id", "race_id"],
            update=["position", "points", "calculated_points"],
            insert=["race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                    "points", "calculated_points"],
            as_of=self.as_of,
        )
        return self.table("calculated_race_results")

    # ------------------------------------------------------------ schedules

    def _log_path(self, log: str) -> str:
        return f"{self.root}/_control/{log}"

    def finished_drops(self, log: str = "finished_drops") -> list[str]:
        """Drops recorded as finished in ``log``, ascending.

        The log holds one small row per drop, so reading it back is cheap.
        """
        path = self._log_path(log)
        if not path_exists(self.spark, path) or not list_dir(self.spark, path):
            return []
        rows = self.spark.read.schema("file_date STRING, finished_at TIMESTAMP").json(
            path
        ).select("file_date").distinct().collect()
        return sorted(r.file_date for r in rows)

    def record_finished(self, dates: Sequence[str], log: str = "finished_drops") -> None:
        """Durably appends drops to ``log`` once their writes have succeeded."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(d, now) for d in dates]
        df = self.spark.createDataFrame(rows, "file_date STRING, finished_at TIMESTAMP")
        df.coalesce(1).write.mode("append").json(self._log_path(log))

    def table_counts(self) -> DataFrame:
        """Rows per stored table, one row each, computed in one Spark job."""
        parts = [_tagged_count(self.table(n), n, "row_count") for n in model.ALL_TABLES]
        return _pivot_counts(parts, "table_name", ["row_count"], model.ALL_TABLES)

    def process_drop(self, file_date: str, record: bool = True) -> DataFrame:
        """Loads the drop's eight datasets, then refreshes the four derived tables.

        Any failure stops the drop before it is recorded as finished.
        """
        self.load_datasets(file_date)
        run_concurrently([
            lambda: self.refresh_race_results(file_date),
            lambda: self.refresh_calculated_race_results(file_date),
        ])
        run_concurrently([
            lambda: self.refresh_driver_standings(file_date),
            lambda: self.refresh_constructor_standings(file_date),
        ])
        if record:
            self.record_finished([file_date])
        return self.table_counts()

    def backfill(self, until: str, tables: Sequence[str] = model.ALL_TABLES, record: bool = True) -> None:
        """Writes the tables as they stand after every drop up to ``until``, set-wise.

        Equivalent to processing those drops one by one in date order (the
        audit timestamps aside), but each table is written once.  Bad merge keys
        in any of the drops stop the run before anything is written.
        """
        state = self.state(until)
        staged: dict[str, str] = {}

        def stage(name: str) -> None:
            spec, layer = self.specs[name], self.layer_of(name)
            rows, check = state.checked(spec)
            staged[name] = stage_rows(spec.conform(rows, partitioned=True), layer, spec, arranged=True)
            check()

        facts = [n for n in ("pit_stops", "lap_times", "qualifying") if n in tables]
        checks = [lambda: state.check_drop_keys("results", self.specs["results"].keys)] if "results" in tables else []
        try:
            run_concurrently([*checks, *[(lambda n=n: stage(n)) for n in facts]])
        except Exception:
            for name, path in staged.items():
                self.layer_of(name).remove_staging(path)
            raise
        # Standings are figures over the race results, so with race results in
        # the same backfill they are derived from the written table afterwards.
        later = [n for n in tables if n in ("driver_standings", "constructor_standings")
                 and "race_results" in tables]
        first = [n for n in tables if n not in later]

        def write(name: str, derived: bool) -> None:
            if name in staged:
                take_in(staged[name], self.layer_of(name), self.specs[name], whole=True)
                return
            spec, layer = self.specs[name], self.layer_of(name)
            if name in ("results", "race_results", "calculated_race_results"):
                rows = getattr(state, name)(spec.partitioning)
                swap_in(spec.conform(rows, partitioned=True), layer, spec, whole=True, arranged=True)
                return
            df = getattr(derive, name)(self.table("race_results")) if derived else state.table(name)
            write_overwrite(df, layer, spec)

        run_concurrently([(lambda n=n: write(n, False)) for n in first])
        run_concurrently([(lambda n=n: write(n, True)) for n in later])
        if record:
            self.record_finished([d for d in self.drop_dates() if d <= until])

    def run_all(self, sequential: bool = False, upto: str | None = None) -> DataFrame:
        """Processes every drop (up to ``upto``) in date order into this generation.

        By default all drops but the last are backfilled set-wise and the last
        drop runs through the incremental jobs; ``sequential`` runs every drop
        through them.
        """
        dates = [d for d in self.drop_dates() if upto is None or d <= upto]
        if not dates:
            return self.table_counts()
        if sequential or len(dates) == 1:
            for d in dates:
                self.process_drop(d)
        else:
            self.backfill(dates[-2])
            self.process_drop(dates[-1])
        return self.table_counts()

    def resume(self) -> DataFrame:
        """Finishes an interrupted run: skips finished drops, reruns the interrupted
        drop whole, then processes the rest in date order.

        With no drop finished, every table is rebuilt (the backfill overwrites
        each table whole, so partial writes vanish).  Otherwise the first
        unfinished drop may have written part of its work; every write of a drop
        is idempotent except the race-results upsert, which adds rows with a
        NULL driver name again, so that drop's race-results rows are taken out
        before it runs again.
        """
        dates = self.drop_dates()
        done = self.finished_drops()
        if done != dates[: len(done)]:
            raise RuntimeError(f"finished drops {done} are not a prefix of the drops {dates}")
        if not done:
            return self.run_all()
        pending = dates[len(done):]
        if pending:
            self._undo_race_results(pending[0])
        for d in pending:
            self.process_drop(d)
        return self.table_counts()

    def _undo_race_results(self, file_date: str) -> None:
        """Removes the race-results rows an interrupted load of ``file_date`` wrote.

        Rows carry the drop that last wrote them, and only that drop's load
        writes rows with its date, so they are exactly the rows to remove.
        """
        spec, layer = self.specs["race_results"], self.layers[PRESENTATION]
        if not layer.exists(spec):
            return
        stored = layer.read(spec, keep_partition=True)
        mine = stored.where(F.col("file_date") == F.lit(file_date))
        if mine.limit(1).count() == 0:
            return
        rewrite_table(stored.where(~F.col("file_date").eqNullSafe(F.lit(file_date))), layer, spec)

    def compact_tables(self, target: int = TARGET) -> DataFrame:
        """Merges small files in every stored table; rows and data files per table, before and after."""
        found: dict[str, tuple[int, int, int]] = {}
        run_concurrently([(lambda n=n: found.update({n: compact_table(self.layer_of(n), self.specs[n], target)}))
                          for n in model.ALL_TABLES])
        return self.spark.createDataFrame(
            [(n, *found[n]) for n in model.ALL_TABLES], "table_name STRING, row_count BIGINT, files_before BIGINT, files_after BIGINT")

    def replay(self, file_date: str) -> DataFrame:
        """Processes ``file_date`` again; per table, rows changed by the replay.

        Just before a load replaces stored rows, they are compared with the new
        ones on every column but the audit columns, counting multiplicity.  A
        load writes each table once, and partitions it leaves alone are not read.
        """
        changed = dict.fromkeys(model.ALL_TABLES, 0)

        def compare(spec: TableSpec, before: DataFrame, after: DataFrame) -> None:
            cols = [c for c in spec.columns if c not in model.AUDIT_COLUMNS]
            changed[spec.name] += quality.changed_rows(before.select(*cols), after.select(*cols)).first().n

        for layer in self.layers.values():
            layer.before_swap = compare
        try:
            self.process_drop(file_date, record=False)
        finally:
            for layer in self.layers.values():
                layer.before_swap = None
        counts = self.spark.createDataFrame([(n, "changed_rows", k) for n, k in changed.items()], "name STRING, measure STRING, n BIGINT")
        return _pivot_counts([counts], "table_name", ["changed_rows"], model.ALL_TABLES)


def _tagged_count(df: DataFrame, name: str, measure: str) -> DataFrame:
    """One row (name, measure, count) with the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("name"), F.lit(measure).alias("measure"), "n"
    )


def _pivot_counts(parts: list[DataFrame], key: str, measures: list[str], order: Sequence[str]) -> DataFrame:
    """Sums tagged counts into one row per name with a column per measure."""
    rows = reduce(DataFrame.unionByName, parts)
    out = rows.groupBy(F.col("name").alias(key)).agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("n")).otherwise(F.lit(0))).cast("long").alias(m)
          for m in measures]
    )
    position = F.array_position(F.array(*[F.lit(o) for o in order]), F.col(key))
    return out.orderBy(position).select(key, *measures)
