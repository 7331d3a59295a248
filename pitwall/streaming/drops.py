"""Structured Streaming jobs that apply drops as they land.

Drops arrive as files in an incoming folder per dataset, one sub-folder per
drop (``<incoming>/<dataset>/file_date=<date>/...``).  The streaming source
picks up new files; progress is kept in the query's checkpoint folder.

Two kinds of jobs:

* **Drop appliers** (``results_ingest_stream``, ``driver_standings_stream``)
  run ``foreachBatch``: each micro-batch is split by drop, and drops are applied
  in date order through the same upsert as the batch load.  A durable log of
  applied drops makes a re-executed micro-batch (after a crash between the
  write and the checkpoint commit) skip what it already applied, and a drop
  older than one already applied stops the stream instead of being applied out
  of order.
* **Live boards** (``live_positions_stream``, ``fastest_laps_stream``) keep the
  current laps in a stored table, where a later delivery of a lap replaces the
  earlier one, and work out the boards of the races around the new laps from
  it.  What they remember lies on disk, not in memory, and outlives a restart;
  a re-executed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators import latest_by_key
from pitwall.plans import model
from pitwall.plans.pipeline import PRESENTATION, PROCESSED, Lakehouse
from pitwall.sources import dataset
from pitwall.storage import Partitioning, TableSpec, keep_latest, overwrite_partitions, replace_keys, upsert_rows


def incoming_stream(spark: SparkSession, incoming: str, name: str) -> DataFrame:
    """A stream of dataset ``name`` from ``<incoming>/<name>/file_date=<date>/`` files.

    A micro-batch takes all files that have arrived, so no drop is split over two of them.
    """
    spec = dataset(name)
    schema = T.StructType(spec.schema.fields + [T.StructField("file_date", T.StringType())])
    return spark.readStream.schema(schema).parquet(f"{incoming.rstrip('/')}/{name}")


def _drop_applier(lake: Lakehouse, log: str, apply: Callable[[DataFrame, list[str]], None]):
    """A foreachBatch function applying the micro-batch's new drops once, in date order.

    ``apply`` receives the rows of every new drop of the micro-batch together
    with their dates; it must leave the tables as applying them one by one in
    date order would (the upserts below do this with a latest-drop-per-key fold).
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            dates = sorted(r.file_date for r in batch.select("file_date").distinct().collect())
            done = lake.finished_drops(log)
            new = [d for d in dates if d not in done]
            if not new:
                return
            if done and new[0] < done[-1]:
                raise RuntimeError(f"drop {new[0]} arrived after the later drop {done[-1]} was applied")
            apply(batch.where(F.col("file_date").isin(new)), new)
            lake.record_finished(new, log)
        finally:
            batch.unpersist()

    return run


def _current_results(rows: DataFrame, lake: Lakehouse) -> DataFrame:
    """The results of several drops as one upsert: per drop the lowest result id per
    race and driver, then per merge key the row of the latest drop."""
    per_drop = model.conform_results(rows, lake.label, lake.as_of)
    return latest_by_key(per_drop, ["result_id", "race_id"])


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def results_ingest_stream(spark: SparkSession, incoming: str, lake: Lakehouse, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Upserts every new results drop into the processed results table, as the batch load does."""

    def apply(rows: DataFrame, dates: list[str]) -> None:
        upsert_rows(_current_results(rows, lake), lake.layers[PROCESSED], lake.specs["results"])

    fn = _drop_applier(lake, "results_stream", apply)
    return _start(incoming_stream(spark, incoming, "results"), fn, checkpoint, available_now,
                  "results_ingest")


STREAM_STANDINGS = TableSpec(
    "stream_driver_standings",
    "race_year INT, driver_id BIGINT, points DOUBLE, wins BIGINT, races BIGINT",
    keys=("race_year", "driver_id"),
    partitioning=Partitioning(column="race_year", source="race_year", hidden=False),
)


def driver_standings_stream(spark: SparkSession, incoming: str, lake: Lakehouse, race_years: DataFrame,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps points, wins and races per (season, driver) current as result drops land.

    ``race_years`` maps ``race_id`` to ``race_year`` (a static table).  Each
    drop is upserted into the current results; then every (season, driver)
    the drop touches -- through its new rows or the rows they replace -- is
    recomputed from the current results and replaced, which retracts a
    corrected result's old contribution.  A driver left without results loses
    the row.  Who was touched is stored before the results change, so a run
    that stops in between still knows when it starts again.
    """
    layer = lake.layers[PRESENTATION]
    results_spec = lake.specs["results"]

    def apply(rows: DataFrame, dates: list[str]) -> None:
        df = _current_results(rows, lake).persist()
        noted = f"{lake.root}/_control/touched_standings/{dates[0]}"
        try:
            keys = df.select("result_id", "race_id")
            before = lake.table("results").join(keys, on=["result_id", "race_id"], how="left_semi")
            touched = before.select("race_id", "driver_id").unionByName(df.select("race_id", "driver_id"))
            touched.join(race_years, on="race_id").select("race_year", "driver_id").distinct().write.mode("append").parquet(noted)
            touched = lake.spark.read.schema("race_year INT, driver_id BIGINT").parquet(noted).distinct()
            upsert_rows(df, lake.layers[PROCESSED], results_spec)
            current = lake.table("results").join(race_years, on="race_id")
            fresh = current.join(touched, on=["race_year", "driver_id"], how="left_semi").groupBy(
                "race_year", "driver_id"
            ).agg(
                F.sum(F.col("points").cast("double")).alias("points"),
                F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
                F.count(F.lit(1)).alias("races"),
            ).persist()
            replace_keys(touched, fresh, layer, STREAM_STANDINGS)
            fresh.unpersist()
        finally:
            df.unpersist()

    fn = _drop_applier(lake, "standings_stream", apply)
    return _start(incoming_stream(spark, incoming, "results"), fn, checkpoint, available_now,
                  "driver_standings")


# ----------------------------------------------------------------- live boards

LIVE_BOARD = TableSpec(
    "live_positions", "race_id BIGINT, driver_id BIGINT, last_lap INT, position INT, laps BIGINT",
    keys=("race_id", "driver_id"), partitioning=model.race_bucket(),
)
FASTEST_BOARD = TableSpec(
    "live_fastest_laps", "race_id BIGINT, driver_id BIGINT, lap INT, milliseconds INT",
    keys=("race_id",), partitioning=model.race_bucket(),
)


def _board_stream(spark: SparkSession, incoming: str, lake: Lakehouse, checkpoint: str, available_now: bool,
                  spec: TableSpec, value: str, board: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Keeps ``board``, figures over the current laps with their ``value``, up to date in table ``spec``."""
    laps = incoming_stream(spark, incoming, "lap_times").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", value, "file_date")
    current = TableSpec(f"{spec.name}_laps", f"race_id BIGINT, driver_id BIGINT, lap INT, {value} INT, file_date STRING",
                        keys=("race_id", "driver_id", "lap"), partitioning=spec.partitioning)

    def run(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            around = keep_latest(batch, lake.layers[PROCESSED], current, "file_date")
            overwrite_partitions(board(around), lake.layers[PRESENTATION], spec)

    return _start(laps, run, checkpoint, available_now, spec.name)


def live_positions_stream(spark: SparkSession, incoming: str, lake: Lakehouse, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Latest lap, running position and lap count per driver and race, as laps land."""

    def board(laps: DataFrame) -> DataFrame:
        last = F.max(F.struct("lap", "position"))
        per_driver = laps.groupBy("race_id", "driver_id").agg(last.alias("last"), F.count(F.lit(1)).alias("laps"))
        return per_driver.select("race_id", "driver_id", F.col("last.lap").alias("last_lap"), "last.position", "laps")

    return _board_stream(spark, incoming, lake, checkpoint, available_now, LIVE_BOARD, "position", board)


def fastest_laps_stream(spark: SparkSession, incoming: str, lake: Lakehouse, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """The running fastest lap of each race and who holds it, as laps land."""

    def board(laps: DataFrame) -> DataFrame:
        fastest = F.min(F.struct("milliseconds", "driver_id", "lap"))
        return laps.where("milliseconds is not null").groupBy("race_id").agg(fastest.alias("best")).select("race_id", "best.*")

    return _board_stream(spark, incoming, lake, checkpoint, available_now, FASTEST_BOARD, "milliseconds", board)
