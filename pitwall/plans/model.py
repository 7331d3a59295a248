"""The racing model: stored tables and how each raw dataset is conformed.

Conform functions are pure ``DataFrame -> DataFrame`` steps from a drop's raw
rows (declared schema plus ``file_date``) to a processed table's columns.
They work on one drop or on many drops at once, because every per-drop rule
(exact repeats, lowest result id per race and driver) keys on ``file_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import combine_date_time, full_name, struct_field
from pitwall.operators import dedupe_by_key
from pitwall.storage import Partitioning, TableSpec

# Races per partition of the race-keyed tables.  A partition per race would
# write a handful of rows per file; a bucket of consecutive race ids keeps
# files large while the bucket stays a function of the merge key.  A drop's
# new races have neighbouring ids, so an upsert rewrites only a few buckets.
RACE_BUCKET_WIDTH = 256

AUDIT_COLUMNS = ("ingestion_date", "created_date", "updated_date")


def race_bucket(width: int = RACE_BUCKET_WIDTH) -> Partitioning:
    return Partitioning(column="race_bucket", source="race_id", width=width)


def season_partition() -> Partitioning:
    return Partitioning(column="race_year", source="race_year", hidden=False)


def table_specs(width: int = RACE_BUCKET_WIDTH) -> dict[str, TableSpec]:
    """Specs of every stored table, processed layer first, then presentation."""
    bucket = race_bucket(width)
    return {
        "circuits": TableSpec(
            "circuits",
            "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
            "latitude DOUBLE, longitude DOUBLE, altitude INT, data_source STRING, file_date STRING, "
            "ingestion_date TIMESTAMP, env STRING",
        ),
        "races": TableSpec(
            "races",
            "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, "
            "ingestion_date TIMESTAMP, race_timestamp TIMESTAMP",
            partitioning=season_partition(),
        ),
        "constructors": TableSpec(
            "constructors",
            "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, "
            "ingestion_date TIMESTAMP, data_source STRING, file_date STRING",
        ),
        "drivers": TableSpec(
            "drivers",
            "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, "
            "nationality STRING, ingestion_date TIMESTAMP, data_source STRING, file_date STRING",
        ),
        "results": TableSpec(
            "results",
            "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
            "grid INT, position INT, position_text STRING, position_order INT, points FLOAT, "
            "laps INT, time STRING, milliseconds INT, fastest_lap INT, rank INT, "
            "fastest_lap_time STRING, fastest_lap_speed STRING, ingestion_date TIMESTAMP, "
            "data_source STRING, file_date STRING",
            keys=("result_id", "race_id"),
            partitioning=bucket,
        ),
        "pit_stops": TableSpec(
            "pit_stops",
            "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time STRING, duration STRING, "
            "milliseconds INT, ingestion_date TIMESTAMP",
            keys=("race_id", "driver_id", "stop"),
            partitioning=bucket,
        ),
        "lap_times": TableSpec(
            "lap_times",
            "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
            "milliseconds INT, ingestion_date TIMESTAMP",
            keys=("race_id", "driver_id", "lap"),
            partitioning=bucket,
        ),
        "qualifying": TableSpec(
            "qualifying",
            "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
            "number INT, position INT, q1 STRING, q2 STRING, q3 STRING, ingestion_date TIMESTAMP",
            keys=("qualify_id", "race_id"),
            partitioning=bucket,
        ),
        "race_results": TableSpec(
            "race_results",
            "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
            "circuit_location STRING, driver_name STRING, driver_number INT, "
            "driver_nationality STRING, team STRING, grid INT, fastest_lap INT, race_time STRING, "
            "points FLOAT, position INT, file_date STRING, created_date TIMESTAMP",
            keys=("race_id", "driver_name"),
            partitioning=bucket,
        ),
        "driver_standings": TableSpec(
            "driver_standings",
            "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, "
            "total_points DOUBLE, wins BIGINT, rank INT",
            partitioning=season_partition(),
        ),
        "constructor_standings": TableSpec(
            "constructor_standings",
            "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT",
            partitioning=season_partition(),
        ),
        "calculated_race_results": TableSpec(
            "calculated_race_results",
            "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
            "position INT, points INT, calculated_points INT, created_date TIMESTAMP, "
            "updated_date TIMESTAMP",
            keys=("driver_id", "race_id"),
            partitioning=bucket,
        ),
    }


# Tables kept beside the main ones: quarantined input and dimension histories.
EXTRA_SPECS = {
    "quarantined_results": TableSpec(
        "quarantined_results",
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, file_date STRING, reason STRING",
        partitioning=Partitioning(column="file_date", source="file_date", hidden=False),
    ),
    "constructor_history": TableSpec(
        "constructor_history",
        "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, "
        "url STRING, valid_from STRING, valid_to STRING, is_current BOOLEAN",
        keys=("constructor_id", "valid_from"),
    ),
    "driver_history": TableSpec(
        "driver_history",
        "driver_id BIGINT, driver_ref STRING, number INT, code STRING, forename STRING, "
        "surname STRING, dob DATE, nationality STRING, url STRING, valid_from STRING, "
        "valid_to STRING, is_current BOOLEAN",
        keys=("driver_id", "valid_from"),
    ),
}

PROCESSED_TABLES = (
    "circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying",
)
PRESENTATION_TABLES = (
    "race_results", "driver_standings", "constructor_standings", "calculated_race_results",
)
ALL_TABLES = PROCESSED_TABLES + PRESENTATION_TABLES


# ------------------------------------------------------------ conform steps


def conform_circuits(raw: DataFrame, source_label: str, as_of: Column) -> DataFrame:
    """Renames ids and coordinates, drops ``url`` and stamps lineage; one row per input row."""
    return raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        F.lit(source_label).alias("data_source"),
        "file_date",
        as_of.alias("ingestion_date"),
        F.lit("production").alias("env"),
    )


def conform_races(raw: DataFrame, as_of: Column, keep_drop: bool = False) -> DataFrame:
    """Builds the start timestamp; ``year`` becomes ``race_year``; date, time and url go."""
    cols = [
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        as_of.alias("ingestion_date"),
        combine_date_time("date", "time").alias("race_timestamp"),
    ]
    if keep_drop:
        cols.append("file_date")
    return raw.select(*cols)


def conform_constructors(raw: DataFrame, source_label: str, as_of: Column) -> DataFrame:
    return raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality",
        as_of.alias("ingestion_date"),
        F.lit(source_label).alias("data_source"),
        "file_date",
    )


def conform_drivers(raw: DataFrame, source_label: str, as_of: Column) -> DataFrame:
    """Exact repeated lines count once; the nested name becomes ``forename surname``."""
    return raw.distinct().select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number", "code",
        full_name(struct_field("name", "forename"), struct_field("name", "surname")).alias("name"),
        "dob", "nationality",
        as_of.alias("ingestion_date"),
        F.lit(source_label).alias("data_source"),
        "file_date",
    )


# Raw results fields and their processed names, in table order.
RESULT_COLUMNS = {
    "resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
    "constructorId": "constructor_id", "number": "number", "grid": "grid",
    "position": "position", "positionText": "position_text", "positionOrder": "position_order",
    "points": "points", "laps": "laps", "time": "time", "milliseconds": "milliseconds",
    "fastestLap": "fastest_lap", "rank": "rank", "fastestLapTime": "fastest_lap_time",
    "fastestLapSpeed": "fastest_lap_speed",
}


def conform_results(raw: DataFrame, source_label: str, as_of: Column,
                    keep: list[str] | None = None) -> DataFrame:
    """Keeps the lowest ``resultId`` per drop, race and driver; renames; drops ``statusId``.

    ``keep`` limits the output to some processed columns; the projection runs
    before the deduplication, so the scan reads only what is needed.
    """
    wanted = [r for r, p in RESULT_COLUMNS.items() if keep is None or p in keep]
    needed = list(dict.fromkeys(["resultId", "raceId", "driverId", *wanted, "file_date"]))
    kept = dedupe_by_key(raw.select(*needed), ["file_date", "raceId", "driverId"], ["resultId"])
    cols = [F.col(r).alias(RESULT_COLUMNS[r]) for r in wanted]
    if keep is None or "ingestion_date" in keep:
        cols.append(as_of.alias("ingestion_date"))
    if keep is None or "data_source" in keep:
        cols.append(F.lit(source_label).alias("data_source"))
    return kept.select(*cols, "file_date")


def conform_results_raw(raw: DataFrame, source_label: str, as_of: Column) -> DataFrame:
    """The results column mapping without deduplication (whole-race reloads)."""
    return raw.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number", "grid", "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points", "laps", "time", "milliseconds",
        F.col("fastestLap").alias("fastest_lap"),
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
        as_of.alias("ingestion_date"),
        F.lit(source_label).alias("data_source"),
        "file_date",
    )


def conform_pit_stops(raw: DataFrame, as_of: Column, keep_drop: bool = False,
                      dedupe: bool = True) -> DataFrame:
    """Exact repeats count once; ids renamed; ``duration`` stays text.

    ``dedupe=False`` skips the repeat removal for callers that keep one row
    per key anyway (a latest-row-per-key pick collapses exact repeats).
    """
    cols = [
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "stop", "lap", "time", "duration", "milliseconds", as_of.alias("ingestion_date"),
    ]
    rows = raw.distinct() if dedupe else raw
    return rows.select(*cols, *(["file_date"] if keep_drop else []))


def conform_lap_times(raw: DataFrame, as_of: Column, keep_drop: bool = False,
                      dedupe: bool = True) -> DataFrame:
    """Split files delivered twice give exact repeats; they count once."""
    cols = [
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "lap", "position", "time", "milliseconds", as_of.alias("ingestion_date"),
    ]
    rows = raw.distinct() if dedupe else raw
    return rows.select(*cols, *(["file_date"] if keep_drop else []))


def conform_qualifying(raw: DataFrame, as_of: Column, keep_drop: bool = False,
                       dedupe: bool = True) -> DataFrame:
    cols = [
        F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "number", "position", "q1", "q2", "q3", as_of.alias("ingestion_date"),
    ]
    rows = raw.distinct() if dedupe else raw
    return rows.select(*cols, *(["file_date"] if keep_drop else []))
