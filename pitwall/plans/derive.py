"""Presentation tables derived from the processed layer.

The batch builders take processed tables as DataFrames.  ``drop_keys`` lists
extra equality columns for the joins: empty when the snapshots are the
current processed tables of one drop, ``["file_date"]`` when results and
snapshots of many drops are joined at once (each result meets the snapshots
of its own drop).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import position_score
from pitwall.operators import conditional_count, join_semi, rank_within


def race_results_batch(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    as_of: Column,
    drop_keys: Sequence[str] = (),
) -> DataFrame:
    """Results joined to race, circuit, driver and team; a result missing any is left out.

    The race, which adds the most columns, comes late, so the other joins move narrower rows.
    """
    dk = list(drop_keys)
    ra = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id", *dk,
    )
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *dk)
    dr = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"), *dk,
    )
    co = constructors.select("constructor_id", F.col("name").alias("team"), *dk)
    re = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    joined = (
        re.join(co, on=["constructor_id", *dk], how="inner")
        .join(dr, on=["driver_id", *dk], how="inner")
        .join(ra, on=["race_id", *dk], how="inner")
        .join(ci, on=["circuit_id", *dk], how="inner")
    )
    return joined.select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
        "points", "position", "file_date", as_of.alias("created_date"),
    )


def calculated_batch(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    cutoff: int = 10,
    drop_keys: Sequence[str] = (),
) -> DataFrame:
    """Top-``cutoff`` finishes with their position score; circuits are not needed."""
    dk = list(drop_keys)
    top = results.where(F.col("position") <= F.lit(cutoff)).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date"
    )
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), *dk)
    co = constructors.select("constructor_id", F.col("name").alias("team_name"), *dk)
    ra = races.select("race_id", "race_year", *dk)
    joined = (
        top.join(dr, on=["driver_id", *dk], how="inner")
        .join(co, on=["constructor_id", *dk], how="inner")
        .join(ra, on=["race_id", *dk], how="inner")
    )
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"),
        position_score("position", cutoff).alias("calculated_points"),
        "file_date",
    )


def affected_season_rows(race_results: DataFrame, file_date: str) -> DataFrame:
    """Every stored row of the seasons that drop ``file_date`` touched, from any drop.

    The touched seasons stay distributed: a semi join replaces the collected
    list of years.
    """
    seasons = (
        race_results.where((F.col("file_date") == F.lit(file_date)) & F.col("race_year").isNotNull())
        .select("race_year").distinct()
    )
    return join_semi(race_results, seasons, "race_year")


def _standings(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg = rows.groupBy(*keys).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        conditional_count(F.col("position") == 1).alias("wins"),
    )
    return rank_within(agg, ["race_year"], ["total_points", "wins"])


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and season rank per (season, driver name, nationality, team).

    A driver who changed team has a row per team; NULLs group together; ties on
    points and wins share a rank and leave a gap.
    """
    out = _standings(race_results, ["race_year", "driver_name", "driver_nationality", "team"])
    return out.select(
        "race_year", "driver_name", "driver_nationality", "team", "total_points", "wins", "rank"
    )


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Points (both cars), wins and season rank per (season, team name)."""
    return _standings(race_results, ["race_year", "team"]).select(
        "race_year", "team", "total_points", "wins", "rank"
    )


def latest_race_results(batches: DataFrame, dealt: Sequence[str] = ()) -> DataFrame:
    """The race_results table after upserting ``batches`` in drop order.

    Per (race_id, driver_name) the rows of the latest drop carrying the pair
    stay; rows with a NULL driver name never match and all stay.  ``dealt``
    names columns that follow from the race and by which rows are dealt out already.
    """
    w = Window.partitionBy(*dealt, "race_id", "driver_name")
    latest = F.max("file_date").over(w)
    return (
        batches.withColumn("__latest", latest)
        .where(F.col("driver_name").isNull() | (F.col("file_date") == F.col("__latest")))
        .drop("__latest")
    )


def latest_calculated(batches: DataFrame, as_of: Column, dealt: Sequence[str] = ()) -> DataFrame:
    """The calculated_race_results table after column upserts of ``batches`` in drop order.

    Names, season and team come from the first drop that inserted the key;
    position, points and score from the latest; ``updated_date`` is set only when
    a later drop matched the key.  ``dealt`` is as in :func:`latest_race_results`.
    """
    first = F.struct("race_year", "team_name", "driver_name")
    last = F.struct("position", "points", "calculated_points")
    agg = batches.groupBy(*dealt, "driver_id", "race_id").agg(
        F.min_by(first, F.col("file_date")).alias("f"),
        F.max_by(last, F.col("file_date")).alias("l"),
        F.countDistinct("file_date").alias("n"),
    )
    return agg.select(
        F.col("f.race_year").alias("race_year"),
        F.col("f.team_name").alias("team_name"),
        "driver_id",
        F.col("f.driver_name").alias("driver_name"),
        "race_id",
        F.col("l.position").alias("position"),
        F.col("l.points").alias("points"),
        F.col("l.calculated_points").alias("calculated_points"),
        as_of.alias("created_date"),
        F.when(F.col("n") > 1, as_of).alias("updated_date"),
        *dealt,
    )
