"""Features of each race entry as they were known before the race.

Everything earlier is added up in two steps: whole days before the race, and
earlier races of the same day.  A driver who starts every race therefore never
stands in one task with a whole career: the first step sees one row a day, the
second one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = (Window.unboundedPreceding, -1)


def _plus(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


# How a figure is aggregated, and how two parts of it are put together.
MERGE = {"sum": (F.sum, _plus), "min": (F.min, lambda a, b: F.least(a, b))}


def earlier(rows: DataFrame, keys: list[str], figures: dict[str, tuple[Column, str]]) -> DataFrame:
    """Per key and race, each figure over all earlier races of the key.

    Races are ordered by ``race_date``, then ``race_id``.
    """
    races = rows.groupBy(*keys, "race_date", "race_id").agg(*[MERGE[how][0](column).alias(name) for name, (column, how) in figures.items()])
    days = races.groupBy(*keys, "race_date").agg(*[MERGE[how][0](name).alias(name) for name, (_, how) in figures.items()])
    before = Window.partitionBy(*keys).orderBy("race_date").rowsBetween(*ALL)
    inside = Window.partitionBy(*keys, "race_date").orderBy("race_id").rowsBetween(*ALL)
    over = lambda df, window, prefix: df.withColumns({f"{prefix}_{name}": MERGE[how][0](name).over(window) for name, (_, how) in figures.items()}).drop(*figures)
    joined = over(races, inside, "same").join(over(days, before, "past"), [*keys, "race_date"])
    return joined.select(*keys, "race_id", *[
        MERGE[how][1](F.col(f"past_{name}"), F.col(f"same_{name}")).alias(name) for name, (_, how) in figures.items()])


def recent_results(rows: DataFrame, count: int) -> DataFrame:
    """Per driver and race, the driver's last ``count`` results of earlier races, as ``recent``."""
    entry = F.struct("race_id", "result_id", "position_order", F.col("position").isNull().alias("unclassified"))
    races = rows.groupBy("driver_id", "race_date", "race_id").agg(F.sort_array(F.collect_list(entry)).alias("results"))
    last = Window.partitionBy("driver_id", "race_date").orderBy(F.desc("race_id"), F.desc("result_id"))
    days = (rows.withColumn("nth", F.row_number().over(last)).where(F.col("nth") <= count)
            .groupBy("driver_id", "race_date").agg(F.sort_array(F.collect_list(entry)).alias("tail")))
    # Every day and every race has at least one result, so the last ``count`` of them are enough.
    before = Window.partitionBy("driver_id").orderBy("race_date").rowsBetween(-count, -1)
    inside = Window.partitionBy("driver_id", "race_date").orderBy("race_id").rowsBetween(-count, -1)
    days = days.select("driver_id", "race_date", F.flatten(F.collect_list("tail").over(before)).alias("past"))
    races = races.select("driver_id", "race_date", "race_id", F.flatten(F.collect_list("results").over(inside)).alias("same"))
    known = races.join(days, ["driver_id", "race_date"]).withColumn("known", F.concat("past", "same"))
    start = F.greatest(F.size("known") - count, F.lit(0)) + 1
    return known.select("driver_id", "race_id", F.slice("known", start, F.lit(count)).alias("recent"))


def entry_features(results: DataFrame, races: DataFrame, recent: int = 5) -> DataFrame:
    """One row per result of a listed race: its finish as label, and form and history from earlier races only.

    ``recent_finish`` and ``recent_unclassified`` cover the driver's last
    ``recent`` results.  Changing a race leaves the features of that and of
    earlier races alone.
    """
    rows = results.join(races, "race_id")
    one, points = F.lit(1), F.col("points").cast("double")
    career = earlier(rows, ["driver_id"], {"starts": (one, "sum")})
    circuit = earlier(rows, ["driver_id", "circuit_id"], {"circuit_starts": (one, "sum"), "circuit_best": (F.col("position"), "min")})
    season = earlier(rows, ["driver_id", "race_year"], {"season_points": (points, "sum")})
    team = earlier(rows, ["constructor_id", "race_year"], {"team_points": (points, "sum")})
    form = recent_results(rows, recent)
    finish = F.aggregate("recent", F.lit(0.0), lambda total, r: total + r["position_order"])
    driver_race = ["driver_id", "race_id"]
    return (rows.join(career, driver_race).join(circuit.drop("circuit_id"), driver_race).join(season.drop("race_year"), driver_race)
            .join(form, driver_race).join(team.drop("race_year"), ["constructor_id", "race_id"])
            .select("result_id", "race_id", "driver_id", "constructor_id", "race_year", "grid", "position",
                    F.col("starts").cast("long").alias("starts"),
                    F.when(F.size("recent") > 0, finish / F.size("recent")).alias("recent_finish"),
                    F.size(F.filter("recent", lambda r: r["unclassified"])).cast("long").alias("recent_unclassified"),
                    F.col("circuit_starts").cast("long").alias("circuit_starts"), "circuit_best",
                    F.col("season_points").cast("double").alias("season_points"), F.col("team_points").cast("double").alias("team_points")))
