"""Title chances at mid-season, by simulating the races still to come."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCHES = 10  # simulations of a season are spread over this many tasks
TOTALS = 1 << 21  # totals, or repeats of races, that a task holds at a time


def known_results(results: DataFrame, races: DataFrame, share: float) -> DataFrame:
    """Points and wins per driver in the known races of each season, with the number of known and later races.

    A season's races are those with a result, by date and id; the first
    ``share`` of them, rounded down, are known.
    """
    per_race = results.join(races, "race_id").groupBy("race_year", "race_date", "race_id", "driver_id").agg(
        F.sum(F.col("points").cast("double")).alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    calendar = per_race.select("race_year", "race_date", "race_id").distinct()
    season = Window.partitionBy("race_year")
    nth = F.row_number().over(season.orderBy("race_date", "race_id"))
    counted = (calendar.withColumn("nth", nth).withColumn("held", F.count(F.lit(1)).over(season))
               .withColumn("known", F.floor(F.lit(share) * F.col("held") + F.lit(1e-9)).cast("int")).where("nth <= known"))
    return per_race.join(counted.select("race_id", "nth", "known", (F.col("held") - F.col("known")).cast("int").alias("later")), "race_id").drop("race_id", "race_date")


def simulate(season: pd.DataFrame, runs: int, draw: np.random.Generator) -> pd.Series:
    """How often each driver wins the title in ``runs`` seasons; drivers level on points and wins share it.

    How often each known race is repeated follows a multinomial distribution, so
    one draw stands for all races to come.
    """
    known, later = int(season["known"].iloc[0]), int(season["later"].iloc[0])
    drivers, place = np.unique(season["driver_id"], return_inverse=True)
    # A row for each driver and race, not a cell for each pair: most drivers miss most races of a large season.
    order = np.argsort(place, kind="stable")
    starts = np.searchsorted(place[order], np.arange(len(drivers)))
    nth = season["nth"].to_numpy()[order] - 1
    points, wins = (season[name].to_numpy(dtype=float)[order] for name in ("points", "wins"))
    shares = np.zeros(len(drivers))
    step = max(1, TOTALS // max(known, len(nth)))
    for first in range(0, runs, step):
        repeats = 1.0 + draw.multinomial(later, np.full(known, 1 / known), size=min(step, runs - first))
        raced = repeats.T[nth]
        total, won = (np.round(np.add.reduceat(raced * figure[:, None], starts), 6) for figure in (points, wins))
        best = total == total.max(axis=0)
        won[~best] = -np.inf
        champion = won == won.max(axis=0)
        shares += (champion / champion.sum(axis=0)).sum(axis=1)
    return pd.Series(shares, index=drivers)


def title_odds(results: DataFrame, races: DataFrame, share: float = 0.5, runs: int = 40_000, seed: int = 7) -> DataFrame:
    """Per season and driver with a known result: points and wins so far, and the chance to become champion.

    Each race to come repeats one of the known races, drawn with equal chance.
    The chance's standard error is at most 0.5 / sqrt(runs), 0.0025 by default.
    The same seed gives the same rows.  A task holds the known results of one
    season: a row for each driver and race.
    """
    known = known_results(results, races, share)
    each = -(-runs // BATCHES)

    def batch(rows: pd.DataFrame) -> pd.DataFrame:
        year, number = int(rows["race_year"].iloc[0]), int(rows["batch"].iloc[0])
        rows = rows.sort_values(["driver_id", "nth"])
        won = simulate(rows, each, np.random.default_rng([seed, year % (1 << 32), number]))
        return pd.DataFrame({"race_year": year, "driver_id": won.index, "batch": number, "won": won.to_numpy()})

    spread = known.withColumn("batch", F.explode(F.sequence(F.lit(1), F.lit(BATCHES))))
    won = spread.groupBy("race_year", "batch").applyInPandas(batch, "race_year int, driver_id long, batch int, won double")
    chance = won.groupBy("race_year", "driver_id").agg(F.sum(F.col("won").cast("decimal(28,9)")).alias("won"))
    sofar = known.groupBy("race_year", "driver_id").agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"))
    return sofar.join(chance, ["race_year", "driver_id"]).select(
        "race_year", "driver_id", "points", "wins", (F.col("won").cast("double") / F.lit(float(each * BATCHES))).alias("chance"))
