"""Duels on track: drivers who ran close together for laps on end, and places won by stopping first.

Both compare elapsed race times, and only those of drivers no further apart than
the gap looked for, so a large field is never paired up whole.  Laps dealt out
by race stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def elapsed_times(laps: DataFrame) -> DataFrame:
    """race_id, driver_id, lap, elapsed_ms: time since the start, up to the first lap without a time."""
    running = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (laps.where("lap >= 1").select("race_id", "driver_id", "lap", F.sum(F.col("milliseconds").cast("long")).over(running).alias("elapsed_ms"),
                                          F.count("milliseconds").over(running).alias("timed"))
            .where("timed = lap").drop("timed"))


def close_battles(laps: DataFrame, max_gap: int = 1000, min_laps: int = 3) -> DataFrame:
    """Each run of at least ``min_laps`` laps that two drivers ended within ``max_gap`` milliseconds of each other.

    The driver ahead is the one with less elapsed time, ``driver_a`` if equal.
    """
    behind = Window.partitionBy("race_id", "lap").orderBy("elapsed_ms").rangeBetween(Window.currentRow, max_gap)
    near = elapsed_times(laps).withColumn("near", F.collect_list(F.struct("driver_id", "elapsed_ms")).over(behind))
    rivals = near.withColumn("rival", F.explode("near"))
    gap = F.col("rival.elapsed_ms") - F.col("elapsed_ms")
    # Drivers with equal times find each other twice.
    close = rivals.where((gap > 0) | (F.col("driver_id") < F.col("rival.driver_id"))).select(
        "race_id", "lap", F.least("driver_id", "rival.driver_id").alias("driver_a"), F.greatest("driver_id", "rival.driver_id").alias("driver_b"),
        gap.alias("gap_ms"), F.col("driver_id").alias("ahead"))
    pair = ["race_id", "driver_a", "driver_b"]
    by_lap = Window.partitionBy(*pair).orderBy("lap")
    # Consecutive laps keep their distance to the running number of close laps.
    runs = close.withColumns({
        "run": F.col("lap") - F.row_number().over(by_lap),
        "swapped": (F.lag("lap").over(by_lap) == F.col("lap") - 1) & (F.lag("ahead").over(by_lap) != F.col("ahead"))})
    return runs.groupBy(*pair, "run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.avg("gap_ms").alias("mean_gap_ms"),
        F.count_if("swapped").alias("swaps"), F.max_by("ahead", "lap").alias("ahead_at_end"),
    ).where(F.col("last_lap") - F.col("first_lap") >= min_laps - 1).drop("run")


def undercuts(laps: DataFrame, stops: DataFrame, max_gap: int = 3000, window: int = 5) -> DataFrame:
    """Stops made up to ``window`` laps before that of a rival at most ``max_gap`` milliseconds ahead.

    The gap before is that of the lap before the attacker's stop, the gap after
    that of the lap after the defender's; neither driver makes another stop
    between.  Below 0 the attacker is ahead.
    """
    # Laps and stops of a driver meet in one union: joins by lap would deal all laps out anew for every time looked up.
    stops = stops.select("race_id", "driver_id", "lap", F.col("lap").alias("stop")).distinct()
    rows = elapsed_times(laps).unionByName(stops, allowMissingColumns=True).where("race_id IS NOT NULL AND driver_id IS NOT NULL")
    soon = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(1, window + 2)
    # Elapsed times have no gaps, so the time n laps on is at n - 1.
    after = lambda stop: F.get("times", stop - F.col("lap"))
    alone = lambda stop: F.col("following").isNull() | (F.col("following") > stop + 1)
    attacks, defends = F.col("stop") == F.col("lap") + 1, F.col("stop").between(F.col("lap") + 2, F.col("lap") + 1 + window) & alone(F.col("stop"))
    coming = (rows.repartition("race_id", "driver_id")
              .withColumns({"stops": F.collect_list("stop").over(soon), "times": F.collect_list("elapsed_ms").over(soon)})
              .where("elapsed_ms IS NOT NULL AND size(stops) > 0")
              .withColumns({"stop": F.col("stops")[0], "following": F.get("stops", F.lit(1))})
              .where(attacks | defends)
              .select("race_id", "driver_id", "lap", "elapsed_ms", "stop", "following", F.when(attacks, F.col("times")).alias("times"),
                      F.when(defends, after(F.col("stop"))).alias("after_ms")))

    ahead = Window.partitionBy("race_id", "lap").orderBy("elapsed_ms").rangeBetween(-max_gap, -1)
    rival = F.when(F.col("after_ms").isNotNull(), F.struct("driver_id", "stop", "elapsed_ms", "after_ms"))
    pairs = coming.withColumn("rivals", F.collect_list(rival).over(ahead)).where(attacks).withColumn("rival", F.explode("rivals"))
    gap_after = after(F.col("rival.stop")) - F.col("rival.after_ms")
    return pairs.where(alone(F.col("rival.stop")) & gap_after.isNotNull()).select(
        "race_id", F.col("driver_id").alias("attacker_id"), F.col("rival.driver_id").alias("defender_id"),
        F.col("stop").alias("attacker_lap"), F.col("rival.stop").alias("defender_lap"),
        (F.col("elapsed_ms") - F.col("rival.elapsed_ms")).alias("gap_before_ms"), gap_after.alias("gap_after_ms"), (gap_after < 0).alias("gained"))
