"""How a race ran: stretches in which the whole field was slowed, and the pace between pit stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _median(column: str):
    """The value at position ceil(n / 2) of the n values in ascending order."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").cast("double")


def neutralised_periods(laps: DataFrame, stops: DataFrame, factor: float = 1.125) -> DataFrame:
    """Runs of consecutive laps whose field time is above ``factor`` times the race's, with the stops made in them.

    A lap's field time is the median over all drivers, the race's the median of
    those.  A lap number that nobody has a time for ends a run.  ``slowdown`` is
    the run's mean field time over the race's.
    """
    field = laps.where("milliseconds IS NOT NULL").groupBy("race_id", "lap").agg(_median("milliseconds").alias("field_ms"))
    usual = field.groupBy("race_id").agg(_median("field_ms").alias("race_ms"))
    slow = field.join(usual, "race_id").where(F.col("field_ms") > F.lit(factor) * F.col("race_ms"))
    # Consecutive laps keep their distance to the running number of slow laps.
    run = F.col("lap") - F.row_number().over(Window.partitionBy("race_id").orderBy("lap"))
    made = stops.groupBy("race_id", "lap").agg(F.count(F.lit(1)).alias("stops"))
    return (slow.withColumn("run", run).join(made, ["race_id", "lap"], "left").groupBy("race_id", "run")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 (F.avg("field_ms") / F.first("race_ms")).alias("slowdown"),
                 F.coalesce(F.sum("stops"), F.lit(0)).cast("long").alias("stops"))
            .drop("run"))


def stint_pace(laps: DataFrame, stops: DataFrame, factor: float = 1.125) -> DataFrame:
    """Laps, mean time and loss of pace per lap of each stint.

    The lap of a stop ends a stint; repeated stops on one lap count once.  Pace
    uses clean laps only: those up to ``factor`` times the race's median lap.
    ``fade_ms`` is the slope of a least-squares line over the lap numbers.
    """
    usual = laps.groupBy("race_id").agg(_median("milliseconds").alias("race_ms"))
    ends = stops.groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("ends"))
    stint = 1 + F.coalesce(F.size(F.filter("ends", lambda end: end < F.col("lap"))), F.lit(0))
    clean = F.when(F.col("milliseconds") <= F.lit(factor) * F.col("race_ms"), F.col("milliseconds"))
    rows = (laps.join(usual, "race_id").join(ends, ["race_id", "driver_id"], "left")
            .select("race_id", "driver_id", "lap", F.when(F.col("ends").isNull(), 1).otherwise(stint).alias("stint"), clean.alias("ms")))
    return rows.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.count("ms").alias("clean_laps"), F.avg("ms").alias("mean_ms"),
        F.when(F.count("ms") > 1, F.regr_slope("ms", "lap")).alias("fade_ms"))
