"""The story of each race as one ordered list of events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# In the order in which events of one lap are told.
KINDS = ("lead", "fastest", "stop", "out", "win")


def _events(rows: DataFrame, kind: str, lap: str = "lap", milliseconds: str = "NULL", then: str = "NULL") -> DataFrame:
    return rows.selectExpr("race_id", f"INT({lap}) AS lap", f"{KINDS.index(kind)} AS nth_kind", f"'{kind}' AS kind", "driver_id",
                           f"INT({milliseconds}) AS milliseconds", f"BIGINT({then}) AS then_by")


def _lap_events(laps: DataFrame) -> DataFrame:
    """Changes of the leader and fastest laps so far.

    Both are found beside the laps in windows over their race, so laps dealt out by race are neither sent nor sorted again for each.
    """
    same = Window.partitionBy("race_id", "lap")
    lower = Window.partitionBy("race_id").orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    rows = laps.withColumn("leader", F.min(F.when(F.col("position") == 1, F.col("driver_id"))).over(same)).withColumns({
        "best": F.min("milliseconds").over(same), "so_far": F.min("milliseconds").over(lower),
        "before": F.last("leader", ignorenulls=True).over(lower)})
    leads = "position = 1 AND driver_id = leader AND (lap IS NULL OR before IS NULL OR before != leader)"
    fastest = "race_id IS NOT NULL AND lap IS NOT NULL AND milliseconds = best AND (so_far IS NULL OR milliseconds < so_far)"
    told = rows.selectExpr("race_id", "lap", "driver_id", "milliseconds",
                           f"explode(array_compact(array(IF({leads}, 0, NULL), IF({fastest}, 1, NULL)))) AS nth_kind")
    return told.selectExpr("race_id", "lap", "nth_kind", "IF(nth_kind = 0, 'lead', 'fastest') AS kind", "driver_id",
                           "IF(nth_kind = 1, milliseconds, NULL) AS milliseconds", "CAST(NULL AS BIGINT) AS then_by")


def race_timeline(laps: DataFrame, stops: DataFrame, results: DataFrame) -> DataFrame:
    """Changes of the leader, fastest laps so far, pit stops, retirements and the win, numbered in order per race.

    A lap that several drivers lead counts for the lowest driver_id; a fastest
    lap set by several on one lap number is an event for each.  Drivers who are
    not classified go out on their last lap.
    """
    events = reduce(DataFrame.unionByName, [
        _lap_events(laps),
        _events(stops, "stop", milliseconds="milliseconds", then="stop"),
        _events(results.where("position IS NULL"), "out", "laps", then="result_id"),
        _events(results.where("position = 1"), "win", "laps", then="result_id"),
    ])
    order = Window.partitionBy("race_id").orderBy("lap", "nth_kind", "driver_id", "then_by")
    return events.select("race_id", F.row_number().over(order).alias("event"), "lap", "kind", "driver_id", "milliseconds")
