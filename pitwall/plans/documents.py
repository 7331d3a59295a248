"""Races as nested documents, for websites and apps to serve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import full_name, struct_field
from pitwall.plans.state import DropState

ENTRY = ("driver_id", "driver_name", "team", "position", "points", "stops", "best_lap_ms")


def race_documents(state: DropState) -> DataFrame:
    """One row per race with a result: its details and the classification in finishing order.

    Details come from the latest listing and are NULL if there is none.
    """
    latest = state.latest_listing
    races = latest("races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("name").alias("race_name"),
                                   F.col("date").alias("race_date"), F.col("circuitId").alias("circuit_id"))
    circuits = latest("circuits").select(F.col("circuitId").alias("circuit_id"), F.col("name").alias("circuit_name"), "country")
    drivers = latest("drivers").select(F.col("driverId").alias("driver_id"), full_name(
        struct_field("name", "forename"), struct_field("name", "surname")).alias("driver_name"))
    teams = latest("constructors").select(F.col("constructorId").alias("constructor_id"), F.col("name").alias("team"))
    stops = state.pit_stops().groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("stops"))
    laps = state.lap_times("milliseconds").groupBy("race_id", "driver_id").agg(F.min("milliseconds").alias("best_lap_ms"))
    results = state.results().select("result_id", "race_id", "driver_id", "constructor_id", "position", "position_order", "points")
    entries = (results.join(drivers, "driver_id", "left").join(teams, "constructor_id", "left")
               .join(stops, ["race_id", "driver_id"], "left").join(laps, ["race_id", "driver_id"], "left")
               .withColumn("stops", F.coalesce("stops", F.lit(0)).cast("long")))
    ordered = F.sort_array(F.collect_list(F.struct("position_order", "result_id", F.struct(*ENTRY).alias("entry"))))
    classified = entries.groupBy("race_id").agg(ordered.alias("ordered"))
    return (classified.join(races, "race_id", "left").join(circuits, "circuit_id", "left")
            .select("race_id", "race_year", "race_name", "race_date", "circuit_name", "country",
                    F.col("ordered.entry").alias("classification")))


def write_documents(documents: DataFrame, path: str) -> DataFrame:
    """Writes one JSON document a line, NULL fields included, and reads them back."""
    documents.write.option("ignoreNullFields", False).json(path)
    return documents.sparkSession.read.schema(documents.schema).json(path)
