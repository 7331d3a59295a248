"""Repairs of presentation tables that upserts alone leave out of date.

An upsert never deletes, so a finish that a later drop disqualifies stays among
the scored results, and a result whose driver, team or race arrives later is
never scored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import full_name, position_score, struct_field
from pitwall.operators import pick_one_per_key
from pitwall.plans.pipeline import Lakehouse
from pitwall.storage import replace_keys

KEYS = ["driver_id", "race_id"]
SCORED = ["position", "points", "calculated_points"]


def right_scores(lake: Lakehouse, cutoff: int = 10) -> DataFrame:
    """The scored results that follow from the stored results and every entity ever listed.

    Of several stored results of a driver in a race the one of the latest drop
    counts, then the lowest result id.  Names and season come from the latest
    drop that lists each entity.
    """
    latest = lake.state().latest_listing
    results = pick_one_per_key(
        lake.table("results").select(*KEYS, "constructor_id", "position", "points", "file_date", "result_id")
        .withColumn("age", -F.unix_date(F.to_date("file_date"))),
        KEYS, ["age", "result_id"])
    races = latest("races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
    drivers = latest("drivers").select(F.col("driverId").alias("driver_id"), full_name(
        struct_field("name", "forename"), struct_field("name", "surname")).alias("driver_name"))
    teams = latest("constructors").select(F.col("constructorId").alias("constructor_id"), F.col("name").alias("team_name"))
    return (results.where(F.col("position") <= cutoff)
            .join(races, "race_id").join(drivers, "driver_id").join(teams, "constructor_id")
            .select(*KEYS, "race_year", "driver_name", "team_name", "position", F.col("points").cast("int").alias("points"),
                    position_score("position", cutoff).alias("calculated_points")))


def _sides(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that differ between the stored and the right scores, with both sides as structs."""
    pack = lambda df, name: df.select(*KEYS, F.struct(*[c for c in df.columns if c not in KEYS]).alias(name))
    both = pack(stored, "old").join(pack(right, "new"), KEYS, "full_outer")
    figures = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in SCORED])
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~figures("old").eqNullSafe(figures("new")), "changed"))
    return both.withColumn("change", change).where(F.col("change").isNotNull())


def repair_scored_results(lake: Lakehouse, cutoff: int = 10) -> DataFrame:
    """Replaces the wrong scored results and returns what changed.

    Rows that stay keep their season, names and creation time.  The report is
    written before the table changes.  A second run finds nothing.
    """
    spark, spec = lake.spark, lake.specs["calculated_race_results"]
    report = f"{lake.root}/reports/scored_results/{uuid.uuid4().hex}"
    _sides(lake.table(spec.name), right_scores(lake, cutoff)).write.parquet(report)
    changes = spark.read.parquet(report)

    def value(column: str) -> Column:
        if column in KEYS:
            return F.col(column)
        if column in SCORED:
            return F.col(f"new.{column}")
        if column == "created_date":
            return F.coalesce("old.created_date", lake.as_of)
        if column == "updated_date":
            return F.when(F.col("old").isNotNull(), lake.as_of)
        return F.when(F.col("old").isNotNull(), F.col(f"old.{column}")).otherwise(F.col(f"new.{column}"))

    added = changes.where("change != 'removed'").select(*[value(c).alias(c) for c in spec.columns])
    replace_keys(changes, added, lake.layer_of(spec.name), spec)
    return changes.select(*KEYS, "change", F.col("old.position").alias("old_position"), F.col("new.position").alias("new_position"),
                          F.col("old.points").alias("old_points"), F.col("new.points").alias("new_points"))
