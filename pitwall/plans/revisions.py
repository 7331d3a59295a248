"""How later drops changed the standings of seasons that were already over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import rank_within
from pitwall.plans.state import DropState
from pitwall.sources import DropSource

FIGURES = ("points", "wins", "rank")


def result_versions(source: DropSource) -> DataFrame:
    """Every stored version of each result with its season, the drop it came in and the one that replaced it.

    The drops are those of the race calendar; ``previous`` is the drop before.
    """
    state = DropState(source)
    dates = source.read("races").select("file_date").distinct()  # one row for each delivery
    drops = dates.withColumn("previous", F.lag("file_date").over(Window.orderBy("file_date")))
    versions = state.result_batches(["result_id", "race_id", "driver_id", "position", "points"]).join(drops, "file_date")
    later = F.lead("file_date").over(Window.partitionBy("result_id", "race_id").orderBy("file_date"))
    return versions.withColumn("replaced", later).join(state.race_facts().select("race_id", "race_year"), "race_id")


def standings_revisions(source: DropSource) -> DataFrame:
    """Per drop, the drivers whose points, wins or rank changed in a season final after the drop before.

    No drop is replayed: a result counts in the standings after every drop from
    its own to the one that replaced it.  Only drops that carry results of a
    finished season are compared, before and after.
    """
    versions = result_versions(source)
    moments = (versions.where(F.year(F.to_date("previous")) > F.col("race_year"))
               .groupBy("race_year").agg(F.collect_set(F.struct("file_date", "previous")).alias("moments")))
    # Each version meets the few drops that touched its season, once for the state before and once for the state after.
    sides = F.array(F.struct(F.lit("old").alias("side"), F.col("moment.previous").alias("at")),
                    F.struct(F.lit("new").alias("side"), F.col("moment.file_date").alias("at")))
    rows = (versions.join(moments, "race_year").withColumn("moment", F.explode("moments")).withColumn("state", F.explode(sides))
            .where((F.col("file_date") <= F.col("state.at")) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("state.at")))))
    # Decimal sums do not depend on the order of the rows.
    standings = rows.groupBy("race_year", F.col("moment.file_date").alias("drop"), F.col("state.side").alias("side"), "driver_id").agg(
        F.sum(F.col("points").cast("decimal(28,8)")).cast("double").alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    ranked = rank_within(standings, ["race_year", "drop", "side"], ["points", "wins"])
    both = ranked.groupBy("race_year", "driver_id", F.col("drop").alias("file_date")).agg(*[
        F.max(F.when(F.col("side") == side, F.struct(*FIGURES))).alias(side) for side in ("old", "new")])
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "race_year", "driver_id", "file_date", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in FIGURES for side in ("old", "new")])
