"""Iterative graph computations over race results, as Spark joins and aggregates.

Neither algorithm materialises driver pairs.  PageRank's edges ("b finished
ahead of a in a race") are summed per race with a window over finishing
positions; teammates are linked to one driver of their (team, season) group
instead of to each other.  Each iteration
is a DataFrame; its lineage is cut with ``checkpoint()`` (reliable, in the
session's checkpoint folder) so long loops do not grow the plan.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.components import connected_components
from pitwall.session import run_folder

# Iterations between lineage cuts in the iterative jobs.
CHECKPOINT_EVERY = 5


def _cut(df: DataFrame) -> DataFrame:
    """Materialises an iteration and cuts its lineage in the checkpoint folder."""
    return df.checkpoint(eager=True)


def driver_pagerank(results: DataFrame, damping: float = 0.85, tol: float = 1e-11) -> DataFrame:
    """PageRank over "who finished ahead of whom".

    Edge weight w(a, b) counts races where both are classified and b finished
    ahead of a.  A driver's out-weight W(a) is the number of (race, rival
    ahead) pairs, i.e. the sum over its races of how many finished ahead of it.
    What v receives in one race is the sum of PR(a)/W(a) over the drivers a
    classified behind v, a suffix sum over the race's finishing order.
    Drivers with W(a) = 0 spread their score evenly.
    """
    entries = results.where(F.col("position").isNotNull()).select("race_id", "driver_id", "position")
    ahead = F.rank().over(Window.partitionBy("race_id").orderBy("position")) - 1
    # Hash-partitioned by race once; the checkpoint keeps that partitioning, so
    # every round's per-race window runs without shuffling the entries again.
    entries = _cut(entries.repartition("race_id").withColumn("ahead", ahead))
    nodes = _cut(entries.groupBy("driver_id").agg(F.sum("ahead").cast("double").alias("out_w")))
    n = nodes.count()
    if n == 0:
        return nodes.select("driver_id", F.lit(None).cast("double").alias("score"))
    pr = _cut(nodes.select("driver_id", "out_w", F.lit(1.0 / n).alias("score")))
    by_race = Window.partitionBy("race_id")
    upto = Window.partitionBy("race_id").orderBy("position").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dangling = pr.where(F.col("out_w") == 0).agg(F.sum("score")).first()[0] or 0.0
    previous = None
    for i in count(1):  # each round shrinks the error by the damping factor
        share = F.when(F.col("out_w") > 0, F.col("score") / F.col("out_w")).otherwise(F.lit(0.0))
        e = entries.join(pr.select("driver_id", "out_w", "score"), on="driver_id").withColumn("c", share)
        received = e.select(
            "driver_id", (F.sum("c").over(by_race) - F.sum("c").over(upto)).alias("recv")
        ).groupBy("driver_id").agg(F.sum("recv").alias("recv"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = pr.join(received, on="driver_id", how="left").select(
            "driver_id", "out_w",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("recv"), F.lit(0.0))).alias("score"),
            F.col("score").alias("__old"),
        )
        # Materialise the iteration; cut the lineage in the checkpoint folder every few rounds.
        new = _cut(new) if i % CHECKPOINT_EVERY == 0 else new.persist()
        stats = new.agg(
            F.sum(F.abs(F.col("score") - F.col("__old"))).alias("delta"),
            F.sum(F.when(F.col("out_w") == 0, F.col("score")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        pr = new.drop("__old")
        dangling = stats.dangling or 0.0
        if stats.delta is not None and stats.delta < tol:
            break
    return pr.select("driver_id", "score")


def teammate_components(results: DataFrame, races: DataFrame) -> DataFrame:
    """Connected groups of drivers linked by sharing a team in a season.

    Every driver of a team and season is linked to its smallest driver id, which
    joins them as well as all pairs would.  ``races`` maps ``race_id`` to ``race_year``.
    """
    members = _cut(results.join(races.select("race_id", "race_year"), on="race_id").select(
        "driver_id", "constructor_id", "race_year"
    ).distinct())
    teams = members.groupBy("constructor_id", "race_year").agg(F.min("driver_id").alias("a"))
    links = members.join(teams, on=["constructor_id", "race_year"]).select("a", F.col("driver_id").alias("b"))
    groups = connected_components(links, run_folder(results.sparkSession, "teammates"))
    labels = members.select("driver_id").distinct().join(groups, F.col("driver_id") == F.col("node"), "left").select(
        "driver_id", F.coalesce("component", "driver_id").alias("label"))
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(size, on="label").select(
        "driver_id", F.col("label").alias("component_id"), "component_size"
    )
