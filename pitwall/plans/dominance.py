"""Dominance analysis over the scored top-ten finishes.

All queries read ``calculated_race_results`` and return their grouping keys
plus ``total_races`` (rows), ``total_points`` (sum of the position score) and
``avg_points`` (mean score, rounded half away from zero to two decimals).
Names act as identity: a NULL name is one group and namesakes merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import round_mean
from pitwall.operators import filter_year_range, join_semi, rank_global, top_k_with_ties

SCORE = "calculated_points"


def _figures(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(SCORE).cast("long").alias("total_points"),
        F.count(SCORE).alias("__scored"),
        F.avg(SCORE).alias("__mean"),
    )
    return agg.withColumn("avg_points", round_mean("total_points", "__scored"))


def dominant(df: DataFrame, key: str, min_races: int, first: int | None = None,
             last: int | None = None) -> DataFrame:
    """Entities with at least ``min_races`` rows (in the season range when given), best mean first."""
    if first is not None and last is not None:
        df = filter_year_range(df, first, last)
    figs = _figures(df, [key]).where(F.col("total_races") >= F.lit(min_races))
    return figs.select(key, "total_races", "total_points", "avg_points").orderBy(
        F.col("avg_points").desc_nulls_last()
    )


def dominant_drivers(df: DataFrame, min_races: int = 50) -> DataFrame:
    return dominant(df, "driver_name", min_races)


def dominant_drivers_era(df: DataFrame, first: int = 2011, last: int = 2020, min_races: int = 50) -> DataFrame:
    return dominant(df, "driver_name", min_races, first, last)


def dominant_teams(df: DataFrame, min_races: int = 101) -> DataFrame:
    """Teams with more than one hundred scored finishes (``min_races`` 101)."""
    return dominant(df, "team_name", min_races)


def dominant_teams_era(df: DataFrame, first: int = 2011, last: int = 2020, min_races: int = 101) -> DataFrame:
    return dominant(df, "team_name", min_races, first, last)


def ranked(df: DataFrame, key: str, rank_name: str, min_races: int) -> DataFrame:
    """Dominant entities with a global rank by their exact (unrounded) mean.

    The rank runs after aggregation and the threshold, over the distinct means.
    """
    figs = _figures(df, [key]).where(F.col("total_races") >= F.lit(min_races))
    out = rank_global(figs, ["__mean"], rank_name)
    return out.select(key, "total_races", "total_points", "avg_points", rank_name).orderBy(
        F.col("avg_points").desc_nulls_last(), F.col(key)
    )


def ranked_drivers(df: DataFrame, min_races: int = 50) -> DataFrame:
    return ranked(df, "driver_name", "driver_rank", min_races)


def ranked_teams(df: DataFrame, min_races: int = 100) -> DataFrame:
    return ranked(df, "team_name", "team_rank", min_races)


def top_by_year(df: DataFrame, key: str, rank_name: str, k: int, min_races: int) -> DataFrame:
    """Season figures of the entities ranked up to ``k`` (ties at k included)."""
    chosen = top_k_with_ties(ranked(df, key, rank_name, min_races), rank_name, k)
    chosen = chosen.where(F.col(key).isNotNull()).select(key)
    rows = join_semi(df, chosen, key)
    figs = _figures(rows, ["race_year", key])
    return figs.select("race_year", key, "total_races", "total_points", "avg_points").orderBy(
        F.col("race_year").asc(), F.col("avg_points").desc_nulls_last()
    )


def top_drivers_by_year(df: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    return top_by_year(df, "driver_name", "driver_rank", k, min_races)


def top_teams_by_year(df: DataFrame, k: int = 10, min_races: int = 100) -> DataFrame:
    return top_by_year(df, "team_name", "team_rank", k, min_races)
