"""Season, career and circuit summaries over the current results.

``results`` is the current processed results table; ``races`` maps each race
to the values of its latest listing (``race_id``, ``race_year``,
``race_date``, ``circuit_id``).  Functions that need a season inner-join the
two, so results of races never listed drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import conditional_count, rank_global, rank_within, top_k_with_ties

def _pos():
    return F.col("position")


def _with_races(results: DataFrame, races: DataFrame, how: str = "inner") -> DataFrame:
    return results.join(races, on="race_id", how=how)


def race_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every classified winner with the race's season, date and circuit (NULL if unlisted)."""
    wins = results.where(_pos() == 1)
    return _with_races(wins, races, "left").select(
        "race_id", "race_year", "race_date", "circuit_id", "driver_id", "constructor_id", "points"
    )


def driver_career(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_races(results, races.select("race_id", "race_year"), "left")
    return rows.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        conditional_count(_pos() == 1).alias("wins"),
        conditional_count(_pos().between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.min("position").alias("best_finish"),
        conditional_count(_pos().isNull()).alias("not_classified"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )


def constructor_career(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_races(results, races.select("race_id", "race_year"), "left")
    return rows.groupBy("constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        conditional_count(_pos() == 1).alias("wins"),
        conditional_count(_pos().between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.countDistinct("driver_id").alias("drivers"),
        F.countDistinct("race_year").alias("seasons"),
    )


def season_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_races(results, races.select("race_id", "race_year"))
    return rows.groupBy("race_year").agg(
        F.countDistinct("race_id").alias("races"),
        F.countDistinct("driver_id").alias("drivers"),
        F.countDistinct("constructor_id").alias("constructors"),
        F.countDistinct(F.when(_pos() == 1, F.col("driver_id"))).alias("winners"),
        F.sum(F.col("points").cast("double")).alias("points"),
    )


def points_rollup(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Points by season and driver nationality, with season subtotals and a grand total.

    ``drivers`` maps ``driver_id`` to the ``nationality`` of its latest listing.
    ``level`` is 0 for (season, nationality), 1 for a season, 2 for the total.
    """
    rows = _with_races(results, races.select("race_id", "race_year")).join(
        drivers.select("driver_id", "nationality"), on="driver_id", how="left"
    )
    agg = rows.rollup("race_year", "nationality").agg(
        F.sum(F.col("points").cast("double")).alias("points"),
        F.count(F.lit(1)).alias("results"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2)
    return agg.select("race_year", "nationality", level.cast("int").alias("level"), "points", "results")


def standings_by_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's running points and wins after every race of a season.

    Races order by (date, race_id); the frame ends with the current race
    (its peers included), so a driver with two results in one race gets the
    same running total on both.
    """
    rows = _with_races(results, races.select("race_id", "race_year", "race_date")).where(
        F.col("race_date").isNotNull()
    )
    w = Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.select(
        "race_year", "race_id", "driver_id",
        F.sum(F.col("points").cast("double")).over(w).alias("points_to_date"),
        F.count(F.when(_pos() == 1, 1)).over(w).alias("wins_to_date"),
    )


def season_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver, running points after each of the driver's races, in race order.

    One array per (season, driver) for trend charts; an array holds one entry
    per race the driver took part in that season, so its size is bounded by a
    season's length.
    """
    sbr = standings_by_round(results, races).join(races.select("race_id", "race_date"), on="race_id")
    per_race = sbr.groupBy("race_year", "driver_id", "race_date", "race_id").agg(
        F.max("points_to_date").alias("points_to_date")
    )
    steps = F.sort_array(F.collect_list(F.struct("race_date", "race_id", "points_to_date")))
    return per_race.groupBy("race_year", "driver_id").agg(steps.alias("__steps")).select(
        "race_year", "driver_id", F.transform("__steps", lambda s: s["points_to_date"]).alias("points"),
        F.size("__steps").cast("long").alias("races"),
    )


def leader_changes(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: races, lead changes and the leader after the last race.

    The leader after a race is the best (points, wins, lowest driver id) over
    every driver's running totals.  A total holds from its race up to the
    driver's next one.  Such a span is made of at most two aligned blocks of
    races of each power of two; a block keeps the best total that spans it, and
    a race takes the best of the blocks it lies in.  Totals may fall, as points
    can be taken away, and rows grow with the logarithm of a season's length.
    """
    key = F.struct("points_to_date", "wins_to_date", (-F.col("driver_id")).alias("neg_id"))
    totals = standings_by_round(results, races).groupBy("race_year", "race_id", "driver_id").agg(F.max(key).alias("best"))
    season = Window.partitionBy("race_year")
    places = totals.select("race_year", "race_id").distinct().join(races.select("race_id", "race_date"), on="race_id").select(
        "race_year", "race_id", F.row_number().over(season.orderBy("race_date", "race_id")).alias("place"),
        F.count(F.lit(1)).over(season).alias("races"),
    )
    following = F.lead("place").over(Window.partitionBy("race_year", "driver_id").orderBy("place"))
    spans = totals.join(places, on=["race_year", "race_id"]).withColumn("end", F.coalesce(following, F.col("races") + 1))
    widths = F.expr("explode(transform(sequence(0, cast(log2(races + 1) as int)), k -> shiftleft(1L, k)))")
    blocks = spans.withColumn("width", widths).selectExpr(
        "race_year", "best", "width", "(place + width - 1) div width as low", "end div width as high"
    ).where("low < high").withColumn(
        "block", F.expr("explode(array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null)))")
    ).groupBy("race_year", "width", "block").agg(F.max("best").alias("best"))
    led = places.withColumn("width", widths).withColumn("block", F.expr("place div width")).join(
        blocks, on=["race_year", "width", "block"]
    ).groupBy("race_year", "place").agg(F.max("best").alias("lead"))
    led = led.withColumn("__before", F.lag("lead.neg_id").over(season.orderBy("place")))
    out = led.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("races"),
        conditional_count(F.col("lead.neg_id") != F.col("__before")).alias("leader_changes"),
        F.max_by("lead", "place").alias("__final"),
    )
    return out.select(
        "race_year", "races", "leader_changes",
        (-F.col("__final.neg_id")).alias("final_leader"),
        F.col("__final.points_to_date").alias("final_points"),
    )


def grid_gains(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_races(results, races.select("race_id", "race_year")).where(
        (F.col("grid") > 0) & _pos().isNotNull()
    )
    return rows.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("counted"),
        F.sum((F.col("grid") - _pos()).cast("long")).alias("total_gain"),
    ).withColumn("avg_gain", F.col("total_gain") / F.col("counted"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Finishing duels between cars of one team in one race, per season and driver pair.

    The pairs are the output itself; the self join is an equi-join on
    (race, team), whose groups hold the cars one team entered in one race.
    """
    classified = _with_races(results, races.select("race_id", "race_year")).where(_pos().isNotNull())
    a = classified.select("race_year", "race_id", "constructor_id",
                          F.col("driver_id").alias("driver_a"), F.col("position").alias("pos_a"))
    b = classified.select("race_id", "constructor_id",
                          F.col("driver_id").alias("driver_b"), F.col("position").alias("pos_b"))
    duels = a.join(b, on=["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    out = duels.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        conditional_count(F.col("pos_a") < F.col("pos_b")).alias("a_ahead"),
    )
    return out.withColumn("b_ahead", F.col("races") - F.col("a_ahead"))


def youngest_winners(results: DataFrame, races: DataFrame, drivers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` youngest winners by age in days on race day, ties at ``k`` included.

    ``drivers`` maps ``driver_id`` to the ``dob`` of its latest listing.
    """
    wins = results.where(_pos() == 1).join(races.select("race_id", "race_date"), on="race_id").join(
        drivers.select("driver_id", "dob"), on="driver_id"
    ).where(F.col("race_date").isNotNull() & F.col("dob").isNotNull())
    aged = wins.select(
        "race_id", "driver_id", "race_date", "dob",
        F.datediff("race_date", "dob").alias("age_days"),
    )
    ranked = rank_global(aged.withColumn("youth", -F.col("age_days")), ["youth"], "age_rank").drop("youth")
    return top_k_with_ties(ranked, "age_rank", k)


def circuit_summary(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races held with results, seasons, distinct winners and latest name and country.

    ``circuits`` maps ``circuit_id`` to the name and country of its latest listing.
    """
    rows = _with_races(results, races.select("race_id", "race_year", "circuit_id"))
    agg = rows.groupBy("circuit_id").agg(
        F.countDistinct("race_id").alias("races"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.countDistinct(F.when(_pos() == 1, F.col("driver_id"))).alias("winners"),
    )
    return agg.join(circuits.select("circuit_id", "name", "country"), on="circuit_id", how="left").select(
        "circuit_id", "name", "country", "races", "first_season", "last_season", "winners"
    )


# Points for positions 1, 2 and so on.
POINTS_SYSTEMS = {
    "score": [10, 9, 8, 7, 6, 5, 4, 3, 2, 1],
    "top_ten": [25, 18, 15, 12, 10, 8, 6, 4, 2, 1],
    "top_six": [9, 6, 4, 3, 2, 1],
}


def rescored_titles(results: DataFrame, races: DataFrame, systems: dict[str, list[float]] = POINTS_SYSTEMS) -> DataFrame:
    """Every season's standings under each points system, beside the rank by the points awarded at the time.

    Positions that a system does not list, and unclassified results, score 0.
    Equal points are separated by wins; drivers equal in both share a rank.
    """
    rows = _with_races(results, races.select("race_id", "race_year"))
    worth = lambda points: F.coalesce(F.get(F.array(*[F.lit(float(p)) for p in points]), _pos() - 1), F.lit(0.0))
    totals = rows.groupBy("race_year", "driver_id").agg(
        conditional_count(_pos() == 1).alias("wins"), F.sum(F.col("points").cast("double")).alias("delivered"),
        F.array(*[F.struct(F.lit(name).alias("system"), F.sum(worth(points)).alias("points")) for name, points in systems.items()]).alias("scored"))
    ranked = rank_within(totals, ["race_year"], ["delivered", "wins"], "delivered_rank")
    each = ranked.select("race_year", "driver_id", "wins", "delivered_rank", F.inline("scored"))
    return rank_within(each, ["race_year", "system"], ["points", "wins"]).select(
        "race_year", "system", "driver_id", "points", "rank", "delivered_rank")
