"""Learned models over race results, trained and evaluated with Spark MLlib.

Features are built with joins and aggregates (no per-row Python), training
runs on MLlib's distributed optimisers, and every model is evaluated on
seasons held out after the training seasons.

* :func:`retirement_risk` -- logistic regression for the chance an entry is
  not classified, from grid, team, circuit, season and the team's and
  circuit's retirement rate in earlier seasons.
* :func:`finish_position` -- linear regression of the finishing order on
  grid, gap to pole in qualifying and the driver's and team's form in the
  previous season.
* :func:`pit_strategy_clusters` -- k-means over each driver's race strategy
  (stop count, stint length and stop laps relative to race length).
* :func:`driver_strength` -- a Bradley-Terry paired comparison of drivers and
  teams, fitted as a logistic regression on neighbouring finishers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.laps import qualifying_times
from pitwall.session import run_folder


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows from a new working folder: training passes over them many times, and the joins behind them run once."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _split_seasons(df: DataFrame, test_seasons: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Adds ``split``: the last ``test_seasons`` seasons are held out for evaluation."""
    last = df.agg(F.max("race_year")).first()[0]
    tagged = df.withColumn(
        "split", F.when(F.col("race_year") > F.lit(last - test_seasons), "test").otherwise("train")
    )
    return tagged, tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")


def _training_mean(df: DataFrame, column: str, test_seasons: int) -> float | None:
    """The mean of a label over the training seasons, to fill in for entries without history."""
    return _split_seasons(df, test_seasons)[1].agg(F.avg(column)).first()[0]


def _with_start(rows: DataFrame) -> DataFrame:
    """Adds ``start``, the place on the grid, and ``pit_lane``.

    A start from the pit lane (grid 0 or none) is one place behind the last grid slot of the race.
    """
    pit_lane = F.coalesce("grid", F.lit(0)) <= 0
    last = F.coalesce(F.max("grid").over(Window.partitionBy("race_id")), F.lit(0))
    return rows.withColumns({
        "start": F.when(pit_lane, last + 1).otherwise(F.col("grid")).cast("double"), "pit_lane": pit_lane.cast("double"),
    })


def _prior_rate(df: DataFrame, key: str, flag: str, name: str) -> DataFrame:
    """Per (key, season), the rate of ``flag`` over the key's earlier seasons (NULL if none)."""
    per = df.groupBy(key, "race_year").agg(F.sum(flag).alias("__hits"), F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    return per.select(
        key, "race_year", (F.sum("__hits").over(w) / F.sum("__n").over(w)).alias(name)
    )


def retirement_features(results: DataFrame, races: DataFrame, test_seasons: int = 3) -> DataFrame:
    rows = _with_start(results).join(races.select("race_id", "race_year", "circuit_id"), on="race_id").select(
        "race_id", "driver_id", "constructor_id", "circuit_id", "race_year",
        "start", "pit_lane",
        F.col("position").isNull().cast("double").alias("not_classified"),
    )
    rows = _stored(rows, "retirement_entries")
    team = _prior_rate(rows, "constructor_id", "not_classified", "team_prior_rate")
    circuit = _prior_rate(rows, "circuit_id", "not_classified", "circuit_prior_rate")
    overall = _training_mean(rows, "not_classified", test_seasons)
    out = rows.join(team, on=["constructor_id", "race_year"], how="left").join(
        circuit, on=["circuit_id", "race_year"], how="left"
    ).withColumn("__base", F.lit(overall))
    return out.select(
        "race_id", "driver_id", "constructor_id", "circuit_id", "race_year", "not_classified",
        "start", "pit_lane",
        F.coalesce("team_prior_rate", "__base").alias("team_prior_rate"),
        F.coalesce("circuit_prior_rate", "__base").alias("circuit_prior_rate"),
    )


def retirement_risk(results: DataFrame, races: DataFrame, test_seasons: int = 3) -> DataFrame:
    """Held-out entries with their label and predicted risk of not being classified."""
    features = _stored(retirement_features(results, races, test_seasons), "retirement_features")
    rows, train, test = _split_seasons(features, test_seasons)
    stages = [
        StringIndexer(inputCols=["constructor_id", "circuit_id"], outputCols=["team_ix", "circuit_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["team_ix", "circuit_ix"], outputCols=["team_vec", "circuit_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["start", "pit_lane", "race_year", "team_prior_rate", "circuit_prior_rate",
                                   "team_vec", "circuit_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False),
        LogisticRegression(featuresCol="features", labelCol="not_classified", regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train.withColumn("race_year", F.col("race_year").cast("double")))
    scored = model.transform(test.withColumn("race_year", F.col("race_year").cast("double")))
    return scored.select(
        "race_id", "driver_id", F.col("race_year").cast("int").alias("race_year"),
        "not_classified", vector_to_array("probability")[1].alias("risk"),
    )


def finish_features(results: DataFrame, qualifying: DataFrame, races: DataFrame,
                    test_seasons: int = 3) -> DataFrame:
    rows = _with_start(results).join(races.select("race_id", "race_year"), on="race_id").select(
        "race_id", "driver_id", "constructor_id", "race_year", "grid", "start", "pit_lane",
        F.col("position_order").cast("double").alias("position_order"),
    )
    rows = _stored(rows, "finish_entries")
    gap = qualifying_times(qualifying).groupBy("race_id", "driver_id").agg(F.min("gap_ms").alias("gap_ms"))

    def form(key: str, name: str) -> DataFrame:
        per = rows.groupBy(key, "race_year").agg(F.avg("position_order").alias(name))
        return per.select(key, (F.col("race_year") + 1).alias("race_year"), name)

    mean_order = _training_mean(rows, "position_order", test_seasons)
    out = (
        rows.join(gap, on=["race_id", "driver_id"], how="left")
        .join(form("driver_id", "driver_form"), on=["driver_id", "race_year"], how="left")
        .join(form("constructor_id", "team_form"), on=["constructor_id", "race_year"], how="left")
        .withColumn("__base", F.lit(mean_order))
    )
    return out.select(
        "race_id", "driver_id", "race_year", "position_order",
        F.coalesce(F.col("grid").cast("double"), F.lit(0.0)).alias("grid"), "start", "pit_lane",
        F.col("gap_ms").isNull().cast("double").alias("no_time"),
        F.coalesce(F.col("gap_ms").cast("double") / 1000.0, F.lit(0.0)).alias("gap_s"),
        F.coalesce("driver_form", "__base").alias("driver_form"),
        F.coalesce("team_form", "__base").alias("team_form"),
    )


def finish_position(results: DataFrame, qualifying: DataFrame, races: DataFrame,
                    test_seasons: int = 3) -> DataFrame:
    """Held-out entries with their finishing order and the model's prediction."""
    features = _stored(finish_features(results, qualifying, races, test_seasons), "finish_features")
    rows, train, test = _split_seasons(features, test_seasons)
    assembler = VectorAssembler(inputCols=["start", "pit_lane", "no_time", "gap_s", "driver_form", "team_form"],
                                outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="position_order", regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    return model.transform(test).select(
        "race_id", "driver_id", "race_year", "position_order", "grid",
        F.col("prediction").alias("predicted"),
    )


def strategy_features(stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per (race, driver) with stops: strategy shape relative to race length."""
    length = results.groupBy("race_id").agg(F.max("laps").alias("race_laps"))
    before = F.lag("lap", 1, 0).over(Window.partitionBy("race_id", "driver_id").orderBy("lap"))
    per = stops.withColumn("stint", F.col("lap") - before).groupBy("race_id", "driver_id").agg(
        F.max("stint").alias("longest"), F.count(F.lit(1)).alias("stops"), F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap")
    )
    rows = per.join(length, on="race_id").join(races.select("race_id", "circuit_id"), on="race_id").where(
        F.col("race_laps") > 0
    )
    return rows.select(
        "race_id", "driver_id", "circuit_id", F.col("stops").cast("double").alias("stops"),
        (F.greatest("longest", F.col("race_laps") - F.col("last_lap")) / F.col("race_laps")).alias("longest_stint"),
        (F.col("first_lap") / F.col("race_laps")).alias("first_stop"),
        (F.col("last_lap") / F.col("race_laps")).alias("last_stop"),
    )


def pit_strategy_clusters(stops: DataFrame, results: DataFrame, races: DataFrame, k: int = 4,
                          seed: int = 7) -> DataFrame:
    """Common strategies per circuit: for each (circuit, cluster), its entries and mean shape."""
    rows = strategy_features(stops, results, races)
    stages = [
        VectorAssembler(inputCols=["stops", "longest_stint", "first_stop", "last_stop"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]
    assigned = Pipeline(stages=stages).fit(rows).transform(rows)
    per = assigned.groupBy("circuit_id", "cluster").agg(
        F.count(F.lit(1)).alias("entries"), F.avg("stops").alias("avg_stops"),
        F.avg("first_stop").alias("avg_first_stop"), F.avg("last_stop").alias("avg_last_stop"),
    )
    total = F.sum("entries").over(Window.partitionBy("circuit_id"))
    return per.withColumn("share", F.col("entries") / total)


def neighbour_pairs(results: DataFrame) -> DataFrame:
    """Each classified finisher paired with the one right behind: n-1 pairs per race."""
    classified = results.where(F.col("position").isNotNull())
    w = Window.partitionBy("race_id").orderBy("position", "driver_id")
    nxt = classified.select(
        "race_id", "driver_id", "constructor_id", "position",
        F.lead("driver_id").over(w).alias("b_driver"), F.lead("constructor_id").over(w).alias("b_team"),
        F.lead("position").over(w).alias("b_position"),
    )
    return nxt.where(F.col("b_driver").isNotNull() & (F.col("b_position") > F.col("position"))).select(
        F.col("driver_id").alias("a_driver"), F.col("constructor_id").alias("a_team"), "b_driver", "b_team"
    )


def driver_strength(results: DataFrame, reg: float = 0.01) -> DataFrame:
    """Bradley-Terry strengths of drivers and teams from finishing orders.

    P(a finishes ahead of b) = sigmoid(d_a - d_b + t_a - t_b).  Every pair of
    neighbouring finishers is one comparison, entered in both orientations, so
    the L2-regularised fit is symmetric and each entity's strength is half the
    difference of its "ahead" and "behind" coefficients.  Returns
    (entity, entity_id, strength).
    """
    pairs = neighbour_pairs(results)
    fwd = pairs.withColumn("label", F.lit(1.0))
    rev = pairs.select(
        F.col("b_driver").alias("a_driver"), F.col("b_team").alias("a_team"),
        F.col("a_driver").alias("b_driver"), F.col("a_team").alias("b_team"), F.lit(0.0).alias("label"),
    )
    data = fwd.unionByName(rev)
    drivers = data.select(F.col("a_driver").alias("id")).distinct()
    teams = data.select(F.col("a_team").alias("id")).distinct()
    # Distinct ids of one entity type: one row per driver or team, so a single ordered task is fine.
    d_ix = drivers.select("id", (F.dense_rank().over(Window.orderBy("id")) - 1).cast("double").alias("ix"))
    t_ix = teams.select("id", (F.dense_rank().over(Window.orderBy("id")) - 1).cast("double").alias("ix"))
    data = (
        data.join(d_ix.withColumnRenamed("id", "a_driver").withColumnRenamed("ix", "ad"), on="a_driver")
        .join(d_ix.withColumnRenamed("id", "b_driver").withColumnRenamed("ix", "bd"), on="b_driver")
        .join(t_ix.withColumnRenamed("id", "a_team").withColumnRenamed("ix", "at"), on="a_team")
        .join(t_ix.withColumnRenamed("id", "b_team").withColumnRenamed("ix", "bt"), on="b_team")
    )
    enc = OneHotEncoder(inputCols=["ad", "bd", "at", "bt"], outputCols=["adv", "bdv", "atv", "btv"],
                        dropLast=False)
    asm = VectorAssembler(inputCols=["adv", "bdv", "atv", "btv"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", fitIntercept=False, regParam=reg,
                            standardization=False)
    model = Pipeline(stages=[enc, asm, lr]).fit(data)
    coef = model.stages[-1].coefficients.toArray().tolist()
    n_d = d_ix.count()
    n_t = t_ix.count()
    spark = results.sparkSession
    weights = spark.createDataFrame([(i, c) for i, c in enumerate(coef)], "pos INT, w DOUBLE")

    def strengths(ix: DataFrame, offset: int, size: int, label: str) -> DataFrame:
        ahead = weights.where((F.col("pos") >= offset) & (F.col("pos") < offset + size)).select(
            (F.col("pos") - offset).cast("double").alias("ix"), F.col("w").alias("wa"))
        behind = weights.where((F.col("pos") >= offset + size) & (F.col("pos") < offset + 2 * size)).select(
            (F.col("pos") - offset - size).cast("double").alias("ix"), F.col("w").alias("wb"))
        return ix.join(ahead, on="ix").join(behind, on="ix").select(
            F.lit(label).alias("entity"), F.col("id").alias("entity_id"),
            ((F.col("wa") - F.col("wb")) / 2).alias("strength"),
        )

    return strengths(d_ix, 0, n_d, "driver").unionByName(strengths(t_ix, 2 * n_d, n_t, "team"))
