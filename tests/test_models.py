"""Models evaluated on held-out seasons or on invented rows with a known answer."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pitwall.plans import models
from pitwall.plans.state import DropState
from pitwall.sources import LandingTables

RESULTS = ("race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, grid INT, position INT, "
           "position_order INT, laps INT")


def test_finish_model_beats_the_mean_on_later_seasons(spark, odd_dir):
    st = DropState(LandingTables(spark, odd_dir))
    out = models.finish_position(st.results(), st.qualifying(), st.race_facts())
    row = out.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("position_order")) ** 2)).alias("rmse"),
        F.stddev_pop("position_order").alias("sd"),
    ).first()
    assert out.count() > 0 and row.rmse < row.sd


def test_retirement_model_finds_a_planted_signal(spark):
    # Invented entries: team 2 and back-of-grid starts retire far more often.
    rng = random.Random(3)
    rows, races = [], []
    for race in range(400):
        races.append((race, 2000 + race // 40, race % 7))
        for slot in range(10):
            team = slot % 3
            p = 0.05 + (0.5 if team == 2 else 0.0) + 0.03 * slot
            out = rng.random() < p
            rows.append((race, slot, team, slot + 1, None if out else slot + 1, slot + 1, 50))
    results = spark.createDataFrame(rows, RESULTS)
    race_df = spark.createDataFrame(races, "race_id BIGINT, race_year INT, circuit_id BIGINT")
    scored = models.retirement_risk(results, race_df)
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="not_classified").evaluate(scored)
    assert auc > 0.7


def test_training_reads_its_input_once(spark):
    # Invented entries, counted each time a job reads them.
    rows = [(race, driver, driver % 3, driver, None if (race + driver) % 4 == 0 else driver, driver, 50) for race in range(40) for driver in range(1, 6)]
    races = spark.createDataFrame([(race, 2000 + race // 4, race % 5) for race in range(40)], "race_id BIGINT, race_year INT, circuit_id BIGINT")
    times = spark.createDataFrame([(1, 0, 1, 1, "1:20.1", None, None)], "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, q1 STRING, q2 STRING, q3 STRING")

    def counted(seen):
        def count(batches):
            for batch in batches:
                seen.add(len(batch))
                yield batch
        return spark.createDataFrame(rows, RESULTS).mapInPandas(count, RESULTS)

    for train in (models.retirement_risk, lambda results, races: models.finish_position(results, times, races)):
        seen = spark.sparkContext.accumulator(0)
        assert train(counted(seen), races).count() == 3 * 4 * 5 and seen.value == len(rows)


def test_strength_orders_drivers_and_teams(spark):
    # Invented races: in each, a fast car and a slow car per team; driver 1 beats 2 beats 3.
    rows = []
    for race in range(60):
        order = [(1, 10), (2, 10), (3, 11), (4, 11)] if race % 2 else [(1, 10), (3, 11), (2, 10), (4, 11)]
        for pos, (driver, team) in enumerate(order, start=1):
            rows.append((race, driver, team, pos, pos, pos, 50))
    s = {(r.entity, r.entity_id): r.strength for r in models.driver_strength(spark.createDataFrame(rows, RESULTS)).collect()}
    assert s[("driver", 1)] > s[("driver", 2)] and s[("driver", 3)] > s[("driver", 4)]
    assert s[("team", 10)] > s[("team", 11)]


def test_strategy_clusters_cover_every_entry_once(spark, odd_dir):
    st = DropState(LandingTables(spark, odd_dir))
    out = models.pit_strategy_clusters(st.pit_stops(), st.results(), st.race_facts())
    feats = models.strategy_features(st.pit_stops(), st.results(), st.race_facts())
    assert out.agg(F.sum("entries")).first()[0] == feats.count()
    shares = out.groupBy("circuit_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_fill_values_ignore_held_out_seasons_and_the_pit_lane_starts_last(spark):
    # Invented entries: nobody retires before the held-out season, where everybody does.
    rows = [(race, driver, driver, driver - 1, None if race == 4 else driver, driver, 50)
            for race in range(1, 5) for driver in (1, 2, 3)]
    races = spark.createDataFrame([(r, 2000 + r, r) for r in range(1, 5)], "race_id BIGINT, race_year INT, circuit_id BIGINT")
    feats = models.retirement_features(spark.createDataFrame(rows, RESULTS), races, test_seasons=1).collect()
    assert {r.circuit_prior_rate for r in feats} == {0.0}
    assert {(r.driver_id, r.start, r.pit_lane) for r in feats} == {(1, 3.0, 1.0), (2, 1.0, 0.0), (3, 2.0, 0.0)}


def test_longest_stint_counts_the_start_and_the_finish(spark):
    stops = spark.createDataFrame([(1, 1, 10), (1, 1, 40), (1, 2, 12)], "race_id BIGINT, driver_id BIGINT, lap INT")
    results = spark.createDataFrame([(1, 1, 1, 1, 1, 1, 50)], RESULTS)
    races = spark.createDataFrame([(1, 2000, 1)], "race_id BIGINT, race_year INT, circuit_id BIGINT")
    feats = models.strategy_features(stops, results, races).collect()
    assert {(r.driver_id, r.longest_stint) for r in feats} == {(1, 0.6), (2, 0.76)}
