"""Laps travel between tasks once, and repeated loads are compared without sending unchanged rows."""

from __future__ import annotations

import pytest
from landing import lap, write_landing

from pitwall import entrypoints
from pitwall.entrypoints import lakehouse
from pitwall.plans import quality, timeline
from pitwall.storage.tables import MergeKeyError


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_changed_rows_count_repeats_and_nulls(spark):
    rows = lambda *r: spark.createDataFrame(r, "a int, b int")
    before = rows((1, None), (1, None), (None, 1), (2, 2))
    count = lambda after: quality.changed_rows(before, after).first().n
    assert count(rows((None, 1), (1, None), (2, 2), (1, None))) == 0
    assert count(rows((1, None), (None, 1), (None, 1), (2, 2))) == 2
    assert count(rows((1, None), (1, None), (None, 1), (2, 3), (2, 3))) == 3


def test_a_conflict_in_an_early_drop_leaves_no_table(spark, scratch):
    rows = [lap(1, 1, 1, 90), lap(1, 1, 1, 91), lap(1, 1, 1, 95, "2024-01-08")]
    lake = lakehouse(spark, write_landing(spark, scratch, lap_times=rows), "conflict")
    with pytest.raises(MergeKeyError, match="2024-01-01"):
        lake.backfill("2024-01-08", ["lap_times", "pit_stops"])
    assert not any(lake.layer_of(n).exists(lake.specs[n]) for n in ("lap_times", "pit_stops"))


def test_stored_laps_are_dealt_out_once(spark, small_dir):
    lake = lakehouse(spark, small_dir, "dealt")
    rows, _ = lake.state().checked(lake.specs["lap_times"])
    assert exchanges(rows) == 1


def test_stored_laps_are_sorted_once_to_be_written(spark, small_dir):
    lake = lakehouse(spark, small_dir, "sorted")
    spec = lake.specs["lap_times"]
    rows, _ = lake.state().checked(spec)
    in_order = spec.conform(rows, partitioned=True).sortWithinPartitions(spec.partitioning.column)  # as a partitioned write has it
    assert in_order._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


@pytest.mark.parametrize("job", ["close_battles"])
def test_reports_deal_laps_out_once(spark, small_dir, job):
    assert exchanges(getattr(entrypoints, job)(spark, small_dir)) == 1


def test_undercuts_look_up_times_without_joins(spark, small_dir):
    places = entrypoints.undercuts(spark, small_dir)
    assert exchanges(places) == 4  # laps and stops by race, both by driver, then those near a stop by lap
    assert "Join" not in places._jdf.queryExecution().executedPlan().toString()


def test_timelines_send_and_sort_laps_once(spark, scratch):
    laps = entrypoints.current_state(spark, write_landing(spark, scratch, lap_times=[lap(1, 1, 1, 90)])).lap_times("milliseconds", "position", lap_by_lap=True)
    stops = spark.createDataFrame([], "race_id long, driver_id long, stop int, lap int, milliseconds int")
    results = spark.createDataFrame([], "race_id long, driver_id long, result_id long, position int, laps int")
    story = timeline.race_timeline(laps, stops, results)
    assert exchanges(story) == 2  # the laps, then the events to number them
    assert story._jdf.queryExecution().executedPlan().toString().count("Sort [") == 2
