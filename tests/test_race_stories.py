"""Battles, undercuts, timelines and rescored seasons, with results worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

from pitwall import entrypoints
from pitwall.plans import duels, seasons

from landing import lap, result, stop, write_landing

LAPS = "race_id long, driver_id long, lap int, milliseconds int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_battles_are_runs_of_close_laps(spark):
    # Gaps of driver 2 to driver 1 after each lap: 500, -200, 0, 1000, 1001, 900, 900; driver 3 has no time on lap 2.
    gaps = [500, -200, 0, 1000, 1001, 900, 900]
    second = [90_000 + b - a for a, b in zip([0, *gaps], gaps)]
    rows = [(1, 1, n, 90_000) for n in range(1, 8)] + [(1, 2, n, ms) for n, ms in enumerate(second, 1)]
    laps = spark.createDataFrame(rows + [(1, 3, n, None if n == 2 else 90_000) for n in range(1, 8)], LAPS)
    assert _rows(duels.close_battles(laps)) == [(1, 1, 2, 1, 4, 425.0, 2, 1)]
    assert [r[3:5] for r in _rows(duels.close_battles(laps, min_laps=2))] == [(1, 4), (6, 7)]
    assert [r[1:5] for r in _rows(duels.close_battles(laps, max_gap=0, min_laps=1))] == [(1, 2, 3, 3), (1, 3, 1, 1)]


def test_undercuts_compare_the_gaps_around_both_stops(spark):
    # Driver 2 follows 1 by 2 s, stops on lap 4 and is ahead once 1 has stopped on lap 6; driver 3 is 3.001 s behind.
    times = {1: {6: 115_000}, 2: {1: 92_000, 4: 112_000}, 3: {1: 93_001, 4: 112_000}}
    rows = [(1, d, n, slow.get(n, 90_000)) for d, slow in times.items() for n in range(1, 10)]
    laps = spark.createDataFrame(rows, LAPS)
    stops = lambda *of: spark.createDataFrame([(1, *s) for s in of], "race_id long, driver_id long, lap int")
    base = [(2, 4), (2, 4), (3, 4), (1, 6)]
    assert _rows(duels.undercuts(laps, stops(*base))) == [(1, 2, 1, 4, 6, 2000, -1000, True)]
    assert _rows(duels.undercuts(laps, stops(*base), max_gap=3001)) == [(1, 2, 1, 4, 6, 2000, -1000, True), (1, 3, 1, 4, 6, 3001, 1, False)]
    for other in [(2, 7), (1, 7), (1, 4), (2, 6)]:  # another stop between or right after
        assert not _rows(duels.undercuts(laps, stops((2, 4), (1, 6), other)))
    assert not _rows(duels.undercuts(laps, stops(*base), window=1)) and not _rows(duels.undercuts(laps, stops((2, 4), (1, 9))))


def test_undercuts_need_ids_and_unbroken_times(spark):
    def places(race=1, attacker=2, untimed=None):
        rows = [(race, d, n, None if (d, n) == untimed else 92_000 if (d, n) == (attacker, 1) else 90_000) for d in (1, attacker) for n in range(1, 10)]
        stops = [(race, attacker, 4), (race, 1, 6), (race, 1, None)]
        return _rows(duels.undercuts(spark.createDataFrame(rows, LAPS), spark.createDataFrame(stops, "race_id long, driver_id long, lap int")))

    assert places() == places(untimed=(1, 8)) == [(1, 2, 1, 4, 6, 2000, 2000, False)]
    assert not places(race=None) and not places(attacker=None) and not places(untimed=(1, 7)) and not places(untimed=(2, 5))


def test_timeline_tells_events_in_order(spark, scratch):
    at = lambda driver, number, ms, position: {**lap(1, driver, number, ms), "position": position}
    laps = [at(1, 1, 100, 1), at(2, 1, 100, 2), at(1, 2, 99, 2), at(2, 2, 101, 1), at(1, 4, None, None), at(2, 4, 99, 1), at(3, 4, 98, 1)]
    drop = "2024-01-01"
    results = [result(1, 1, 2, 1, 10, drop, laps=4), result(2, 1, 1, None, 0, drop, laps=2), result(3, 1, 3, 2, 8, drop, laps=4)]
    folder = write_landing(spark, scratch, lap_times=laps, pit_stops=[stop(1, 1, 2, 2), stop(1, 1, 1, 2)], results=results)
    assert _rows(entrypoints.race_timeline(spark, folder)) == [
        (1, 1, 1, "lead", 1, None), (1, 2, 1, "fastest", 1, 100), (1, 3, 1, "fastest", 2, 100), (1, 4, 2, "lead", 2, None),
        (1, 5, 2, "fastest", 1, 99), (1, 6, 2, "stop", 1, 20_000), (1, 7, 2, "stop", 1, 20_000), (1, 8, 2, "out", 1, None),
        (1, 9, 4, "fastest", 3, 98), (1, 10, 4, "win", 2, None)]


def test_titles_depend_on_the_points_system(spark):
    # Driver 1 wins once and retires once, driver 2 comes second twice; race 9 is in no calendar.
    rows = [(1, 1, 1, 10.0), (2, 1, None, 0.0), (1, 2, 2, 6.0), (2, 2, 2, 6.0), (2, 3, 11, 12.0), (9, 3, 1, 10.0)]
    results = spark.createDataFrame(rows, "race_id long, driver_id long, position int, points float")
    races = spark.createDataFrame([(i, 2020, dt.date(2020, 1, i)) for i in (1, 2)], "race_id long, race_year int, race_date date")
    found = _rows(seasons.rescored_titles(results, races, {"flat": [10, 9], "steep": [10, 5]}))
    assert found == [(2020, "flat", 1, 10.0, 2, 3), (2020, "flat", 2, 18.0, 1, 1), (2020, "flat", 3, 0.0, 3, 1),
                     (2020, "steep", 1, 10.0, 1, 3), (2020, "steep", 2, 10.0, 2, 1), (2020, "steep", 3, 0.0, 3, 1)]
