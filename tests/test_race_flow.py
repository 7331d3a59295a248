"""Stints, slowed laps, features and revised standings, with results worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall import entrypoints

from landing import lap, race, result, stop, write_landing

D1, D2, D3 = "2023-01-01", "2024-02-01", "2024-03-01"
DAY = lambda n: dt.date(2022, 3, n)


def _rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


@pytest.fixture(scope="module")
def slowed(spark, tmp_path_factory):
    """Race 1: laps 4, 5, 7 and 9 are slow for everybody, lap 8 has no time, and driver 2 stops on lap 5 twice."""
    times = {n: 100 for n in range(1, 13)} | {4: 140, 5: 150, 7: 160, 8: None, 9: 160}
    laps = [lap(1, d, n, ms and ms + d) for d in (1, 2, 3) for n, ms in times.items()]
    laps += [lap(1, 3, 2, 900, "2024-02-01")]  # one slow driver does not slow the field
    stops = [stop(1, 2, 1, 5), stop(1, 2, 1, 5), stop(1, 2, 2, 5), stop(1, 1, 1, 9), stop(1, 3, 1, 6)]
    return write_landing(spark, str(tmp_path_factory.mktemp("slowed")), lap_times=laps, pit_stops=stops)


def test_a_lap_without_a_field_time_ends_a_period(spark, slowed):
    found = [(r.race_id, r.first_lap, r.last_lap, round(r.slowdown, 6), r.stops) for r in entrypoints.neutralised_periods(spark, slowed).collect()]
    assert sorted(found) == [(1, 4, 5, round(147 / 102, 6), 2), (1, 7, 7, round(162 / 102, 6), 0), (1, 9, 9, round(162 / 102, 6), 1)]


def test_stints_end_with_the_lap_of_a_stop(spark, slowed):
    found = {(r.driver_id, r.stint): r for r in entrypoints.stint_pace(spark, slowed).collect()}
    assert sorted(found) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2)]
    assert (found[2, 1].first_lap, found[2, 1].last_lap, found[2, 1].laps, found[2, 1].clean_laps) == (1, 5, 5, 3)
    assert (found[2, 2].laps, found[2, 2].clean_laps, found[2, 2].mean_ms, found[2, 2].fade_ms) == (7, 4, 102.0, 0.0)
    assert found[3, 1].clean_laps == 3 and found[1, 2].first_lap == 10


def test_pace_fades_by_the_slope_of_clean_laps(spark, scratch):
    folder = write_landing(spark, scratch, lap_times=[lap(1, 1, n, 1000 + 7 * n) for n in (1, 2, 4, 7)] + [lap(1, 2, 1, None), lap(2, 2, 1, 50)])
    found = {(r.race_id, r.driver_id): r for r in entrypoints.stint_pace(spark, folder).collect()}
    assert found[1, 1].fade_ms == pytest.approx(7) and found[1, 2].mean_ms is None and found[1, 2].laps == 1
    assert found[2, 2].fade_ms is None and found[2, 2].mean_ms == 50


def _season(spark, folder, third_place=3):
    """Two races on one day, then two more; driver 2 has two results in race 11."""
    races = [race(10, DAY(1), D1), race(11, DAY(1), D1), race(12, DAY(5), D1, circuit=2), race(13, DAY(9), D1)]
    results = [result(1, 10, 1, 1, 10, D1), result(2, 10, 2, 2, 8, D1), result(3, 11, 1, None, 0, D1), result(4, 11, 2, 1, 10, D1),
               result(9, 11, 2, 5, 2, D2), result(5, 12, 1, third_place, 6, D1), result(6, 13, 1, 2, 8, D1), result(7, 13, 2, 1, 10, D1, team=2),
               result(8, 99, 1, 1, 10, D1)]
    return write_landing(spark, folder, races=races, results=results)


def test_features_hold_earlier_races_only(spark, scratch):
    features = entrypoints.entry_features(spark, _season(spark, f"{scratch}/a"))
    found = {r.result_id: tuple(r)[7:] for r in features.collect()}
    # starts, recent_finish, recent_unclassified, circuit_starts, circuit_best, season_points, team_points
    assert found == {
        1: (0, None, 0, 0, None, 0, 0), 2: (0, None, 0, 0, None, 0, 0), 3: (1, 1.0, 0, 1, 1, 10, 18),
        4: (1, 2.0, 0, 1, 2, 8, 18), 9: (1, 2.0, 0, 1, 2, 8, 18), 5: (2, 10.5, 1, 0, None, 10, 30),
        6: (3, 8.0, 1, 2, 1, 16, 36), 7: (3, 8 / 3, 0, 3, 1, 20, 0)}
    changed = entrypoints.entry_features(spark, _season(spark, f"{scratch}/b", third_place=7))
    same = lambda df: _rows(df.where("race_id != 13").drop("position", "circuit_best", "recent_finish"))
    assert same(features) == same(changed)


def test_only_finished_seasons_are_revised(spark, scratch):
    races = [race(i, dt.date(2022, 3, i), d) for i in (1, 2) for d in (D1, D2, D3)] + [race(3, dt.date(2024, 1, 5), d) for d in (D2, D3)]
    results = [result(1, 1, 1, 1, 10, D1), result(2, 1, 2, 2, 8, D1), result(3, 1, 3, 3, 6, D1),
               result(2, 1, 2, 1, 12.5, D2), result(2, 1, 2, 1, 12.5, D2),  # a correction, sent twice
               result(4, 3, 1, 1, 10, D2), result(4, 3, 1, 2, 8, D3),  # the season of 2024 is not over
               result(5, 2, 4, 9, 0, D3), result(3, 1, 3, 3, 6, D3)]  # a late result, and one sent again unchanged
    found = _rows(entrypoints.standings_revisions(spark, write_landing(spark, scratch, races=races, results=results)))
    assert found == [(2022, 1, D2, 10.0, 10.0, 1, 1, 1, 2), (2022, 2, D2, 8.0, 12.5, 0, 1, 2, 1), (2022, 4, D3, None, 0.0, None, 0, None, 4)]
