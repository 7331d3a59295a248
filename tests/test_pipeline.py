"""The incremental load against the set-based fold, and the load's rules on invented drops."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.plans import model, quality
from pitwall.plans.pipeline import Lakehouse
from pitwall.plans.state import DropState
from pitwall.sources import LandingTables

AUDIT = set(model.AUDIT_COLUMNS)


def _rows(df):
    cols = [c for c in df.columns if c not in AUDIT]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_sequential_drops_equal_the_fold(spark, odd_dir, scratch):
    lake = Lakehouse(spark, scratch, LandingTables(spark, odd_dir))
    dates = lake.drop_dates()
    lake.backfill(dates[-4])
    for d in dates[-3:]:
        lake.process_drop(d)
    state = DropState(lake.source)
    for name in model.ALL_TABLES:
        assert _rows(lake.table(name)) == _rows(state.table(name)), name
    assert lake.finished_drops() == dates


# Invented drops: every name, id and value below is made up for the test.
RACES = "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, url STRING, file_date STRING"
CIRCUITS = "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, lat DOUBLE, lng DOUBLE, alt INT, url STRING, file_date STRING"
DRIVERS = "driverId BIGINT, driverRef STRING, number INT, code STRING, name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING, file_date STRING"
TEAMS = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING, file_date STRING"
RESULTS = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
           "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
           "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed STRING, "
           "statusId INT, file_date STRING")
D1, D2 = "2024-01-01", "2024-02-01"


def _result(rid, race, drv, team, pos, pts, fd):
    return (rid, race, drv, team, None, 1, pos, str(pos) if pos else "R", pos or 9, pts, 50, "\\N", None,
            None, 0, "\\N", "\\N", 1, fd)


def _invented_landing(spark, root, null_surname=False):
    def snap(d):
        races = [(1, 2023, 1, 1, "Opening", dt.date(2023, 3, 1), "14:00:00", "u", d),
                 (2, 2023, 2, 1, "Second", dt.date(2023, 4, 1), "\\N", "u", d)]
        circuits = [(1, "c", "Track", "Town", "Land", 0.0, 0.0, 1, "u", d)]
        drivers = [(10, "a", 1, "AAA", ("Ann", "Alpha"), dt.date(2000, 1, 1), "X", "u", d),
                   (11, "b", 2, "BBB", ("Ben", None if null_surname else "Beta"), dt.date(2001, 1, 1), "Y", "u", d)]
        teams = [(100, "t1", "Team One", "X", "u", d), (101, "t2", "Team Two", "Y", "u", d)]
        return races, circuits, drivers, teams

    r1, c1, d1, t1 = snap(D1)
    r2, c2, d2, t2 = snap(D2)
    results = [
        _result(1, 1, 10, 100, 1, 25.0, D1), _result(2, 1, 11, 101, 2, 18.0, D1),
        _result(3, 1, 11, 101, 2, 18.0, D1),          # second result id for race 1, driver 11
        _result(1, 1, 10, 100, 1, 25.0, D1),          # exact repeat
        _result(4, 1, 99, 100, 3, 15.0, D1),          # driver unknown to the drop's snapshot
        _result(5, 2, 10, 101, 1, 25.0, D2),          # driver 10 changes team mid-season
        _result(2, 1, 11, 101, None, 0.0, D2),        # correction: disqualified
    ]
    tables = {"races": (r1 + r2, RACES), "circuits": (c1 + c2, CIRCUITS), "drivers": (d1 + d2, DRIVERS),
              "constructors": (t1 + t2, TEAMS), "results": (results, RESULTS)}
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{root}/{name}.parquet")
    empty = {"pit_stops": "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, milliseconds INT, file_date STRING",
             "lap_times": "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT, file_date STRING",
             "qualifying": "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, position INT, q1 STRING, q2 STRING, q3 STRING, file_date STRING"}
    for name, ddl in empty.items():
        spark.createDataFrame([], ddl).write.parquet(f"{root}/{name}.parquet")
    return LandingTables(spark, root)


@pytest.fixture()
def invented(spark, scratch):
    lake = Lakehouse(spark, f"{scratch}/lake", _invented_landing(spark, f"{scratch}/landing"))
    for d in (D1, D2):
        lake.process_drop(d)
    return lake


def test_results_keep_lowest_result_id_and_later_corrections(invented):
    rows = {(r.result_id, r.race_id): r for r in invented.table("results").collect()}
    assert set(rows) == {(1, 1), (2, 1), (4, 1), (5, 2)}
    assert rows[(2, 1)].position is None and rows[(2, 1)].file_date == D2


def test_scored_finish_is_inserted_with_its_score_and_kept_after_disqualification(invented):
    rows = {(r.driver_id, r.race_id): r for r in invented.table("calculated_race_results").collect()}
    assert rows[(10, 1)].calculated_points == 10
    assert rows[(11, 1)].calculated_points == 9 and rows[(11, 1)].position == 2
    assert (99, 1) not in rows


@pytest.mark.parametrize("name", ["results", "race_results", "calculated_race_results"])
def test_picking_the_latest_and_storing_share_a_shuffle(spark, scratch, name):
    lake = Lakehouse(spark, f"{scratch}/lake", _invented_landing(spark, f"{scratch}/landing", null_surname=True))
    spec, pick = lake.specs[name], getattr(lake.state(), name)
    dealt, plain = spec.conform(pick(spec.partitioning), partitioned=True), spec.conform(pick())
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles(dealt) < shuffles(plain.repartition(spec.partitioning.column))
    assert _rows(dealt) == _rows(plain)


def test_team_change_gives_a_standings_row_per_team(invented):
    rows = [(r.driver_name, r.team, r.total_points, r.wins, r.rank)
            for r in invented.table("driver_standings").collect() if r.driver_name == "Ann Alpha"]
    assert sorted(rows) == [("Ann Alpha", "Team One", 25.0, 1, 1), ("Ann Alpha", "Team Two", 25.0, 1, 1)]


def test_race_results_drop_results_with_unknown_dimensions(invented):
    names = {(r.race_id, r.driver_name) for r in invented.table("race_results").collect()}
    assert names == {(1, "Ann Alpha"), (1, "Ben Beta"), (2, "Ann Alpha")}
    ts = {r.race_id: r.race_date for r in invented.table("race_results").collect()}
    assert ts[1] == dt.datetime(2023, 3, 1, 14, 0) and ts[2] is None


def test_replay_changes_nothing_without_null_names(invented):
    changed = {r.table_name: r.changed_rows for r in invented.replay(D2).collect()}
    assert set(changed) == set(model.ALL_TABLES) and not any(changed.values())


def test_replay_compares_only_the_partitions_it_writes(spark, scratch, monkeypatch):
    source = _invented_landing(spark, f"{scratch}/landing", null_surname=True)
    lake = Lakehouse(spark, f"{scratch}/lake", source, race_bucket_width=1)
    for d in (D1, D2):
        lake.process_drop(d)
    scored, count = [], quality.changed_rows

    def seen(before, after):
        if "calculated_points" in before.columns:
            scored.extend(r.race_id for r in before.collect())
        return count(before, after)

    monkeypatch.setattr(quality, "changed_rows", seen)
    changed = {r.table_name: r.changed_rows for r in lake.replay(D2).collect()}
    # The row without a driver name matches nothing and is added again.
    assert changed == dict.fromkeys(model.ALL_TABLES, 0) | {"race_results": 1}
    # The last drop scores a finish in race 2 only; those stored for race 1 stay in place.
    assert scored == [2]


def test_resume_after_a_stop_inside_a_drop_equals_an_uninterrupted_run(spark, odd_dir, scratch):
    source = LandingTables(spark, odd_dir)
    whole = Lakehouse(spark, f"{scratch}/whole", source)
    dates = whole.drop_dates()
    whole.backfill(dates[-3])
    for d in dates[-2:]:
        whole.process_drop(d)
    stopped = Lakehouse(spark, f"{scratch}/stopped", source)
    stopped.backfill(dates[-3])
    for name in model.PROCESSED_TABLES:
        getattr(stopped, f"ingest_{name}")(dates[-2])
    stopped.refresh_race_results(dates[-2])
    stopped.resume()
    for name in model.ALL_TABLES:
        assert _rows(stopped.table(name)) == _rows(whole.table(name)), name
    assert stopped.finished_drops() == dates


def test_upsert_reads_only_the_touched_partitions(spark, scratch):
    from pitwall.storage import Layer
    from pitwall.storage.tables import _touched

    spec = model.table_specs(10)["lap_times"]
    layer = Layer(spark, scratch, "t")
    ddl = "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT, ingestion_date TIMESTAMP"
    rows = [(r, 1, 1, 1, "1:00.000", 60000, None) for r in range(0, 100, 7)]
    from pitwall.storage import upsert_rows

    upsert_rows(spark.createDataFrame(rows, ddl), layer, spec)
    batch = spec.conform(spark.createDataFrame([(21, 1, 2, 1, "1:00.000", 60000, None)], ddl))
    touched = _touched(layer, spec, batch, [2])
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "race_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r.race_id for r in touched.collect()) == [21, 28]


def test_resume_does_not_add_null_name_rows_twice(spark, scratch):
    source = _invented_landing(spark, f"{scratch}/landing", null_surname=True)
    whole = Lakehouse(spark, f"{scratch}/whole", source)
    for d in (D1, D2):
        whole.process_drop(d)
    stopped = Lakehouse(spark, f"{scratch}/stopped", source)
    stopped.process_drop(D1)
    for name in model.PROCESSED_TABLES:
        getattr(stopped, f"ingest_{name}")(D2)
    stopped.refresh_race_results(D2)
    stopped.resume()
    assert whole.table("race_results").where("driver_name IS NULL").count() == 2
    for name in model.ALL_TABLES:
        assert _rows(stopped.table(name)) == _rows(whole.table(name)), name
