"""Loading delivered files, names in the catalog and the repair of scored results, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pitwall import entrypoints
from pitwall.plans import publish, repair
from pitwall.plans.pipeline import Lakehouse
from pitwall.sources import LandingTables

from landing import race, result, write_landing

DROPS = ["2024-01-01", "2024-02-01", "2024-03-01"]
DATE = dt.date(2024, 1, 1)


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_delivered_files_keep_every_character(spark, scratch):
    head = "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
    _write(f"{scratch}/2024-01-01/circuits.csv", head + "9,old,Old,,,0,0,0,u\n")
    _write(f"{scratch}/2024-02-01/circuits.csv", head
           + '1,\\N," Circuit ""A"", é\\ ","","x\ny",1.5,2,\\N,u\n2,b,Plain,, outer ,0,0,7,u\n')
    _write(f"{scratch}/2024-01-01/results.json", json.dumps({"resultId": 1, "raceId": 2, "driverId": 3, "constructorId": 4, "time": " \\N ", "fastestLapTime": ""}))
    _write(f"{scratch}/2024-02-01/results.json", json.dumps({"resultId": 2, "raceId": 2, "driverId": 5, "constructorId": 4, "time": None}))
    _write(f"{scratch}/2024-01-01/pit_stops.json", '[\n{"raceId": 2, "driverId": 3, "stop": 1,\n "lap": 4},\n{"raceId": 2, "driverId": 3, "stop": 2, "lap": 9}\n]')
    _write(f"{scratch}/2024-02-01/lap_times/a.csv", "2,3,1,1,1:30.000,90000\n")
    _write(f"{scratch}/2024-02-01/lap_times/b.csv", '2,3,2,1,"",90500\n2,3,3,1,,90500\n')
    found = {(r.dataset, r.column_name): (r.row_count, r.filled, r.distinct_values) for r in entrypoints.load_delivery_files(spark, scratch).collect()}
    assert found["circuits", "location"] == (2, 1, 1)  # quoted empty text is a value, an empty field is not
    assert found["circuits", "altitude"] == (2, 1, 1) and found["circuits", "circuit_ref"] == (2, 2, 2)
    assert found["results", "time"] == (2, 1, 1) and found["results", "fastest_lap_time"] == (2, 1, 1)
    assert found["results", "file_date"] == (2, 2, 2) and found["pit_stops", "lap"] == (2, 2, 2)
    assert found["lap_times", "time"] == (3, 2, 2) and found["lap_times", "milliseconds"] == (3, 3, 2)
    assert found["drivers", "name"] == (0, 0, 0) and ("results", "ingestion_date") not in found


def test_delivered_text_is_read_as_written(spark, scratch):
    from pitwall.sources import DropFolders
    _write(f"{scratch}/2024-02-01/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           + '1,\\N," Circuit ""A"", é\\ ","","x\ny",1.5,2,\\N,u\n2,b,Plain,, outer ,0,0,7,u\n')
    rows = {r.circuitId: r for r in DropFolders(spark, scratch).read("circuits", "2024-02-01").collect()}
    assert (rows[1].circuitRef, rows[1].name, rows[1].location, rows[1].country, rows[1].alt) == ("\\N", ' Circuit "A", é\\ ', "", "x\ny", None)
    assert (rows[2].location, rows[2].country) == (None, " outer ")


def _landing(spark, scratch):
    """Driver 2 is listed late, driver 1 is disqualified later, driver 3's finish and points are corrected."""
    driver = lambda i, drop: {"driverId": i, "name": (f"D{i}", f"({drop[5:7]})"), "file_date": drop}
    return write_landing(
        spark, f"{scratch}/landing",
        circuits=[{"circuitId": 1, "circuitRef": "c", "name": "C", "file_date": d} for d in DROPS],
        races=[race(7, DATE, d) for d in DROPS] + [race(900, DATE, DROPS[2])],
        constructors=[{"constructorId": 1, "constructorRef": "t", "name": f"T{d[6]}", "file_date": d} for d in DROPS],
        drivers=[driver(i, d) for d in DROPS for i in (1, 2, 3) if i != 2 or d == DROPS[1]],
        results=[result(1, 7, 1, 1, 10.5, DROPS[0]), result(2, 7, 2, 2, 8, DROPS[0]), result(3, 7, 3, 3, 6, DROPS[0]),
                 result(4, 900, 9, 1, 10, DROPS[0]), result(1, 7, 1, None, 0, DROPS[1]), result(3, 7, 3, 2, 6, DROPS[1]),
                 result(5, 900, 1, 4, 5, DROPS[2])])


def test_repair_adds_removes_and_changes_scored_results_once(spark, scratch):
    lake = Lakehouse(spark, f"{scratch}/lake", LandingTables(spark, _landing(spark, scratch)))
    lake.run_all(sequential=True)
    found = sorted(tuple(r) for r in repair.repair_scored_results(lake).collect())
    assert found == [(1, 7, "removed", 1, None, 10, None), (2, 7, "added", None, 2, None, 8)]
    stored = {(r.driver_id, r.race_id): r for r in lake.table("calculated_race_results").collect()}
    assert {k: (r.position, r.points, r.calculated_points, r.driver_name, r.team_name) for k, r in stored.items()} == {
        (1, 900): (4, 5, 7, "D1 (03)", "T3"), (2, 7): (2, 8, 9, "D2 (02)", "T3"), (3, 7): (2, 6, 9, "D3 (01)", "T1")}
    assert repair.repair_scored_results(lake).count() == 0


def test_names_follow_their_tables(spark, scratch):
    lake = Lakehouse(spark, f"{scratch}/lake", LandingTables(spark, _landing(spark, scratch)))
    names = ("test_processed", "test_presentation")
    assert {r.row_count for r in publish.publish_catalog(lake, *names).collect()} == {0}
    lake.process_drop(DROPS[0])
    read = lambda query: [tuple(r) for r in spark.sql(query).collect()]
    assert read("SELECT count(*) FROM test_processed.results") == [(4,)]
    assert read("SELECT race_year, count(*) FROM test_processed.races GROUP BY 1") == [(2024, 1)]
    lake.process_drop(DROPS[1])
    lake.process_drop(DROPS[2])
    again = {(r.relation_name, r.layer): r.row_count for r in publish.publish_catalog(lake, *names).collect()}
    assert len(again) == 14 and again["results", "test_processed"] == 5 and again["v_dominant_teams", None] == 0
    assert read("SELECT race_id, position FROM test_processed.results WHERE driver_id = 1 ORDER BY 1") == [(7, None), (900, 4)]


def test_ranking_view_equals_the_ranking_job(spark, small_dir):
    from pitwall.plans import dominance
    scored = entrypoints.current_state(spark, small_dir).calculated_race_results().cache()
    scored.createOrReplaceTempView("scored_for_test")
    for key, rank, job in (("driver_name", "driver_rank", dominance.ranked_drivers), ("team_name", "team_rank", dominance.ranked_teams)):
        query = publish.RANKING.format(layer="x", key=key, rank=rank, min_races=3).replace("x.calculated_race_results", "scored_for_test")
        found, want = spark.sql(query).collect(), job(scored, 3).collect()
        assert sorted(map(str, found)) == sorted(map(str, want)) and len(want) > 3
