"""Title odds, clean names and race documents, with results worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest

from pitwall import entrypoints
from pitwall.plans.names import tidy

from landing import lap, race, result, stop, write_landing

D1, D2 = "2024-01-01", "2024-02-01"


def test_odds_are_near_the_exact_chances(spark, scratch):
    """Three known races of six: all 27 ways the other three can go are counted."""
    finishes = {1: [(1, 10), (2, 8), (3, 6)], 2: [(2, 10), (1, 8)], 3: [(3, 10), (2, 0.5), (4, 0)]}
    days = [dt.date(2023, 1, i) for i in range(1, 8)]
    races = [race(i, days[i], D1) for i in range(1, 7)] + [race(9, dt.date(2022, 5, 5), D1)]
    results = [result(10 * i + p, i, driver, p + 1, points, D1) for i in range(1, 7) for p, (driver, points) in enumerate(finishes.get(i, [(5, 99)]))]
    found = {r.driver_id: r for r in entrypoints.title_odds(spark, write_landing(spark, scratch, races=races, results=results + [result(1, 9, 1, 1, 9, D1)])).collect()}
    exact = dict.fromkeys((1, 2, 3, 4), 0.0)
    for coming in itertools.product(finishes, repeat=3):
        totals = {d: [0, 0] for d in exact}
        for finish in [*finishes.values(), *(finishes[r] for r in coming)]:
            for p, (driver, points) in enumerate(finish):
                totals[driver][0] += points
                totals[driver][1] += p == 0
        champions = [d for d in totals if totals[d] == max(totals.values())]
        for d in champions:
            exact[d] += 1 / 27 / len(champions)
    assert {d: r.chance for d, r in found.items()} == pytest.approx(exact, abs=0.015) and sorted(exact.values())[1] > 0.05
    assert sum(r.chance for r in found.values()) == pytest.approx(1)
    assert {d: (r.race_year, r.points, r.wins) for d, r in found.items()} == {
        1: (2023, 18, 1), 2: (2023, 18.5, 1), 3: (2023, 16, 1), 4: (2023, 0, 0)}


def test_names_get_one_spelling(spark, scratch):
    driver = lambda i, first, last, drop: {"driverId": i, "name": (first, last), "file_date": drop}
    team = lambda i, name, drop: {"constructorId": i, "constructorRef": "t", "name": name, "file_date": drop}
    folder = write_landing(
        spark, scratch,
        drivers=[driver(1, "Zoé", "Ark", D1), driver(1, "Zoé", " Ark", D2), driver(1, "Zoé", "Ark", D1), driver(2, "ZOÉ", "Ark", D1),
                 driver(2, "ZOÉ", None, D2), driver(3, None, "X", D1)],
        constructors=[team(1, "Old", D1), team(1, "New  Team ", D2), team(2, "new team", D1), team(2, "New Team", D2), team(3, "Zoé Ark", D1)])
    found = {(r.table_name, r.entity_id, r.name): (r.clean_name, r.change, r.shared_by) for r in entrypoints.clean_names(spark, folder).collect()}
    assert found == {
        ("drivers", 1, "Zoé Ark"): ("Zoé Ark", "same", 2), ("drivers", 1, "Zoé  Ark"): ("Zoé Ark", "respelled", 2),
        ("drivers", 2, "ZOÉ Ark"): ("ZOÉ Ark", "same", 2), ("constructors", 1, "Old"): ("New Team", "renamed", 2),
        ("constructors", 1, "New  Team "): ("New Team", "respelled", 2), ("constructors", 2, "new team"): ("New Team", "respelled", 2),
        ("constructors", 2, "New Team"): ("New Team", "same", 2), ("constructors", 3, "Zoé Ark"): ("Zoé Ark", "same", 1)}


@pytest.mark.parametrize("name", ["", " \t ", "a b", " é　", "A​B", "\x1cA"])
def test_tidying_twice_changes_nothing(name):
    assert tidy(tidy(name)) == tidy(name)


def test_documents_hold_the_whole_classification(spark, scratch):
    folder = write_landing(
        spark, f"{scratch}/in", races=[race(1, dt.date(2023, 4, 2), D1)], circuits=[{"circuitId": 1, "name": 'Ring "Ö"', "file_date": D1}],
        drivers=[{"driverId": 1, "name": ("A", "B"), "file_date": D1}], constructors=[{"constructorId": 1, "name": " T\\N", "file_date": D1}],
        results=[result(3, 1, 2, None, 0, D1, team=9), result(2, 1, 1, 1, 12.5, D1), result(4, 5, 1, 2, 1, D1)],
        lap_times=[lap(1, 1, 1, 900), lap(1, 1, 2, 800), lap(1, 1, 3, None)], pit_stops=[stop(1, 1, 1, 2), stop(1, 1, 1, 2), stop(1, 1, 2, 3)])
    found = {r.race_id: r for r in entrypoints.race_documents(spark, folder).collect()}
    assert [tuple(e) for e in found[1].classification] == [(1, "A B", " T\\N", 1, 12.5, 2, 800), (2, None, None, None, 0.0, 0, None)]
    assert tuple(found[1])[1:6] == (2023, "Race 1", dt.date(2023, 4, 2), 'Ring "Ö"', None)
    assert tuple(found[5])[1:6] == (None,) * 5 and len(found[5].classification) == 1


def test_written_documents_keep_missing_fields(spark, scratch):
    from pitwall.plans.documents import write_documents
    df = spark.sql("SELECT 1L AS race_id, CAST(NULL AS STRING) AS country, array(named_struct('team', CAST(NULL AS STRING))) AS classification")
    assert write_documents(df, f"{scratch}/out").collect() == df.collect()
    assert json.loads(spark.read.text(f"{scratch}/out").first()[0]) == {"race_id": 1, "country": None, "classification": [{"team": None}]}
