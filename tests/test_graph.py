"""Graph jobs against brute-force versions on results the tests build."""

from __future__ import annotations

import itertools

import numpy as np

from pitwall.plans.graph import driver_pagerank, teammate_components


def _brute_pagerank(rows, d=0.85, iters=2000):
    drivers = sorted({r[1] for r in rows if r[2] is not None})
    idx = {v: i for i, v in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))
    races = {}
    for race, drv, pos in rows:
        if pos is not None:
            races.setdefault(race, []).append((drv, pos))
    for entries in races.values():
        for (a, pa), (b, pb) in itertools.permutations(entries, 2):
            if pb < pa:
                w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = pr[out == 0].sum()
        share = np.where(out > 0, pr / np.where(out > 0, out, 1), 0.0)
        pr = (1 - d) / n + d * (share @ w) + d * dangling / n
    return dict(zip(drivers, pr))


def test_pagerank_matches_the_dense_definition(spark):
    # Invented finishing orders, with a tie, an unclassified entry and a driver never behind anyone.
    rows = [(1, 1, 1), (1, 2, 2), (1, 3, 3), (1, 4, None), (2, 2, 1), (2, 3, 2), (2, 1, 2),
            (3, 5, 1), (3, 1, 2), (4, 4, 1), (4, 3, 2)]
    df = spark.createDataFrame(rows, "race_id BIGINT, driver_id BIGINT, position INT")
    got = {r.driver_id: r.score for r in driver_pagerank(df).collect()}
    want = _brute_pagerank(rows)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    # Invented memberships as (driver, race, team).
    rows = [(1, 1, 100), (2, 1, 100), (3, 2, 100), (2, 2, 101), (4, 3, 102), (5, 3, 103), (6, 4, 103),
            (7, 5, 104), (4, 6, 105), (8, 6, 105)]
    results = spark.createDataFrame([(race, drv, team) for drv, race, team in rows],
                                    "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT")
    seasons = {1: 2020, 2: 2020, 3: 2021, 4: 2021, 5: 2022, 6: 2021}
    races = spark.createDataFrame(list(seasons.items()), "race_id BIGINT, race_year INT")
    got = {r.driver_id: (r.component_id, r.component_size) for r in teammate_components(results, races).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    groups = {}
    for drv, race, team in rows:
        groups.setdefault((team, seasons[race]), []).append(drv)
        find(drv)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comps = {}
    for d in parent:
        comps.setdefault(find(d), []).append(d)
    want = {d: (min(ms), len(ms)) for ms in comps.values() for d in ms}
    assert got == want
