"""Season reports on invented results with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from pitwall.plans.seasons import leader_changes


def test_lead_returns_when_points_are_taken_away(spark):
    races = spark.createDataFrame(
        [(n, 2000, dt.date(2000, 1, n)) for n in range(1, 6)], "race_id INT, race_year INT, race_date DATE")
    results = spark.createDataFrame([
        (1, 1, 10.0, 1), (1, 2, 8.0, 2),  # driver 1 leads
        (2, 2, 5.0, 1),                   # driver 2 leads with 13
        (3, 2, -9.0, None),               # 4 points left: driver 1 leads with the 10 of race 1
        (4, 3, 10.0, 1),                  # as many points and wins as driver 1, who has the lower id
        (5, 3, 1.0, 5),                   # driver 3 leads with 11
    ], "race_id INT, driver_id INT, points DOUBLE, position INT")
    row = leader_changes(results, races).first()
    assert tuple(row) == (2000, 5, 3, 3, 11.0)
