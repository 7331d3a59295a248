"""A conflict or gap in the merge keys of any drop stops a backfill; the laps are invented for the tests."""

from __future__ import annotations

import pytest

from pitwall.plans.state import DropState
from pitwall.storage.tables import MergeKeyError

KEYS = ["race_id", "driver_id", "lap"]


class Laps:
    """A source of one dataset with the given (raceId, driverId, lap, milliseconds, file_date)."""

    def __init__(self, spark, rows):
        self.rows = spark.createDataFrame(
            [(*r[:3], 1, None, *r[3:]) for r in rows],
            "raceId INT, driverId INT, lap INT, position INT, time STRING, milliseconds INT, file_date STRING")

    def read(self, name):
        return self.rows


def test_repeats_and_later_corrections_pass(spark):
    rows = [(1, 1, 1, 90, "2024-01-01"), (1, 1, 1, 90, "2024-01-01"), (1, 1, 1, 95, "2024-01-08")]
    state = DropState(Laps(spark, rows), drop_dates=["2024-01-01", "2024-01-08"])
    state.check_drop_keys("lap_times", KEYS)
    assert [r.milliseconds for r in state.lap_times("milliseconds").collect()] == [95]


@pytest.mark.parametrize("bad", [(1, 1, 1, None, "2024-01-01"), (1, None, 2, 90, "2024-01-01")])
def test_conflicts_and_missing_keys_in_an_early_drop_stop(spark, bad):
    rows = [(1, 1, 1, 90, "2024-01-01"), bad, (1, 1, 1, 95, "2024-01-08")]
    with pytest.raises(MergeKeyError, match="2024-01-01"):
        DropState(Laps(spark, rows)).check_drop_keys("lap_times", KEYS)
