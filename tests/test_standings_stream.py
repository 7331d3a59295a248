"""The standings stream when corrections move results, on made-up drops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from pitwall.plans.pipeline import Lakehouse
from pitwall.sources import LandingTables
from pitwall.streaming import drops

from landing import race, result, write_landing

D1, D2 = "2024-01-01", "2024-02-01"


def test_a_result_moved_to_another_driver_leaves_no_row_behind(spark, scratch, monkeypatch):
    source = LandingTables(spark, write_landing(
        spark, f"{scratch}/landing", races=[race(1, dt.date(2023, 5, 1), D1)],
        results=[result(1, 1, 5, 1, 10, D1), result(2, 1, 6, 2, 8, D1), result(1, 1, 7, 1, 10, D2)]))
    lake = Lakehouse(spark, f"{scratch}/lake", source)
    years = source.read("races").selectExpr("raceId AS race_id", "year AS race_year")

    def land(date: str) -> None:
        source.read("results", date).write.parquet(f"{scratch}/in/results/file_date={date}")

    def run() -> None:
        drops.driver_standings_stream(spark, f"{scratch}/in", lake, years, f"{scratch}/progress").awaitTermination()

    def standings() -> list[tuple]:
        return sorted(tuple(r) for r in lake.layers["presentation"].read(drops.STREAM_STANDINGS).collect())

    land(D1)
    run()
    assert standings() == [(2023, 5, 10.0, 1, 1), (2023, 6, 8.0, 0, 1)]
    land(D2)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # the results are stored, the standings are not
        patched.setattr(drops, "replace_keys", stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    assert standings() == [(2023, 6, 8.0, 0, 1), (2023, 7, 10.0, 1, 1)]
