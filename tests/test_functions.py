"""Native column expressions on rows the tests build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions import combine_date_time, full_name, lap_time_ms, position_score, round_mean


def test_start_timestamp_is_null_for_missing_or_invalid_times(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "14:10:00"), (dt.date(2024, 3, 1), "\\N"), (dt.date(2024, 3, 1), "25:00:00"),
         (dt.date(2024, 3, 1), "14h10"), (dt.date(2024, 3, 1), ""), (None, "10:00:00"),
         (dt.date(2024, 3, 1), "09:05:59")],
        "d DATE, t STRING",
    )
    got = [r[0] for r in df.select(combine_date_time("d", "t")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 14, 10)
    assert got[1:6] == [None] * 5
    assert got[6] == dt.datetime(2024, 3, 1, 9, 5, 59)


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("A", None)], "f STRING, s STRING")
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == ["A B", None, None]


def test_lap_time_parsing(spark):
    df = spark.createDataFrame([("1:23.456",), ("12:00.001",), ("\\N",), ("",), ("1:60.000",), ("83.456",),
                                ("1:23.45",)], "t STRING")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [83456, 720001, None, None, None, None, None]


def test_exact_rounded_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (5, 2), (-5, 2), (0, 0)], "s LONG, n LONG")
    got = [r[0] for r in df.select(round_mean("s", "n")).collect()]
    assert got == [1.01, 0.33, 0.67, 2.5, -2.5, None]


def test_position_score(spark):
    df = spark.createDataFrame([(1,), (10,), (None,)], "p INT")
    assert [r[0] for r in df.select(position_score("p")).collect()] == [10, 1, None]
    assert df.select(position_score(F.col("p"), 3)).collect()[0][0] == 3
