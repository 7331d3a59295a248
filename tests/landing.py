"""Small landing tables made from rows that a test lists."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from pitwall.sources import DATASETS


def write_landing(spark: SparkSession, folder: str, **rows: list[dict]) -> str:
    """Writes all eight datasets; a row lists some columns, the others are NULL."""
    for spec in DATASETS:
        schema = T.StructType([*spec.schema.fields, T.StructField("file_date", T.StringType())])
        data = [tuple(row.get(f.name) for f in schema.fields) for row in rows.get(spec.name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{spec.name}.parquet")
    return folder


def race(race_id: int, date, drop: str, year: int | None = None, circuit: int = 1) -> dict:
    return {"raceId": race_id, "year": year or date.year, "round": 1, "circuitId": circuit, "name": f"Race {race_id}",
            "date": date, "file_date": drop}


def result(result_id: int, race_id: int, driver: int, position: int | None, points: float, drop: str, team: int = 1, **more) -> dict:
    return {"resultId": result_id, "raceId": race_id, "driverId": driver, "constructorId": team, "position": position,
            "positionOrder": position or 20, "points": float(points), "laps": 50, "statusId": 1, "file_date": drop, **more}


def lap(race_id: int, driver: int, number: int, ms: int | None, drop: str = "2024-01-01") -> dict:
    return {"raceId": race_id, "driverId": driver, "lap": number, "position": 1, "milliseconds": ms, "file_date": drop}


def stop(race_id: int, driver: int, number: int, at: int, drop: str = "2024-01-01") -> dict:
    return {"raceId": race_id, "driverId": driver, "stop": number, "lap": at, "milliseconds": 20_000, "file_date": drop}
