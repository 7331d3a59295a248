"""Declared schemas of the eight raw racing datasets.

Every dataset is read with a fixed, declared schema: nothing is inferred and
nothing evolves.  CSV binds columns by position, JSON by field name.  The
``file_date`` column that tags a row with its drop is not part of a dataset's
declared schema; readers add it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Declared field lists of the raw datasets, as DDL.
CIRCUITS_DDL = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)
RACES_DDL = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
    "time STRING, url STRING"
)
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)
DRIVERS_DDL = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
)
RESULTS_DDL = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
    "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed STRING, statusId INT"
)
PIT_STOPS_DDL = (
    "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
    "milliseconds INT"
)
LAP_TIMES_DDL = (
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
)
QUALIFYING_DDL = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING"
)


@dataclass(frozen=True)
class RawDataset:
    """How one dataset arrives inside a dated drop folder.

    ``layout`` is one of ``csv_header`` (one CSV file with a header line),
    ``csv_folder`` (a folder of headerless CSV splits), ``json_lines`` (one
    object per line), ``json_multiline`` (one pretty-printed JSON array) and
    ``json_folder`` (a folder of JSON arrays).  ``ids`` are the columns that
    identify an entity of a snapshot dataset; ``keys`` identify a fact row.
    """

    name: str
    ddl: str
    layout: str
    relative_path: str
    snapshot: bool
    keys: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CIRCUITS = RawDataset("circuits", CIRCUITS_DDL, "csv_header", "circuits.csv", True, ("circuitId",))
RACES = RawDataset("races", RACES_DDL, "csv_header", "races.csv", True, ("raceId",))
CONSTRUCTORS = RawDataset(
    "constructors", CONSTRUCTORS_DDL, "json_lines", "constructors.json", True, ("constructorId",)
)
DRIVERS = RawDataset("drivers", DRIVERS_DDL, "json_lines", "drivers.json", True, ("driverId",))
RESULTS = RawDataset(
    "results", RESULTS_DDL, "json_lines", "results.json", False, ("raceId", "driverId")
)
PIT_STOPS = RawDataset(
    "pit_stops", PIT_STOPS_DDL, "json_multiline", "pit_stops.json", False,
    ("raceId", "driverId", "stop"),
)
LAP_TIMES = RawDataset(
    "lap_times", LAP_TIMES_DDL, "csv_folder", "lap_times", False, ("raceId", "driverId", "lap")
)
QUALIFYING = RawDataset(
    "qualifying", QUALIFYING_DDL, "json_folder", "qualifying", False, ("raceId", "driverId")
)

# Load order of one drop: snapshots first, then facts.
DATASETS: tuple[RawDataset, ...] = (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING,
)
BY_NAME: dict[str, RawDataset] = {d.name: d for d in DATASETS}
SNAPSHOTS = tuple(d for d in DATASETS if d.snapshot)
FACTS = tuple(d for d in DATASETS if not d.snapshot)


def dataset(name: str) -> RawDataset:
    try:
        return BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; expected one of {sorted(BY_NAME)}") from None
