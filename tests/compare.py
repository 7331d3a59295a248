"""Compare a Spark result with DuckDB reference SQL over the same landing tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

DATASETS = ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
            "lap_times", "qualifying")
AUDIT = {"ingestion_date", "created_date", "updated_date"}


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in DATASETS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    df = df[cols].astype(object).where(pd.notna(df[cols]), None)
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _same(x, y) -> bool:
    """Equal values; numbers may differ in the last digits, as sums depend on the order of the rows."""
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
    return x == y


def compare(spark_df, sql: str, con: duckdb.DuckDBPyConnection) -> tuple[bool, str]:
    """True when both give the same multiset of rows on the SQL's columns."""
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    cols = [c for c in expected.columns if c not in AUDIT]
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return False, f"missing columns {missing}"
    a, b = _rows(got, cols), _rows(expected, cols)
    if len(a) == len(b) and all(_same(x, y) for r, q in zip(a, b) for x, y in zip(r, q)):
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:3]
    only_sql = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} vs sql {len(b)} rows; only spark {only_spark}; only sql {only_sql}"
