"""Versioned histories of snapshot dimensions (type-2 slowly changing dimensions).

A version is a maximal run of consecutive drops listing an entity with the
same values.  It ends (``valid_to``) at the first later drop that lists other
values or does not list the entity; an open version has ``valid_to`` NULL.

Two ways to build the same table:

* :func:`history_from_snapshots` -- set-based over every drop at once, a
  gaps-and-islands computation per entity;
* :func:`merge_snapshot` -- the incremental step: close the open versions a
  new snapshot changes or drops, and open versions for new values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns tracked in the constructor and driver histories.
CONSTRUCTOR_VALUES = ("constructor_ref", "name", "nationality", "url")
DRIVER_VALUES = ("driver_ref", "number", "code", "forename", "surname", "dob", "nationality", "url")


def constructor_rows(raw: DataFrame) -> DataFrame:
    """Raw constructors rows in history form, exact repeats once."""
    return raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality", "url", "file_date",
    ).distinct()


def driver_rows(raw: DataFrame) -> DataFrame:
    """Raw drivers rows in history form (name split into its parts), exact repeats once."""
    return raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number", "code",
        F.col("name.forename").alias("forename"),
        F.col("name.surname").alias("surname"),
        "dob", "nationality", "url", "file_date",
    ).distinct()


def _drop_index(rows: DataFrame) -> DataFrame:
    """Each drop date with its position in the ascending list (one row per delivery)."""
    drops = rows.select("file_date").distinct()
    return drops.select("file_date", F.row_number().over(Window.orderBy("file_date")).alias("__i"))


def _same_as_previous(values: Sequence[str], w: Window):
    """True when every value equals the previous row's (NULL equals NULL)."""
    out = F.lit(True)
    for c in values:
        out = out & F.col(c).eqNullSafe(F.lag(c).over(w))
    return out


def history_from_snapshots(rows: DataFrame, id_col: str, values: Sequence[str]) -> DataFrame:
    """Every version of every entity with its validity range, set-wise."""
    index = _drop_index(rows)
    r = rows.join(index, on="file_date")
    w = Window.partitionBy(id_col).orderBy("__i")
    prev_i = F.lag("__i").over(w)
    starts = prev_i.isNull() | (prev_i != F.col("__i") - 1) | ~_same_as_previous(values, w)
    r = r.withColumn("__start", F.when(starts, 1).otherwise(0))
    r = r.withColumn("__version", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = r.groupBy(id_col, "__version", *values).agg(
        F.min("__i").alias("__from_i"), F.max("__i").alias("__to_i")
    )
    ends = index.select(F.col("__i").alias("__end_i"), F.col("file_date").alias("valid_to"))
    starts_at = index.select(F.col("__i").alias("__from_i"), F.col("file_date").alias("valid_from"))
    out = (
        versions.join(starts_at, on="__from_i")
        .withColumn("__end_i", F.col("__to_i") + 1)
        .join(ends, on="__end_i", how="left")
    )
    return out.select(
        id_col, *values, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def merge_snapshot(history: DataFrame, snapshot: DataFrame, file_date: str, id_col: str,
                   values: Sequence[str]) -> DataFrame:
    """The history after one more snapshot (dated ``file_date``, later than all before).

    Open versions whose values the snapshot repeats stay open; open versions it
    changes or omits close at ``file_date``; new values open versions.
    """
    snap = snapshot.select(id_col, *values).distinct()
    open_v = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    keys = [id_col, *values]
    cond = None
    for k in keys:
        eq = F.col(f"h.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = eq if cond is None else cond & eq
    j = open_v.alias("h").join(snap.alias("s"), cond, "full_outer")
    h_present = F.col("h.valid_from").isNotNull()
    s_present = F.col(f"s.{id_col}").isNotNull()
    kept_open = j.where(h_present & s_present).select(
        *[F.col(f"h.{c}").alias(c) for c in keys], F.col("h.valid_from").alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"),
    )
    closing = j.where(h_present & ~s_present).select(
        *[F.col(f"h.{c}").alias(c) for c in keys], F.col("h.valid_from").alias("valid_from"),
        F.lit(file_date).alias("valid_to"),
    )
    opening = j.where(~h_present).select(
        *[F.col(f"s.{c}").alias(c) for c in keys], F.lit(file_date).alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"),
    )
    merged = closed.select(*keys, "valid_from", "valid_to").unionByName(kept_open).unionByName(
        closing
    ).unionByName(opening)
    return merged.withColumn("is_current", F.col("valid_to").isNull())
