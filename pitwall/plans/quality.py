"""Data-quality checks and change tracking over the raw drops.

These jobs read raw rows (declared schema plus ``file_date``) straight from a
drop source, so they see repeats and dirty rows exactly as delivered.  All of
them are joins and aggregations; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import conditional_count
from pitwall.plans import model
from pitwall.sources import DATASETS, DropSource, dataset

# Keys the validation counts repeats against, per dataset.
VALIDATION_KEYS = {
    "circuits": ("circuitId",),
    "races": ("raceId",),
    "constructors": ("constructorId",),
    "drivers": ("driverId",),
    "results": ("raceId", "driverId"),
    "qualifying": ("raceId", "driverId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
}
FACT_NAMES = ("results", "pit_stops", "lap_times", "qualifying")
# Groups of rows that are compared by checksum before any row is.
CHECKSUMS = 4096


def _count(df: DataFrame, name: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("bad_rows")).select(
        F.lit(name).alias("dataset"), F.lit(rule).alias("rule"), "bad_rows"
    )


def _ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def validate_drop(source: DropSource, file_date: str) -> DataFrame:
    """Rule violations of one drop, one row per (dataset, rule) with a positive count.

    repeat = rows minus distinct rows; second_key = distinct rows minus
    distinct keys; null_key = rows with a NULL key part; unknown_* = rows whose
    reference is absent from the same drop's snapshot (counted per copy).
    """
    rows = {n: source.read(n, file_date) for n in VALIDATION_KEYS}
    parts: list[DataFrame] = []
    for name, keys in VALIDATION_KEYS.items():
        df = rows[name]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        counts = df.agg(F.count(F.lit(1)).alias("n"), conditional_count(any_null).alias("nulls"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("d"))
        distinct_keys = df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("k"))
        parts.append(counts.select(F.lit(name).alias("dataset"), F.lit("null_key").alias("rule"),
                                   F.col("nulls").alias("bad_rows")))
        parts.append(_diff(counts, "n", distinct_rows, "d", name, "repeat"))
        parts.append(_diff(distinct_rows, "d", distinct_keys, "k", name, "second_key"))
    refs = [
        ("unknown_race", "raceId", "races", FACT_NAMES),
        ("unknown_driver", "driverId", "drivers", FACT_NAMES),
        ("unknown_constructor", "constructorId", "constructors", ("results", "qualifying")),
        ("unknown_circuit", "circuitId", "circuits", ("races",)),
    ]
    for rule, column, snapshot, facts in refs:
        known = _ids(rows[snapshot], column)
        for name in facts:
            missing = rows[name].join(known, on=column, how="left_anti")
            parts.append(_count(missing, name, rule))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("bad_rows") > 0)


def _diff(a: DataFrame, ca: str, b: DataFrame, cb: str, name: str, rule: str) -> DataFrame:
    """Difference of two one-row counts as a (dataset, rule, bad_rows) row, via a tagged union."""
    tagged = a.select(F.col(ca).alias("v")).unionByName(b.select((-F.col(cb)).alias("v")))
    return tagged.agg(F.sum("v").alias("bad_rows")).select(
        F.lit(name).alias("dataset"), F.lit(rule).alias("rule"), F.col("bad_rows").cast("long")
    )


def quarantine_results(source: DropSource, file_date: str) -> tuple[DataFrame, DataFrame]:
    """Splits one drop of results into accepted raw rows and quarantined rows.

    Reasons, first that applies: repeat, second_result, unknown_race,
    unknown_driver, unknown_constructor.  Returns ``(accepted, quarantined)``.
    """
    raw = source.read("results", file_date)
    cols = raw.columns
    copy_no = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    lowest = F.min("resultId").over(Window.partitionBy("raceId", "driverId"))
    races = _ids(source.read("races", file_date), "raceId").withColumn("__race", F.lit(True))
    drivers = _ids(source.read("drivers", file_date), "driverId").withColumn("__driver", F.lit(True))
    teams = _ids(source.read("constructors", file_date), "constructorId").withColumn("__team", F.lit(True))
    tagged = (
        raw.withColumn("__copy", copy_no).withColumn("__lowest", lowest)
        .join(races, on="raceId", how="left")
        .join(drivers, on="driverId", how="left")
        .join(teams, on="constructorId", how="left")
    )
    reason = (
        F.when(F.col("__copy") > 1, "repeat")
        .when(F.col("resultId") > F.col("__lowest"), "second_result")
        .when(F.col("__race").isNull(), "unknown_race")
        .when(F.col("__driver").isNull(), "unknown_driver")
        .when(F.col("__team").isNull(), "unknown_constructor")
    )
    tagged = tagged.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).select(*cols)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), "file_date", "reason",
    )
    return accepted, quarantined


def orphan_results(source: DropSource) -> DataFrame:
    """Kept results of every drop that the race-results join would drop, with the reason."""
    kept = model.conform_results(source.read("results"), "", F.lit(None)).select(
        "result_id", "race_id", "driver_id", "constructor_id", "file_date"
    )
    races = source.read("races").select(
        F.col("raceId").alias("race_id"), F.col("circuitId").alias("__circuit"), "file_date"
    ).distinct().withColumn("__race", F.lit(True))
    circuits = source.read("circuits").select(
        F.col("circuitId").alias("__circuit"), "file_date"
    ).distinct().withColumn("__has_circuit", F.lit(True))
    drivers = source.read("drivers").select(
        F.col("driverId").alias("driver_id"), "file_date"
    ).distinct().withColumn("__driver", F.lit(True))
    teams = source.read("constructors").select(
        F.col("constructorId").alias("constructor_id"), "file_date"
    ).distinct().withColumn("__team", F.lit(True))
    j = (
        kept.join(races, on=["race_id", "file_date"], how="left")
        .join(circuits, on=["__circuit", "file_date"], how="left")
        .join(drivers, on=["driver_id", "file_date"], how="left")
        .join(teams, on=["constructor_id", "file_date"], how="left")
    )
    missing = (
        F.when(F.col("__race").isNull(), "race")
        .when(F.col("__has_circuit").isNull(), "circuit")
        .when(F.col("__driver").isNull(), "driver")
        .when(F.col("__team").isNull(), "constructor")
    )
    return j.withColumn("missing", missing).where(F.col("missing").isNotNull()).select(
        "result_id", "race_id", "driver_id", "file_date", "missing"
    )


def changed_columns(columns: Sequence[str], new: str = "n", old: str = "o") -> Column:
    """Comma-joined names of the columns whose values differ (NULL equals NULL)."""
    flags = [F.when(~F.col(f"{new}.{c}").eqNullSafe(F.col(f"{old}.{c}")), F.lit(c)) for c in columns]
    return F.concat_ws(",", *flags)


def result_corrections(source: DropSource) -> DataFrame:
    """Results re-delivered in a later drop with changed values, old against new."""
    d = source.read("results").distinct()
    drops = d.select("resultId", "file_date").distinct()
    prev = drops.withColumn(
        "previous_file_date",
        F.lag("file_date").over(Window.partitionBy("resultId").orderBy("file_date")),
    ).where(F.col("previous_file_date").isNotNull())
    new = d.join(prev, on=["resultId", "file_date"]).alias("n")
    old = d.alias("o")
    j = new.join(
        old,
        (F.col("n.resultId") == F.col("o.resultId"))
        & (F.col("n.previous_file_date") == F.col("o.file_date")),
    )
    compared = [c for c in dataset("results").columns]
    out = j.select(
        F.col("n.resultId").alias("result_id"), F.col("n.raceId").alias("race_id"),
        F.col("n.driverId").alias("driver_id"), F.col("n.previous_file_date").alias("previous_file_date"),
        F.col("n.file_date").alias("file_date"),
        F.col("o.position").alias("old_position"), F.col("n.position").alias("new_position"),
        F.col("o.points").alias("old_points"), F.col("n.points").alias("new_points"),
        F.col("o.positionText").alias("old_position_text"),
        F.col("n.positionText").alias("new_position_text"),
        changed_columns(compared).alias("changed_columns"),
    )
    return out.where(F.col("changed_columns") != "")


def _drop_order(rows: DataFrame) -> DataFrame:
    """(file_date, prev_date, next_date): each drop of a table with its neighbours."""
    drops = rows.select("file_date").distinct()
    w = Window.orderBy("file_date")
    return drops.select(
        "file_date", F.lag("file_date").over(w).alias("prev_date"),
        F.lead("file_date").over(w).alias("next_date"),
    )


def dimension_changes(source: DropSource, tables: Sequence[str] = ("circuits", "races", "constructors", "drivers")) -> DataFrame:
    """Entities added, removed or changed between consecutive snapshots, per table.

    The list of a table's drops is tiny (one row per delivery), so ordering it
    in one task is harmless; the entity rows themselves meet in equi-joins on
    (id, drop).
    """
    parts = []
    for name in tables:
        spec = dataset(name)
        id_col = spec.keys[0]
        rows = source.read(name).distinct()
        order = _drop_order(rows)
        later = rows.join(order, on="file_date").where(F.col("prev_date").isNotNull()).select(
            *spec.columns, "file_date"
        ).alias("n")
        earlier = rows.join(order, on="file_date").where(F.col("next_date").isNotNull()).select(
            *[F.col(c) for c in spec.columns], F.col("next_date").alias("file_date")
        ).alias("o")
        j = later.join(
            earlier,
            (F.col(f"n.{id_col}") == F.col(f"o.{id_col}")) & (F.col("n.file_date") == F.col("o.file_date")),
            "full_outer",
        )
        cols = [c for c in spec.columns]
        change = (
            F.when(F.col(f"o.{id_col}").isNull(), "added")
            .when(F.col(f"n.{id_col}").isNull(), "removed")
            .otherwise("changed")
        )
        diff = changed_columns(cols)
        out = j.select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col(f"n.{id_col}"), F.col(f"o.{id_col}")).cast("long").alias("entity_id"),
            F.coalesce(F.col("n.file_date"), F.col("o.file_date")).alias("file_date"),
            change.alias("change"),
            F.when(change == "changed", diff).otherwise(F.lit("")).alias("columns"),
        )
        parts.append(out.where((F.col("change") != "changed") | (F.col("columns") != "")))
    return reduce(DataFrame.unionByName, parts)


def drop_inventory(source: DropSource) -> DataFrame:
    """Rows, distinct rows and races per (drop, dataset)."""
    parts = []
    for spec in DATASETS:
        df = source.read(spec.name)
        has_race = "raceId" in spec.columns
        rows = df.groupBy("file_date").agg(
            F.count(F.lit(1)).alias("rows"),
            (F.countDistinct("raceId") if has_race else F.lit(None).cast("long")).alias("races"),
        )
        distinct = df.distinct().groupBy("file_date").agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            rows.join(distinct, on="file_date").select(
                "file_date", F.lit(spec.name).alias("dataset"), "rows", "distinct_rows", "races"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def lap_totals_check(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Current results whose lap count or total time disagrees with their lap times."""
    per = laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("milliseconds").cast("long").alias("lap_ms")
    )
    j = results.join(per, on=["race_id", "driver_id"], how="left").withColumn(
        "lap_rows", F.coalesce(F.col("__rows"), F.lit(0)).cast("long")
    )
    bad = (F.col("laps") != F.col("lap_rows")) | (
        F.col("milliseconds").isNotNull() & ~F.col("milliseconds").cast("long").eqNullSafe(F.col("lap_ms"))
    )
    return j.where(bad).select(
        "race_id", "driver_id", F.col("laps").alias("result_laps"), "lap_rows",
        F.col("milliseconds").alias("result_ms"), "lap_ms",
    )


def late_arrivals(source: DropSource, race_dates: DataFrame, drop_dates: Sequence[str]) -> DataFrame:
    """Fact rows that arrive after the drop due after their race, per dataset and drop.

    ``race_dates`` maps ``raceId`` to the ``date`` of its latest listing.  The
    due drop is the first drop dated strictly after the race, looked up in the
    (short, ordered) list of drop dates with an array expression, so no join
    against the drop list is needed.
    """
    dates = F.array(*[F.lit(d) for d in sorted(drop_dates)])
    due = F.element_at(F.filter(dates, lambda d: d > F.date_format(F.col("date"), "yyyy-MM-dd")), 1)
    due_by_race = race_dates.where(F.col("date").isNotNull()).select("raceId", due.alias("__due"))
    parts = []
    for name in FACT_NAMES:
        rows = source.read(name).select("raceId", "file_date").join(due_by_race, on="raceId")
        late = rows.where(F.col("__due").isNotNull() & (F.col("file_date") > F.col("__due")))
        parts.append(
            late.groupBy("file_date").agg(
                F.count(F.lit(1)).alias("late_rows"), F.countDistinct("raceId").alias("races")
            ).select(F.lit(name).alias("dataset"), "file_date", "late_rows", "races")
        )
    return reduce(DataFrame.unionByName, parts)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, filled values and distinct values of every column of the named tables.

    Each table is read once; text is compared exactly.
    """
    parts = []
    for name, df in tables.items():
        figures = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled"),
                               F.count_distinct(c).alias("distinct_values")) for c in df.columns]).alias("columns"),
        )
        parts.append(figures.select(F.lit(name).alias("dataset"), "row_count", F.inline("columns"))
                     .select("dataset", "column_name", "row_count", "filled", "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row ``n``: the rows found only before or only after, counting multiplicity.

    Rows fall into groups by their hash.  Only groups whose sums of hashes
    differ are compared row by row, so unchanged rows never travel.
    """
    columns = before.columns
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    both = before.withColumn("__side", F.lit(1)).unionByName(after.withColumn("__side", F.lit(-1)))
    both = both.withColumn("__hash", digest).withColumn("__group", F.pmod("__hash", F.lit(CHECKSUMS)))
    low, high = F.col("__hash").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned("__hash", 32)
    sums = both.groupBy("__group").agg(*[F.sum(F.col("__side") * part).alias(name) for name, part in
                                         (("rows", F.lit(1)), ("low", low), ("high", high))])
    differing = sums.where("rows != 0 or low != 0 or high != 0").select("__group")
    suspects = both.join(F.broadcast(differing), "__group", "left_semi")
    return suspects.groupBy(*columns).agg(F.sum("__side").alias("n")).agg(F.coalesce(F.sum(F.abs("n")), F.lit(0)).alias("n"))
