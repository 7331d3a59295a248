"""Generic DataFrame building blocks: projections, filters, joins, aggregates.

Every function takes column names as arguments, so it works on any table.
All of them compose native DataFrame operators and leave physical planning to
Catalyst: filters and projections are pushed into scans, and joins carry no
hints, so adaptive execution chooses a broadcast only once the runtime size of
a side is known to be under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ---------------------------------------------------------------- projections


def select_columns(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keeps, orders and aliases columns."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns (for example camelCase to snake_case) in one projection."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*columns)


def add_lineage(df: DataFrame, **constants: object) -> DataFrame:
    """Adds constant lineage columns such as ``data_source`` or ``env``."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in constants.items()})


# -------------------------------------------------------------------- filters


def filter_batch(df: DataFrame, file_date: str, column: str = "file_date") -> DataFrame:
    """Rows last written by one drop."""
    return df.where(F.col(column) == F.lit(file_date))


def filter_top_finishers(
    df: DataFrame, file_date: str, cutoff: int = 10, position: str = "position"
) -> DataFrame:
    """``position <= cutoff`` in one drop; NULL positions drop out."""
    return df.where((F.col(position) <= F.lit(cutoff)) & (F.col("file_date") == F.lit(file_date)))


def filter_year_range(df: DataFrame, first: int, last: int, column: str = "race_year") -> DataFrame:
    """Inclusive range of seasons."""
    return df.where(F.col(column).between(first, last))


def filter_in_list(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """List membership; an empty list keeps no rows."""
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(list(values)))


# ---------------------------------------------------------------------- joins


def join_dimension(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Inner join to a dimension, optionally projecting the result."""
    out = left.join(right, on=key, how="inner")
    return out.select(*columns) if columns is not None else out


def join_snowflake(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Chains inner joins of a fact to its dimensions; rows without a match are lost."""
    out = fact
    for dim, key in dimensions:
        out = out.join(dim, on=key, how="inner")
    return out


def join_semi(df: DataFrame, members: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keeps the rows of ``df`` whose key occurs in ``members`` (``IN (subquery)``)."""
    return df.join(members, on=key, how="left_semi")


# ----------------------------------------------------------------- aggregates


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One-row frame with the row count, computed by Spark."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, kept distributed (no collect)."""
    return df.select(column).distinct()


def pick_one_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], highest: bool = False
) -> DataFrame:
    """One row per key: the row lowest (or highest) in ``order``, deterministic on ties.

    The smallest or largest struct of the order and then every other column is
    the row itself, so each row is carried once.  As an aggregate rather than a
    window it combines rows before the shuffle, and no task holds a hot key whole.
    """
    rest = [c for c in df.columns if c not in keys]
    first = [(F.col(o) if isinstance(o, str) else o).alias(f"__order{i}") for i, o in enumerate(order)]
    packed = F.struct(*first, *[c for c in rest if c not in order])
    agg = df.groupBy(*keys).agg((F.max(packed) if highest else F.min(packed)).alias("__row"))
    place = {o: f"__order{i}" for i, o in enumerate(order) if isinstance(o, str)}
    return agg.select(*[F.col(c) if c in keys else F.col(f"__row.{place.get(c, c)}").alias(c) for c in df.columns])


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key, the one lowest in ``order``; exact repeats collapse."""
    return pick_one_per_key(df, keys, order, highest=False)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str = "file_date") -> DataFrame:
    """One row per key, the one highest in ``order`` (the latest drop)."""
    return pick_one_per_key(df, keys, [order], highest=True)


def grouped_sum(df: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def conditional_count(condition: Column) -> Column:
    """Number of rows meeting ``condition``; 0 when none do."""
    return F.count(F.when(condition, F.lit(1)))


def grouped_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, sum and mean in one pass; the count includes NULL values, the others skip them."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.sum(value).alias("sum"), F.avg(value).alias("mean")
    )


def having_min_count(df: DataFrame, count_column: str, minimum: int) -> DataFrame:
    """Keeps aggregated groups whose count reaches ``minimum``."""
    return df.where(F.col(count_column) >= F.lit(minimum))


# -------------------------------------------------------------------- windows


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """Rank per partition, the highest values of ``order`` first and NULLs last; ties share a rank and leave a gap.

    Equal values are counted before they are ordered, so a task holds the
    distinct values of a partition, not its rows.
    """
    keys = [*partition, *order]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__count"))
    above = Window.partitionBy(*partition).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    place = F.coalesce(F.sum("__count").over(above.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1
    places = counts.select(*[F.col(k).alias(f"__{k}") for k in keys], place.cast("int").alias(name))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(places, same).drop(*[f"__{k}" for k in keys])


def rank_global(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Rank over all rows, as :func:`rank_within`; one task holds the distinct values."""
    return rank_within(df, [], order, name)


def top_k_with_ties(df: DataFrame, rank_column: str, k: int) -> DataFrame:
    """``rank <= k``: more than k rows pass when there are ties at k."""
    return df.where(F.col(rank_column) <= F.lit(k))


def sort_descending(df: DataFrame, column: str) -> DataFrame:
    return df.orderBy(F.col(column).desc_nulls_last())


def sort_mixed(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    return df.orderBy(*columns)
