"""Column expressions used across the pipeline.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A start time of day on a 24-hour clock, HH:MM:SS.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A lap or session time, minutes:seconds.milliseconds (m:ss.SSS).
LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def struct_field(column: ColumnOrName, name: str) -> Column:
    """One field of a struct column, NULL when the struct is NULL."""
    return _col(column).getField(name)


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def combine_date_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """A calendar date plus a ``HH:MM:SS`` start time as a timestamp, no zone shift.

    NULL when the date is NULL or the time is missing, ``\\N`` or not a valid
    24-hour clock time; such rows are kept by the caller.
    """
    d, t = _col(date), _col(time)
    stamp = F.try_to_timestamp(
        F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t), F.lit("yyyy-MM-dd HH:mm:ss")
    )
    return F.when(d.isNotNull() & t.rlike(CLOCK_TIME), stamp)


def audit_timestamp(as_of: dt.datetime | None = None) -> Column:
    """Load time: one value for every row of a query, or a fixed ``as_of``."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def position_score(position: ColumnOrName, cutoff: int = 10) -> Column:
    """``cutoff + 1 - position``: 10 for a win down to 1 for tenth, whatever points were paid."""
    return (F.lit(cutoff + 1) - _col(position)).cast("int")


def round_mean(total: ColumnOrName, count: ColumnOrName, digits: int = 2) -> Column:
    """Exact mean of an integer total over a count, rounded half away from zero.

    Integer arithmetic avoids the binary-fraction error of ``round(avg(x), 2)``,
    where a mean such as 1.005 is stored just below the tie.
    """
    scale = 10**digits
    s, n = _col(total).cast("long"), _col(count).cast("long")
    num = F.abs(s) * (2 * scale) + n
    magnitude = F.floor(num / (n * 2)).cast("long")
    signed = F.when(s < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, signed.cast("double") / F.lit(float(scale)))


def lap_time_ms(text: ColumnOrName) -> Column:
    """``m:ss.SSS`` text to milliseconds; NULL for ``\\N``, empty or malformed text."""
    t = _col(text)
    minutes = F.regexp_extract(t, LAP_TIME, 1).cast("long")
    seconds = F.regexp_extract(t, LAP_TIME, 2).cast("long")
    millis = F.regexp_extract(t, LAP_TIME, 3).cast("long")
    total = minutes * 60000 + seconds * 1000 + millis
    return F.when(t.rlike(LAP_TIME) & (total <= F.lit(2**31 - 1)), total.cast("int"))


def nullif_marker(column: ColumnOrName, marker: str = "\\N") -> Column:
    """Opt-in: the missing-value marker as NULL (by default it is kept as text)."""
    c = _col(column)
    return F.when(c == F.lit(marker), F.lit(None).cast("string")).otherwise(c)
