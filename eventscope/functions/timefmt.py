"""Time helpers that do not depend on the session time zone.

Calendar buckets (UTC hour, UTC date) are computed from epoch microseconds, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventscope.functions.arith import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour containing ``ts``; null if that is before the first timestamp."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(F.try_subtract(us, F.pmod(us, F.lit(MICROS_PER_HOUR))))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond.

    Times so far apart that the difference exceeds 64 bits are subtracted as doubles.
    """
    a, b, unit = F.unix_micros(later), F.unix_micros(earlier), F.lit(float(MICROS_PER_SECOND))
    return F.coalesce(F.try_subtract(a, b) / unit, a / unit - b / unit)


def utc_text(ts: Column, pattern: str) -> Column:
    """Render ``ts`` as UTC wall-clock text with a datetime ``pattern``."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_wall_clock(ts: Column) -> Column:
    """``ts`` as a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + (ts - F.timestamp_seconds(F.lit(0)))


def java_timestamp_text(ts: Column) -> Column:
    """UTC text in the layout of ``java.sql.Timestamp.toString``: ``yyyy-MM-dd HH:mm:ss.f``.

    The fraction keeps its significant digits and is ``0`` for a whole second,
    e.g. ``2026-03-02 10:05:00.0`` and ``2026-03-02 10:05:14.999``.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    digits = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    fraction = F.when(micros == 0, F.lit("0")).otherwise(digits)
    # Java prints years past 9999 without the sign that Spark's formatter adds.
    wall = F.regexp_replace(utc_text(ts, "yyyy-MM-dd HH:mm:ss"), r"^\+", "")
    return F.concat(wall, F.lit("."), fraction)
