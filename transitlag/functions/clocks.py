"""Timetable clock strings.

A timetable clock is ``H:MM:SS`` or ``HH:MM:SS`` text measured from the start
of the service day, so its hour may be 24 or more for service past midnight.
A clock is well formed when, after trimming outer spaces, it is exactly three
colon-separated groups of ASCII digits. Anything else parses to null rather
than failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK_PATTERN = r"^([0-9]+):([0-9]+):([0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_parts(text: Column | str) -> tuple[Column, Column, Column]:
    """Hour, minute and second of a clock as longs; all null when malformed."""
    trimmed = F.trim(_col(text))
    ok = trimmed.rlike(_CLOCK_PATTERN)
    h, m, s = (F.when(ok, F.regexp_extract(trimmed, _CLOCK_PATTERN, i).try_cast("bigint")) for i in (1, 2, 3))
    return h, m, s


def clock_seconds(text: Column | str) -> Column:
    """Seconds since the start of the service day: ``h*3600 + m*60 + s``."""
    h, m, s = clock_parts(text)
    return F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)


def clock_hour(text: Column | str) -> Column:
    """The clock's hour field as written (may be 24 or more)."""
    return clock_parts(text)[0]


def service_date(day: Column | str, text: Column | str) -> Column:
    """The day a clock is anchored to: one day earlier when its hour is 24 or more."""
    h = clock_hour(text)
    return F.date_sub(_col(day), F.when(h >= 24, F.lit(1)).otherwise(F.lit(0)))


def planned_datetime(day: Column | str, text: Column | str) -> Column:
    """Local planned time: midnight of ``service_date(day, text)`` plus the clock's seconds.

    Built on ``TIMESTAMP_NTZ`` so the session time zone never shifts it.
    """
    secs = clock_seconds(text)
    midnight = service_date(day, text).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", secs, midnight)
