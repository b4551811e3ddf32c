"""Epochs, instants and local wall-clock times.

Three kinds of time meet in this project: the instant a vehicle reported
(``TIMESTAMP``, used for keys), the local wall clock of that instant
(``TIMESTAMP_NTZ``, used for arithmetic against the timetable) and the local
calendar day (``DATE``, used for partitioning). All conversions here are
independent of the Spark session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The network's local zone; Malaysia has used UTC+8 without daylight saving since 1982.
DEFAULT_TIMEZONE = "Asia/Kuala_Lumpur"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(text: Column | str) -> Column:
    """Whole epoch seconds from text; null when null or not an integer."""
    return _col(text).cast("string").try_cast("bigint")


# Epoch seconds of the years 1 to 9999, less a day at either end for any zone's offset.
FIRST_EPOCH, LAST_EPOCH = -62_135_510_400, 253_402_214_400


def epoch_to_instant(epoch: Column | str) -> Column:
    """Epoch seconds to a ``TIMESTAMP`` instant.

    Null outside the years 1 to 9999. Such epochs come from clocks that count
    milliseconds or microseconds; most readers cannot hold the dates they give.
    """
    return F.timestamp_seconds(F.when(_col(epoch).between(FIRST_EPOCH, LAST_EPOCH), _col(epoch)))


def local_datetime(epoch: Column | str, tz: str = DEFAULT_TIMEZONE) -> Column:
    """Wall-clock time of an epoch in zone ``tz``, as ``TIMESTAMP_NTZ``.

    ``from_utc_timestamp`` with a literal zone shifts the instant by the
    zone's offset at that instant (daylight saving included); its
    microseconds are then placed on the NTZ epoch, so the session time zone
    never enters. This is several times cheaper per row than
    ``convert_timezone``, which resolves its zones on every row.
    """
    shifted = F.from_utc_timestamp(epoch_to_instant(epoch), tz)
    return F.timestamp_add("MICROSECOND", F.unix_micros(shifted), _epoch_ntz())


def local_date(epoch: Column | str, tz: str = DEFAULT_TIMEZONE) -> Column:
    """Calendar day of an epoch in zone ``tz``."""
    return local_datetime(epoch, tz).cast("date")


def _to_minute(t: Column) -> Column:
    # date_trunc would turn an NTZ value into a zoned one; subtract the seconds instead.
    return F.timestamp_add("SECOND", -F.second(t), t)


def delay_minutes(actual: Column | str, planned: Column | str, mode: str = "boundary") -> Column:
    """Signed delay in whole minutes, positive when late.

    ``mode="boundary"`` counts minute boundaries crossed (08:00:50 to
    08:01:10 is 1); ``mode="elapsed"`` truncates the elapsed time (it is 0).
    """
    if mode == "elapsed":
        return elapsed_minutes(actual, planned)
    if mode != "boundary":
        raise ValueError(f"unknown delay mode {mode!r}")
    a, p = _col(actual), _col(planned)
    return F.timestamp_diff("MINUTE", _to_minute(p), _to_minute(a))


def hour_of_day(t: Column | str) -> Column:
    """Hour (0-23) of a local time."""
    return F.hour(_col(t))


def elapsed_minutes(actual: Column | str, planned: Column | str) -> Column:
    """Signed delay as whole elapsed minutes, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(planned), _col(actual))
