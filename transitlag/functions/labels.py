"""Display labels used by the dashboard reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_label(hour: Column | str) -> Column:
    """12-hour clock label of an hour 0-23: ``12 AM``, ``05 AM``, ``12 PM``, ``10 PM``.

    Built from the hour number with ``format_string``; ``date_format`` would
    depend on the session time zone for NTZ values in a daylight-saving gap.
    """
    h = _col(hour)
    h12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    return F.when(h.isNotNull(), F.format_string("%02d %s", h12, F.when(h < 12, "AM").otherwise("PM")))


def location_label(lat: Column | str, lon: Column | str) -> Column:
    """``lat,lon`` text, latitude first; null when either is null."""
    return F.concat(_col(lat).cast("string"), F.lit(","), _col(lon).cast("string"))


def member_table_name(member: Column | str, suffix: Column | str = "") -> Column:
    """Table name for an archive member: ``stops.txt`` -> ``stops`` plus a feed suffix."""
    sfx = F.lit(suffix) if isinstance(suffix, str) else suffix
    return F.concat(F.regexp_replace(_col(member), r"\.txt$", ""), sfx)


def ping_json(trip: Column | str = "trip", position: Column | str = "position", timestamp: Column | str = "timestamp",
              vehicle: Column | str = "vehicle") -> Column:
    """One ping as snapshot JSON text: camelCase keys, quoted epoch, unset fields omitted."""
    return F.to_json(F.struct(_col(trip).alias("trip"), _col(position).alias("position"),
                              _col(timestamp).cast("string").alias("timestamp"), _col(vehicle).alias("vehicle")),
                     {"ignoreNullFields": "true"})
