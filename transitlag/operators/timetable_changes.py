"""What a new timetable version changes, call by call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlag.functions import clock_seconds

CALL = ["feed", "trip_id", "stop_sequence"]


def _values(rows: str, field: str) -> Column:
    return F.array_sort(F.array_distinct(F.filter(F.transform(rows, lambda r: r[field]), lambda v: v.isNotNull())))


def timetable_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Calls that differ between two versions of the stop times, with each version's stops and arrival seconds.

    A call is a ``(feed, trip_id, stop_sequence)`` and may have several rows. Its
    content is their set of stop, arrival and departure, with clocks as seconds, so
    repeated rows and the spelling of clocks make no difference. ``change`` is
    ``added``, ``removed`` or ``changed``.
    """
    def rows(version: DataFrame, is_new: bool) -> DataFrame:
        content = F.struct("stop_id", clock_seconds("arrival_time").alias("arrival"), clock_seconds("departure_time").alias("departure"))
        return version.select(*CALL, F.lit(is_new).alias("is_new"), content.alias("content"))

    both = rows(old, False).unionByName(rows(new, True))
    calls = both.groupBy(*CALL).agg(
        F.sort_array(F.collect_set(F.when(~F.col("is_new"), F.col("content")))).alias("old"),
        F.sort_array(F.collect_set(F.when(F.col("is_new"), F.col("content")))).alias("new"))
    change = F.when(F.size("old") == 0, "added").when(F.size("new") == 0, "removed").otherwise("changed")
    return calls.where("NOT old <=> new").select(
        *CALL, change.alias("change"), _values("old", "stop_id").alias("old_stops"), _values("new", "stop_id").alias("new_stops"),
        _values("old", "arrival").alias("old_arrivals"), _values("new", "arrival").alias("new_arrivals"))
