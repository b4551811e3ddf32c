"""Timetable dimensions: stops, calls, last stop of each trip, eligible calls.

Timetable tables hold every feed together, tagged by a ``feed`` column.
Identifiers are not scoped by feed: a ``stop_id`` listed by two feeds gives
each of its calls both coordinate pairs, and the nearer one wins later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlag.functions import clock_hour, clock_seconds
from transitlag.session import bounded_broadcast

STAGED_STOP_COLUMNS = ["stop_id", "stop_name", "stop_lat", "stop_lon"]
STAGED_STOP_TIME_COLUMNS = ["trip_id", "stop_id", "stop_sequence", "stop_headsign", "arrival_time", "departure_time"]
CALL_COLUMNS = ["stop_id", "stop_name", "stop_lat", "stop_lon", "arrival_time", "departure_time", "trip_id",
                "stop_sequence"]

# Planned arrival hours (of the 24-hour day) that receive an estimate: 05:00:00 to 22:59:59.
SERVICE_START_HOUR = 5
SERVICE_END_HOUR = 23


def stage_stops(stops: DataFrame) -> DataFrame:
    """Identifier, name and coordinates of each stop row."""
    return stops.select(*STAGED_STOP_COLUMNS)


def stage_stop_times(stop_times: DataFrame) -> DataFrame:
    """Trip, stop, sequence, headsign and both clocks of each call, clocks unparsed."""
    return stop_times.select(*STAGED_STOP_TIME_COLUMNS)


def union_stops(*feeds: DataFrame) -> DataFrame:
    """``UNION ALL`` of several feeds' staged stops; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def union_stop_times(*feeds: DataFrame) -> DataFrame:
    """``UNION ALL`` of several feeds' staged stop times."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def attach_stop_coordinates(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Every pair of a call and a stop row with equal ``stop_id`` (inner join).

    Unknown stops drop their calls; a stop listed twice doubles its calls.
    The stops side is bounded by the network and is broadcast after a size check.
    """
    s = stage_stops(stops)
    return stop_times.join(bounded_broadcast(s), "stop_id", "inner").select(*CALL_COLUMNS)


def last_stop_sequence(calls: DataFrame) -> DataFrame:
    """Highest ``stop_sequence`` of each trip among calls with a known stop."""
    return calls.groupBy("trip_id").agg(F.max("stop_sequence").alias("max_stop_sequence"))


def stop_calls_with_coordinates(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Calls of all feeds with their stop's name and coordinates."""
    return attach_stop_coordinates(stage_stop_times(stop_times), stops)


def with_last_sequence(calls: DataFrame) -> DataFrame:
    """Add each trip's ``max_stop_sequence`` to its calls.

    A window over ``trip_id`` computes it in the same shuffle that groups the
    calls by trip, instead of aggregating and joining back.
    """
    from pyspark.sql import Window

    return calls.withColumn("max_stop_sequence", F.max("stop_sequence").over(Window.partitionBy("trip_id")))


def exclude_first_stop(calls: DataFrame) -> DataFrame:
    """Drop calls whose ``stop_sequence`` is literally 1 (a zero-based trip keeps its origin)."""
    return calls.filter(F.col("stop_sequence") != 1)


def exclude_last_stop(calls: DataFrame) -> DataFrame:
    """Drop each trip's call at ``max_stop_sequence`` (from ``with_last_sequence``)."""
    return calls.filter(F.col("stop_sequence") != F.col("max_stop_sequence"))


def filter_service_hours(calls: DataFrame, start_hour: int = SERVICE_START_HOUR,
                         end_hour: int = SERVICE_END_HOUR) -> DataFrame:
    """Keep calls whose planned arrival hour, ``floor(seconds / 3600) mod 24``, is in ``[start_hour, end_hour)``.

    A null or malformed arrival clock drops the call.
    """
    hour = F.floor(clock_seconds("arrival_time") / 3600) % 24
    return calls.filter((hour >= start_hour) & (hour < end_hour))


def eligible_calls(
    calls: DataFrame,
    start_hour: int = SERVICE_START_HOUR,
    end_hour: int = SERVICE_END_HOUR,
) -> DataFrame:
    """Calls that can receive an estimated arrival.

    Drops a trip's first stop (a ``stop_sequence`` of literally 1), its last
    stop (the highest sequence among calls with a known stop) and calls whose
    planned arrival hour, ``floor(seconds / 3600) mod 24``, falls outside
    ``[start_hour, end_hour)`` or cannot be parsed.
    """
    kept = filter_service_hours(exclude_last_stop(exclude_first_stop(with_last_sequence(calls))), start_hour,
                                end_hour)
    return kept.withColumn("arrival_seconds", clock_seconds("arrival_time")).select(
        *CALL_COLUMNS, "max_stop_sequence", "arrival_seconds"
    )


def planned_clock_times(stop_times: DataFrame) -> DataFrame:
    """Every call's clocks as seconds of the service day, its hour and past-midnight flag."""
    arr = clock_seconds("arrival_time")
    return stop_times.select(
        "feed", "trip_id", "stop_id", "stop_sequence",
        arr.alias("arrival_seconds"),
        clock_seconds("departure_time").alias("departure_seconds"),
        (F.floor(arr / 3600) % 24).cast("int").alias("arrival_hour"),
        F.when(arr.isNotNull(), clock_hour("arrival_time") >= 24).alias("arrival_next_day"),
    )
