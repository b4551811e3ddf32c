"""What planners need from arrivals by service day: layovers, and a timetable that buses can keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlag.functions import clock_seconds
from transitlag.session import bounded_broadcast


def _single_calls(arrivals: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Arrivals without those at stops that their trip calls at more than once: a ping there may belong to either call."""
    calls = stop_times.groupBy("trip_id", "stop_id").agg(F.min("stop_sequence").alias("a"), F.max("stop_sequence").alias("b"))
    return arrivals.join(bounded_broadcast(calls.where("a < b").select("trip_id", "stop_id")), ["trip_id", "stop_id"], "left_anti")


def trip_turnarounds(arrivals: DataFrame, stop_times: DataFrame) -> DataFrame:
    """How late each vehicle ended a trip and began the next, and the layover between.

    ``arrivals`` are those of ``service_day_arrivals`` with ``keep=["vehicle_id"]``. A
    layover is negative where the vehicle's trips overlap. A vehicle's first trip of a
    service day has no row.
    """
    run = ["vehicle_id", "service_date", "trip_id"]
    at = F.struct("actual_arrival_time", "planned_arrival_time", "stop_sequence", "stop_id", "delay_minutes")
    runs = _single_calls(arrivals.where("vehicle_id IS NOT NULL"), stop_times).groupBy(*run).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    order = Window.partitionBy("vehicle_id", "service_date").orderBy("first.actual_arrival_time", "last.actual_arrival_time", "trip_id")
    pairs = runs.withColumn("previous", F.lag(F.struct("trip_id", "last")).over(order)).where("previous IS NOT NULL")
    return pairs.select(
        *run, F.col("previous.trip_id").alias("previous_trip_id"),
        F.timestamp_diff("SECOND", F.col("previous.last.actual_arrival_time"), F.col("first.actual_arrival_time")).alias("layover_s"),
        F.col("previous.last.delay_minutes").alias("delay_before"), F.col("first.delay_minutes").alias("delay_after"))


def _clock(seconds):
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)


def propose_timetable(stop_times: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The stop times with each clock moved by the call's median delay in ``arrivals``.

    ``arrivals`` are those of ``service_day_arrivals`` on the days to learn from. A call
    without any follows the call before it. No call is moved before midnight of its
    service day or before the previous call, and no departure before its arrival.
    Calls without an arrival clock stay as they are, and so do trips whose clocks run
    backwards.
    """
    late = F.timestamp_diff("SECOND", F.col("planned_arrival_time"), F.col("actual_arrival_time"))
    key = ["trip_id", "stop_id", "stop_sequence"]
    shifts = _single_calls(arrivals, stop_times).withColumn("late", late).groupBy(*key).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY late)").cast("bigint").alias("shift"))
    calls = stop_times.withColumn("arrival", clock_seconds("arrival_time")).withColumn("departure", clock_seconds("departure_time"))
    calls = calls.join(shifts, key, "left")

    trip = Window.partitionBy("trip_id")
    earlier = trip.orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    backwards = F.coalesce(F.max("arrival").over(earlier) > F.col("arrival"), F.lit(False))
    calls = calls.withColumn("backwards", backwards).withColumn("fixed", F.max("backwards").over(trip) | F.col("arrival").isNull())
    so_far = Window.partitionBy("trip_id", "fixed").orderBy("stop_sequence", "arrival", "stop_id").rowsBetween(Window.unboundedPreceding, 0)
    calls = calls.withColumn("shift", F.coalesce(F.last("shift", ignorenulls=True).over(so_far), F.lit(0)))
    calls = calls.withColumn("new", F.greatest(F.max(F.col("arrival") + F.col("shift")).over(so_far), F.lit(0)))
    leaves = F.greatest(F.col("departure") + F.col("new") - F.col("arrival"), F.col("new"))
    return calls.withColumns({
        "arrival_time": F.when(F.col("fixed"), F.col("arrival_time")).otherwise(_clock(F.col("new"))),
        "departure_time": F.when(F.col("fixed") | F.col("departure").isNull(), F.col("departure_time")).otherwise(_clock(leaves)),
    }).select(*stop_times.columns)
