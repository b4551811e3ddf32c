"""Times between buses at a stop, and between stops on a bus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlag.operators.quality import scheduled_runs
from transitlag.operators.reports import DateLike
from transitlag.session import bounded_broadcast


def _wait_minutes(gap: str) -> Column:
    """Mean wait of passengers who come at any time, from the seconds between buses; null without any."""
    return F.sum(F.col(gap) * F.col(gap)) / F.nullif(2 * F.sum(gap), F.lit(0)) / 60


def excess_wait_by_stop(trips: DataFrame, eligible: DataFrame, mart: DataFrame, start_date: DateLike, end_date: DateLike) -> DataFrame:
    """How much longer passengers wait than planned, per route, direction, stop and service date.

    Who comes to a stop at random waits half a gap, and more often comes in a long
    gap than in a short one: the mean wait is the sum of squared gaps over twice
    their sum. Bunched or missing buses raise it. ``eligible`` calls give the planned
    times and the ``mart`` the observed ones; each trip counts once at a stop. Stops
    that only one trip serves on a day have no row.
    """
    runs = scheduled_runs(trips, start_date, end_date, keep=["direction_id"])
    planned = eligible.groupBy("trip_id", "stop_id").agg(F.min(F.col("arrival_seconds") % 86_400).alias("planned"))
    seconds = F.timestamp_diff("SECOND", F.col("position_date").cast("timestamp_ntz"), F.col("actual_arrival_time"))
    seen = mart.where(F.col("position_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))
    seen = seen.groupBy("trip_id", "stop_id", F.col("position_date").alias("service_date")).agg(F.min(seconds).alias("seen"))
    served = runs.join(bounded_broadcast(planned), "trip_id").join(seen, ["trip_id", "stop_id", "service_date"], "left")
    key = ["route_id", "direction_id", "stop_id", "service_date"]
    gaps = served.select(*key, "planned", "seen", *[
        (F.col(c) - F.lag(c).over(Window.partitionBy(*key).orderBy(F.asc_nulls_last(c)))).alias(f"{c}_gap") for c in ("planned", "seen")])
    waits = gaps.groupBy(*key).agg(
        F.count("*").alias("scheduled"), F.count("seen").alias("observed"),
        _wait_minutes("planned_gap").alias("planned_wait"), _wait_minutes("seen_gap").alias("observed_wait"))
    return waits.where("scheduled >= 2").withColumn("excess_wait", F.col("observed_wait") - F.col("planned_wait"))


def segment_running_times(mart: DataFrame) -> DataFrame:
    """Planned and observed seconds from stop to stop, per route and hour of the planned start.

    A trip's visits on one day are taken in the order of the timetable; each and the
    next one form a segment, even if a call between them has no estimate. Tied
    arrivals count as one visit at the earliest time.
    """
    run = ["route_id", "trip_id", "position_date"]
    visits = mart.groupBy(*run, "stop_sequence", "stop_id").agg(
        F.min("actual_arrival_time").alias("seen"), F.min("planned_arrival_time").alias("planned"))
    order = Window.partitionBy(*run).orderBy("stop_sequence", "stop_id")
    following = F.lead(F.struct("stop_id", "seen", "planned")).over(order)
    segments = visits.withColumn("next", following).where("next IS NOT NULL").select(
        "route_id", F.col("stop_id").alias("from_stop_id"), F.col("next.stop_id").alias("to_stop_id"), F.hour("planned").alias("hour"),
        F.timestamp_diff("SECOND", F.col("planned"), F.col("next.planned")).alias("planned_s"),
        F.timestamp_diff("SECOND", F.col("seen"), F.col("next.seen")).alias("observed_s"))
    # An exact median counts each different number of seconds once, so a group stays small.
    return segments.groupBy("route_id", "from_stop_id", "to_stop_id", "hour").agg(
        F.count("*").alias("runs"), F.avg("planned_s").alias("planned_s"), F.avg("observed_s").alias("observed_s"),
        F.median("observed_s").alias("median_observed_s"))
