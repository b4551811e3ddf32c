"""Arrivals by service day, for every call of the timetable.

The punctuality mart looks for arrivals on one local day and leaves out first and
last stops and the night. Here a ping counts for a call only near its planned time,
so a trip may pass midnight and a stop may be visited twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlag.functions import clock_seconds, delay_minutes, distance_m
from transitlag.session import bounded_broadcast

DAY = 86_400
COLUMNS = ["trip_id", "stop_id", "stop_sequence", "service_date", "planned_arrival_time", "actual_arrival_time", "route_id",
           "min_distance", "delay_minutes"]


def service_day_arrivals(staged: DataFrame, calls: DataFrame, window: int = 60, keep: Sequence[str] = ()) -> DataFrame:
    """The closest ping to each call's stop, at most ``window`` minutes (below 720) from the planned time.

    ``calls`` are those of ``stop_calls_with_coordinates``. A planned time is the
    service date's midnight plus the call's clock, so 24:10:00 falls on the next
    day. Equal distances go to the ping nearest to the plan, then to the earliest.
    Calls without a clock or coordinates, and calls that no ping came near in time,
    have no row. ``keep`` names further columns of the ping to return.

    The day is cut into equal stretches no shorter than the window. A call is
    looked up in its own stretch and both neighbours, so pings meet only the calls
    of their trip that are due around then.
    """
    if not 0 <= window < 720:
        raise ValueError("window must be at least 0 and below 720 minutes")
    stretches = DAY // (60 * max(window, 1))
    stretch = lambda seconds: F.floor(seconds * stretches / DAY).cast("int")
    due = calls.select("trip_id", "stop_id", "stop_sequence", "stop_lat", "stop_lon", clock_seconds("arrival_time").alias("arrival_seconds"))
    due = due.where("arrival_seconds IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL").distinct()
    at = stretch(F.col("arrival_seconds") % DAY)
    near = F.array_distinct(F.array(*[(at + i + stretches) % stretches for i in (-1, 0, 1)]))
    due = due.withColumn("stretch", F.explode(near))

    clock = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("actual_arrival_time"))
    pings = staged.where("trip_id IS NOT NULL AND actual_arrival_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    pings = pings.select("trip_id", "route_id", "latitude", "longitude", "actual_arrival_time", clock.alias("clock"), *keep)
    pings = pings.withColumn("stretch", stretch(F.pmod("clock", F.lit(DAY))))

    # Within half a day only one service date can be meant.
    pairs = pings.join(bounded_broadcast(due), ["trip_id", "stretch"])
    pairs = pairs.withColumn("day", F.floor((F.col("clock") - F.col("arrival_seconds") + DAY // 2) / DAY))
    pairs = pairs.withColumn("off", F.abs(F.col("clock") - F.col("arrival_seconds") - F.col("day") * DAY)).where(F.col("off") <= 60 * window)
    pairs = pairs.withColumn("min_distance", distance_m("longitude", "latitude", "stop_lon", "stop_lat")).where("min_distance IS NOT NULL")
    call = Window.partitionBy("trip_id", "stop_id", "stop_sequence", "day", "arrival_seconds")
    best = pairs.withColumn("place", F.row_number().over(call.orderBy("min_distance", "off", "clock"))).where("place = 1")
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int"))
    best = best.withColumn("service_date", date)
    best = best.withColumn("planned_arrival_time", F.timestamp_add("SECOND", F.col("arrival_seconds"), F.col("service_date").cast("timestamp_ntz")))
    return best.withColumn("delay_minutes", delay_minutes("actual_arrival_time", "planned_arrival_time")).select(*COLUMNS, *keep)
