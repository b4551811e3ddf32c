"""Gaps in polling, and the trips that may have run in them unseen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlag.functions import clock_seconds
from transitlag.operators.quality import runs_on
from transitlag.session import bounded_broadcast

HOUR, DAY = 3600, 86_400


def _gaps(raw: DataFrame, interval: int) -> DataFrame:
    """Successive polls more than ``interval`` seconds apart.

    Polls are compared within their day, and each day's last poll with the next
    day's first, so no task sorts the polls of all time.
    """
    polls = raw.select(F.col("poll_epoch").alias("last_poll")).where("last_poll IS NOT NULL").distinct()
    polls = polls.withColumn("day", F.floor(F.col("last_poll") / DAY))
    within = polls.withColumn("next_poll", F.lead("last_poll").over(Window.partitionBy("day").orderBy("last_poll")))
    days = polls.groupBy("day").agg(F.min("last_poll").alias("first"), F.max("last_poll").alias("last_poll"))
    between = days.withColumn("next_poll", F.lead("first").over(Window.orderBy("day")))
    both = within.select("last_poll", "next_poll").unionByName(between.select("last_poll", "next_poll"))
    return both.where(F.col("next_poll") - F.col("last_poll") > interval)


def polling_outages(raw: DataFrame, trips: DataFrame, stop_times: DataFrame, interval: int = 30, offset: int = 8 * HOUR) -> DataFrame:
    """Every gap in polling, with the polls it lacks and the scheduled trip runs it touches or hides.

    Polls are due every ``interval`` seconds; ``offset`` is the local time's lead
    over UTC. A run lasts from its first to its last planned arrival.
    ``affected_runs`` overlap the gap, ``hidden_runs`` lie wholly inside it, so
    nobody can tell whether they ran. Trips with equal service and times are
    counted together, and meet only the gaps open in an hour in which they run.
    """
    gaps = _gaps(raw, interval)
    spans = stop_times.select("trip_id", clock_seconds("arrival_time").alias("s")).where("s IS NOT NULL")
    spans = spans.groupBy("trip_id").agg(F.min("s").alias("start"), F.max("s").alias("end"))
    runs = trips.select("trip_id", "service_id").distinct().join(spans, "trip_id")
    runs = runs.groupBy("service_id", "start", "end").agg(F.count("*").alias("runs"))
    runs = runs.withColumn("run_hour", F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor(F.col("end") / HOUR))))
    runs = runs.withColumn("clock_hour", F.col("run_hour") % 24)

    opened, closed = F.col("last_poll") + offset, F.col("next_poll") + offset
    hours = gaps.withColumn("hour", F.explode(F.sequence(F.floor(opened / HOUR), F.floor(closed / HOUR))))
    pairs = hours.withColumn("clock_hour", F.pmod("hour", F.lit(24))).join(bounded_broadcast(runs), "clock_hour")
    day = F.floor((F.col("hour") - F.col("run_hour")) / 24)
    start, end = day * DAY + F.col("start"), day * DAY + F.col("end")
    # A run and a gap that share several hours meet in each; the first one counts.
    first_shared = F.col("hour") == F.floor(F.greatest(start, opened) / HOUR)
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int"))
    pairs = pairs.where(first_shared & (start < closed) & (end > opened) & runs_on(date))
    counts = pairs.groupBy("last_poll").agg(
        F.sum("runs").alias("affected"), F.sum(F.when((start > opened) & (end < closed), F.col("runs"))).alias("hidden"))
    missed = F.floor((F.col("next_poll") - F.col("last_poll") - 1) / interval)
    return gaps.join(counts, "last_poll", "left").select(
        "last_poll", "next_poll", missed.alias("missed_polls"),
        F.coalesce("affected", F.lit(0)).cast("bigint").alias("affected_runs"), F.coalesce("hidden", F.lit(0)).cast("bigint").alias("hidden_runs"))
