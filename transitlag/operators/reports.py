"""Dashboard reports over the punctuality mart.

Every report takes mart rows, usually restricted first by ``mart_slice`` to a
range of local dates and optionally a set of routes. Delay is signed whole
minutes counted in minute boundaries crossed, positive when the bus is late;
tied arrivals count separately. All reports are single aggregations, which
Spark computes partially on each map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlag.functions import delay_minutes, elapsed_minutes, hour_label, location_label
from transitlag.session import bounded_broadcast

DateLike = dt.date | str


def _date(d: DateLike) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def filter_date_range(mart: DataFrame, start_date: DateLike | None, end_date: DateLike | None) -> DataFrame:
    """Rows with ``start_date <= position_date <= end_date``; prunes day partitions of a stored mart.

    None leaves that side open.
    """
    if start_date is not None:
        mart = mart.filter(F.col("position_date") >= _date(start_date))
    if end_date is not None:
        mart = mart.filter(F.col("position_date") <= _date(end_date))
    return mart


def filter_routes(mart: DataFrame, routes: Iterable[str] | None) -> DataFrame:
    """Rows whose ``route_id`` is in ``routes`` (exact text); all rows when ``routes`` is None."""
    return mart if routes is None else mart.filter(F.col("route_id").isin(list(routes)))


def mart_slice(mart: DataFrame, start_date: DateLike | None, end_date: DateLike | None, routes: Iterable[str] | None = None) -> DataFrame:
    """Mart rows with ``start_date <= position_date <= end_date`` and, when given, a route in ``routes``.

    On a mart stored partitioned by ``position_date`` the date predicate
    prunes partitions, so only the days in range are read.
    """
    return filter_routes(filter_date_range(mart, start_date, end_date), routes)


def with_delay(mart: DataFrame) -> DataFrame:
    """Mart rows plus ``delay``: signed minutes, counting minute boundaries crossed."""
    return mart.withColumn("delay", delay_minutes("actual_arrival_time", "planned_arrival_time"))


def arrival_delays(mart: DataFrame) -> DataFrame:
    """Both readings of each arrival's delay: boundaries crossed and whole elapsed minutes."""
    return mart.select(
        "position_timestamp", "trip_id", "stop_id", "route_id", "position_date",
        delay_minutes("actual_arrival_time", "planned_arrival_time").alias("delay_minutes"),
        elapsed_minutes("actual_arrival_time", "planned_arrival_time").alias("elapsed_minutes"),
    )


def average_delay(mart: DataFrame) -> DataFrame:
    """Exactly one row: mean delay over arrivals with a delay, and their number."""
    d = with_delay(mart)
    return d.agg(F.avg("delay").alias("avg_delay"), F.count("delay").alias("arrivals"))


def delay_by_hour(mart: DataFrame) -> DataFrame:
    """Mean delay per hour (0-23) of the planned arrival, with a 12-hour label."""
    d = with_delay(mart).withColumn("hour", F.hour("planned_arrival_time")).filter(F.col("hour").isNotNull())
    return d.groupBy("hour").agg(F.avg("delay").alias("avg_delay"), F.count(F.lit(1)).alias("arrivals")).select(
        "hour", hour_label("hour").alias("hour_label"), "avg_delay", "arrivals"
    )


def delay_by_route(mart: DataFrame) -> DataFrame:
    """Mean delay per route; a null route is a group of its own."""
    return with_delay(mart).groupBy("route_id").agg(
        F.avg("delay").alias("avg_delay"), F.count(F.lit(1)).alias("arrivals")
    )


def delay_by_location(mart: DataFrame) -> DataFrame:
    """Heat-map weight per stop coordinate pair: total, mean and count of delays."""
    return (
        with_delay(mart)
        .groupBy("stop_lat", "stop_lon")
        .agg(F.sum("delay").alias("total_delay"), F.avg("delay").alias("avg_delay"), F.count("delay").alias("arrivals"))
        .select("stop_lat", "stop_lon", location_label("stop_lat", "stop_lon").alias("location"), "total_delay",
                "avg_delay", "arrivals")
    )


def dashboard_reports(mart: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's reports by name: overall, per planned hour, per route and per stop location.

    Each has the mean and total delay and the number of arrivals; the overall
    report has one row even without arrivals.
    """
    d = with_delay(mart).withColumn("hour", F.hour("planned_arrival_time"))
    delays = [F.avg("delay").alias("avg_delay"), F.sum("delay").alias("total_delay"), F.count(F.lit(1)).alias("arrivals")]
    return {
        "average": d.agg(*delays),
        "hour": d.filter(F.col("hour").isNotNull()).groupBy("hour").agg(*delays),
        "route": d.groupBy("route_id").agg(*delays),
        "location": d.groupBy("stop_lat", "stop_lon").agg(*delays),
    }


def ranked(df: DataFrame, order: list[Column], k: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 by ``order`` (no ties) and keep ranks up to ``k``.

    With ``k`` the top rows are found with a distributed top-k (each task keeps
    its best ``k``) before numbering, so the final step sees at most ``k``
    rows. Without ``k`` the input must be a bounded per-entity report, such
    as one row per route or per stop.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def most_delayed_routes(mart: DataFrame, k: int | None = None) -> DataFrame:
    """Routes by mean delay, longest first; ties broken by route, null route last."""
    by_route = delay_by_route(mart)
    order = [F.col("avg_delay").desc_nulls_last(), F.col("route_id").asc_nulls_last()]
    return ranked(by_route, order, k).select("rank", "route_id", "avg_delay", "arrivals")


def stop_delay_ranking(mart: DataFrame, k: int) -> DataFrame:
    """The ``k`` stops with the longest mean delay; stops without a delay are left out."""
    per_stop = (
        with_delay(mart)
        .groupBy("stop_id")
        .agg(F.avg("delay").alias("avg_delay"), F.count("delay").alias("arrivals"))
        .filter(F.col("arrivals") > 0)
    )
    order = [F.col("avg_delay").desc(), F.col("stop_id").asc_nulls_last()]
    return ranked(per_stop, order, k).select("rank", "stop_id", "avg_delay", "arrivals")


def route_hour_delay(mart: DataFrame) -> DataFrame:
    """Mean delay per route and planned hour, with the number of late arrivals."""
    d = with_delay(mart).withColumn("hour", F.hour("planned_arrival_time")).filter(F.col("hour").isNotNull())
    return d.groupBy("route_id", "hour").agg(
        F.avg("delay").alias("avg_delay"),
        F.count("delay").alias("arrivals"),
        F.count(F.when(F.col("delay") > 0, 1)).alias("late_arrivals"),
    )


def daily_route_delay(mart: DataFrame) -> DataFrame:
    """Per local day and route: arrivals, trips observed, mean and extreme delay."""
    return with_delay(mart).groupBy("position_date", "route_id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.countDistinct("trip_id").alias("trips"),
        F.avg("delay").alias("avg_delay"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
    )


def delay_by_stop_sequence(mart: DataFrame) -> DataFrame:
    """Mean delay per route and stop sequence, sequences compared as given."""
    return with_delay(mart).groupBy("route_id", "stop_sequence").agg(
        F.avg("delay").alias("avg_delay"), F.count(F.lit(1)).alias("arrivals")
    )


def trip_day_delay(mart: DataFrame) -> DataFrame:
    """Per trip run (trip and local day): stops reached, first and last arrival, delay."""
    return with_delay(mart).groupBy("trip_id", "position_date").agg(
        F.min("route_id").alias("route_id"),
        F.countDistinct("stop_id").alias("stops"),
        F.count(F.lit(1)).alias("arrivals"),
        F.min("actual_arrival_time").alias("first_arrival"),
        F.max("actual_arrival_time").alias("last_arrival"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
    )


def weekday_hour_delay(mart: DataFrame) -> DataFrame:
    """Mean delay by ISO weekday (1 = Monday) and planned hour: the weekly pattern."""
    d = (
        with_delay(mart)
        .withColumn("weekday", (F.weekday("position_date") + 1).cast("int"))
        .withColumn("hour", F.hour("planned_arrival_time"))
        .filter(F.col("weekday").isNotNull() & F.col("hour").isNotNull())
    )
    return d.groupBy("weekday", "hour").agg(
        F.avg("delay").alias("avg_delay"),
        F.count(F.lit(1)).alias("arrivals"),
        F.countDistinct("position_date").alias("days"),
    )


def route_stop_delay(mart: DataFrame) -> DataFrame:
    """Mean and total delay per route, stop and listed coordinate pair."""
    return with_delay(mart).groupBy("route_id", "stop_id", "stop_lat", "stop_lon").agg(
        F.avg("delay").alias("avg_delay"), F.sum("delay").alias("total_delay"), F.count(F.lit(1)).alias("arrivals")
    )


def delay_by_route_direction(mart: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean delay per route, direction and service type of the timetable's trip.

    The trips table is one row per trip; it is joined left so that arrivals of
    unknown trips form a group with null direction and service.
    """
    attrs = trips.select("trip_id", "direction_id", "service_id")
    d = with_delay(mart).join(bounded_broadcast(attrs), "trip_id", "left")
    return d.groupBy("route_id", "direction_id", "service_id").agg(
        F.avg("delay").alias("avg_delay"), F.count(F.lit(1)).alias("arrivals")
    )


def arrival_match_quality(mart: DataFrame) -> DataFrame:
    """Per route: arrivals, distinct stop visits, tie surplus and match distances."""
    agg = mart.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.countDistinct(F.struct("trip_id", "stop_id", "position_date")).alias("groups"),
        F.avg("min_distance").alias("mean_distance_m"),
        F.max("min_distance").alias("max_distance_m"),
        F.count(F.when(F.col("min_distance") > 500, 1)).alias("over_500m"),
    )
    return agg.select(
        "route_id", "arrivals", "groups", (F.col("arrivals") - F.col("groups")).alias("tied_rows"),
        "mean_distance_m", "max_distance_m", "over_500m",
    )


def approx_delay_quantiles_by_route(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 95th percentile of delay per route.

    ``percentile_approx`` returns an actual delay whose rank is within
    ``n / accuracy`` of the exact one, from a mergeable sketch per task.
    """
    d = with_delay(mart).filter(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.95], accuracy)
    return d.groupBy("route_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "route_id", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p95"),
    )


def delay_sums(mart: DataFrame) -> DataFrame:
    """Summed delays and arrivals per day, route, planned hour and stop position, from which the other means add up.

    Arrivals without a planned time have a null hour and no total.
    """
    return with_delay(mart).groupBy("position_date", "route_id", F.hour("planned_arrival_time").alias("hour"), "stop_lat", "stop_lon").agg(
        F.sum("delay").alias("total_delay"), F.count(F.lit(1)).alias("arrivals"))


def delay_by_route_from_sums(sums: DataFrame) -> DataFrame:
    """``delay_by_route`` from rows of ``delay_sums``."""
    timed = F.sum(F.when(F.col("total_delay").isNotNull(), F.col("arrivals")))
    return sums.groupBy("route_id").agg((F.sum("total_delay") / timed).alias("avg_delay"), F.sum("arrivals").alias("arrivals"))
