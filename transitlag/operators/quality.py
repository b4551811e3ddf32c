"""Data-quality and coverage reports on pings and timetables.

These explain what the arrival estimate sees and discards: repeated and late
reports, trips the timetable does not know, calls that cannot be parsed,
stops listed twice, and scheduled runs that no vehicle reported.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlag.functions import clock_hour, clock_seconds, distance_m, epoch_seconds, epoch_to_instant, local_date
from transitlag.functions.timeutil import DEFAULT_TIMEZONE
from transitlag.schemas import RAW_PING_COLUMNS
from transitlag.session import bounded_broadcast

DateLike = dt.date | str

# Freshness levels of the realtime source, in hours since the newest report.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48

# Service patterns of the timetable: which ISO weekdays (1 = Monday) each service_id runs on.
SERVICE_WEEKDAYS = {"WD": [1, 2, 3, 4, 5], "WE": [6, 7]}


def _date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def _instant(as_of) -> Column:
    if isinstance(as_of, (int, float)):
        return F.timestamp_seconds(F.lit(int(as_of)))
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(as_of.timestamp())))


def freshness_status(age_hours: Column) -> Column:
    """``pass`` up to 24 hours, ``warn`` up to 48, ``error`` beyond or when unknown."""
    return (
        F.when(age_hours.isNull(), "error")
        .when(age_hours <= FRESHNESS_WARN_HOURS, "pass")
        .when(age_hours <= FRESHNESS_ERROR_HOURS, "warn")
        .otherwise("error")
    )


def vehicles_per_poll(raw: DataFrame) -> DataFrame:
    """Entities and distinct vehicle ids in each poll of the raw archive."""
    return raw.groupBy("poll_epoch").agg(
        F.count(F.lit(1)).alias("entities"), F.countDistinct("vehicle.id").alias("vehicles")
    )


def source_freshness(raw: DataFrame, as_of) -> DataFrame:
    """Age of the newest report not after ``as_of``, with a pass/warn/error status.

    Reports dated after ``as_of`` (clock faults, placeholder rows) are ignored,
    so they can never make the source look fresh. Exactly one row.
    """
    at = _instant(as_of)
    t = epoch_to_instant(epoch_seconds("timestamp"))
    latest = raw.select(t.alias("t")).filter(F.col("t") <= at).agg(F.max("t").alias("latest"))
    age = (F.unix_micros(at) - F.unix_micros(F.col("latest"))) / 3.6e9
    return latest.select("latest", age.alias("age_hours")).withColumn("status", freshness_status(F.col("age_hours")))


def _report_fields(raw: DataFrame, tz: str) -> DataFrame:
    e = epoch_seconds("timestamp")
    return raw.withColumn("_e", e).withColumn("report_date", local_date(F.col("_e"), tz))


def ping_quality_by_day(raw: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Per local report day: rows, exact repeats, missing trips or positions, late and future reports.

    Exact repeats are counted by first collapsing identical rows (a partial
    aggregate on every column) and then summing per day.
    """
    cols = [c for c in RAW_PING_COLUMNS if c in raw.columns]
    lat, lon = F.col("position.latitude"), F.col("position.longitude")
    no_position = F.col("position").isNull() | lat.isNull() | lon.isNull()
    flags = _report_fields(raw.select(*cols), tz).select(
        *cols,
        "report_date",
        (F.col("trip").isNull() | F.col("trip.tripId").isNull()).alias("no_trip"),
        no_position.alias("no_position"),
        (~no_position & ((F.abs(lat) > 90) | ((lat == 0) & (lon == 0)))).alias("bad_position"),
        ((F.col("poll_epoch") - F.col("_e")) > 3600).alias("late"),
        (F.col("_e") > F.col("poll_epoch")).alias("from_future"),
    )
    distinct_rows = flags.groupBy(*cols, "report_date", "no_trip", "no_position", "bad_position", "late",
                                  "from_future").agg(F.count(F.lit(1)).alias("n"))

    def total(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("n"))), F.lit(0)).cast("bigint").alias(flag)

    return distinct_rows.groupBy("report_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        total("no_trip"), total("no_position"), total("bad_position"), total("late"), total("from_future"),
    )


def _lags(raw: DataFrame, tz: str) -> DataFrame:
    r = _report_fields(raw.select("poll_epoch", "timestamp"), tz)
    return r.filter(F.col("_e").isNotNull() & (F.col("_e") <= F.col("poll_epoch"))).select(
        "report_date", (F.col("poll_epoch") - F.col("_e")).alias("lag")
    )


def ingest_lag_by_day(raw: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Per local report day: rows, mean and largest gap between report and poll, and gaps over an hour."""
    return _lags(raw, tz).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("over_1h"),
    )


def approx_ingest_lag_quantiles(raw: DataFrame, tz: str = DEFAULT_TIMEZONE, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of the report-to-poll lag per local day."""
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return _lags(raw, tz).groupBy("report_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "report_date", "n", F.col("q")[0].cast("bigint").alias("p50_lag_s"), F.col("q")[1].cast("bigint").alias("p99_lag_s")
    )


def collapsed_ping_keys(flat: DataFrame) -> DataFrame:
    """Staging keys whose rows carry two or more distinct (vehicle, latitude, longitude) triples."""
    agg = flat.groupBy("position_timestamp", "trip_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct(F.struct("vehicle_id", "latitude", "longitude")).alias("variants"),
        F.countDistinct("vehicle_id").alias("vehicles"),
    )
    return agg.filter(F.col("variants") >= 2)


def vehicle_activity_by_day(staged: DataFrame) -> DataFrame:
    """Per vehicle and local day: reports, reports in service, trips, routes, first and last report."""
    s = staged.filter(F.col("vehicle_id").isNotNull() & F.col("position_date").isNotNull())
    return s.groupBy("vehicle_id", "position_date").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count("trip_id").alias("in_service"),
        F.countDistinct("trip_id").alias("trips"),
        F.array_sort(F.collect_set("route_id")).alias("routes"),
        F.min("position_timestamp").alias("first_report"),
        F.max("position_timestamp").alias("last_report"),
    )


def approx_distinct_trips_per_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trips and vehicles per local day (HyperLogLog++), exact ping count."""
    s = staged.filter(F.col("position_date").isNotNull())
    return s.groupBy("position_date").agg(
        F.greatest(F.approx_count_distinct("trip_id", rsd), F.lit(1)).cast("bigint").alias("trips"),
        F.greatest(F.approx_count_distinct("vehicle_id", rsd), F.lit(1)).cast("bigint").alias("vehicles"),
        F.count(F.lit(1)).alias("pings"),
    )


def approx_distinct_vehicles_by_route_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per route and local day, exact ping count."""
    s = staged.filter(F.col("route_id").isNotNull() & F.col("vehicle_id").isNotNull())
    return s.groupBy("route_id", "position_date").agg(
        F.greatest(F.approx_count_distinct("vehicle_id", rsd), F.lit(1)).cast("bigint").alias("vehicles"),
        F.count(F.lit(1)).alias("pings"),
    )


def unscheduled_trip_pings(staged: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Trips reported on a local day that no scheduled call describes."""
    known = stop_times.select("trip_id").distinct()
    s = staged.filter(F.col("trip_id").isNotNull()).join(bounded_broadcast(known), "trip_id", "left_anti")
    return s.groupBy("trip_id", "position_date").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("position_timestamp").alias("first_report"),
        F.max("position_timestamp").alias("last_report"),
        F.array_sort(F.collect_set("route_id")).alias("routes"),
    )


def trip_route_conflicts(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip runs whose pings report a route other than the timetable's route for the trip."""
    tt = trips.select("trip_id", F.col("route_id").alias("timetable_route_id"))
    s = staged.join(bounded_broadcast(tt), "trip_id", "inner")
    foreign = F.col("route_id").isNotNull() & (F.col("route_id") != F.col("timetable_route_id"))
    agg = s.groupBy("trip_id", "position_date").agg(
        F.first("timetable_route_id").alias("timetable_route_id"),
        F.array_sort(F.collect_set("route_id")).alias("reported_routes"),
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when(foreign, 1)).alias("foreign_pings"),
    )
    return agg.filter(F.col("foreign_pings") > 0)


def _well_formed(col: str) -> Column:
    return clock_seconds(col).isNotNull()


def timetable_validation(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Per feed: malformed clocks, unknown stops, repeated lines, trips not numbered from 1, past midnight."""
    known = stops.select("stop_id").distinct().withColumn("_known", F.lit(True))
    rows = stop_times.join(bounded_broadcast(known), "stop_id", "left")
    flags = rows.select(
        *stop_times.columns,
        (~_well_formed("arrival_time")).alias("bad_arrival"),
        (~_well_formed("departure_time")).alias("bad_departure"),
        F.col("_known").isNull().alias("unknown_stop"),
        (_well_formed("arrival_time") & (clock_hour("arrival_time") >= 24)).alias("past_midnight"),
    )
    per_row = flags.groupBy("feed").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("bad_arrival"), 1)).alias("bad_arrival"),
        F.count(F.when(F.col("bad_departure"), 1)).alias("bad_departure"),
        F.count(F.when(F.col("unknown_stop"), 1)).alias("unknown_stop"),
        F.count(F.when(F.col("past_midnight"), 1)).alias("past_midnight"),
        F.countDistinct("trip_id").alias("trips"),
    )
    distinct_rows = stop_times.distinct().groupBy("feed").agg(F.count(F.lit(1)).alias("distinct_calls"))
    first_seq = stop_times.groupBy("feed", "trip_id").agg(F.min("stop_sequence").alias("first_seq"))
    not_from_1 = first_seq.groupBy("feed").agg(
        F.count(F.when(F.col("first_seq") != 1, 1)).alias("trips_not_from_1")
    )
    return (
        per_row.join(distinct_rows, "feed", "left")
        .join(not_from_1, "feed", "left")
        .select(
            "feed", "calls", "bad_arrival", "bad_departure", "unknown_stop",
            (F.col("calls") - F.col("distinct_calls")).alias("repeated_calls"),
            "trips", "trips_not_from_1", "past_midnight",
        )
    )


def timetable_quarantine(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls the arrival estimate cannot use, each with the first check it fails."""
    known = stops.select("stop_id").distinct().withColumn("_known", F.lit(True))
    rows = stop_times.join(bounded_broadcast(known), "stop_id", "left")
    reason = (
        F.when(~_well_formed("arrival_time"), "bad_arrival")
        .when(~_well_formed("departure_time"), "bad_departure")
        .when(F.col("_known").isNull(), "unknown_stop")
    )
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *stop_times.columns, "reason"
    )


def shared_stop_conflicts(stops: DataFrame) -> DataFrame:
    """Stop ids listed more than once, with their feeds and the spread of their coordinates.

    The stops table is bounded by the size of the network, and so is each
    stop's set of distinct coordinate pairs; the largest separation is taken
    over that set with array functions, without materialising pairs as rows.
    """
    per_id = stops.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set("feed")).alias("feeds"),
        F.collect_set(
            F.when(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull(),
                   F.struct(F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon")))
        ).alias("pts"),
    ).filter(F.col("listings") >= 2)

    def farthest(p):
        return F.aggregate(
            F.col("pts"), F.lit(0.0),
            lambda acc, q: F.greatest(acc, F.coalesce(distance_m(p["lon"], p["lat"], q["lon"], q["lat"]), F.lit(0.0))),
        )

    spread = F.aggregate(F.col("pts"), F.lit(0.0), lambda acc, p: F.greatest(acc, farthest(p)))
    return per_id.select(
        "stop_id", "listings", "feeds",
        F.size("pts").cast("bigint").alias("positions"),
        F.when(F.size("pts") > 0, spread).alias("max_separation_m"),
    )


def runs_on(date: Column) -> Column:
    """Whether the service pattern ``service_id`` runs on a date; unknown patterns never do."""
    iso = F.weekday(date) + 1
    rule = F.lit(False)
    for service, weekdays in SERVICE_WEEKDAYS.items():
        rule = rule | ((F.col("service_id") == service) & iso.isin(weekdays))
    return rule


def scheduled_runs(trips: DataFrame, start_date: DateLike, end_date: DateLike, keep: Sequence[str] = ()) -> DataFrame:
    """Each trip's service dates in a range, from its service pattern; ``keep`` names further columns of the trip.

    Dates are generated per trip row with ``sequence``/``explode``, so the
    expansion stays a narrow, per-row step rather than a join.
    """
    days = F.explode(F.sequence(F.lit(_date(start_date)), F.lit(_date(end_date)))).alias("service_date")
    runs = trips.select("trip_id", "route_id", "feed", "service_id", *keep, days)
    # A reversed range would be counted backwards; it holds no date.
    in_range = F.col("service_date").between(F.lit(_date(start_date)), F.lit(_date(end_date)))
    return runs.filter(runs_on(F.col("service_date")) & in_range).drop("service_id")


def unobserved_trip_runs(trips: DataFrame, staged: DataFrame, start_date: DateLike, end_date: DateLike) -> DataFrame:
    """Scheduled trip runs in a date range for which no vehicle reported the trip that day."""
    seen = staged.select("trip_id", F.col("position_date").alias("service_date")).filter(
        F.col("trip_id").isNotNull() & F.col("service_date").between(F.lit(_date(start_date)), F.lit(_date(end_date)))
    ).distinct()
    return scheduled_runs(trips, start_date, end_date).join(seen, ["trip_id", "service_date"], "left_anti").select(
        "trip_id", "service_date", "route_id", "feed"
    )


def route_observation_rate(trips: DataFrame, staged: DataFrame, mart: DataFrame, start_date: DateLike,
                           end_date: DateLike) -> DataFrame:
    """Per timetable route and service day: trips scheduled, seen in pings, and given an arrival."""
    lo, hi = F.lit(_date(start_date)), F.lit(_date(end_date))

    def run_keys(df: DataFrame, flag: str) -> DataFrame:
        return (
            df.select("trip_id", F.col("position_date").alias("service_date"))
            .filter(F.col("trip_id").isNotNull() & F.col("service_date").between(lo, hi))
            .distinct()
            .withColumn(flag, F.lit(1))
        )

    runs = (
        scheduled_runs(trips, start_date, end_date)
        .join(run_keys(staged, "_seen"), ["trip_id", "service_date"], "left")
        .join(run_keys(mart, "_est"), ["trip_id", "service_date"], "left")
    )
    agg = runs.groupBy("route_id", "service_date").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count("_seen").alias("observed"),
        F.count("_est").alias("estimated"),
    )
    return agg.withColumn("observed_share", F.col("observed") / F.col("scheduled"))
