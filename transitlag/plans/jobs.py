"""Jobs over one dataset folder.

Each job reads the input tables of a dataset folder (see ``transitlag.inputs``),
runs the operators and returns the result as a DataFrame. Jobs that the
pipeline materialises (staged pings, schedule dimensions, the mart) write
their tables below a fresh workspace in the shared checkpoint folder and
return them read back, so the returned DataFrame reflects what was stored.

Parameters default to values derived from the data itself, never to fixed
dates: "as of" instants default to the archive's own clock (its latest poll
or newest file), and dashboard date windows to the local days that the
archive's polls cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlag.inputs import read_table
from transitlag.operators import arrivals, forecasts, headways, outages, pings, planning, quality, reports, schedule, service_days
from transitlag.plans import daily, store
from transitlag.schemas import ARRIVAL_KEY, MART, PING_KEY, STAGED_PINGS, STOP_TIMES
from transitlag.session import cut_lineage, new_workspace
from transitlag.sources import payloads, snapshots, timetables

LOCAL_OFFSET_S = 8 * 3600  # the network's local time is UTC+8


def _raw(spark, folder):
    return read_table(spark, folder, "vehicle_positions")


def _stops(spark, folder):
    return read_table(spark, folder, "timetable_stops")


def _stop_times(spark, folder):
    return read_table(spark, folder, "timetable_stop_times")


def _trips(spark, folder):
    return read_table(spark, folder, "timetable_trips")


def _staged(spark, folder):
    return pings.stage_pings(_raw(spark, folder))


def _mart(spark, folder, stored=None, start_date=None, end_date=None):
    """The mart stored at path ``stored``; without one, arrivals derived from the raw pings.

    Date bounds apply before arrivals are derived, as those of one day need no other day's pings.
    """
    if stored is not None:
        return reports.filter_date_range(store.read_table(spark, stored, MART), start_date, end_date)
    staged = reports.filter_date_range(pings.stage_trip_runs(_raw(spark, folder)), start_date, end_date)
    return arrivals.punctuality_mart(staged, _stops(spark, folder), _stop_times(spark, folder))


def _window(spark: SparkSession, folder: str, stored: str | None = None, start_date=None, end_date=None,
            routes=None) -> DataFrame:
    """The mart's rows for a report: those of a stored mart if its path is given, else newly derived ones.

    An open date bound means the days that the archive's polls cover. For a
    stored mart it means no bound, so that its rows alone decide the report.
    """
    if stored is None and (start_date is None or end_date is None):
        lo, hi = archive_days(_raw(spark, folder))
        start_date, end_date = start_date or lo, end_date or hi
    return reports.filter_routes(_mart(spark, folder, stored, start_date, end_date), routes)


def archive_days(raw: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last local day of the polls in a raw archive (the collector's clock)."""
    r = raw.agg(F.min("poll_epoch"), F.max("poll_epoch")).first()
    return tuple(dt.datetime.fromtimestamp(e + LOCAL_OFFSET_S, dt.timezone.utc).date() for e in r)


# --- staging and schedule -------------------------------------------------

def flatten_pings(spark: SparkSession, folder: str) -> DataFrame:
    return pings.flatten_pings(_raw(spark, folder))


def stage_vehicle_positions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stage all raw pings and merge them into the staged table (day-partitioned)."""
    target = target or f"{new_workspace(spark, 'staged')}/staged_pings"
    store.merge_into(spark, target, _staged(spark, folder), PING_KEY, "position_date", STAGED_PINGS, ["trip_id"])
    return store.read_table(spark, target, STAGED_PINGS)


def stop_calls_with_coordinates(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Materialise staged stops and stop times per feed, their unions, the calls and last sequences."""
    ws = workspace or new_workspace(spark, "schedule")
    stops, st = _stops(spark, folder), _stop_times(spark, folder)
    # Staged tables of every feed, one partition per feed; their union is the whole table.
    stops.select("feed", *schedule.STAGED_STOP_COLUMNS).write.mode("overwrite").partitionBy("feed") \
        .parquet(f"{ws}/staged_stops")
    st.select("feed", *schedule.STAGED_STOP_TIME_COLUMNS).write.mode("overwrite").partitionBy("feed") \
        .parquet(f"{ws}/staged_stop_times")
    all_stops = schedule.union_stops(spark.read.parquet(f"{ws}/staged_stops").drop("feed"))
    all_st = schedule.union_stop_times(spark.read.parquet(f"{ws}/staged_stop_times").drop("feed"))
    all_stops.write.mode("overwrite").parquet(f"{ws}/stops")
    all_st.write.mode("overwrite").parquet(f"{ws}/stop_times")
    calls = schedule.attach_stop_coordinates(spark.read.parquet(f"{ws}/stop_times"), spark.read.parquet(f"{ws}/stops"))
    calls.write.mode("overwrite").parquet(f"{ws}/calls")
    calls = spark.read.parquet(f"{ws}/calls")
    schedule.last_stop_sequence(calls).write.mode("overwrite").parquet(f"{ws}/last_stop_sequence")
    return calls


def last_stop_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.last_stop_sequence(schedule.stop_calls_with_coordinates(_stops(spark, folder),
                                                                            _stop_times(spark, folder)))


def eligible_calls(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.eligible_calls(schedule.stop_calls_with_coordinates(_stops(spark, folder),
                                                                        _stop_times(spark, folder)))


def planned_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.planned_clock_times(_stop_times(spark, folder))


# --- arrivals --------------------------------------------------------------

def min_stop_distance(spark: SparkSession, folder: str) -> DataFrame:
    calls = schedule.stop_calls_with_coordinates(_stops(spark, folder), _stop_times(spark, folder))
    return arrivals.min_stop_distance(_staged(spark, folder), calls)


def closest_approach(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.closest_approach(pings.stage_trip_runs(_raw(spark, folder)), _stops(spark, folder), _stop_times(spark, folder))


def punctuality_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Derive arrivals from all pings and merge them into the day-partitioned, route-clustered mart."""
    target = target or f"{new_workspace(spark, 'mart')}/mart"
    store.merge_into(spark, target, _mart(spark, folder), ARRIVAL_KEY, "position_date", MART, ["route_id", "trip_id"])
    return store.read_table(spark, target, MART)


def write_mart_layout(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the mart partitioned by local day, sorted by route within each file, and read it back."""
    target = target or f"{new_workspace(spark, 'layout')}/mart"
    store.write_partitioned(_mart(spark, folder), target, "position_date", ["route_id", "trip_id"])
    return store.read_table(spark, target, MART)


def mart_slice(spark: SparkSession, folder: str, start_date=None, end_date=None, routes=None) -> DataFrame:
    """The stored mart restricted to a date range and routes; the date filter prunes day partitions."""
    if start_date is None or end_date is None:
        lo, hi = archive_days(_raw(spark, folder))
        start_date, end_date = start_date or lo, end_date or hi
    return reports.mart_slice(punctuality_mart(spark, folder), start_date, end_date, routes)


def service_day_arrivals(spark: SparkSession, folder: str, window: int = 60) -> DataFrame:
    """Arrivals at every call of every service day, night and end stops included, near the planned time."""
    calls = schedule.stop_calls_with_coordinates(_stops(spark, folder), _stop_times(spark, folder))
    return service_days.service_day_arrivals(_staged(spark, folder), calls, window)


def trip_turnarounds(spark: SparkSession, folder: str, window: int = 60) -> DataFrame:
    """How lateness passes from a vehicle's trip to its next, to plan layovers that absorb it."""
    calls = schedule.stop_calls_with_coordinates(_stops(spark, folder), _stop_times(spark, folder))
    found = service_days.service_day_arrivals(_staged(spark, folder), calls, window, keep=["vehicle_id"])
    return planning.trip_turnarounds(found, _stop_times(spark, folder))


def propose_timetable(spark: SparkSession, folder: str, window: int = 60, start_date=None, end_date=None,
                      target: str | None = None) -> DataFrame:
    """A timetable that follows what buses achieved in a date range, by default all days of the archive.

    It is written below ``target`` as headed CSV, one folder per feed, which the
    timetable load can read, and returned as read back.
    """
    if start_date is None or end_date is None:
        lo, hi = archive_days(_raw(spark, folder))
        start_date, end_date = start_date or lo, end_date or hi
    days = F.col("service_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    found = service_day_arrivals(spark, folder, window).where(days)
    target = target or f"{new_workspace(spark, 'proposal')}/stop_times"
    timetables.write_csv_copies(planning.propose_timetable(_stop_times(spark, folder), found), target, ["feed"])
    return timetables.read_csv_by_header(spark, target, STOP_TIMES)


# --- reports -----------------------------------------------------------------

def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    return reports.arrival_delays(_mart(spark, folder))


def average_delay(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.average_delay(_window(spark, folder, mart, start_date, end_date, routes))


def delay_by_hour(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.delay_by_hour(_window(spark, folder, mart, start_date, end_date, routes))


def delay_by_route(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.delay_by_route(_window(spark, folder, mart, start_date, end_date, routes))


def delay_by_location(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.delay_by_location(_window(spark, folder, mart, start_date, end_date, routes))


def most_delayed_routes(spark, folder, start_date=None, end_date=None, routes=None, k=None, mart=None):
    return reports.most_delayed_routes(_window(spark, folder, mart, start_date, end_date, routes), k)


def publish_dashboard_reports(spark: SparkSession, folder: str, start_date=None, end_date=None, routes=None,
                              mart: str | None = None, target: str | None = None) -> DataFrame:
    """The dashboard's four reports from the mart stored at path ``mart``, without deriving arrivals again.

    Each report is written to its own new table below ``target``; the result is all
    four, told apart by ``report``. Without ``mart`` the mart is stored first, and
    the dates default to the days that the archive's polls cover.
    """
    if mart is None:
        mart = f"{new_workspace(spark, 'layout')}/mart"
        write_mart_layout(spark, folder, mart)
        lo, hi = archive_days(_raw(spark, folder))
        start_date, end_date = start_date or lo, end_date or hi
    target = target or new_workspace(spark, "dashboard")
    published = None
    for name, report in reports.dashboard_reports(_window(spark, folder, mart, start_date, end_date, routes)).items():
        report.write.parquet(f"{target}/{name}")
        table = spark.read.schema(report.schema).parquet(f"{target}/{name}").withColumn("report", F.lit(name))
        published = table if published is None else published.unionByName(table, allowMissingColumns=True)
    return published.select("report", "hour", "route_id", "stop_lat", "stop_lon", "avg_delay", "total_delay", "arrivals")


def stop_delay_ranking(spark, folder, start_date=None, end_date=None, routes=None, k=10, mart=None):
    return reports.stop_delay_ranking(_window(spark, folder, mart, start_date, end_date, routes), k)


def route_hour_delay(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.route_hour_delay(_window(spark, folder, mart, start_date, end_date, routes))


def daily_route_delay(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.daily_route_delay(_window(spark, folder, mart, start_date, end_date, routes))


def delay_by_stop_sequence(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.delay_by_stop_sequence(_window(spark, folder, mart, start_date, end_date, routes))


def trip_day_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trip_day_delay(_mart(spark, folder))


def weekday_hour_delay(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.weekday_hour_delay(_window(spark, folder, mart, start_date, end_date, routes))


def route_stop_delay(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.route_stop_delay(_window(spark, folder, mart, start_date, end_date, routes))


def delay_by_route_direction(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.delay_by_route_direction(_window(spark, folder, mart, start_date, end_date, routes),
                                            _trips(spark, folder))


def forecast_arrival_delays(spark: SparkSession, folder: str, split_date=None, horizon: int = 10, mart: str | None = None) -> DataFrame:
    """Expected delays from ``split_date`` on, learned from the days before; by default from the middle day of the archive."""
    if split_date is None:
        lo, hi = archive_days(_raw(spark, folder))
        split_date = lo + (hi - lo + dt.timedelta(days=1)) // 2
    return forecasts.forecast_arrival_delays(_mart(spark, folder, mart), split_date, horizon)


def segment_running_times(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    """Planned and observed times from stop to stop, to replan timetables and find slow stretches."""
    return headways.segment_running_times(_window(spark, folder, mart, start_date, end_date, routes))


def excess_wait_by_stop(spark: SparkSession, folder: str, start_date=None, end_date=None, mart: str | None = None) -> DataFrame:
    """How much longer passengers wait than planned, because buses bunch or fail to appear."""
    if start_date is None or end_date is None:
        lo, hi = archive_days(_raw(spark, folder))
        start_date, end_date = start_date or lo, end_date or hi
    calls = schedule.eligible_calls(schedule.stop_calls_with_coordinates(_stops(spark, folder), _stop_times(spark, folder)))
    return headways.excess_wait_by_stop(_trips(spark, folder), calls,
                                       _mart(spark, folder, mart, start_date, end_date), start_date, end_date)


def arrival_match_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.arrival_match_quality(_mart(spark, folder))


def approx_delay_quantiles_by_route(spark, folder, start_date=None, end_date=None, routes=None, mart=None):
    return reports.approx_delay_quantiles_by_route(_window(spark, folder, mart, start_date, end_date, routes))


# --- quality and coverage ------------------------------------------------------

def vehicles_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vehicles_per_poll(_raw(spark, folder))


def source_freshness(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Freshness at ``as_of``; by default at the archive's latest poll."""
    raw = _raw(spark, folder)
    if as_of is None:
        as_of = raw.agg(F.max("poll_epoch")).first()[0]
    return quality.source_freshness(raw, as_of)


def ping_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ping_quality_by_day(_raw(spark, folder))


def ingest_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ingest_lag_by_day(_raw(spark, folder))


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_ingest_lag_quantiles(_raw(spark, folder))


def collapsed_ping_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.collapsed_ping_keys(pings.flatten_pings(_raw(spark, folder)))


def vehicle_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vehicle_activity_by_day(_staged(spark, folder))


def approx_distinct_trips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_trips_per_day(_staged(spark, folder))


def approx_distinct_vehicles_by_route_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_vehicles_by_route_day(_staged(spark, folder))


def unscheduled_trip_pings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unscheduled_trip_pings(_staged(spark, folder), _stop_times(spark, folder))


def trip_route_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trip_route_conflicts(_staged(spark, folder), _trips(spark, folder))


def timetable_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.timetable_validation(_stop_times(spark, folder), _stops(spark, folder))


def timetable_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the calls that fail a check to their own table and return it."""
    target = target or f"{new_workspace(spark, 'quarantine')}/timetable_quarantine"
    quality.timetable_quarantine(_stop_times(spark, folder), _stops(spark, folder)) \
        .write.mode("overwrite").partitionBy("feed").parquet(target)
    out = spark.read.parquet(target)
    cols = [*_stop_times(spark, folder).columns, "reason"]
    return out.select(*cols)


def shared_stop_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shared_stop_conflicts(_stops(spark, folder))


def polling_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in polling and the trips they hide, so that lost data is not taken for buses that did not run."""
    return outages.polling_outages(_raw(spark, folder), _trips(spark, folder), _stop_times(spark, folder))


def unobserved_trip_runs(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Scheduled runs nobody reported; the range defaults to the days the archive's polls cover."""
    raw = _raw(spark, folder)
    if start_date is None or end_date is None:
        lo, hi = archive_days(raw)
        start_date, end_date = start_date or lo, end_date or hi
    return quality.unobserved_trip_runs(_trips(spark, folder), pings.stage_pings(raw), start_date, end_date)


def route_observation_rate(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    raw = _raw(spark, folder)
    if start_date is None or end_date is None:
        lo, hi = archive_days(raw)
        start_date, end_date = start_date or lo, end_date or hi
    # Staged pings feed both the observed runs and the mart: stage once, into the shared folder.
    staged, _ = cut_lineage(spark, pings.stage_pings(raw))
    mart = arrivals.punctuality_mart(staged, _stops(spark, folder), _stop_times(spark, folder))
    return quality.route_observation_rate(_trips(spark, folder), staged, mart, start_date, end_date)


# --- merges ------------------------------------------------------------------

def _cutoff(raw: DataFrame, cutoff) -> int:
    if cutoff is not None:
        return int(cutoff)
    lo, hi = raw.agg(F.min("poll_epoch"), F.max("poll_epoch")).first()
    return (lo + hi) // 2


def upsert_pings(spark: SparkSession, folder: str, cutoff: int | None = None, target: str | None = None) -> DataFrame:
    """Stage the polls before ``cutoff`` as the table, then merge the later polls into it.

    The cutoff defaults to the middle of the archive's poll range.
    """
    raw = _raw(spark, folder)
    c = _cutoff(raw, cutoff)
    target = target or f"{new_workspace(spark, 'staged')}/staged_pings"
    store.merge_into(spark, target, pings.stage_pings(raw.filter(F.col("poll_epoch") < c)), PING_KEY,
                     "position_date", STAGED_PINGS, ["trip_id"])
    store.merge_into(spark, target, pings.stage_pings(raw.filter(F.col("poll_epoch") >= c)), PING_KEY,
                     "position_date", STAGED_PINGS, ["trip_id"])
    return store.read_table(spark, target, STAGED_PINGS)


def upsert_arrivals(spark: SparkSession, folder: str, cutoff: int | None = None, target: str | None = None) -> DataFrame:
    """Mart of the early polls, then arrivals of the merged staged table merged in; nothing is deleted."""
    raw = _raw(spark, folder)
    c = _cutoff(raw, cutoff)
    stops, st = _stops(spark, folder), _stop_times(spark, folder)
    target = target or f"{new_workspace(spark, 'mart')}/mart"
    first = arrivals.punctuality_mart(pings.stage_trip_runs(raw.filter(F.col("poll_epoch") < c)), stops, st)
    store.merge_into(spark, target, first, ARRIVAL_KEY, "position_date", MART, ["route_id", "trip_id"])
    staged = upsert_pings(spark, folder, c)
    store.merge_into(spark, target, arrivals.punctuality_mart(pings.trip_runs(staged), stops, st), ARRIVAL_KEY, "position_date", MART,
                     ["route_id", "trip_id"])
    return store.read_table(spark, target, MART)


# --- snapshot archive and payloads ----------------------------------------------

def _lines(spark, folder):
    return read_table(spark, folder, "snapshot_lines")


def _payloads(spark, folder):
    return read_table(spark, folder, "feed_payloads")


def newest_file_time(lines: DataFrame) -> dt.datetime:
    """Just after the newest file modification of an archive: the default end of a load window."""
    t = lines.agg(F.max("modified_at")).first()[0]
    return t + dt.timedelta(seconds=1)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.read_snapshots(_lines(spark, folder))


def snapshot_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.snapshot_line_rejects(_lines(spark, folder))


def select_snapshots(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                     lookback: dt.timedelta = snapshots.DEFAULT_LOOKBACK) -> DataFrame:
    lines = _lines(spark, folder)
    return snapshots.select_snapshots(lines, as_of or newest_file_time(lines), lookback)


def daily_realtime_load(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                        root: str | None = None) -> DataFrame:
    """One daily load of the snapshot archive into a raw table; as_of defaults to just after the newest file."""
    lines = _lines(spark, folder)
    tables = daily.PipelineTables(root or new_workspace(spark, "pipeline"))
    return daily.daily_realtime_load(spark, lines, tables, as_of or newest_file_time(lines))


def daily_mart_refresh(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                       root: str | None = None) -> DataFrame:
    """The daily end-to-end run over the snapshot archive and the current timetable."""
    lines = _lines(spark, folder)
    tables = daily.PipelineTables(root or new_workspace(spark, "pipeline"))
    return daily.daily_mart_refresh(spark, lines, _stops(spark, folder), _stop_times(spark, folder), tables,
                                    as_of or newest_file_time(lines))


def write_snapshots(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive the raw pings as JSON-lines snapshots per poll and read them back."""
    root = root or f"{new_workspace(spark, 'snapshots')}/snapshots"
    snapshots.write_snapshots(_raw(spark, folder), root)
    return snapshots.read_snapshots(snapshots.scan_snapshot_files(spark, root))


def decode_vehicle_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.decode_vehicle_feeds(_payloads(spark, folder))


def quarantine_bad_payloads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Decode once; write the accepted pings and, next to them, the rejected payloads; return the rejects."""
    root = root or new_workspace(spark, "ingest")
    decoded, _ = cut_lineage(spark, payloads.decode_payloads(_payloads(spark, folder)))
    payloads.pings_with_poll(decoded).write.mode("append").parquet(f"{root}/pings")
    payloads.quarantine_bad_payloads(None, decoded).write.mode("append").parquet(f"{root}/quarantine")
    return store.read_table(spark, f"{root}/quarantine", payloads.REJECT)


def feed_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.feed_entity_counts(_payloads(spark, folder))
