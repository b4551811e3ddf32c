"""Spark operators against independent DuckDB statements of the same rules, on the bundled tables."""

import os

import pytest

from frames import assert_same_bag, duck, duck_rows, spark_rows
from transitlag.inputs import read_table
from transitlag.operators import arrivals, headways, pings, quality, reports, schedule, service_days
from transitlag.operators import equivalent_sql as Q

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    raw = read_table(spark, folder, "vehicle_positions")
    stops = read_table(spark, folder, "timetable_stops")
    st = read_table(spark, folder, "timetable_stop_times")
    trips = read_table(spark, folder, "timetable_trips")
    staged = pings.stage_pings(raw).cache()
    mart = arrivals.punctuality_mart(staged, stops, st).cache()
    return {"con": duck(folder), "raw": raw, "stops": stops, "st": st, "trips": trips, "staged": staged, "mart": mart}


def _check(t, df, sql, label):
    assert_same_bag(spark_rows(df), duck_rows(t["con"], sql), label)


def test_staging(tables):
    _check(tables, pings.flatten_pings(tables["raw"]), Q.FLATTEN_PINGS_SQL, "flatten")
    _check(tables, tables["staged"], Q.STAGE_VEHICLE_POSITIONS_SQL, "stage")


def test_schedule(tables):
    calls = schedule.stop_calls_with_coordinates(tables["stops"], tables["st"])
    _check(tables, calls, Q.STOP_CALLS_WITH_COORDINATES_SQL, "calls")
    _check(tables, schedule.last_stop_sequence(calls), Q.LAST_STOP_SEQUENCE_SQL, "last")
    _check(tables, schedule.eligible_calls(calls), Q.ELIGIBLE_CALLS_SQL, "eligible")
    _check(tables, schedule.planned_clock_times(tables["st"]), Q.PLANNED_CLOCK_TIMES_SQL, "clocks")


def test_arrivals(tables):
    calls = schedule.stop_calls_with_coordinates(tables["stops"], tables["st"])
    _check(tables, arrivals.min_stop_distance(tables["staged"], calls), Q.MIN_STOP_DISTANCE_SQL, "min distance")
    _check(tables, arrivals.closest_approach(tables["staged"], tables["stops"], tables["st"]),
           Q.CLOSEST_APPROACH_SQL, "closest")
    _check(tables, tables["mart"], Q.PUNCTUALITY_MART_SQL, "mart")


def test_mart_keys_unique(tables):
    m = tables["mart"]
    assert m.count() == m.select("position_timestamp", "trip_id", "stop_id").distinct().count()


def test_reports_over_whole_mart(tables):
    m = tables["mart"]
    _check(tables, reports.arrival_delays(m), Q.ARRIVAL_DELAYS_SQL, "delays")
    _check(tables, reports.trip_day_delay(m), Q.TRIP_DAY_DELAY_SQL, "trip day")
    _check(tables, reports.arrival_match_quality(m), Q.ARRIVAL_MATCH_QUALITY_SQL, "match quality")
    _check(tables, reports.delay_by_route(m), Q.STREAM_ROUTE_DELAY_SQL, "route delay")


def test_quality(tables):
    raw, staged = tables["raw"], tables["staged"]
    _check(tables, quality.vehicles_per_poll(raw), Q.VEHICLES_PER_POLL_SQL, "polls")
    _check(tables, quality.ping_quality_by_day(raw), Q.PING_QUALITY_BY_DAY_SQL, "ping quality")
    _check(tables, quality.ingest_lag_by_day(raw), Q.INGEST_LAG_BY_DAY_SQL, "lag")
    _check(tables, quality.collapsed_ping_keys(pings.flatten_pings(raw)), Q.COLLAPSED_PING_KEYS_SQL, "collapsed")
    _check(tables, quality.vehicle_activity_by_day(staged), Q.VEHICLE_ACTIVITY_BY_DAY_SQL, "activity")
    _check(tables, quality.unscheduled_trip_pings(staged, tables["st"]), Q.UNSCHEDULED_TRIP_PINGS_SQL, "unscheduled")
    _check(tables, quality.trip_route_conflicts(staged, tables["trips"]), Q.TRIP_ROUTE_CONFLICTS_SQL, "conflicts")
    _check(tables, quality.timetable_validation(tables["st"], tables["stops"]), Q.TIMETABLE_VALIDATION_SQL,
           "validation")
    _check(tables, quality.timetable_quarantine(tables["st"], tables["stops"]), Q.TIMETABLE_QUARANTINE_SQL,
           "quarantine")


@pytest.mark.parametrize("window", [0, 60, 719])
def test_service_day_arrivals(tables, window):
    calls = schedule.stop_calls_with_coordinates(tables["stops"], tables["st"])
    found = service_days.service_day_arrivals(tables["staged"], calls, window)
    _check(tables, found, Q.SERVICE_DAY_ARRIVALS_SQL.replace("<= 3600", f"<= {60 * window}"), f"window {window}")


def test_headways(tables):
    lo, hi = (tables["con"].execute(f"SELECT {day}").fetchone()[0] for day in (Q.ARCHIVE_FIRST_DAY, Q.ARCHIVE_LAST_DAY))
    eligible = schedule.eligible_calls(schedule.stop_calls_with_coordinates(tables["stops"], tables["st"]))
    _check(tables, headways.segment_running_times(reports.mart_slice(tables["mart"], lo, hi)), Q.SEGMENT_RUNNING_TIMES_SQL, "segments")
    _check(tables, headways.excess_wait_by_stop(tables["trips"], eligible, tables["mart"], lo, hi), Q.EXCESS_WAIT_BY_STOP_SQL, "waits")
