"""Approximate reports checked against exact answers computed by brute force in Python."""

import math
import os
from collections import defaultdict

from transitlag.inputs import read_table
from transitlag.operators import arrivals, pings, quality, reports


def _rank_ok(values, q, got):
    vals = sorted(values)
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_delay_quantiles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    staged = pings.stage_pings(read_table(spark, folder, "vehicle_positions"))
    mart = arrivals.punctuality_mart(staged, read_table(spark, folder, "timetable_stops"),
                                     read_table(spark, folder, "timetable_stop_times"))
    delays = defaultdict(list)
    for r in reports.with_delay(mart).select("route_id", "delay").collect():
        if r.delay is not None:
            delays[r.route_id].append(r.delay)
    for r in reports.approx_delay_quantiles_by_route(mart).collect():
        assert r.n == len(delays[r.route_id])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            assert _rank_ok(delays[r.route_id], q, v), (r.route_id, q, v)


def test_lag_quantiles(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "vehicle_positions")
    lags = defaultdict(list)
    for r in quality._lags(raw, "Asia/Kuala_Lumpur").collect():
        lags[r.report_date].append(r.lag)
    for r in quality.approx_ingest_lag_quantiles(raw).collect():
        assert r.n == len(lags[r.report_date])
        assert _rank_ok(lags[r.report_date], 0.5, r.p50_lag_s) and _rank_ok(lags[r.report_date], 0.99, r.p99_lag_s)


def test_distinct_estimates(spark, data_dir):
    staged = pings.stage_pings(read_table(spark, os.path.join(data_dir, "sf0.01"), "vehicle_positions")).cache()
    rows = staged.filter("position_date IS NOT NULL").collect()
    trips, vehicles, count = defaultdict(set), defaultdict(set), defaultdict(int)
    for r in rows:
        count[r.position_date] += 1
        if r.trip_id is not None:
            trips[r.position_date].add(r.trip_id)
        if r.vehicle_id is not None:
            vehicles[r.position_date].add(r.vehicle_id)
    got = quality.approx_distinct_trips_per_day(staged).collect()
    assert len(got) == len(count)
    for r in got:
        assert r.pings == count[r.position_date]
        for est, true in ((r.trips, len(trips[r.position_date])), (r.vehicles, len(vehicles[r.position_date]))):
            assert est >= 1 and abs(est - true) <= max(0.15 * true, 1)
    by_route = defaultdict(set)
    for r in rows + staged.filter("position_date IS NULL").collect():
        if r.route_id is not None and r.vehicle_id is not None:
            by_route[(r.route_id, r.position_date)].add(r.vehicle_id)
    within5 = 0
    est_rows = quality.approx_distinct_vehicles_by_route_day(staged).collect()
    for r in est_rows:
        true = len(by_route[(r.route_id, r.position_date)])
        assert r.vehicles >= 1 and abs(r.vehicles - true) <= math.ceil(0.15 * true)
        within5 += abs(r.vehicles - true) <= 0.05 * true
    assert within5 >= 0.95 * len(est_rows)
