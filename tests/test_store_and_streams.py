"""Merges on partitioned tables, the daily pipeline, and streaming maintenance against batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F

import golden
from transitlag.inputs import read_table
from transitlag.operators import arrivals, pings
from transitlag.plans import daily, store
from transitlag.schemas import ARRIVAL_KEY, MART, PING_KEY, STAGED_PINGS


def _bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_upsert_is_idempotent_and_null_safe(spark, tmp_path):
    raw = golden.raw_pings(spark)
    staged = pings.stage_pings(raw)
    path = str(tmp_path / "staged")
    store.merge_into(spark, path, staged, PING_KEY, "position_date", STAGED_PINGS)
    first = _bag(store.read_table(spark, path, STAGED_PINGS))
    store.merge_into(spark, path, staged, PING_KEY, "position_date", STAGED_PINGS)
    assert _bag(store.read_table(spark, path, STAGED_PINGS)) == first
    assert store.read_table(spark, path, STAGED_PINGS).filter("trip_id IS NULL").count() == 1


def test_upsert_keeps_superseded_and_replace_days_removes_them(spark, tmp_path):
    st, stops = golden.stop_times(spark), golden.stops(spark)
    early = [p for p in golden.PINGS if p[0] == 1774224240]  # trip A's first ping alone
    first = arrivals.punctuality_mart(pings.stage_pings(golden.raw_pings(spark, early)), stops, st)
    full = arrivals.punctuality_mart(pings.stage_pings(golden.raw_pings(spark)), stops, st)
    upsert = str(tmp_path / "upsert")
    store.merge_into(spark, upsert, first, ARRIVAL_KEY, "position_date", MART, ["route_id"])
    store.merge_into(spark, upsert, full, ARRIVAL_KEY, "position_date", MART, ["route_id"])
    up = store.read_table(spark, upsert, MART)
    assert up.count() == full.count() + first.count()
    replaced = str(tmp_path / "replaced")
    store.merge_into(spark, replaced, first, ARRIVAL_KEY, "position_date", MART, ["route_id"])
    days = [r[0] for r in full.select("position_date").distinct().collect()]
    store.merge_into(spark, replaced, full, ARRIVAL_KEY, "position_date", MART, ["route_id"], replace_partitions=days)
    assert _bag(store.read_table(spark, replaced, MART)) == _bag(full.select(*MART.fieldNames()))
    store.merge_into(spark, replaced, full.limit(0), ARRIVAL_KEY, "position_date", MART, replace_partitions=days)
    assert store.read_table(spark, replaced, MART).count() == 0


def test_mart_layout_prunes_days(spark, tmp_path):
    mart = arrivals.punctuality_mart(pings.stage_pings(golden.raw_pings(spark)), golden.stops(spark),
                                     golden.stop_times(spark))
    path = str(tmp_path / "mart")
    store.write_partitioned(mart, path, "position_date", ["route_id", "trip_id"])
    day = store.read_table(spark, path, MART).filter(F.col("position_date") == dt.date(2026, 3, 23))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "position_date" in plan
    assert day.count() == 9


def test_daily_refresh_rerun_changes_nothing(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, folder, "snapshot_lines")
    as_of = lines.agg(F.max("modified_at")).first()[0] + dt.timedelta(seconds=1)
    tables = daily.PipelineTables(str(tmp_path / "pipe"))
    stops, st = read_table(spark, folder, "timetable_stops"), read_table(spark, folder, "timetable_stop_times")
    once = _bag(daily.daily_mart_refresh(spark, lines, stops, st, tables, as_of))
    loaded = daily.read_raw_pings(spark, tables.raw)
    expected = arrivals.punctuality_mart(pings.stage_pings(loaded), stops, st)
    assert once == _bag(expected.select(*MART.fieldNames()))
    staged_once = _bag(store.read_table(spark, tables.staged, STAGED_PINGS))
    later = as_of + dt.timedelta(days=3)  # a window with no new files
    assert _bag(daily.daily_mart_refresh(spark, lines, stops, st, tables, later)) == once
    assert _bag(store.read_table(spark, tables.staged, STAGED_PINGS)) == staged_once


def test_call_filters_compose(spark):
    from transitlag.operators import schedule

    calls = schedule.stop_calls_with_coordinates(golden.stops(spark), golden.stop_times(spark))
    manual = schedule.filter_service_hours(schedule.exclude_last_stop(schedule.exclude_first_stop(
        schedule.with_last_sequence(calls))))
    assert manual.count() == schedule.eligible_calls(calls).count()
    seqs = {(r.trip_id, r.stop_sequence) for r in schedule.eligible_calls(calls).collect()}
    assert ("E", 0) in seqs and ("E", 1) not in seqs and ("D", 3) in seqs and ("D", 2) not in seqs
