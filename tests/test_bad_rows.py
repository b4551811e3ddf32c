"""One bad row must not stop a job or take others with it. All bad rows here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from transitlag.operators import pings, quality
from transitlag.plans import store
from transitlag.schemas import STAGED_PINGS
from transitlag.sources import  timetables

PING_KEY = ["position_timestamp", "trip_id"]


def test_epochs_in_milliseconds_and_microseconds_are_staged_and_merged(spark, tmp_path):
    raw = golden.raw_pings(spark)
    bad = [raw.limit(1).withColumn("timestamp", F.lit(t)) for t in ("1777852800000", "1777852800000000", "9" * 18)]
    staged = pings.stage_pings(raw)
    both = pings.stage_pings(raw.unionByName(bad[0]).unionByName(bad[1]).unionByName(bad[2]))
    path = str(tmp_path / "staged")
    store.merge_into(spark, path, both, PING_KEY, "position_date", STAGED_PINGS, ["trip_id"])
    assert store.read_table(spark, path, STAGED_PINGS).where("position_date IS NOT NULL").count() == staged.where("position_date IS NOT NULL").count()


def test_a_merge_writes_only_days_that_change(spark, tmp_path):
    staged, path = pings.stage_pings(golden.raw_pings(spark)), tmp_path / "staged"
    merge = lambda df: store.merge_into(spark, str(path), df, PING_KEY, "position_date", STAGED_PINGS, ["trip_id"])
    files = lambda: {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}
    merge(staged)
    before = files()
    merge(staged)
    assert files() == before


def test_day_filters_reach_below_the_window(spark):
    day = pings.stage_pings(golden.raw_pings(spark)).where(F.col("position_date") == F.lit("2026-05-04").cast("date"))
    plan = day._jdf.queryExecution().optimizedPlan().toString()
    assert "2026-05-04" in plan[plan.rindex("Window"):]


def test_reversed_date_range_has_no_runs(spark):
    trips = spark.createDataFrame([("t", "r", "main", "WD")], "trip_id string, route_id string, feed string, service_id string")
    assert quality.scheduled_runs(trips, "2026-05-08", "2026-05-04").count() == 0
    assert quality.scheduled_runs(trips, "2026-05-04", "2026-05-08").count() == 5


def test_files_with_different_headers_are_not_mixed_up(spark, tmp_path):
    (tmp_path / "a.csv").write_text("stop_id,stop_name\n1,Park\n")
    (tmp_path / "b.csv").write_text("stop_name,stop_id\nHarbour,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        timetables.read_csv_by_header(spark, str(tmp_path)).collect()
