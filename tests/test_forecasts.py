"""Forecasts: accuracy against a constant forecast, and no use of what is not known yet."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from transitlag.inputs import read_table
from transitlag.operators import arrivals, forecasts, pings, reports
from transitlag.schemas import MART

KEY = ["trip_id", "position_date", "stop_id"]


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw, stops, calls = (read_table(spark, folder, t) for t in ("vehicle_positions", "timetable_stops", "timetable_stop_times"))
    return arrivals.punctuality_mart(pings.stage_pings(raw), stops, calls).cache()


@pytest.mark.parametrize("split", ["2026-05-06", "2026-05-09"])
def test_error_is_far_below_that_of_the_mean(mart, split):
    rows = reports.with_delay(mart)
    found = forecasts.forecast_arrival_delays(mart, split, 10)
    actual = rows.groupBy(*KEY).agg(F.min(F.struct("actual_arrival_time", "delay")).alias("a"))
    mean = rows.where(F.col("position_date") < split).agg(F.avg("delay")).first()[0]
    # Days with wrong dates have huge delays; ordinary days must do well without them.
    for days in (F.lit(True), F.col("position_date") < "2026-06-01"):
        errors = found.where(days).join(actual, KEY).agg(
            F.count("*"), F.avg(F.abs(F.col("forecast_delay") - F.col("a.delay"))), F.avg(F.abs(F.col("a.delay") - mean))).first()
        assert errors[1] <= 0.75 * errors[2]
    assert found.count() == rows.where(F.col("position_date") >= split).select(*KEY).distinct().count()
    assert found.where("forecast_delay IS NULL").count() == 0


def run(trip, day, delays, start=8):
    """Made-up arrivals of one trip, ten minutes apart, each with its delay in minutes."""
    for i, delay in enumerate(delays):
        planned = dt.datetime(2026, 3, day, start) + dt.timedelta(minutes=10 * i)
        yield (None, planned + dt.timedelta(minutes=delay), planned, None, planned.date(), "R", trip, f"s{i}", i, None, None, None, None, 0.0)


def test_last_known_delay_and_its_typical_change(spark):
    rows = [r for d in (2, 3, 4) for r in run("T", d, [1, 2, 3, 4])] + list(run("T", 5, [0, 5, 5, 9]))
    found = forecasts.forecast_arrival_delays(spark.createDataFrame(rows, MART), dt.date(2026, 3, 5), 10)
    got = {r.stop_id: r.forecast_delay for r in found.collect()}
    # Ten minutes before s0 and s1 were due, the earlier trips had reached no stop: half of them came 1 minute late, half 2.
    # For s2 and s3 they had last been seen two stops before, and lost 2 minutes since.
    # The last trip was on time at s0, known when s1 is asked for; its 5 minutes at s1 are known only for s3.
    assert got == {"s0": 1.5, "s1": 0, "s2": 2, "s3": 7}


def test_later_arrivals_change_nothing(spark):
    early = [r for d in (2, 3) for r in run("T", d, [1, 2, 4, 4, 7])]
    def forecast(delays):
        frame = spark.createDataFrame(early + list(run("T", 5, delays)), MART)
        return {r.stop_id: r.forecast_delay for r in forecasts.forecast_arrival_delays(frame, "2026-03-05", 10).collect()}
    before, after = forecast([0, 3, 3, 3, 3]), forecast([0, 3, 60, 90, 200])
    assert before["s0"] == after["s0"] and before["s1"] == after["s1"] and before["s2"] == after["s2"] and before["s3"] == after["s3"]
    assert spark.createDataFrame([], MART).transform(lambda m: forecasts.forecast_arrival_delays(m, "2026-03-05")).count() == 0
