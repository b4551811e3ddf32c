"""Scalar column functions, including malformed and edge-case inputs."""

import datetime as dt

from transitlag.functions import (clock_seconds, delay_minutes, distance_m, elapsed_minutes, hour_label, local_date,
                                  local_datetime, location_label, planned_datetime)


def test_clock_parsing(spark):
    rows = [("08:05:50",), (" 5:00:00 ",), ("24:00:10",), ("29:10:00",), ("--:--:--",), ("",), (None,), ("9:9",),
            ("1:2:3:4",), ("99999999999999999999:00:00",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(clock_seconds("c")).collect()]
    assert got == [29150, 18000, 86410, 105000, None, None, None, None, None, None]


def test_planned_datetime_anchors_to_the_day(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 23), "22:59:59"), (dt.date(2026, 3, 23), "24:00:10"),
                                (dt.date(2026, 3, 23), "bad")], "d date, c string")
    got = [r[0] for r in df.select(planned_datetime("d", "c")).collect()]
    assert got == [dt.datetime(2026, 3, 23, 22, 59, 59), dt.datetime(2026, 3, 23, 0, 0, 10), None]


def test_local_time_independent_of_session_zone(spark):
    df = spark.createDataFrame([(1774224370,)], "e long")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            out.append(df.select(local_datetime("e"), local_date("e")).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert out[0] == out[1]
    assert out[0][0] == dt.datetime(2026, 3, 23, 8, 6, 10) and out[0][1] == dt.date(2026, 3, 23)


def test_delay_boundaries_and_elapsed(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 8, 1, 10), dt.datetime(2026, 1, 1, 8, 0, 50)),
                                (dt.datetime(2026, 1, 1, 8, 0, 50), dt.datetime(2026, 1, 1, 8, 1, 10)),
                                (dt.datetime(2026, 1, 1, 8, 3, 0), None)],
                               "a timestamp_ntz, p timestamp_ntz")
    got = [(r[0], r[1]) for r in df.select(delay_minutes("a", "p"), elapsed_minutes("a", "p")).collect()]
    assert got == [(1, 0), (-1, 0), (None, None)]


def test_distance(spark):
    df = spark.createDataFrame([(101.6, 3.11, 101.6, 3.1199), (101.6, 3.1, 101.6, 3.12), (None, 3.1, 101.6, 3.1),
                                (101.6, 91.0, 101.6, 3.1), (0.0, 0.0, 180.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(distance_m("a", "b", "c", "d")).collect()]
    per_degree = 3.141592653589793 / 180 * 6371008.8  # metres per degree of latitude on the sphere
    assert abs(got[0] - 0.0099 * per_degree) < 1e-6 and round(got[1], 2) == 2223.90
    assert got[2] is None and got[3] is None
    assert abs(got[4] - 3.141592653589793 * 6371008.8) < 1e-3


def test_labels(spark):
    df = spark.createDataFrame([(0,), (5,), (12,), (22,), (None,)], "h int")
    assert [r[0] for r in df.select(hour_label("h")).collect()] == ["12 AM", "05 AM", "12 PM", "10 PM", None]
    df = spark.createDataFrame([(3.11, 101.6), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(location_label("a", "b")).collect()] == ["3.11,101.6", None]


def test_delay_modes_hour_and_ping_json(spark):
    import json

    from pyspark.sql import functions as F

    from transitlag.functions import hour_of_day, ping_json

    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 8, 1, 10), dt.datetime(2026, 1, 1, 8, 0, 50))],
                               "a timestamp_ntz, p timestamp_ntz")
    r = df.select(delay_minutes("a", "p", "boundary"), delay_minutes("a", "p", "elapsed"), hour_of_day("a")).first()
    assert tuple(r) == (1, 0, 8)
    # A made-up ping with unset fields, which the JSON text must omit.
    ping = spark.createDataFrame([("1774224370", "A", None, 3.11)], "ts string, trip string, route string, lat double")
    text = ping.select(ping_json(F.struct(F.col("trip").alias("tripId"), F.col("route").alias("routeId")),
                                 F.struct(F.col("lat").alias("latitude")), "ts", F.lit(None).cast("struct<id:string>"))
                       ).first()[0]
    assert json.loads(text) == {"trip": {"tripId": "A"}, "position": {"latitude": 3.11}, "timestamp": "1774224370"}
