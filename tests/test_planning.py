"""Outages, layovers and proposed timetables against SQL and a plain loop over each trip."""

import os
import re
from collections import defaultdict

import pytest

from frames import assert_same_bag, duck, duck_rows, spark_rows
from transitlag.inputs import read_table
from transitlag.operators import equivalent_sql as Q
from transitlag.operators import outages, planning
from transitlag.plans import jobs
from transitlag.schemas import RAW_PINGS, STOP_TIMES, TRIPS


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_outages_and_turnarounds(spark, folder):
    con = duck(folder)
    assert_same_bag(spark_rows(jobs.polling_outages(spark, folder)), duck_rows(con, Q.POLLING_OUTAGES_SQL), "outages")
    found = spark_rows(jobs.trip_turnarounds(spark, folder))
    assert_same_bag(found, duck_rows(con, Q.TRIP_TURNAROUNDS_SQL), "turnarounds")
    assert found


def test_outage_over_midnight_and_days(spark):
    """Made-up polls around one trip from 23:50 to 24:20 on working days; 2026-03-20 is a Friday."""
    trips = spark.createDataFrame([("A", "main", "R", "WD", None, 0)] * 2 + [("B", "main", "R", "WE", None, 0), ("C", "main", "R", "?", None, 0)], TRIPS)
    calls = spark.createDataFrame([("main", t, c, None, "s", i, None, None) for t in "ABC" for i, c in enumerate(["23:50:00", "x", "24:20:00"])], STOP_TIMES)
    friday = 1_773_936_000  # midnight local time
    at = lambda day, h, m: friday + day * 86_400 + h * 3600 + m * 60
    def found(*polls):
        raw = spark.createDataFrame([(p, None, None, None, None) for p in polls * 2], RAW_PINGS)
        return [tuple(r)[2:] for r in outages.polling_outages(raw, trips, calls).orderBy("last_poll").collect()]
    assert found(at(0, 9, 0), at(0, 9, 0) + 30, at(0, 9, 0) + 61) == [(1, 0, 0)]
    assert found(at(0, 23, 49), at(1, 0, 21)) == [(63, 1, 1)]
    assert found(at(0, 23, 50), at(1, 0, 20)) == [(59, 1, 0)]
    assert found(at(1, 0, 20), at(1, 23, 50)) == [(2819, 0, 0)]
    assert found(at(1, 0, 10), at(4, 0, 10)) == [(8639, 4, 2)]  # Friday's, Saturday's, Sunday's and Monday's runs
    assert found() == found(at(0, 1, 0)) == []


def _seconds(clock):
    parts = re.fullmatch(r"\s*(\d+):(\d+):(\d+)\s*", clock or "")
    return parts and int(parts[1]) * 3600 + int(parts[2]) * 60 + int(parts[3])


def _clock(s):
    return f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"


def _proposed(calls, arrivals):
    visits, late, trips = defaultdict(set), defaultdict(list), defaultdict(list)
    for c in calls:
        visits[c.trip_id, c.stop_id].add(c.stop_sequence)
        trips[c.trip_id].append(c)
    for a in arrivals:
        if len(visits[a.trip_id, a.stop_id]) == 1:
            late[a.trip_id, a.stop_id, a.stop_sequence].append(int((a.actual_arrival_time - a.planned_arrival_time).total_seconds()))
    for rows in trips.values():
        timed = [c for c in rows if _seconds(c.arrival_time) is not None]
        backwards = any(a.stop_sequence < b.stop_sequence and _seconds(a.arrival_time) > _seconds(b.arrival_time) for a in timed for b in timed)
        yield from (tuple(c) for c in rows if backwards or c not in timed)
        shift = last = 0
        for c in [] if backwards else sorted(timed, key=lambda c: (c.stop_sequence, _seconds(c.arrival_time), c.stop_id)):
            known = sorted(late[c.trip_id, c.stop_id, c.stop_sequence])
            shift = known[(len(known) - 1) // 2] if known else shift
            planned, leaves = _seconds(c.arrival_time), _seconds(c.departure_time)
            last = max(planned + shift, last)
            new = c.asDict() | {"arrival_time": _clock(last)}
            if leaves is not None:
                new["departure_time"] = _clock(max(leaves + last - planned, last))
            yield tuple(new.values())


def test_proposed_timetable(spark, folder, tmp_path):
    calls = read_table(spark, folder, "timetable_stop_times").select(*STOP_TIMES.fieldNames())
    arrivals = jobs.service_day_arrivals(spark, folder).where("service_date BETWEEN '2026-05-05' AND '2026-05-08'").cache()
    expected = [tuple(v if v != "" else None for v in row) for row in _proposed(calls.collect(), arrivals.collect())]
    found = jobs.propose_timetable(spark, folder, 60, "2026-05-05", "2026-05-08", str(tmp_path / "new"))
    assert_same_bag(spark_rows(found), expected, "proposal")
    assert {p.name for p in (tmp_path / "new").glob("feed=*")} == {"feed=main", "feed=feeder"}


def test_clocks_never_run_backwards(spark):
    """Made-up delays that would let a bus reach its second stop before its first."""
    import datetime as dt
    calls = spark.createDataFrame([("main", "A", f"00:0{i}:00", "0:04:30" if i else None, f"s{i}", i, None, None) for i in range(4)], STOP_TIMES)
    midnight = dt.datetime(2026, 3, 2)
    rows = [("A", f"s{i}", i, midnight + dt.timedelta(minutes=i), midnight + dt.timedelta(minutes=i, seconds=late)) for i, late in [(0, -90), (1, 200), (2, 0)]]
    arrivals = spark.createDataFrame(rows, "trip_id string, stop_id string, stop_sequence long, planned_arrival_time timestamp_ntz, actual_arrival_time timestamp_ntz")
    found = planning.propose_timetable(calls, arrivals).orderBy("stop_sequence").collect()
    assert [(r.arrival_time, r.departure_time) for r in found] == [
        ("00:00:00", None), ("00:04:20", "00:07:50"), ("00:04:20", "00:06:50"), ("00:04:20", "00:05:50")]
    assert planning.propose_timetable(calls, arrivals.where("false")).orderBy("stop_sequence").first().arrival_time == "00:00:00"
