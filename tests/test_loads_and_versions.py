"""Loads of real files, timetable versions, and a timetable that is replaced while a stream runs."""

import datetime as dt
import os

import pytest

import golden
from transitlag.inputs import read_table
from transitlag.operators import arrivals, pings
from transitlag.operators.timetable_changes import timetable_changes
from transitlag.plans import file_loads
from transitlag.schemas import STOP_TIMES

NOON = dt.datetime(2026, 3, 23, 12, tzinfo=dt.timezone.utc)


def _bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _write(path, content: bytes, modified: dt.datetime):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (modified.timestamp(), modified.timestamp()))


@pytest.fixture
def archive(tmp_path):
    """Five made-up snapshot files, modified a day apart; one is empty, one has a bad line."""
    for day, lines in enumerate(["1\n2", "3", "", "4\nbad", "5"]):
        text = "\n".join('{"timestamp": "%s"}' % x if x.isdigit() else x for x in lines.split("\n"))
        _write(tmp_path / f"archive/poll_epoch={day}/a b={day}%.json", text.encode(), NOON + dt.timedelta(days=day))
    return str(tmp_path / "archive")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_backfill_takes_only_what_no_load_took(spark, archive, tmp_path, zone):
    root, hour = str(tmp_path / zone.replace("/", "")), dt.timedelta(hours=1)
    stamps = lambda: sorted(r.timestamp for r in file_loads.read_loaded_pings(spark, root).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert stamps() == []
        assert file_loads.load_window(spark, archive, root, NOON) == 0  # the end of a window is open, its start is not
        assert file_loads.load_window(spark, archive, root, NOON + dt.timedelta(minutes=1450)) == 2
        assert file_loads.load_window(spark, archive, root, NOON + dt.timedelta(hours=24)) == 1
        assert stamps() == ["1", "1", "2", "2", "3"]
        assert file_loads.backfill_missed_loads(spark, archive, root, NOON + dt.timedelta(days=3) + hour) == 1  # the empty file has nothing to take
        assert stamps() == ["1", "1", "2", "2", "3", "4"]
        assert file_loads.backfill_missed_loads(spark, archive, root, NOON + dt.timedelta(days=3) + hour) == 0
        assert [r.line for r in file_loads.read_rejected_lines(spark, root).collect()] == ["bad"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_timetable_changes(spark):
    def version(*rows):
        return spark.createDataFrame([("main", t, a, d, s, q, None, None) for t, q, s, a, d in rows], STOP_TIMES)

    same = [("A", 1, "s1", "8:05:00", "08:05:30"), ("B", 1, None, "x", None)]
    old = version(*same, ("A", 2, "s2", "09:00:00", "09:00:00"), ("A", 3, "s3", "09:10:00", None), ("A", 4, "s4", "10:00:00", None))
    new = version(("A", 1, "s1", " 08:05:00", "8:05:30"), same[0], same[1], ("A", 2, "s2", "09:00:00", "09:01:00"),
                  ("A", 3, "s3", "09:10:00", None), ("A", 3, "s9", "09:05:00", None), ("C", 1, None, None, None))
    assert sorted(tuple(r)[1:] for r in timetable_changes(old, new).collect()) == [
        ("A", 2, "changed", ["s2"], ["s2"], [32400], [32400]),
        ("A", 3, "changed", ["s3"], ["s3", "s9"], [33000], [32700, 33000]),
        ("A", 4, "removed", ["s4"], [], [36000], []),
        ("C", 1, "added", [], [], [], []),
    ]
