"""Compaction: every row once, at any moment, in few files."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from transitlag.plans import compaction
from transitlag.schemas import RAW_PINGS

MIDNIGHT = 1_774_195_200  # 2026-03-23 local time
DAY = 86_400


def _pings(spark, *polls):
    return spark.createDataFrame([(MIDNIGHT + p, str(p), None, (1.0, None, None, None), None) for p in polls], RAW_PINGS)


def _rows(df):
    return Counter(r.timestamp for r in df.collect())


def _files(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.poll_date.day, set()).add(r.data_file)
    return found


def test_compaction_keeps_every_row_once(spark, tmp_path, monkeypatch):
    root, tuesday = str(tmp_path / "raw"), dt.date(2026, 3, 24)
    assert compaction.read_pings(spark, root).count() == compaction.compact_pings(spark, root, tuesday) == 0
    polls = [0, 0, 30, 60, DAY - 1, DAY, DAY + 30]
    for p in polls:  # made-up loads of one poll each, one of them twice
        compaction.append_pings(_pings(spark, p), root)
    everything = _rows(_pings(spark, *polls))
    before = compaction.read_pings(spark, root)
    assert _rows(before) == everything and len(_files(before)[23]) == 5

    def broken(writer, path, *args, **kwargs):
        if path.endswith("replaced"):
            raise OSError("made up")
        return written(writer, path, *args, **kwargs)
    written = DataFrameWriter.parquet
    monkeypatch.setattr(type(before.write), "parquet", broken)
    with pytest.raises(OSError):
        compaction.compact_pings(spark, root, tuesday, 2)
    monkeypatch.undo()
    assert _files(compaction.read_pings(spark, root)) == _files(before)
    assert compaction.unused_files(spark, root).count() > 0

    assert compaction.compact_pings(spark, root, tuesday, 2) == 5
    after = compaction.read_pings(spark, root)
    files = _files(after)
    assert _rows(after) == _rows(before) == everything  # a reader that started before is not disturbed
    assert len(files[23]) <= 1 + 5 / 2 and files[24] == _files(before)[24]
    assert compaction.compact_pings(spark, root, tuesday, 2) == 0
    assert _files(compaction.read_pings(spark, root)) == files

    compaction.append_pings(_pings(spark, 90), root)
    assert _rows(compaction.read_pings(spark, root)) == everything + Counter(["90"])
    assert compaction.compact_pings(spark, root, tuesday, 100) == 1 + len(files[23])
    last = compaction.read_pings(spark, root)
    assert _rows(last) == everything + Counter(["90"]) and len(_files(last)[23]) == 1
    assert _rows(compaction.read_pings(spark, root, tuesday, tuesday)) == Counter([str(DAY), str(DAY + 30)])
    name = lambda path: path.rsplit("/", 1)[1]
    unused = {name(r.path) for r in compaction.unused_files(spark, root).collect()}
    assert len(unused) > len(polls) - 2 and not unused & {name(f) for day in _files(last).values() for f in day}
