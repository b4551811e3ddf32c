"""Sources and sinks: JSON-lines snapshots, protobuf payloads, timetable archives and CSV copies."""

import datetime as dt
import io
import json
import os
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlag.inputs import read_table
from transitlag.schemas import STOPS
from transitlag.sources import  timetables


def _json_reason(line):
    if line is None or not line.strip():
        return "empty"
    try:
        v = json.loads(line)
    except ValueError:
        return "malformed"
    return None if isinstance(v, dict) else "malformed"


def test_timetable_archive_round_trip(spark, tmp_path):
    # Made-up stop rows with awkward text: quotes, commas, leading zeros, outer spaces, non-Latin letters.
    header = ",stop_name,stop_lon,stop_lat,stop_id,stop_code\n"
    body = ('0,"Jalan ""Satu"", Utara",101.6,3.1,0012, C01\n'
            '1,Stesen Pasar  ,101.7,3.2,FD1,\n'
            '2,車站,101.8,,00,X\n')
    target = tmp_path / "archives" / "feed=main" / "version=2026-05-04"
    target.mkdir(parents=True)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("stops.txt", header + body)
    (target / "gtfs.zip").write_bytes(buf.getvalue())
    bad = tmp_path / "archives" / "feed=feeder" / "version=2026-05-04"
    bad.mkdir(parents=True)
    (bad / "gtfs.zip").write_bytes(b"not a zip")  # made-up broken archive

    archives = timetables.read_archives(spark, str(tmp_path / "archives"))
    members = timetables.unpack_timetables(archives).collect()
    assert [(m.feed, str(m.version), m.member, m.rows) for m in members] == [("main", "2026-05-04", "stops.txt", 3)]
    errors = str(tmp_path / "errors")
    assert timetables.unpack_with_errors(archives, errors).collect() == members
    assert [e.feed for e in spark.read.parquet(errors).collect()] == ["feeder"]

    tables = timetables.refresh_feed(spark, str(tmp_path / "archives"), "main", "2026-05-04",
                                     str(tmp_path / "tables"), str(tmp_path / "copies"))
    got = sorted(tuple(r) for r in spark.read.parquet(tables["stops.txt"]).select(
        "feed", "stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon").collect())
    assert got == sorted([("main", "0012", " C01", 'Jalan "Satu", Utara', 3.1, 101.6),
                          ("main", "FD1", None, "Stesen Pasar  ", 3.2, 101.7),
                          ("main", "00", "X", "車站", None, 101.8)])


def test_csv_copies_round_trip(spark, data_dir, tmp_path):
    stops = read_table(spark, os.path.join(data_dir, "odd"), "timetable_stops")
    rows = stops.withColumn("version", F.lit("2026-05-04").cast("date"))
    timetables.write_csv_copies(rows, str(tmp_path / "stops"))
    schema = T.StructType(STOPS.fields + [T.StructField("version", T.DateType())])
    back = timetables.read_csv_by_header(spark, str(tmp_path / "stops"), schema)

    def norm(df):
        rows = [tuple(None if v == "" else v for v in r) for r in df.select(*schema.fieldNames()).collect()]
        return sorted(rows, key=repr)

    assert norm(back) == norm(rows)


def test_replace_feed(spark, data_dir, tmp_path):
    from transitlag.plans import store
    from transitlag.schemas import STOP_TIMES

    st = read_table(spark, os.path.join(data_dir, "sf0.001"), "timetable_stop_times")
    table = str(tmp_path / "stop_times")
    st.write.partitionBy("feed").parquet(table)
    new = st.filter("feed = 'feeder' AND stop_sequence % 2 = 0").drop("feed")
    for _ in range(2):
        timetables.replace_feed(spark, table, new, "feeder", STOP_TIMES)
        got = store.read_table(spark, table, STOP_TIMES)
        assert got.filter("feed = 'main'").count() == st.filter("feed = 'main'").count()
        assert got.filter("feed = 'feeder'").count() == new.count()
    timetables.replace_feed(spark, table, new.limit(0), "feeder", STOP_TIMES)
    assert store.read_table(spark, table, STOP_TIMES).filter("feed = 'feeder'").count() == 0
