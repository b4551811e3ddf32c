"""Randomly generated small, dirty datasets: the Spark mart against the independent SQL statement.

Every table here is made up for the test by a seeded generator.
"""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from frames import assert_same_bag, duck, duck_rows, spark_rows
from transitlag.inputs import read_table
from transitlag.operators import arrivals, pings, schedule
from transitlag.operators import equivalent_sql as Q

BASE = 1774195200  # 2026-03-23 00:00 at UTC+8
CLOCKS = ["04:59:59", "05:00:00", "5:00:00", "08:05:50", "12:00:00", "22:59:59", "23:00:00", "24:10:00",
          "25:10:00", "29:10:00", "", "--:--:--", None, " 09:00:00 "]


def _tables(seed: int, folder: str) -> None:
    rnd = random.Random(seed)
    stop_ids = [f"s{i}" for i in range(6)] + ["0012"]
    stops = []
    for sid in stop_ids:
        for _ in range(rnd.choice([1, 1, 2])):
            lat = None if rnd.random() < 0.1 else round(3.10 + rnd.random() * 0.05, 5)
            stops.append({"feed": rnd.choice(["main", "feeder"]), "stop_id": sid, "stop_code": None,
                          "stop_name": f"Stop {sid}", "stop_lat": lat, "stop_lon": round(101.6 + rnd.random() * 0.05, 5)})
    calls = []
    for trip in ["A", "B", "C", "D"]:
        start, step = rnd.choice([(0, 1), (1, 1), (1, 10)])
        for k in range(rnd.randint(3, 6)):
            clock = rnd.choice(CLOCKS)
            calls.append({"feed": "main", "trip_id": trip, "arrival_time": clock, "departure_time": rnd.choice(CLOCKS),
                          "stop_id": rnd.choice(stop_ids + ["GHOST"]), "stop_sequence": start + k * step,
                          "stop_headsign": None, "shape_dist_traveled": None})
    grid = 10 if seed % 2 else 2  # a coarse grid makes parked buses, hence tied pings
    rows = []
    for _ in range(80):
        e = BASE + rnd.randint(0, 3) * 86400 + rnd.randint(4, 23) * 3600 + rnd.randint(0, 5) * 30
        trip = rnd.choice(["A", "B", "C", "D", None, "X"])
        lat = None if rnd.random() < 0.05 else round(3.10 + rnd.randint(0, grid) * 0.005, 5)
        rows.append({
            "poll_epoch": e + 20,
            "timestamp": None if rnd.random() < 0.03 else str(e),
            "trip": None if trip is None else {"tripId": trip, "startTime": None, "startDate": None,
                                               "routeId": rnd.choice(["R1", "R2", None])},
            "position": {"latitude": lat, "longitude": round(101.6 + rnd.randint(0, grid) * 0.005, 5),
                         "bearing": None, "speed": float(rnd.randint(0, 3))},
            "vehicle": {"id": rnd.choice(["V1", "V2", None]), "licensePlate": None},
        })
    rows += rows[: 10]  # exact repeats
    trip_t = pa.struct([("tripId", pa.string()), ("startTime", pa.string()), ("startDate", pa.string()),
                        ("routeId", pa.string())])
    pos_t = pa.struct([("latitude", pa.float64()), ("longitude", pa.float64()), ("bearing", pa.float64()),
                       ("speed", pa.float64())])
    veh_t = pa.struct([("id", pa.string()), ("licensePlate", pa.string())])
    vp = pa.schema([("poll_epoch", pa.int64()), ("timestamp", pa.string()), ("trip", trip_t), ("position", pos_t),
                    ("vehicle", veh_t)])
    pq.write_table(pa.Table.from_pylist(rows, schema=vp), f"{folder}/vehicle_positions.parquet")
    pq.write_table(pa.Table.from_pylist(stops, schema=pa.schema([
        ("feed", pa.string()), ("stop_id", pa.string()), ("stop_code", pa.string()), ("stop_name", pa.string()),
        ("stop_lat", pa.float64()), ("stop_lon", pa.float64())])), f"{folder}/timetable_stops.parquet")
    pq.write_table(pa.Table.from_pylist(calls, schema=pa.schema([
        ("feed", pa.string()), ("trip_id", pa.string()), ("arrival_time", pa.string()),
        ("departure_time", pa.string()), ("stop_id", pa.string()), ("stop_sequence", pa.int64()),
        ("stop_headsign", pa.string()), ("shape_dist_traveled", pa.float64())])), f"{folder}/timetable_stop_times.parquet")


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5, 6])
def test_random_mart_matches_sql(spark, tmp_path, seed):
    folder = str(tmp_path)
    _tables(seed, folder)
    raw = read_table(spark, folder, "vehicle_positions")
    stops = read_table(spark, folder, "timetable_stops")
    st = read_table(spark, folder, "timetable_stop_times")
    con = duck(folder)
    staged = pings.stage_pings(raw)
    calls = schedule.stop_calls_with_coordinates(stops, st)
    assert_same_bag(spark_rows(staged), duck_rows(con, Q.STAGE_VEHICLE_POSITIONS_SQL), f"stage {seed}")
    assert_same_bag(spark_rows(arrivals.min_stop_distance(staged, calls)), duck_rows(con, Q.MIN_STOP_DISTANCE_SQL),
                    f"min distance {seed}")
    assert_same_bag(spark_rows(arrivals.closest_approach(staged, stops, st)), duck_rows(con, Q.CLOSEST_APPROACH_SQL),
                    f"closest {seed}")
    assert_same_bag(spark_rows(arrivals.punctuality_mart(staged, stops, st)), duck_rows(con, Q.PUNCTUALITY_MART_SQL),
                    f"mart {seed}")
