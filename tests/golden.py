"""A small hand-built timetable and ping set whose arrivals are worked out by hand.

All rows are made up for the tests. Times are local (UTC+8) on 2026-03-23.
"""

from pyspark.sql import Row

from transitlag.schemas import RAW_PINGS, STOPS, STOP_TIMES

STOPS_ROWS = [
    ("main", "st1", None, "First", 3.10, 101.60),
    ("main", "st2", None, "Second", 3.11, 101.60),
    ("main", "st3", None, "Third", 3.12, 101.60),
    ("main", "st4", None, "Fourth", 3.13, 101.60),
    ("feeder", "fd1", None, "Hub", 3.20, 101.70),
    ("feeder", "fd2", None, "Middle", 3.21, 101.70),
    ("feeder", "fd3", None, "Far", 3.22, 101.70),
]

# feed, trip, sequence, stop, arrival, departure
CALLS = [
    ("main", "A", 1, "st1", "08:00:00", "08:00:00"), ("main", "A", 2, "st2", "08:05:50", "08:06:00"),
    ("main", "A", 3, "st3", "08:10:00", "08:10:30"), ("main", "A", 4, "st4", "08:15:00", "08:15:00"),
    ("main", "B", 1, "st1", "04:50:00", "04:50:00"), ("main", "B", 2, "st2", "04:59:59", "04:59:59"),
    ("main", "B", 3, "st3", "5:00:00", "5:00:00"), ("main", "B", 4, "st4", "05:10:00", "05:10:00"),
    ("main", "C", 1, "st1", "22:50:00", "22:50:00"), ("main", "C", 2, "st2", "22:59:59", "24:00:10"),
    ("main", "C", 3, "st3", "23:00:00", "24:05:00"), ("main", "C", 4, "st4", "24:10:00", "24:10:00"),
    ("main", "D", 1, "st1", "24:50:00", "24:50:00"), ("main", "D", 2, "st2", "25:10:00", "25:10:00"),
    ("main", "D", 3, "st3", "29:10:00", "29:10:00"), ("main", "D", 4, "st4", "29:20:00", "29:20:00"),
    ("feeder", "E", 0, "fd1", "09:00:00", "09:00:00"), ("feeder", "E", 1, "fd2", "09:05:00", "09:05:00"),
    ("feeder", "E", 2, "fd3", "09:10:00", "09:10:00"), ("feeder", "E", 3, "GHOST", "09:15:00", "09:15:00"),
    ("feeder", "L", 1, "fd1", "10:00:00", "10:00:00"), ("feeder", "L", 2, "fd2", "10:05:00", "10:05:00"),
    ("feeder", "L", 3, "fd3", "10:10:00", "10:10:00"), ("feeder", "L", 4, "fd2", "10:15:00", "10:15:00"),
    ("feeder", "L", 5, "fd1", "10:20:00", "10:20:00"),
]

# epoch, trip, route, latitude, longitude, vehicle
PINGS = [
    (1774224240, "A", "R1", 3.105, 101.6, "V1"),
    (1774224370, "A", "R1", 3.11, 101.6, "V1"),
    (1774224370, "A", "R1", 3.11, 101.6, "V1"),
    (1774224720, "A", "R1", 3.1199, 101.6, "V1"),
    (1774224750, "A", "R1", 3.1199, 101.6, "V1"),
    (1774213080, "B", "R2", 3.12, 101.6, "V2"),
    (1774278180, "C", "R2", 3.11, 101.6, "V3"),
    (1774213920, "D", "R2", 3.1, 101.6, "V4"),
    (1774227660, "E", "R3", 3.2, 101.7, "V5"),
    (1774231860, "L", "R3", 3.22, 101.7, "V6"),
    (1774232160, "L", "R3", 3.21, 101.7, "V6"),
    (1774234800, None, None, 3.15, 101.65, "V7"),
    (1774234800, None, None, 3.16, 101.66, "V8"),
    (1886017556, "TEST", "TEST", 3.206444, 101.58082, "TEST"),
]

# trip, route, stop, seq, actual, planned arrival, planned departure, metres, delay
EXPECTED_MART = [
    ("A", "R1", "st2", 2, "08:06:10", "08:05:50", "08:06:00", 0.00, 1),
    ("A", "R1", "st3", 3, "08:12:00", "08:10:00", "08:10:30", 11.12, 2),
    ("A", "R1", "st3", 3, "08:12:30", "08:10:00", "08:10:30", 11.12, 2),
    ("B", "R2", "st3", 3, "04:58:00", "05:00:00", "05:00:00", 0.00, -2),
    ("C", "R2", "st2", 2, "23:03:00", "22:59:59", "00:00:10", 0.00, 4),
    ("D", "R2", "st3", 3, "05:12:00", "05:10:00", "05:10:00", 2223.90, 2),
    ("E", "R3", "fd1", 0, "09:01:00", "09:00:00", "09:00:00", 0.00, 1),
    ("L", "R3", "fd2", 2, "10:16:00", "10:05:00", "10:05:00", 0.00, 11),
    ("L", "R3", "fd3", 3, "10:11:00", "10:10:00", "10:10:00", 0.00, 1),
]


def stops(spark):
    return spark.createDataFrame(STOPS_ROWS, STOPS)


def stop_times(spark):
    rows = [(f, t, a, d, s, q, None, None) for f, t, q, s, a, d in CALLS]
    return spark.createDataFrame(rows, STOP_TIMES)


def raw_pings(spark, rows=PINGS):
    out = []
    for e, trip, route, lat, lon, veh in rows:
        out.append(Row(
            poll_epoch=e + 5,
            timestamp=str(e),
            trip=None if trip is None else Row(tripId=trip, startTime=None, startDate=None, routeId=route),
            position=Row(latitude=lat, longitude=lon, bearing=None, speed=None),
            vehicle=Row(id=veh, licensePlate=None),
        ))
    return spark.createDataFrame(out, RAW_PINGS)
