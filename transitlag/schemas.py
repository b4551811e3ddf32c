"""Schemas of the raw, staged and mart tables."""

from pyspark.sql import types as T

TRIP = T.StructType([
    T.StructField("tripId", T.StringType()),
    T.StructField("startTime", T.StringType()),
    T.StructField("startDate", T.StringType()),
    T.StructField("routeId", T.StringType()),
])
POSITION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("bearing", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
])
VEHICLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("licensePlate", T.StringType()),
])

# One vehicle report as archived in a JSON snapshot line. The epoch is text,
# because snapshots quote it; a bare JSON number is kept as its digits.
PING_JSON = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("trip", TRIP),
    T.StructField("position", POSITION),
    T.StructField("vehicle", VEHICLE),
])

# The append-only raw ping table: the snapshot fields plus the poll they came from.
RAW_PINGS = T.StructType([T.StructField("poll_epoch", T.LongType())] + PING_JSON.fields)
RAW_PING_COLUMNS = [f.name for f in RAW_PINGS.fields]

DECIMAL = T.DecimalType(38, 9)

STAGED_PINGS = T.StructType([
    T.StructField("position_timestamp", T.TimestampType()),
    T.StructField("position_date", T.DateType()),
    T.StructField("actual_arrival_time", T.TimestampNTZType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("latitude", DECIMAL),
    T.StructField("longitude", DECIMAL),
    T.StructField("bearing", DECIMAL),
    T.StructField("speed", DECIMAL),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_license_plate", T.StringType()),
])
STAGED_COLUMNS = [f.name for f in STAGED_PINGS.fields]
PING_KEY = ["position_timestamp", "trip_id"]

MART = T.StructType([
    T.StructField("position_timestamp", T.TimestampType()),
    T.StructField("actual_arrival_time", T.TimestampNTZType()),
    T.StructField("planned_arrival_time", T.TimestampNTZType()),
    T.StructField("planned_departure_time", T.TimestampNTZType()),
    T.StructField("position_date", T.DateType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_sequence", T.LongType()),
    T.StructField("longitude", DECIMAL),
    T.StructField("latitude", DECIMAL),
    T.StructField("stop_lon", T.DoubleType()),
    T.StructField("stop_lat", T.DoubleType()),
    T.StructField("min_distance", T.DoubleType()),
])
MART_COLUMNS = [f.name for f in MART.fields]
ARRIVAL_KEY = ["position_timestamp", "trip_id", "stop_id"]

DELAY_SUMS = T.StructType([
    T.StructField("position_date", T.DateType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("stop_lat", T.DoubleType()),
    T.StructField("stop_lon", T.DoubleType()),
    T.StructField("total_delay", T.LongType()),
    T.StructField("arrivals", T.LongType()),
])

STOPS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_code", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("stop_lat", T.DoubleType()),
    T.StructField("stop_lon", T.DoubleType()),
])
STOP_TIMES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("arrival_time", T.StringType()),
    T.StructField("departure_time", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_sequence", T.LongType()),
    T.StructField("stop_headsign", T.StringType()),
    T.StructField("shape_dist_traveled", T.DoubleType()),
])
TRIPS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("service_id", T.StringType()),
    T.StructField("trip_headsign", T.StringType()),
    T.StructField("direction_id", T.LongType()),
])

# Declared types of the timetable members this project reads. Every other
# column of a member stays text; identifiers and clocks are never inferred.
MEMBER_SCHEMAS = {
    "stops.txt": STOPS,
    "stop_times.txt": STOP_TIMES,
    "trips.txt": TRIPS,
}
