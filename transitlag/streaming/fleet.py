"""A live board of the fleet: each vehicle's latest position, nearest stop and delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from transitlag.functions import clock_seconds, delay_minutes, distance_m
from transitlag.operators import pings, schedule
from transitlag.plans import store
from transitlag.schemas import DECIMAL
from transitlag.streaming.incremental import Timetable, _current, _run

DAY = 86_400
REPORT = ["vehicle_id", "position_timestamp", "trip_id", "route_id", "latitude", "longitude"]
BOARD = T.StructType([
    T.StructField("vehicle_id", T.StringType()), T.StructField("position_timestamp", T.TimestampType()),
    T.StructField("trip_id", T.StringType()), T.StructField("route_id", T.StringType()),
    T.StructField("latitude", DECIMAL), T.StructField("longitude", DECIMAL),
    T.StructField("stop_id", T.StringType()), T.StructField("stop_sequence", T.LongType()),
    T.StructField("planned_arrival_time", T.TimestampNTZType()), T.StructField("distance_m", T.DoubleType()),
    T.StructField("delay_minutes", T.LongType()),
])
LOCAL_TIME = T.StructField("actual_arrival_time", T.TimestampNTZType())
BATCH = T.StructField("batch", T.LongType())
STORED = T.StructType([*BOARD.fields, LOCAL_TIME, BATCH])


def latest_reports(flat: DataFrame) -> DataFrame:
    """Each vehicle's latest report; of several in one second, the first by trip, route and position, nulls last."""
    order = [F.desc("position_timestamp"), *[F.asc_nulls_last(c) for c in REPORT[2:]]]
    placed = flat.withColumn("place", F.row_number().over(Window.partitionBy("vehicle_id").orderBy(*order)))
    return placed.where("place = 1").select(*REPORT, LOCAL_TIME.name)


def with_nearest_stop(reports: DataFrame, calls: DataFrame) -> DataFrame:
    """Adds the nearest stop of the vehicle's trip, when it was due there, and the delay; null without such a stop.

    ``calls`` are those of ``stop_calls_with_coordinates``. A call is due at its clock on
    the day that brings it nearest to the report. Of equally near stops, the one due
    nearest to the report counts, then the earliest.
    """
    due = calls.select("trip_id", "stop_id", "stop_sequence", "stop_lat", "stop_lon", clock_seconds("arrival_time").alias("arrival_seconds"))
    clock = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("actual_arrival_time"))
    pairs = reports.join(due.where("arrival_seconds IS NOT NULL"), "trip_id")
    pairs = pairs.withColumn("distance_m", distance_m("longitude", "latitude", "stop_lon", "stop_lat")).where("distance_m IS NOT NULL")
    ahead = clock - F.col("arrival_seconds")
    # Half a day either way, the earlier day if both are as near.
    pairs = pairs.withColumn("late", ahead - F.floor((ahead + DAY // 2 - 1) / DAY) * DAY)
    pairs = pairs.withColumn("planned_arrival_time", F.timestamp_add("SECOND", -F.col("late"), F.col("actual_arrival_time")))
    order = ["distance_m", F.abs("late"), "planned_arrival_time", "stop_sequence", "stop_id"]
    nearest = pairs.withColumn("place", F.row_number().over(Window.partitionBy("vehicle_id").orderBy(*order))).where("place = 1")
    nearest = nearest.withColumn("delay_minutes", delay_minutes("actual_arrival_time", "planned_arrival_time"))
    return reports.join(nearest.select("vehicle_id", *BOARD.fieldNames()[6:]), "vehicle_id", "left")


def _read(spark: SparkSession, board: str, slot: int) -> DataFrame:
    complete = store.path_exists(spark, f"{board}/slot={slot}/_SUCCESS")
    return spark.read.schema(STORED).parquet(f"{board}/slot={slot}") if complete else spark.createDataFrame([], STORED)


def fleet_status(spark: SparkSession, stream: DataFrame, stops: Timetable, stop_times: Timetable, board: str, checkpoint: str,
                 trigger: str | None = None) -> StreamingQuery:
    """Updates the board after every micro-batch of raw pings.

    Reports without a vehicle or time, or dated after the poll that brought them, are
    left out. Batches write to two folders in turn, each from the other's rows: a batch
    that breaks off leaves the board before it whole, and can be repeated.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        flat = pings.flatten_pings(df).where("vehicle_id IS NOT NULL AND unix_seconds(position_timestamp) <= poll_epoch")
        columns = [*REPORT, LOCAL_TIME.name]
        latest = latest_reports(latest_reports(flat).unionByName(_read(spark, board, (batch_id + 1) % 2).select(*columns)))
        calls = schedule.stop_calls_with_coordinates(_current(stops), _current(stop_times))
        rows = with_nearest_stop(latest, calls).withColumn("batch", F.lit(batch_id).cast("bigint"))
        rows.select(*STORED.fieldNames()).write.mode("overwrite").parquet(f"{board}/slot={batch_id % 2}")

    return _run(stream, batch, checkpoint, trigger)


def read_fleet_status(spark: SparkSession, board: str) -> DataFrame:
    """The newest complete board, one row per vehicle."""
    slots = [_read(spark, board, slot) for slot in (0, 1)]
    newest = [slot.agg(F.max("batch")).first()[0] for slot in slots]
    return slots[newest[1] is not None and (newest[0] is None or newest[1] > newest[0])].select(*BOARD.fieldNames())
