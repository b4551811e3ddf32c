"""Staging of raw vehicle pings.

Raw pings are nested and repeat: a report seen in several polls is archived
once per poll, and whole rows can recur. Staging flattens and types them,
localises the report time and keeps one row per ``(position_timestamp,
trip_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlag.functions import epoch_seconds, epoch_to_instant, local_datetime
from transitlag.functions.timeutil import DEFAULT_TIMEZONE
from transitlag.schemas import DECIMAL, PING_KEY, STAGED_COLUMNS

# Order that picks the surviving row among pings sharing a key: first by
# these columns ascending, nulls last. The other columns follow from the key.
SURVIVOR_ORDER = ["vehicle_id", "route_id", "latitude", "longitude", "bearing", "speed", "vehicle_license_plate"]


def flatten_pings(raw: DataFrame, tz: str = DEFAULT_TIMEZONE, keep_poll: bool = True) -> DataFrame:
    """Pull nested fields up into typed columns, one row per raw row.

    ``startTime`` and ``startDate`` are dropped; coordinates, bearing and
    speed become ``DECIMAL(38,9)``. The report epoch is read from text and is
    null when it is not a whole number.
    """
    epoch = epoch_seconds("timestamp")
    local = local_datetime(epoch, tz)
    cols = [
        epoch_to_instant(epoch).alias("position_timestamp"),
        local.cast("date").alias("position_date"),
        local.alias("actual_arrival_time"),
        F.col("trip.tripId").cast("string").alias("trip_id"),
        F.col("trip.routeId").cast("string").alias("route_id"),
        F.col("position.latitude").cast(DECIMAL).alias("latitude"),
        F.col("position.longitude").cast(DECIMAL).alias("longitude"),
        F.col("position.bearing").cast(DECIMAL).alias("bearing"),
        F.col("position.speed").cast(DECIMAL).alias("speed"),
        F.col("vehicle.id").cast("string").alias("vehicle_id"),
        F.col("vehicle.licensePlate").cast("string").alias("vehicle_license_plate"),
    ]
    if keep_poll:
        cols = [F.col("poll_epoch").cast("bigint").alias("poll_epoch")] + cols
    return raw.select(*cols)


def with_run(pings: DataFrame) -> DataFrame:
    """Add ``run``, a hash that all reports of one trip on one local day share, unless it is there already."""
    return pings if "run" in pings.columns else pings.withColumn("run", F.xxhash64("trip_id", "position_date"))


def dedupe_pings(flat: DataFrame, by: Sequence[str] = (), by_run: bool = False) -> DataFrame:
    """One row per ``(position_timestamp, trip_id)``; null is a key value of its own.

    The survivor is the first row by ``SURVIVOR_ORDER`` (ascending, nulls
    last). It is picked with ``row_number() == 1``, which Spark executes with
    a partial ``WindowGroupLimit`` on every map task before the shuffle, so a
    key shared by a huge number of rows (every trip-less ping of a busy
    second, say) is cut to one row per task before it meets in one place.

    ``by`` names columns that tell several sets of pings apart, each staged on its own.

    With ``by_run``, for callers that go on with whole trip runs, reports of one trip
    and day meet in one task and keep their ``run``, so they needn't be shuffled again.
    """
    order = [F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER]
    if by_run:
        # All columns are part of the window. So readers of different columns share one shuffle.
        w = Window.partitionBy("run", *PING_KEY, "position_date", "actual_arrival_time", *by).orderBy(*order)
        flat = with_run(flat).repartition("run")
        return flat.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*STAGED_COLUMNS, "run", *by)
    # The day follows from the report time. As part of the key it changes no
    # result and lets a filter on days pass below the window, down to the scan.
    w = Window.partitionBy(*PING_KEY, "position_date", *by).orderBy(*order)
    return flat.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*STAGED_COLUMNS, *by)


def stage_pings(raw: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Flatten, type, localise and de-duplicate raw pings into the staged shape."""
    return dedupe_pings(flatten_pings(raw, tz, keep_poll=False))


def stage_trip_runs(raw: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Staged pings that belong to a trip, with all reports of one trip and day in one task."""
    flat = flatten_pings(raw, tz, keep_poll=False).filter(F.col("trip_id").isNotNull())
    return dedupe_pings(flat, by_run=True)


def trip_runs(staged: DataFrame) -> DataFrame:
    """Stored staged pings that belong to a trip, with all reports of one trip and day in one task.

    A stored day can be a single small file, which one task reads. Dealt by run, its pings
    are paired with their stops in many tasks.
    """
    return dedupe_pings(staged.filter(F.col("trip_id").isNotNull()), by_run=True)


def union_realtime_feeds(*feeds: DataFrame) -> DataFrame:
    """Concatenate the pings of several feeds; no feed tag is added."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
