"""Arrival estimation: the closest approach of a trip's pings to each of its stops.

The realtime feed carries no arrival events, so an arrival is the ping of a
trip, on one local day, that lies closest to the stop. Every ping of a trip
is paired with every call of that trip; per ``(route_id, trip_id, stop_id,
position_date)`` the pairs at the smallest distance win, ties included.

Plan shape, chosen for scale:

* The timetable side is reduced to distinct ``(trip_id, stop_id, stop_lat,
  stop_lon)`` targets before the fan-out, and is broadcast only after its row
  count is checked. Only the few ping columns the ranking needs cross the join.
* Ineligible calls (first stop, last stop, outside service hours) are dropped
  before the fan-out. Distance depends only on the ping and the stop's
  coordinates, so this leaves every surviving group's minimum unchanged.
* The pairs are many times the pings, so they are neither sorted nor shuffled.
  A hash aggregate takes every group's smallest distance from them as they
  arise. A second join of the pings with these few rows finds who was that near.
* Reports of one trip run share a hash, ``run``. Pings that were staged by run
  go through all steps without another shuffle.
* Planned times are parsed only for the winners, after the ranking.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlag.functions import distance_m, planned_datetime
from transitlag.operators.pings import with_run
from transitlag.operators.schedule import eligible_calls, stop_calls_with_coordinates
from transitlag.schemas import ARRIVAL_KEY, MART_COLUMNS
from transitlag.session import BROADCAST_ROW_LIMIT, bounded_broadcast

# Closest-approach groups.
GROUP_KEY = ["trip_id", "position_date", "stop_id", "route_id"]
TARGET_KEY = ["trip_id", "stop_id", "stop_lat", "stop_lon"]
_PING_COLUMNS = ["position_timestamp", "trip_id", "route_id", "position_date", "actual_arrival_time", "latitude",
                 "longitude"]


def _valid_position(lat: str, lon: str) -> Column:
    return F.col(lat).isNotNull() & F.col(lon).isNotNull() & (F.abs(F.col(lat)) <= 90)


def _located(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pings with a trip and a usable position, which is also given as doubles, converted once and not for every stop."""
    pings = staged.select(*_PING_COLUMNS, *by, F.col("longitude").cast("double").alias("_lon"), F.col("latitude").cast("double").alias("_lat"))
    return pings.filter(F.col("trip_id").isNotNull() & _valid_position("latitude", "longitude"))


def expand_pings_to_calls(staged: DataFrame, targets: DataFrame, small_targets: bool | None = None,
                          by: Sequence[str] = ()) -> DataFrame:
    """Pair each staged ping with every target of its trip and measure the distance.

    Pings without a trip or a usable position cannot win any group, so they
    are dropped before the join rather than multiplied by it. The targets are
    broadcast when ``small_targets`` (or, when that is None, their checked
    row count) says they are within the broadcast bound.
    """
    pings = _located(staged, by)
    side = bounded_broadcast(targets) if small_targets is None else (F.broadcast(targets) if small_targets else targets)
    return pings.join(side, "trip_id", "inner").withColumn(
        "distance", distance_m("_lon", "_lat", "stop_lon", "stop_lat")
    ).drop("_lon", "_lat")


def min_stop_distance(staged: DataFrame, calls: DataFrame) -> DataFrame:
    """Smallest ping-to-stop distance per route, trip, stop and local day.

    Pairs every staged ping with every call of its trip, eligible or not. The
    minimum ignores null distances and is null when every distance is null.
    The aggregate runs partially on each map task, so hot groups are cheap.
    """
    pings = staged.select(*_PING_COLUMNS).filter(F.col("trip_id").isNotNull())
    targets = calls.select(*TARGET_KEY).distinct()
    pairs = pings.join(bounded_broadcast(targets), "trip_id", "inner")
    return pairs.groupBy(*GROUP_KEY).agg(
        F.min(distance_m("longitude", "latitude", "stop_lon", "stop_lat")).alias("md")
    ).select("route_id", "trip_id", "stop_id", "position_date", "md")


def closest_pings(staged: DataFrame, eligible: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pings at their group's smallest distance to an eligible stop, once per coordinate pair.

    ``visits`` lists the trip's eligible calls at the stop, ``run`` the trip run (see ``with_run``).
    """
    targets = eligible.filter(_valid_position("stop_lat", "stop_lon")).groupBy(*TARGET_KEY).agg(
        F.sort_array(F.collect_list(F.struct("stop_sequence", "arrival_time", "departure_time"))).alias("visits"))
    group = [*GROUP_KEY, *by]
    pings = with_run(staged)
    pairs = expand_pings_to_calls(pings, targets, eligible.count() <= BROADCAST_ROW_LIMIT, ["run", *by])
    least = pairs.groupBy("run", *group, "stop_lat", "stop_lon", "visits").agg(F.min("distance").alias("distance"))
    nearest = Window.partitionBy("run", *group).orderBy("distance")
    least = least.withColumn("_rank", F.rank().over(nearest)).filter(F.col("_rank") == 1).drop("_rank")
    # The run alone is the join's key; its parts are compared with the distance, as they may be null.
    parts = [c for c in group if c != "stop_id"]
    least = least.select(F.col("run").alias("_run"), *[F.col(c).alias(f"_{c}") for c in parts], "stop_id", "stop_lat", "stop_lon",
                         "visits", "distance")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parts])
    pings = _located(pings, ["run", *by])
    at_least = F.when(same, distance_m("_lon", "_lat", "stop_lon", "stop_lat")) == F.col("distance")
    return pings.join(least, (F.col("run") == F.col("_run")) & at_least).drop("_run", *[f"_{c}" for c in parts], "_lon", "_lat")


def closest_approach(staged: DataFrame, stops: DataFrame, stop_times: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every closest-approach match before de-duplication, as a bag of mart rows.

    A stop visited twice by a trip yields a row for each eligible visit, and
    tied pings each yield a row.
    """
    return _closest_rows(staged, stops, stop_times, by).drop("run")


def _closest_rows(staged: DataFrame, stops: DataFrame, stop_times: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    winners = closest_pings(staged, eligible_calls(stop_calls_with_coordinates(stops, stop_times)), by)
    rows = winners.select("*", F.inline("visits"))
    return rows.select(
        "position_timestamp",
        "actual_arrival_time",
        planned_datetime("position_date", "arrival_time").alias("planned_arrival_time"),
        planned_datetime("position_date", "departure_time").alias("planned_departure_time"),
        "position_date",
        "route_id",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "longitude",
        "latitude",
        "stop_lon",
        "stop_lat",
        F.col("distance").alias("min_distance"),
        "run",
        *by,
    )


# Survivor order among arrivals sharing a key: lowest stop_sequence first, then
# the smallest remaining columns in table order, nulls last.
ARRIVAL_SURVIVOR_ORDER = ["stop_sequence", "planned_arrival_time", "planned_departure_time", "stop_lon", "stop_lat",
                          "min_distance"]


def dedupe_arrivals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One arrival per ``(position_timestamp, trip_id, stop_id)``.

    Collapses a stop's repeat visits to the lowest sequence, then the smallest
    remaining columns (nulls last). ``row_number() == 1`` runs with a partial
    ``WindowGroupLimit`` before the shuffle, like the ranking above.
    """
    order = [F.col(c).asc_nulls_last() for c in ARRIVAL_SURVIVOR_ORDER]
    # The day follows from the report time; with it in the key, day filters pass below the window.
    # So does the trip run, by which the rows are dealt to tasks already.
    w = Window.partitionBy("run", *ARRIVAL_KEY, "position_date", *by).orderBy(*order)
    return with_run(rows).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*MART_COLUMNS, *by)


def punctuality_mart(staged: DataFrame, stops: DataFrame, stop_times: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimated and planned arrival for each intermediate stop of each observed trip.

    ``by`` names columns that tell several sets of pings apart; each set gets its own arrivals.
    """
    return dedupe_arrivals(_closest_rows(staged, stops, stop_times, by), by)
