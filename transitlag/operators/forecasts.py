"""Forecasts of how late running trips will reach their coming stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlag.operators.reports import DateLike, with_delay
from transitlag.operators.schedule import SERVICE_START_HOUR
from transitlag.session import cut_lineage

#: Planned minutes between a trip's last known stop and a coming one are told apart in steps of this length, up to a limit.
STEP, STEPS = 5, 24
RUN = ["trip_id", "position_date"]


def _calls_with_last_known(mart: DataFrame, horizon: int) -> DataFrame:
    """Each stop of each run with its delay, and the run's last delay known ``horizon`` minutes before the planned time."""
    seen = mart.select(*RUN, "stop_id", "planned_arrival_time", F.col("actual_arrival_time").alias("time"), "delay")
    calls = seen.groupBy(*RUN, "stop_id").agg(
        F.min("planned_arrival_time").alias("planned_arrival_time"), F.min(F.struct("time", "delay")).alias("arrival"))
    asked = calls.withColumn("time", F.timestamp_add("MINUTE", F.lit(-horizon), F.col("planned_arrival_time")))
    # Arrivals and questions of a run pass by in the order of time; at the same time arrivals come first.
    known = F.struct("delay", F.col("planned_arrival_time").alias("planned"))
    both = seen.select(*RUN, "time", known.alias("known"), "planned_arrival_time", "delay").unionByName(asked, allowMissingColumns=True)
    order = [F.col("time"), F.col("arrival").isNotNull(), F.col("planned_arrival_time"), F.col("delay")]
    past = Window.partitionBy(*RUN).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calls = both.withColumn("known", F.last("known", ignorenulls=True).over(past)).where("arrival IS NOT NULL")
    ahead = F.timestamp_diff("MINUTE", F.col("known.planned"), F.col("planned_arrival_time"))
    step = F.least(F.greatest(F.floor(ahead / STEP), F.lit(0)), F.lit(STEPS))
    return calls.select(*RUN, "stop_id", "planned_arrival_time", "arrival", F.coalesce("known.delay", F.lit(0)).alias("known_delay"),
                        F.coalesce(step, F.lit(-1)).alias("step"))


def forecast_arrival_delays(mart: DataFrame, split_date: DateLike, horizon: int = 10) -> DataFrame:
    """The delay in minutes expected at each stop of each run from ``split_date`` on, ``horizon`` minutes ahead.

    A trip keeps the delay that it last had, changed by what trips before
    ``split_date`` typically lost or made up over as many planned minutes. A trip
    that has reached no stop yet gets the typical delay of such trips. Typical means
    the median, so reports with a wrong date do little harm.

    Only arrivals at least ``horizon`` minutes before the planned time are used. The
    first planned time of a day is the start of the service hours.
    """
    if horizon < 0:
        raise ValueError("horizon must not be negative")
    rows = with_delay(mart).where("position_date IS NOT NULL AND planned_arrival_time IS NOT NULL")
    rows, _ = cut_lineage(mart.sparkSession, rows.select(*RUN, "stop_id", "planned_arrival_time", "actual_arrival_time", "delay"))
    calls = _calls_with_last_known(rows, horizon)
    split = F.lit(split_date).cast("date")
    usable = F.timestamp_add("MINUTE", F.lit(60 * SERVICE_START_HOUR - horizon), split.cast("timestamp_ntz"))
    before = calls.where((F.col("position_date") < split) & (F.col("arrival.time") <= usable))
    change = before.groupBy("step").agg(F.median(F.col("arrival.delay") - F.col("known_delay")).alias("change"))
    coming = calls.where(F.col("position_date") >= split).join(F.broadcast(change), "step", "left")
    return coming.select("trip_id", "position_date", "stop_id", "planned_arrival_time",
                         (F.col("known_delay") + F.coalesce("change", F.lit(0.0))).cast("double").alias("forecast_delay"))
