"""The daily batch pipeline: load new snapshots, restage pings, rebuild and merge arrivals.

Tables live under a ``PipelineTables`` root: the append-only raw ping table,
its rejected lines, the day-partitioned staged pings and the day-partitioned,
route-clustered mart.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlag.operators import arrivals, pings
from transitlag.plans import store
from transitlag.schemas import ARRIVAL_KEY, MART, PING_KEY, RAW_PINGS, STAGED_PINGS
from transitlag.session import cut_lineage
from transitlag.sources import snapshots


@dataclass(frozen=True)
class PipelineTables:
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_pings"

    @property
    def rejects(self) -> str:
        return f"{self.root}/snapshot_rejects"

    @property
    def staged(self) -> str:
        return f"{self.root}/staged_pings"

    @property
    def mart(self) -> str:
        return f"{self.root}/mart"


def append_raw_pings(pings_df: DataFrame, table: str) -> None:
    """Append parsed pings to the raw table; never overwrites. New fields are read back with ``mergeSchema``."""
    pings_df.write.mode("append").parquet(table)


def read_raw_pings(spark: SparkSession, table: str) -> DataFrame:
    """The raw table with every load's fields (missing ones null), in the raw column order first."""
    if not store.path_exists(spark, table):
        return spark.createDataFrame([], RAW_PINGS)
    df = spark.read.option("mergeSchema", "true").parquet(table)
    first = [c for c in RAW_PINGS.fieldNames() if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def daily_realtime_load(spark: SparkSession, lines: DataFrame, tables: PipelineTables, as_of: dt.datetime,
                        lookback: dt.timedelta = snapshots.DEFAULT_LOOKBACK) -> DataFrame:
    """Load the snapshot files modified in ``[as_of - lookback, as_of)`` into the raw table.

    Loadable lines are appended to the raw table and rejected lines, with
    their path and reason, to the rejects table. Returns this run's loaded
    rows. An empty window writes nothing.
    """
    window = snapshots.lines_in_window(lines, as_of, lookback)
    if window.isEmpty():
        return spark.createDataFrame([], RAW_PINGS)
    parsed, _ = cut_lineage(spark, snapshots.parse_lines(window).drop("_ping"))
    loaded = snapshots.read_snapshots(parsed.drop("reason"))
    rejects = parsed.filter(F.col("reason").isNotNull()).select("path", "line", "reason")
    append_raw_pings(loaded, tables.raw)
    if not rejects.isEmpty():
        rejects.write.mode("append").parquet(tables.rejects)
    return loaded


def restage(spark: SparkSession, tables: PipelineTables) -> DataFrame:
    """Stage the whole raw table and merge it into the staged table; returns the staged table."""
    staged = pings.stage_pings(read_raw_pings(spark, tables.raw))
    store.merge_into(spark, tables.staged, staged, PING_KEY, "position_date", STAGED_PINGS, ["trip_id"])
    return store.read_table(spark, tables.staged, STAGED_PINGS)


def rebuild_mart(spark: SparkSession, tables: PipelineTables, stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Derive arrivals from all staged pings and the current timetable; merge without deleting."""
    staged = store.read_table(spark, tables.staged, STAGED_PINGS)
    mart = arrivals.punctuality_mart(pings.trip_runs(staged), stops, stop_times)
    store.merge_into(spark, tables.mart, mart, ARRIVAL_KEY, "position_date", MART, ["route_id", "trip_id"])
    return store.read_table(spark, tables.mart, MART)


def daily_mart_refresh(spark: SparkSession, lines: DataFrame, stops: DataFrame, stop_times: DataFrame,
                       tables: PipelineTables, as_of: dt.datetime,
                       lookback: dt.timedelta = snapshots.DEFAULT_LOOKBACK) -> DataFrame:
    """Load, restage, rebuild and merge: the daily end-to-end run. Returns the mart."""
    daily_realtime_load(spark, lines, tables, as_of, lookback)
    restage(spark, tables)
    return rebuild_mart(spark, tables, stops, stop_times)
