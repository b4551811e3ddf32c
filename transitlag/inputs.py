"""Reading the input tables of one dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named after
the table: ``vehicle_positions``, ``feed_payloads``, ``snapshot_lines``,
``timetable_stops``, ``timetable_trips`` and ``timetable_stop_times``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "vehicle_positions",
    "feed_payloads",
    "snapshot_lines",
    "timetable_stops",
    "timetable_trips",
    "timetable_stop_times",
)


def table_path(folder: str, name: str) -> str:
    base = folder.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if "://" in candidate or os.path.exists(candidate):
            return candidate
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a dataset folder, as Parquet."""
    return spark.read.parquet(table_path(folder, name))
