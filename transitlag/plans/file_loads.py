"""Loads of snapshot files that remember which files they took.

Daily loads take the files modified in a trailing window. A load that did not run
leaves a gap, which a backfill closes: it takes every file that no load took.

A load writes its pings and rejected lines to folders of its own, and then its
files to a ledger. Only loads in the ledger count when the pings are read, so a load
that broke off leaves nothing behind, and its files are still open.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlag.plans import store
from transitlag.schemas import RAW_PINGS
from transitlag.session import cut_lineage, remove_own_folder
from transitlag.sources import snapshots

LEDGER = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampType()),
                       T.StructField("load", T.StringType())])
REJECTS = T.StructType([T.StructField("path", T.StringType()), T.StructField("line", T.StringType()),
                        T.StructField("reason", T.StringType()), T.StructField("load", T.StringType())])


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The files each load took: ``(path, modified_at, load)``. A file may be in several loads."""
    return store.read_table(spark, f"{root}/loaded_files", LEDGER)


def _committed(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    loads = read_ledger(spark, root).select("load").distinct()
    return store.read_table(spark, f"{root}/{table}", schema).join(F.broadcast(loads), "load", "left_semi")


def read_loaded_pings(spark: SparkSession, root: str) -> DataFrame:
    """The raw pings of all complete loads; a file taken twice has its rows twice."""
    return _committed(spark, root, "raw_pings", T.StructType([*RAW_PINGS.fields, LEDGER["load"]])).select(*RAW_PINGS.fieldNames())


def read_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that the loads set aside, with their file and the reason."""
    return _committed(spark, root, "rejected_lines", REJECTS)


def _take(spark: SparkSession, archive: str, root: str, files: DataFrame) -> int:
    """Appends the files' pings as one load; returns the number of files."""
    # Spark's driver lists the archive's files anyway. Naming those wanted keeps it from opening others.
    paths = [r["path"] for r in files.select("path").collect()]
    if not paths:
        return 0
    load = uuid.uuid4().hex
    lines = snapshots.scan_snapshot_files(spark, archive).where(F.col("path").isin(paths))
    lines, copy = cut_lineage(spark, lines)
    snapshots.read_snapshots(lines).write.parquet(f"{root}/raw_pings/load={load}")
    snapshots.snapshot_line_rejects(lines).write.parquet(f"{root}/rejected_lines/load={load}")
    # One file, which appears whole or not at all.
    files.select("path", "modified_at", F.lit(load).alias("load")).coalesce(1).write.mode("append").parquet(f"{root}/loaded_files")
    remove_own_folder(spark, copy)
    return len(paths)


def load_window(spark: SparkSession, archive: str, root: str, as_of: dt.datetime,
                lookback: dt.timedelta = snapshots.DEFAULT_LOOKBACK) -> int:
    """Takes the files below ``archive`` modified in ``[as_of - lookback, as_of)``, also those taken before."""
    return _take(spark, archive, root, snapshots.list_snapshot_files(spark, archive, as_of - lookback, as_of))


def backfill_missed_loads(spark: SparkSession, archive: str, root: str, until: dt.datetime) -> int:
    """Takes the files modified before ``until`` that no load took; running it again takes none.

    A file counts as taken by its path, even if it was rewritten since.
    """
    files = snapshots.list_snapshot_files(spark, archive, None, until)
    return _take(spark, archive, root, files.join(read_ledger(spark, root).select("path").distinct(), "path", "left_anti"))
