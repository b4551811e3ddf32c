"""A raw ping table that loads append to in small files, and that compaction merges day by day.

Below ``root``, loads append Parquet files to ``pings/poll_date=<day>/``. A compaction
writes a closed day's rows anew below ``merged/run=<run>/``, and then lists the files they
replace in ``replaced``, as one file that appears whole or not at all. Readers take the
files of listed runs and leave out the replaced ones. So they see each row once, also
while a compaction runs or after one that broke off.

Replaced files stay on disk, because a reader that started earlier may still need them.
``unused_files`` lists what can go.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlag.functions import local_date
from transitlag.plans import store
from transitlag.schemas import RAW_PINGS

REPLACED = T.StructType([T.StructField("run", T.StringType()), T.StructField("path", T.StringType())])
FILES = "path string, poll_date date, run string"


def append_pings(pings: DataFrame, root: str) -> None:
    """Appends raw pings in new files of their polls' local days."""
    rows = pings.select(*RAW_PINGS.fieldNames(), local_date("poll_epoch").alias("poll_date"))
    rows.write.mode("append").partitionBy("poll_date").parquet(f"{root}/pings")


def _stored_files(spark: SparkSession, root: str) -> DataFrame:
    """All data files with their day and the compaction that wrote them, if any. No file is opened."""
    folders = [f"{root}/{name}" for name in ("pings", "merged") if store.path_exists(spark, f"{root}/{name}")]
    if not folders:
        return spark.createDataFrame([], FILES)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folders)
    named = lambda key: F.nullif(F.regexp_extract("path", f"/{key}=([^/]+)/", 1), F.lit(""))
    return files.select("path", named("poll_date").try_cast("date").alias("poll_date"), named("run").alias("run"))


def _with_state(spark: SparkSession, root: str) -> DataFrame:
    """The stored files with ``current``: whether readers take them."""
    # The list is read first: a compaction that ends in between then has no effect yet.
    replaced = spark.createDataFrame(store.read_table(spark, f"{root}/replaced", REPLACED).collect(), REPLACED)
    runs = replaced.select("run").distinct().withColumn("complete", F.lit(True))
    gone = replaced.select("path").distinct().withColumn("gone", F.lit(True))
    files = _stored_files(spark, root).join(runs, "run", "left").join(gone, "path", "left")
    return files.withColumn("current", F.col("gone").isNull() & (F.col("run").isNull() | F.col("complete").isNotNull()))


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], T.StructType([*RAW_PINGS.fields, T.StructField("poll_date", T.DateType()), T.StructField("data_file", T.StringType())]))
    rows = spark.read.schema(RAW_PINGS).parquet(*paths)
    return rows.select(*RAW_PINGS.fieldNames(), local_date("poll_epoch").alias("poll_date"), F.col("_metadata.file_path").alias("data_file"))


def read_pings(spark: SparkSession, root: str, start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """The table's pings with ``poll_date`` and the ``data_file`` that holds them; only files of the given days are opened."""
    files = _with_state(spark, root).where("current")
    if start_date is not None:
        files = files.where(F.col("poll_date") >= F.lit(start_date))
    if end_date is not None:
        files = files.where(F.col("poll_date") <= F.lit(end_date))
    # Spark's driver lists the files of any table it reads; here it is told which of them count.
    return _read(spark, [r.path for r in files.select("path").collect()])


def compact_pings(spark: SparkSession, root: str, before: dt.date, rows_per_file: int = 5_000_000) -> int:
    """Merges each day before ``before`` that has files no compaction wrote; returns the number of files replaced.

    A day of n rows ends up in at most ``1 + n / rows_per_file`` files, each with a
    stretch of the day. Days that are merged already and have no new rows stay as they are.
    """
    files = _with_state(spark, root).where(F.col("current") & (F.col("poll_date") < F.lit(before))).select("path", "poll_date", "run").collect()
    loose = {f.poll_date for f in files if f.run is None}
    paths = [f.path for f in files if f.poll_date in loose]
    if not paths:
        return 0
    run = uuid.uuid4().hex
    rows = _read(spark, paths).drop("data_file")
    sizes = rows.groupBy("poll_date").agg(F.ceil(F.count("*") / rows_per_file).alias("parts"), F.min("poll_epoch").alias("first"), F.max("poll_epoch").alias("last"))
    part = F.floor((F.col("poll_epoch") - F.col("first")) * F.col("parts") / (F.col("last") - F.col("first") + 1))
    rows = rows.join(F.broadcast(sizes), "poll_date").withColumn("part", part)  # a row for each day
    # One task holds a part whole, so each part is one file.
    merged = rows.repartition("poll_date", "part").sortWithinPartitions("poll_date", "part", "poll_epoch")
    merged.select(*RAW_PINGS.fieldNames(), "poll_date", "part").write.option("maxRecordsPerFile", 0).partitionBy("poll_date", "part").parquet(f"{root}/merged/run={run}")
    spark.createDataFrame([(run, p) for p in paths], REPLACED).coalesce(1).write.mode("append").parquet(f"{root}/replaced")
    return len(paths)


def unused_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths of replaced files and of those that broken-off compactions left.

    They may be deleted when no compaction runs and no reader is left that started
    before the last one ended.
    """
    return _with_state(spark, root).where("NOT current").select("path")
