"""Session-level helpers: shared working folders and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows) that a join may broadcast. The timetable
# dimensions are bounded by the network's size, not by the ping volume; this
# bound keeps a broadcast under roughly 100 MB even for wide call rows.
BROADCAST_ROW_LIMIT = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder so that any
    executor, and a restarted driver, can read it back. The setting belongs
    to the cluster. Only a single-machine (``local``) session without the
    setting gets a fresh folder of its own; a cluster session without it fails.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session (tests, a laptop) has no shared storage; use a fresh folder of its own.
        d = tempfile.mkdtemp(prefix="transitlag-")
        spark.conf.set("spark.checkpoint.dir", d)
    return d.rstrip("/")


def new_workspace(spark: SparkSession, name: str = "work") -> str:
    """A fresh, unique folder path below the shared folder, for one run's tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet below the shared folder and return a DataFrame over it, and its path.

    Used where a plan would otherwise read and overwrite the same table, or be
    recomputed from scratch after an executor loss. Parquet keeps the copy
    columnar and compressed, unlike an RDD checkpoint. The caller may remove
    the returned folder once the data has been written to its destination.
    """
    path = f"{shared_dir(spark)}/lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (lineage copies only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``limit`` rows.

    The count runs once on the (small) dimension. Past the bound the plain
    DataFrame is returned and the planner falls back to a shuffle join, which
    adaptive execution may still turn into a broadcast from runtime sizes.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df
