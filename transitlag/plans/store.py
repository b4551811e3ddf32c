"""Day-partitioned Parquet tables with merge and partition replace.

Parquet has no ``MERGE``, so a merge is computed per touched partition: the
existing rows of the partitions a batch touches are read (partition pruning
keeps that to the touched days), rows whose key the batch carries are dropped
with a null-safe anti join, the batch is added, and only those partitions are
overwritten (dynamic partition overwrite). The merged rows are first written
to the shared checkpoint folder, so the overwrite never reads the files it
replaces and a lost executor recomputes from stable input.

A partition whose new content is empty is cleared with a static-partition
``INSERT OVERWRITE``, which is Spark's own way to empty a partition.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlag.session import cut_lineage, remove_own_folder

# Rows per output file; keeps files large enough to scan well and small
# enough that a day of a busy network still splits into many files.
MAX_RECORDS_PER_FILE = 5_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table; with ``schema`` the columns come back in that order and type.

    A table that was never written reads as empty when ``schema`` is given.
    """
    if schema is None:
        return spark.read.option("mergeSchema", "true").parquet(path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    cluster_cols: Sequence[str] = (),
    replace_all: bool = False,
    spread_cols: Sequence[str] = ("position_timestamp",),
    kept: DataFrame | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_col`` and sorted by ``cluster_cols`` within each file.

    Rows are range-partitioned on the partition column, the cluster columns
    and the finer ``spread_cols``. A day therefore spreads over many tasks,
    and so does a single hot route or trip, since a range can split between
    two report times of one trip. Every file stays sorted by the cluster
    columns, which lets Parquet min/max statistics skip row groups on route
    filters. Only partitions present in ``df`` are replaced unless
    ``replace_all``.

    ``kept`` are further rows that were stored this way before. They are
    sorted, but not dealt to tasks anew.
    """
    spread = [c for c in spread_cols if c in df.columns and c != partition_col and c not in cluster_cols]
    key = [partition_col, *cluster_cols, *spread]
    out = df.repartitionByRange(*key)
    if kept is not None:
        out = out.unionByName(kept)
    out = out.sortWithinPartitions(*key)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition_col)
        .parquet(path)
    )


def _literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (dt.date, dt.datetime)):
        return f"'{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(v)


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_col: str,
                     values: Iterable) -> None:
    """Empty the given partitions of a stored table; None stands for the partition of null values.

    Each one takes a job of its own, so those without stored rows are left out.
    """
    values = set(values)
    if not values or not path_exists(spark, path):
        return
    stored = read_table(spark, path, schema).select(partition_col).distinct()
    values = [r[0] for r in stored.collect() if r[0] in values]
    if not values:
        return
    name = f"store_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    data_cols = [f.name for f in schema.fields if f.name != partition_col]
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    try:
        spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition_col])) \
            .createOrReplaceTempView(f"{name}_empty")
        select = ", ".join(f"`{c}`" for c in data_cols)
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {_literal(v)}) "
                      f"SELECT {select} FROM {name}_empty")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_empty")


def _null_safe_anti(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    b = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys]).distinct()
    cond = [existing[k].eqNullSafe(b[f"_b_{k}"]) for k in keys]
    return existing.join(b, cond, "left_anti")


def merge_into(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    schema: T.StructType,
    cluster_cols: Sequence[str] = (),
    replace_partitions: Iterable | None = None,
    kept: DataFrame | None = None,
) -> None:
    """Merge ``batch`` into the table at ``path`` on ``keys``, touching only the batch's partitions.

    Default (upsert): a batch row replaces the stored row with the same key
    (keys compare null-safely) and other stored rows stay; nothing is deleted.
    Partitions that the batch does not change are not written.

    With ``replace_partitions`` (a collection of partition values), those
    partitions are replaced wholesale by the batch's rows, and any of them for
    which the batch has no rows is cleared. ``kept`` are stored rows of these
    partitions that stay beside the batch's.
    """
    cols = [f.name for f in schema.fields]
    batch = batch.select(*cols)
    # The batch is used three times (touched days, anti join, write); write it
    # once to the shared folder so it is neither recomputed nor lost with an executor.
    batch, batch_copy = cut_lineage(spark, batch)
    copies = [batch_copy]
    if kept is not None:
        kept, kept_copy = cut_lineage(spark, kept.select(*cols))
        copies.append(kept_copy)
    new = batch if kept is None else batch.select(partition_col).unionByName(kept.select(partition_col))
    touched = {r[0] for r in new.select(partition_col).distinct().collect()}
    if replace_partitions is not None:
        replace = set(replace_partitions)
        merged = batch
        empty_days = replace - touched
    else:
        empty_days = set()
        if path_exists(spark, path) and touched:
            existing = read_table(spark, path, schema)
            non_null = [v for v in touched if v is not None]
            in_touched = F.col(partition_col).isin(non_null) if non_null else F.lit(False)
            if None in touched:
                in_touched = in_touched | F.col(partition_col).isNull()
            existing = existing.filter(in_touched)
            # Days on which every row of the batch is stored already stay as they are.
            touched = {r[0] for r in batch.exceptAll(existing).select(partition_col).distinct().collect()}
            changed = F.col(partition_col).isin([v for v in touched if v is not None])
            changed = F.coalesce(changed, F.lit(None in touched))
            batch = batch.filter(changed)
            merged = _null_safe_anti(existing.filter(changed), batch, keys).unionByName(batch)
        else:
            merged = batch
    if touched:
        if merged is not batch:
            # The merged rows read the target's own files; copy them out before overwriting.
            merged, merged_copy = cut_lineage(spark, merged)
            copies.append(merged_copy)
        write_partitioned(merged, path, partition_col, cluster_cols, kept=kept)
    if empty_days:
        clear_partitions(spark, path, schema, partition_col, empty_days)
    for c in copies:
        remove_own_folder(spark, c)
