"""Timetable archives: unpack ZIPs, keep dated CSV copies, read members by header, replace a feed.

Archives are laid out as ``<root>/feed=<feed>/version=<YYYY-MM-DD>/<name>.zip``
and read with Spark's ``binaryFile`` source, so feed and version come from the
folder names. Each archive is unpacked on an executor (``mapInArrow``), in
parallel over archives, into one row per member.

CSV is always read by header name: column order may differ between feeds,
an unnamed leading index column is dropped, and identifiers and clocks are
never type-inferred (``0012`` stays ``0012``, ``06:30:00`` stays text).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlag.operators.timetable_changes import timetable_changes
from transitlag.plans import store
from transitlag.schemas import MEMBER_SCHEMAS, STOP_TIMES
from transitlag.session import cut_lineage

MEMBER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()),
])

# CSV dialect of the copies and of the members: RFC 4180 quoting, outer spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _data_rows(text: str) -> int:
    import csv
    import io

    n = sum(1 for rec in csv.reader(io.StringIO(text, newline="")) if rec)
    return max(n - 1, 0)


def _unpack_batches(batches):
    import io
    import zipfile

    import pyarrow as pa

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(MEMBER)
    for batch in batches:
        rows = []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    members = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
            except (zipfile.BadZipFile, OSError, ValueError, EOFError) as e:
                rows.append({"path": path, "member": None, "content": None, "rows": None,
                             "error": f"{type(e).__name__}: {e}"})
                continue
            for name, data in members:
                try:
                    text = data.decode("utf-8")
                except UnicodeDecodeError as e:
                    rows.append({"path": path, "member": name, "content": None, "rows": None,
                                 "error": f"UnicodeDecodeError: {e}"})
                    continue
                rows.append({"path": path, "member": name, "content": text, "rows": _data_rows(text), "error": None})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive files as ``binaryFile`` rows, with ``feed`` and ``version`` from their folders."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(root)
    return df.withColumn("version", F.col("version").cast("date"))


def unpack_all(archives: DataFrame) -> DataFrame:
    """Every member of every archive, plus one error row per archive that cannot be opened."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keys = archives.select("path", "feed", "version")
    unpacked = archives.select("path", "content").mapInArrow(_unpack_batches, MEMBER)
    return unpacked.join(keys, "path", "inner")


def unpack_timetables(archives: DataFrame, unpacked: DataFrame | None = None) -> DataFrame:
    """One row per member: feed, version, member name, its text and its number of data rows."""
    u = unpacked if unpacked is not None else unpack_all(archives)
    return u.filter(F.col("error").isNull()).select("feed", "version", "member", "content", "rows")


def archive_errors(archives: DataFrame, unpacked: DataFrame | None = None) -> DataFrame:
    """Archives (or members) that could not be opened or decoded, with the error."""
    u = unpacked if unpacked is not None else unpack_all(archives)
    return u.filter(F.col("error").isNotNull()).select("path", "feed", "version", "member", "error")


def unpack_with_errors(archives: DataFrame, errors_path: str) -> DataFrame:
    """The members of all archives; what could not be opened or decoded is written to ``errors_path``."""
    unpacked, _ = cut_lineage(archives.sparkSession, unpack_all(archives))
    archive_errors(archives, unpacked).write.mode("overwrite").parquet(errors_path)
    return unpack_timetables(archives, unpacked)


def member_root(copies_root: str, member: str) -> str:
    return f"{copies_root.rstrip('/')}/{member.removesuffix('.txt')}"


def archive_member_copies(members: DataFrame, copies_root: str) -> None:
    """Keep each member's text verbatim as a dated CSV copy: ``<root>/<member>/feed=../version=../``."""
    for m in [r[0] for r in members.select("member").distinct().collect()]:
        text = F.regexp_replace(F.col("content"), r"\r?\n$", "")
        (
            members.filter(F.col("member") == m)
            .select("feed", "version", text.alias("value"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("feed", "version")
            .text(member_root(copies_root, m))
        )


def write_csv_copies(rows: DataFrame, root: str, folders: Sequence[str] = ("feed", "version")) -> None:
    """Write table rows as headed CSV, one folder per value of the ``folders`` columns, quoting as needed."""
    w = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders)
    for k, v in CSV_OPTIONS.items():
        if k != "multiLine":
            w = w.option(k, v)
    w.option("emptyValue", "").csv(root)


def compare_copies(spark: SparkSession, root: str, old_version, new_version) -> DataFrame:
    """What changed in the stop times between two dated copies below ``root``, call by call."""
    schema = T.StructType([*STOP_TIMES.fields, T.StructField("version", T.DateType())])
    copies = read_csv_by_header(spark, root, schema)
    old, new = (copies.where(F.col("version") == F.lit(v).cast("date")) for v in (old_version, new_version))
    return timetable_changes(old, new)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV read by column name; declared columns are cast, the rest stay text.

    Empty text becomes null; columns named in ``schema`` but absent from the
    header come back null; unnamed columns are dropped. Files read together
    must have the same header; one that differs raises an error, unless a column
    is unnamed: Spark then cannot compare headers.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
    df = reader.csv(path)
    if not any(c.startswith("_c") and c[2:].isdigit() for c in df.columns):
        df = reader.option("enforceSchema", "false").csv(path)
    named = [c for c in df.columns if c.strip() and not (c.startswith("_c") and c[2:].isdigit())]
    out = []
    declared = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    kinds = dict(df.dtypes)
    for c in named:
        col = F.col(f"`{c}`")
        if kinds[c] == "string":
            col = F.when(col != "", col)
        t = declared.get(c)
        if t is not None and not isinstance(t, T.StringType):
            col = col.try_cast(t)
        out.append(col.alias(c))
    result = df.select(*out)
    if schema is not None:
        result = result.select(*[
            (F.col(f"`{f.name}`") if f.name in result.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ])
    return result


def replace_feed(spark: SparkSession, table: str, rows: DataFrame, feed: str, schema: T.StructType) -> None:
    """Replace one feed's partition of a feed-partitioned table; other feeds stay untouched.

    An empty new version leaves the feed with no rows.
    """
    new = rows.withColumn("feed", F.lit(feed)).select(*[f.name for f in schema.fields])
    has_rows = not new.isEmpty()
    if has_rows:
        (
            new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("feed").parquet(table)
        )
    store.clear_partitions(spark, table, schema, "feed", [] if has_rows else [feed])


def refresh_feed(spark: SparkSession, archives_root: str, feed: str, version, tables_root: str,
                 copies_root: str) -> dict[str, str]:
    """Daily refresh of one feed: unpack its archive, keep CSV copies, replace each member's table.

    Returns the table path of each member. Raises when the archive or any
    member fails to load, so a partial refresh is never reported as success.
    """
    archives = read_archives(spark, archives_root).filter(
        (F.col("feed") == feed) & (F.col("version") == F.lit(version).cast("date"))
    )
    unpacked = unpack_all(archives).cache()
    try:
        bad = archive_errors(archives, unpacked).limit(5).collect()
        if bad:
            raise RuntimeError(f"timetable archive for feed {feed} failed to load: {bad}")
        members = unpack_timetables(archives, unpacked)
        names = [r[0] for r in members.select("member").distinct().collect()]
        if not names:
            raise RuntimeError(f"no timetable archive for feed {feed} version {version}")
        archive_member_copies(members, copies_root)
    finally:
        unpacked.unpersist()
    tables = {}
    for name in names:
        schema = MEMBER_SCHEMAS.get(name)
        copy = f"{member_root(copies_root, name)}/feed={feed}/version={version}"
        rows = read_csv_by_header(spark, copy, _without_feed(schema) if schema is not None else None)
        if schema is None:
            schema = T.StructType([T.StructField("feed", T.StringType())]
                                  + [T.StructField(c, T.StringType()) for c in rows.columns])
        table = f"{tables_root.rstrip('/')}/{name.removesuffix('.txt')}"
        replace_feed(spark, table, rows, feed, schema)
        tables[name] = table
    return tables


def _without_feed(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "feed"])
