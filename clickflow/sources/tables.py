"""Batch reads and writes of the landed table, snapshots and side outputs.

Paths are plain Hadoop paths (local, HDFS or object store). Reads give an
explicit schema, so no job infers types from file footers and a partitioned
landed table and a flat file read the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schema import LANDED_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA
from clickflow.session import use_micros_timestamps
from clickflow.sources.rewrites import read_current


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def read_landed(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The landed table under ``root`` with its seven columns.

    ``start`` and ``end`` are inclusive event dates, each optional. A bound
    becomes a filter on ``event_date``: on a date-partitioned table Spark
    reads only the partitions in range, on a flat file it skips row groups.
    With any bound, rows with a NULL date drop out; with none, all rows stay.
    Only files the landing job committed are read, or what they were merged
    into (see :mod:`clickflow.sources.rewrites`).
    """
    df = read_current(spark, root, LANDED_SCHEMA)
    start, end = _as_date(start), _as_date(end)
    if start is not None:
        df = df.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("event_date") <= F.lit(end))
    return df


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Raw collector requests: request_id, received_at, payload."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Broker records saved as Parquet, in the Kafka source's column layout."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full: with its file system, from the root, without ``..`` or doubled slashes."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(found).toString().rstrip("/")


def refuse_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise an error if one path equals or lies inside the other, however they are written."""
    a, b = qualified(spark, source), qualified(spark, target)
    if f"{a}/".startswith(f"{b}/") or f"{b}/".startswith(f"{a}/"):
        raise ValueError(f"target {target!r} overlaps its source {source!r}")


def write_snapshot(df: DataFrame, target: str, num_files: int | None = None, source: str | None = None) -> None:
    """Replace ``target`` entirely with ``df`` as Snappy Parquet.

    ``num_files`` asks for that many output files; the rows are redistributed
    by a shuffle, so the work before the write stays parallel. Without it each
    task writes its own file. A ``source`` that overlaps ``target`` is refused,
    because the overwrite would delete the input it is reading.

    The overwrite is not atomic: while it runs, and after a failed run,
    readers of ``target`` see an empty or partial snapshot. Where readers must
    never see that, write each run to a new path and point readers at it once
    the write has succeeded (the incremental merge replaces buckets instead).
    """
    if source is not None:
        refuse_overlap(df.sparkSession, source, target)
    use_micros_timestamps(df.sparkSession)
    out = df.repartition(num_files) if num_files else df
    out.write.mode("overwrite").option("compression", "snappy").parquet(target)


def read_snapshot(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """The published snapshot as its files hold it; with ``view`` it is also registered for SQL."""
    df = read_current(spark, path, spark.read.parquet(path).schema)
    if view:
        df.createOrReplaceTempView(view)
    return df


def write_batch(df: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Add rows to an output such as a quarantine folder.

    With a ``batch_id`` they replace what an earlier run of that batch wrote.
    """
    if batch_id is None:
        df.write.mode("append").parquet(path)
    else:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
