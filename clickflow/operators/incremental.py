"""Incremental enrichment: merge newly landed events into a snapshot.

A new event can change its user's metrics on every earlier row of that user,
so the unit of update is the user. The snapshot is laid out in user buckets
(``user_bucket = pmod(xxhash64(user_id), buckets)``, one directory each); a
merge:

1. finds the users and buckets the new events touch;
2. reads only those bucket directories (the touched bucket ids, at most the
   bucket count, become a partition filter);
3. gathers the rows of those buckets and the new events once, in the shared
   work folder, and recomputes the touched users' metrics from that; every
   other row stays as it is;
4. writes the touched buckets to a new data folder, then publishes an index
   that names each bucket's current folder. A reader goes by the latest index
   and sees the snapshot before the merge or after it, never a mix.

The index also keeps ``as_of``, the hours and the number of buckets, so a
merge that doesn't fit the snapshot is refused. Run one merge at a time. Data
folders that no index of interest names can be deleted.

Bucketed writes use Spark's ``rebalance`` hint on the bucket column: adaptive
execution gathers each bucket into about one file and splits only buckets
above the advisory partition size, so a bucket holding a very hot user is
still written by many tasks.

The result equals a full recompute with the same ``as_of``. When new events
touch most buckets, the merge rewrites most of the snapshot; the bucket count
sets that trade-off. Choose it so a bucket holds on the order of a gigabyte
(tens of thousands of buckets for a snapshot of tens of terabytes); the
default suits small snapshots.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from clickflow.functions.times import parse_as_of, to_micros
from clickflow.operators.enrich import attach, per_user_metrics
from clickflow.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA, EVENT_COLUMNS
from clickflow.session import use_micros_timestamps

BUCKET = "user_bucket"
DEFAULT_BUCKETS = 64


def user_bucket(buckets: int = DEFAULT_BUCKETS) -> F.Column:
    """The snapshot bucket of each row's user (NULL users share one bucket)."""
    return F.pmod(F.xxhash64(F.col("user_id")), F.lit(buckets)).cast("int")


def _write_buckets(rows: DataFrame, path: str, buckets: int) -> None:
    use_micros_timestamps(rows.sparkSession)
    (
        rows.select(*ENRICHED_COLUMNS)
        .withColumn(BUCKET, user_bucket(buckets))
        .hint("rebalance", BUCKET)
        .write.option("compression", "snappy")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def _publish(spark: SparkSession, target: str, folders: dict[int, str], settings: tuple[int, float, int]) -> None:
    """Make ``folders`` (by bucket) the snapshot. One file appears at once, or not at all."""
    rows = [(bucket, folder, *settings) for bucket, folder in folders.items()]
    index = spark.createDataFrame(rows, "bucket int, folder string, as_of_us long, hours double, buckets int")
    index.coalesce(1).write.parquet(f"{target}/index/version={time.time_ns()}")


def _current(spark: SparkSession, path: str) -> tuple[dict[int, str], tuple[int, float, int]]:
    """The folder of each bucket, of which there are only so many, and the snapshot's settings."""
    index = spark.read.parquet(f"{path}/index")
    latest = index.agg(F.max("version")).first()[0]
    rows = index.where(F.col("version") == latest).collect()
    return {r.bucket: r.folder for r in rows}, (rows[0].as_of_us, rows[0].hours, rows[0].buckets)


def _read_buckets(spark: SparkSession, path: str, folders: dict[int, str]) -> DataFrame:
    paths = [f"{path}/data/{folder}/{BUCKET}={bucket}" for bucket, folder in folders.items() if folder]
    if not paths:
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(*paths)


def write_bucketed(
    snapshot: DataFrame, target: str, as_of, hours: float = 3, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Write a snapshot in the user-bucket layout; ``as_of`` and ``hours`` are those it was built with."""
    spark, folder = snapshot.sparkSession, uuid.uuid4().hex
    _write_buckets(snapshot, f"{target}/data/{folder}", buckets)
    schema = StructType([*ENRICHED_SCHEMA.fields, StructField(BUCKET, IntegerType())])
    held = spark.read.schema(schema).parquet(f"{target}/data/{folder}").select(BUCKET).distinct().collect()
    folders = {r[0]: folder for r in held} or {0: ""}
    _publish(spark, target, folders, (to_micros(parse_as_of(as_of)), float(hours), buckets))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot's rows as of its latest index."""
    return _read_buckets(spark, path, _current(spark, path)[0])


def merge_new_events(
    spark: SparkSession, snapshot_path: str, new_events: DataFrame, as_of, staging_path: str, hours: float = 3
) -> None:
    """Upsert ``new_events`` by user into the bucketed snapshot at ``snapshot_path``.

    ``as_of`` and ``hours`` must be those the snapshot was built with.
    ``staging_path`` (a fresh folder on shared storage) receives the rows of
    the touched buckets, marked by whether their user has new events.
    """
    folders, settings = _current(spark, snapshot_path)
    if settings[:2] != (to_micros(parse_as_of(as_of)), float(hours)):
        raise ValueError(f"the snapshot was built with another as_of or hours than {as_of!r} and {hours!r}")
    buckets = settings[2]
    new_events = new_events.select(*EVENT_COLUMNS)
    # At most ``buckets`` ids, so only the touched buckets are listed and read.
    touched = [row[0] for row in new_events.select(user_bucket(buckets)).distinct().collect()]
    if not touched:
        return
    users = new_events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    old = _read_buckets(spark, snapshot_path, {b: folders[b] for b in touched if b in folders})
    use_micros_timestamps(spark)
    # Marked in one join, so that the old rows are shuffled once and not for each of both kinds.
    marked = old.join(users.withColumn("changed", F.lit(True)).hint("shuffle_hash"), "user_id", "left")
    staged = marked.unionByName(new_events.withColumn("changed", F.lit(True)), allowMissingColumns=True)
    staged.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    events = staged.where("changed").select(*EVENT_COLUMNS)
    recomputed = attach(events, per_user_metrics(events, as_of, hours).select("user_id", "u_count", "u_mp_ea"))
    kept = staged.where("changed IS NULL")
    folder = uuid.uuid4().hex
    merged = recomputed.select(*ENRICHED_COLUMNS).unionByName(kept.select(*ENRICHED_COLUMNS))
    _write_buckets(merged, f"{snapshot_path}/data/{folder}", buckets)
    current = {b: f for b, f in folders.items() if f} | dict.fromkeys(touched, folder)
    _publish(spark, snapshot_path, current, settings)
