"""Upkeep of the landed table: merging small files, erasing users, a copy without repeats."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.times import utc_date
from clickflow.schema import EVENT_COLUMNS, LANDED_SCHEMA
from clickflow.session import use_micros_timestamps
from clickflow.sources.rewrites import merge_files, remove_rows


def compact_landed(spark: SparkSession, root: str, today: dt.date | str) -> None:
    """Merge the small files of every event date before ``today`` in the landed table at ``root``.

    Readers see each row once at any time. Landing may go on meanwhile and
    afterwards; what it adds to a past date is merged by the next run.
    """
    merge_files(spark, root, LANDED_SCHEMA, "event_date", str(today))


def erase_users(spark: SparkSession, landed: str, snapshot: str, user_ids: Sequence[int]) -> None:
    """Remove all rows of ``user_ids`` from the landed table and from the enriched snapshot made of it.

    Only files that hold such a row are written anew. If the job fails, each
    table is as before or done, and a second run completes the rest. The files
    replaced still hold the rows: delete those that
    :func:`clickflow.sources.rewrites.replaced_files` lists to finish the
    erasure.
    """
    listed = F.col("user_id").isin(*user_ids)
    remove_rows(spark, landed, LANDED_SCHEMA, listed, "event_date")
    remove_rows(spark, snapshot, spark.read.parquet(snapshot).schema, listed)


def write_deduplicated(landed: DataFrame, target: str) -> None:
    """Write ``landed`` to ``target`` by event date, with each event once.

    Rows that are equal in all six event fields are one event. Rows without a
    time can't be told apart as events, so all of them stay. ``event_date`` is
    set to the date of the event's time.
    """
    events = landed.select(*EVENT_COLUMNS)
    once = events.where("event_time IS NOT NULL").distinct().unionAll(events.where("event_time IS NULL"))
    use_micros_timestamps(landed.sparkSession)
    dated = once.withColumn("event_date", utc_date(F.col("event_time")))
    dated.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(target)
