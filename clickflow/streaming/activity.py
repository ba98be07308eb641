"""Live per-user activity, kept current as landed events arrive.

A streaming aggregate keyed by ``user_id`` and ``event_action`` holds, in the
checkpointed state store, how often and when last each user did each thing, so
no state grows with a user's history. After every micro-batch the changed
counts are emitted (update mode) and written to the change log under that
batch's id; a replayed batch replaces its own partition instead of adding a
copy. A user's activity is derived from their latest counts: all events, the
top action (the lowest wins ties, so the result is repeatable) and the latest
event time. A periodic :func:`compact_activity` keeps reads bounded. State
survives restarts through the checkpoint, so counts continue rather than
restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.streaming.triggers import EVERY_MINUTE

COUNT_COLUMNS = ["user_id", "event_action", "events", "last_event_time"]
LOG_SCHEMA = "user_id int, event_action string, events long, last_event_time timestamp, batch_id long"


def action_counts(landed: DataFrame) -> DataFrame:
    """Events and latest time per user and action, NULL for events without one (batch or stream)."""
    return (
        landed.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_action")
        .agg(F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_event_time"))
    )


def per_user(counts: DataFrame) -> DataFrame:
    """Each user's activity from :func:`action_counts`."""
    named = F.col("event_action").isNotNull()
    top = F.min(F.when(named, F.struct((-F.col("events")).alias("n"), "event_action")))
    return counts.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.sum(F.when(named, F.col("events")).otherwise(0)).alias("actions"),
        top["event_action"].alias("top_action"),
        F.max("last_event_time").alias("last_event_time"),
    )


def track_activity(landed_stream: DataFrame, changes: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the activity stream, adding changed counts to ``changes``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # One partition per micro-batch, replaced if the batch is replayed
        # after a failure, so the change log never holds a batch twice.
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(changes)
        )

    return (
        action_counts(landed_stream)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_MINUTE))
        .start()
    )


def _latest(log: DataFrame) -> DataFrame:
    """The latest count of each user and action, with the batch it came from."""
    latest = log.groupBy("user_id", "event_action").agg(
        F.max_by(F.struct("events", "last_event_time", "batch_id"), F.col("batch_id")).alias("s")
    )
    return latest.select("user_id", "event_action", "s.*")


def _log_since_base(spark: SparkSession, changes: str, base: str | None) -> DataFrame:
    log = spark.read.schema(LOG_SCHEMA).parquet(changes)
    if base is None:
        return log
    compacted = spark.read.schema(LOG_SCHEMA).parquet(base)
    upto = compacted.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return log
    # batch_id is the change log's partition column, so older batches are not read.
    return log.where(F.col("batch_id") > F.lit(upto)).unionByName(compacted)


def current_activity(spark: SparkSession, changes: str, base: str | None = None) -> DataFrame:
    """The activity of every user as it is now.

    With ``base`` (written by :func:`compact_activity`) only the change-log
    partitions after the base's last batch are read, so the read stays bounded
    by the number of counts plus recent changes, however long the stream runs.
    """
    return per_user(_latest(_log_since_base(spark, changes, base)))


def compact_activity(spark: SparkSession, changes: str, target: str, base: str | None = None) -> None:
    """Write the current counts, each with its last batch id, to ``target``.

    ``target`` must be a new path; it then serves as ``base`` for later reads
    and compactions. Nothing is deleted from the change log.
    """
    _latest(_log_since_base(spark, changes, base)).write.mode("errorifexists").parquet(target)
