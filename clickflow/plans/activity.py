"""Live per-user activity over the landed table read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.plans import stream_table
from clickflow.schema import LANDED_SCHEMA
from clickflow.session import work_path
from clickflow.streaming.activity import current_activity, track_activity
from clickflow.streaming.triggers import AVAILABLE_NOW


def user_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user events, actions, top action and last event time after all rows."""
    landed = spark.readStream.schema(LANDED_SCHEMA).parquet(stream_table(tables_dir, "landed_events"))
    changes = work_path(spark, "activity-changes")
    query = track_activity(landed, changes, work_path(spark, "activity-checkpoint"), AVAILABLE_NOW)
    query.awaitTermination()
    return current_activity(spark, changes)
