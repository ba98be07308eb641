"""Operational reports over landed events, broker records and snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.times import MICROS_PER_SECOND, floor_div, utc_date

RUN_EVERY_HOURS = 3


def landed_date_counts(landed: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL users per event_date, NULL date included."""
    return landed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
    )


def runs_of(ts: F.Column, every_hours: int = RUN_EVERY_HOURS) -> F.Column:
    """The scheduled run whose trailing window holds ``ts``.

    Runs happen at every whole multiple of ``every_hours`` since the epoch
    (UTC) and count ``[run - every_hours, run)``, so each instant belongs to
    exactly one run: the next multiple strictly after it.
    """
    period = every_hours * 3600 * MICROS_PER_SECOND
    slot = floor_div(F.unix_micros(ts), period)
    return F.timestamp_micros((slot + F.lit(1)) * F.lit(period))


def trailing_counts_by_run(landed: DataFrame, every_hours: int = RUN_EVERY_HOURS) -> DataFrame:
    """Per-user event counts for every scheduled trailing-window run.

    Each event is assigned to its one run arithmetically, then counted with a
    map-side-combined aggregate: no range join, no run calendar.
    """
    events = landed.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    return events.groupBy(runs_of(F.col("event_time"), every_hours).alias("run_time"), "user_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def late_event_counts(decoded: DataFrame) -> DataFrame:
    """Per UTC event date: events, those reaching the broker on a later day,
    and the largest broker-minus-event delay in whole seconds (rounded down).

    ``decoded`` has the broker ``timestamp`` and the decoded ``event_time``.
    Records without a decoded time form the NULL-date group, which counts no
    events and is dropped after the aggregate; a filter before it would be
    pushed into the decoding projection and parse every message again.
    """
    timed = decoded.select(
        utc_date(F.col("event_time")).alias("event_date"),
        F.col("event_time").isNotNull().alias("has_time"),
        (utc_date(F.col("timestamp")) > utc_date(F.col("event_time"))).alias("is_late"),
        (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))).alias("delay_us"),
    )
    per_date = timed.groupBy("event_date").agg(
        F.count_if(F.col("has_time")).alias("events"),
        F.count_if(F.col("is_late")).alias("late"),
        F.max("delay_us").alias("max_delay_us"),
    )
    return per_date.where(F.col("events") > 0).select(
        "event_date", "events", "late", floor_div(F.col("max_delay_us"), MICROS_PER_SECOND).alias("max_delay_seconds")
    )


def rejection_summary(checked: DataFrame) -> DataFrame:
    """Rejected requests per UTC day of receipt and error code.

    A request with several codes counts once under each; ``checked`` is
    :func:`clickflow.functions.contract.check_requests` output that kept
    ``received_at``. Accepted requests have no codes and so drop out.
    """
    codes = checked.select(
        utc_date(F.col("received_at")).alias("received_date"),
        F.explode(F.array_distinct("errors")).alias("code"),
    )
    return codes.groupBy("received_date", "code").agg(F.count(F.lit(1)).alias("requests"))


def user_sessions(landed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: an event more than ``gap_minutes`` after the one before starts a new one.

    Only rows with a user and a time count. Events are first gathered by user
    and stretch of ``gap_minutes``: those in one stretch are always of one
    session. So however many events a user has, only one row for each such
    stretch is put in order.
    """
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    micros = F.unix_micros("event_time")
    stretches = (
        landed.where("user_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("user_id", floor_div(micros, gap).alias("stretch"))
        .agg(F.min(micros).alias("first"), F.max(micros).alias("last"), F.count(F.lit(1)).alias("n"))
    )
    in_time = Window.partitionBy("user_id").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_time))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("events")
    )
    return sessions.select(
        "user_id",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"),
        floor_div(F.col("last") - F.col("first"), MICROS_PER_SECOND).alias("length_seconds"),
        "events",
    )


def app_category_daily(landed: DataFrame) -> DataFrame:
    """Rows and distinct users per UTC day of the event time, app and category; NULLs are values of their own."""
    return landed.groupBy(utc_date(F.col("event_time")).alias("day"), "app_name", "event_category").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def action_funnel(landed: DataFrame, actions: Sequence[str], days: int = 7) -> DataFrame:
    """Users who took the first 1, 2, ... of ``actions`` in that order, each later than the one before, within ``days``.

    For every row that completes a step, the latest start of a way there is
    carried along; the step counts if that start is recent enough. A way of at
    most ``days`` lies in two neighbouring stretches of that length, so a
    user's history is split by them, and however long it is, it isn't put in
    order by one task.
    """
    span = days * 24 * 3600 * MICROS_PER_SECOND
    rows = landed.where(F.col("event_action").isin(*actions) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    rows = rows.select("user_id", F.unix_micros("event_time").alias("at"), "event_action").distinct()
    own = floor_div(F.col("at"), span)
    rows = rows.withColumn("stretch", F.explode(F.array(own - 1, own)))
    earlier = Window.partitionBy("user_id", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    for k, action in enumerate(actions):
        start = F.max(f"start{k - 1}").over(earlier) if k else F.col("at")
        rows = rows.withColumn(f"start{k}", F.when(F.col("event_action") == action, start))
    reached = [F.max(F.coalesce(F.col("at") - F.col(f"start{k}") <= span, F.lit(False))).alias(f"step{k}") for k in range(len(actions))]
    counts = rows.groupBy("user_id").agg(*reached).agg(*[F.count_if(f"step{k}").alias(f"users{k}") for k in range(len(actions))])
    steps = [
        F.struct(F.lit(k + 1).alias("step"), F.lit(action).alias("event_action"), F.col(f"users{k}").alias("users"))
        for k, action in enumerate(actions)
    ]
    return counts.select(F.inline(F.array(*steps)))


def user_retention(landed: DataFrame) -> DataFrame:
    """Users by the UTC day that they were first seen on, and the days after it on which they were active."""
    seen = landed.where("user_id IS NOT NULL AND event_time IS NOT NULL")
    active = seen.select("user_id", utc_date(F.col("event_time")).alias("day")).distinct()
    # One row for each user and day, so a busy user has no more than others.
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    days = active.withColumn("cohort_date", cohort)
    return days.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_later")).agg(F.count("*").alias("users"))


def audit(snapshot: DataFrame) -> DataFrame:
    """One row per column: position, name, type, nullability and row count.

    The column list comes from the schema (metadata); the row count is one
    aggregate over the data. The two are combined by exploding a literal
    array next to the count, not by a join.
    """
    fields = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
        )
        for i, f in enumerate(snapshot.schema.fields, start=1)
    ]
    counted = snapshot.agg(F.count(F.lit(1)).alias("row_count"))
    rows = counted.select(F.explode(F.array(*fields)).alias("c"), "row_count")
    return rows.select("c.position", "c.column_name", "c.data_type", "c.nullable", "row_count")


def preview(snapshot: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first.

    Spark runs this as a per-partition top-n followed by one merge of at most
    ``n`` rows per partition; ``position`` numbers the result 1..n.
    """
    order = [F.asc_nulls_first(c) for c in snapshot.columns]
    top = snapshot.orderBy(*order).limit(n)
    # The window sees at most n rows, so a single partition is fine here.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *snapshot.columns)
