"""Jobs over the landed table: enrichment, per-user metrics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import metrics, reports, upkeep
from clickflow.operators.enrich import enrich, per_user_metrics
from clickflow.functions.times import hours_from
from clickflow.operators.horizon import horizon, within_horizon
from clickflow.plans import DEFAULT_AS_OF, DEFAULT_HOURS, table
from clickflow.session import work_path
from clickflow.sources.tables import read_landed, read_snapshot, refuse_overlap, write_snapshot

SCAN_START = "2026-02-10"
SCAN_END = "2026-02-12"
TOP_K = 3
FUNNEL = ("page_open", "add_to_cart", "purchase")
PREVIEW_ROWS = 50


def run_enrichment(
    spark: SparkSession,
    source: str,
    target: str,
    as_of=DEFAULT_AS_OF,
    horizon_kind: str = "cumulative",
    hours: float = DEFAULT_HOURS,
    num_files: int | None = None,
    cache_source: bool = False,
) -> DataFrame:
    """Enrich every event of the landed table at ``source`` into ``target``.

    Reads all dates from the table root, writes the snapshot as Snappy
    Parquet replacing ``target`` entirely (``num_files=1`` for one file) and
    returns the snapshot as published. ``target`` may not overlap ``source``.
    The source is scanned twice (metrics, then the join); ``cache_source``
    keeps the first scan in executor memory and disk for the second, which
    only pays off when the table fits the cluster's storage memory.
    """
    refuse_overlap(spark, source, target)
    landed = read_landed(spark, source)
    if cache_source:
        landed = landed.persist()
    try:
        write_snapshot(
            enrich(
                landed,
                as_of,
                horizon_kind=horizon_kind,
                hours=hours,
                metrics_path=work_path(spark, "user-metrics"),
            ),
            target,
            num_files=num_files,
            source=source,
        )
    finally:
        if cache_source:
            landed.unpersist()
    return read_snapshot(spark, target)


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of every landed event with its user's cumulative count and top action."""
    return run_enrichment(spark, table(tables_dir, "landed_events"), work_path(spark, "snapshot"))


def enrich_events_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of every landed event with its user's trailing 3-hour count and top action."""
    return run_enrichment(
        spark, table(tables_dir, "landed_events"), work_path(spark, "snapshot"), horizon_kind="trailing"
    )


def user_counts_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user cumulative count (the enrichment's rule) as of the default time.

    The given table's ``event_date`` is not trusted to match ``event_time``,
    so the scan is narrowed through row-group statistics on ``event_time``;
    see :func:`clickflow.operators.metrics.event_counts` for date pruning.
    """
    landed = read_landed(spark, table(tables_dir, "landed_events"))
    return metrics.event_counts(landed, horizon(DEFAULT_AS_OF, "cumulative", DEFAULT_HOURS))


def user_counts_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user count in the three hours before the default time.

    Narrowed through row-group statistics on ``event_time``, as above.
    """
    landed = read_landed(spark, table(tables_dir, "landed_events"))
    return metrics.event_counts(landed, horizon(DEFAULT_AS_OF, "trailing", DEFAULT_HOURS))


def hour_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row's signed hours from the default as_of, on whole seconds."""
    landed = read_landed(spark, table(tables_dir, "landed_events"))
    return landed.select("event_time", "user_id", hours_from(F.col("event_time"), DEFAULT_AS_OF).alias("hours_from_as_of"))


def horizon_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed rows the cumulative count takes in at the default as_of."""
    landed = read_landed(spark, table(tables_dir, "landed_events"))
    return within_horizon(landed, DEFAULT_AS_OF, "cumulative", DEFAULT_HOURS)


def action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each (user, action) over all history."""
    return metrics.action_counts(read_landed(spark, table(tables_dir, "landed_events")))


def action_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's actions ranked by frequency, ties by action."""
    ranked = metrics.rank_actions(metrics.action_counts(read_landed(spark, table(tables_dir, "landed_events"))))
    return ranked.select("user_id", "event_action", "event_count", "rank")


def top_k_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three most frequent actions."""
    return metrics.top_actions(read_landed(spark, table(tables_dir, "landed_events")), TOP_K)


def most_popular_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most frequent action (the snapshot's u_mp_ea)."""
    return metrics.most_popular_action(read_landed(spark, table(tables_dir, "landed_events")))


def user_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user with both horizon counts, total events and top action."""
    landed = read_landed(spark, table(tables_dir, "landed_events"))
    return per_user_metrics(landed, DEFAULT_AS_OF, DEFAULT_HOURS).select(
        "user_id", "events", "u_count", "u_count_trailing", "u_mp_ea"
    )


def top_action_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose top action is tied, with the tied actions and the pick."""
    return metrics.top_action_ties(read_landed(spark, table(tables_dir, "landed_events")))


def trailing_counts_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user counts for every three-hourly trailing-window run."""
    return reports.trailing_counts_by_run(read_landed(spark, table(tables_dir, "landed_events")))


def landed_date_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and users per event date of the landed table."""
    return reports.landed_date_counts(read_landed(spark, table(tables_dir, "landed_events")))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, which end after 30 minutes without an event."""
    return reports.user_sessions(read_landed(spark, table(tables_dir, "landed_events")))


def app_category_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and users per UTC day, app and event category."""
    return reports.app_category_daily(read_landed(spark, table(tables_dir, "landed_events")))


def action_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who open a page, then fill a cart, then buy, within a week."""
    return reports.action_funnel(read_landed(spark, table(tables_dir, "landed_events")), FUNNEL)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by first day seen and number of days until they are active again."""
    return reports.user_retention(read_landed(spark, table(tables_dir, "landed_events")))


def deduplicate_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean copy of the landed table, with each event once."""
    target = work_path(spark, "deduplicated")
    upkeep.write_deduplicated(read_landed(spark, table(tables_dir, "landed_events")), target)
    return read_landed(spark, target)


def scan_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed table for 2026-02-10 to 2026-02-12, with its date column."""
    return read_landed(spark, table(tables_dir, "landed_events"), SCAN_START, SCAN_END)


def _published_snapshot(spark: SparkSession, tables_dir: str, view: str) -> DataFrame:
    target = work_path(spark, "snapshot")
    run_enrichment(spark, table(tables_dir, "landed_events"), target)
    read_snapshot(spark, target, view=view)
    return spark.table(view)


def audit_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types, nullability and row count of the published snapshot."""
    return reports.audit(_published_snapshot(spark, tables_dir, "analytic_events"))


def snapshot_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot's first 50 rows in a fixed order, untruncated."""
    return reports.preview(_published_snapshot(spark, tables_dir, "analytic_events"), PREVIEW_ROWS)
