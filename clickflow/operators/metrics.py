"""Per-user metrics: event counts, action frequencies and the top action.

Everything here is a grouped aggregate, so Spark combines map-side before the
shuffle: the shuffled data is one row per (task, user, action), not per event.
A very hot user therefore costs no more than any other key. No metric collects
a user's events into one place.

Actions compare exactly (case, blanks and Unicode matter; the empty string is
an action). Spark orders strings by their UTF-8 bytes, which is the tie-break
order used throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.horizon import Horizon

USER = "user_id"
ACTION = "event_action"


def action_counts(events: DataFrame) -> DataFrame:
    """One row per (user_id, event_action) that occurs, NULLs as own groups.

    ``event_count`` counts rows with a non-NULL action, so the NULL-action
    group has 0. Repeated rows count.
    """
    return events.groupBy(USER, ACTION).agg(F.count(ACTION).alias("event_count"))


def rank_actions(counts: DataFrame) -> DataFrame:
    """Add ``rank``: 1, 2, ... per user by count desc, then action asc, NULL last.

    The window runs over :func:`action_counts` output, one row per distinct
    action of a user, never over raw events.
    """
    order = Window.partitionBy(USER).orderBy(F.desc("event_count"), F.asc_nulls_last(ACTION))
    return counts.withColumn("rank", F.row_number().over(order))


def top_actions(events: DataFrame, k: int = 1) -> DataFrame:
    """Each user's ``k`` most frequent actions with counts (rank <= k).

    The filter on the rank lets Spark cut each window group to ``k`` rows
    before the final sort (a window group limit).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = rank_actions(action_counts(events))
    return ranked.where(F.col("rank") <= k).select(USER, "rank", ACTION, "event_count")


def _best_action(count_col: str) -> F.Column:
    """Aggregate: the non-NULL action with the highest count, ties to the lowest.

    ``min`` over (−count, action) structs is a plain declarative aggregate, so
    it combines map-side and needs no per-user map of actions.
    """
    candidate = F.when(
        F.col(ACTION).isNotNull(),
        F.struct((-F.col(count_col)).alias("neg_count"), F.col(ACTION).alias("action")),
    )
    return F.min(candidate).getField("action")


def most_popular_action(events: DataFrame) -> DataFrame:
    """One row per user_id (NULL user as one group) with ``u_mp_ea``."""
    return action_counts(events).groupBy(USER).agg(_best_action("event_count").alias("u_mp_ea"))


def top_action_ties(events: DataFrame) -> DataFrame:
    """Users whose highest action count is reached by two or more actions.

    Returns user_id, top_count, tied_actions (sorted ascending) and chosen
    (the first of them, the one the enrichment picks).
    """
    counts = action_counts(events.where(F.col(USER).isNotNull() & F.col(ACTION).isNotNull()))
    per_user = Window.partitionBy(USER)
    leaders = counts.withColumn("top_count", F.max("event_count").over(per_user)).where(
        F.col("event_count") == F.col("top_count")
    )
    tied = leaders.groupBy(USER, "top_count").agg(F.sort_array(F.collect_list(ACTION)).alias("tied_actions"))
    return tied.where(F.size("tied_actions") >= 2).select(
        USER, "top_count", "tied_actions", F.col("tied_actions")[0].alias("chosen")
    )


def event_counts(events: DataFrame, window: Horizon, trust_event_date: bool = False) -> DataFrame:
    """Per-user count of events inside ``window``; NULL user_id is one group.

    Users without a counted event have no row. The window is a plain
    comparison on ``event_time``, which Parquet uses to skip row groups. With
    ``trust_event_date`` the matching ``event_date`` range is added as well,
    so a date-partitioned table is read only for the dates the window can
    reach; that is exact only when every row's ``event_date`` is the UTC date
    of its ``event_time``, as in tables written by the landing job.
    """
    cond = window.condition()
    if trust_event_date:
        cond = window.date_condition() & cond
    return events.where(cond).groupBy(USER).agg(F.count(F.lit(1)).alias("u_count"))


def user_metrics(events: DataFrame, cumulative: Horizon, trailing: Horizon) -> DataFrame:
    """Every per-user metric in one two-level aggregate.

    One row per user_id (NULL user included as one group): ``events`` (all
    rows), ``u_count`` and ``u_count_trailing`` (rows inside each horizon,
    NULL rather than 0 when none), ``u_mp_ea`` (top non-NULL action over all
    rows). The first level groups by (user, action) and the second by user;
    both combine map-side.
    """
    per_action = events.groupBy(USER, ACTION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cumulative.condition()).alias("in_cumulative"),
        F.count_if(trailing.condition()).alias("in_trailing"),
    )
    return per_action.groupBy(USER).agg(
        F.sum("rows").alias("events"),
        F.nullif(F.sum("in_cumulative"), F.lit(0)).alias("u_count"),
        F.nullif(F.sum("in_trailing"), F.lit(0)).alias("u_count_trailing"),
        _best_action("rows").alias("u_mp_ea"),
    )
