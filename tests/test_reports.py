"""Reports and rankings on hand-built rows."""

import datetime as dt

from clickflow.operators import metrics, reports
from clickflow.schema import EVENT_SCHEMA, LANDED_SCHEMA

UTC = dt.timezone.utc
T = dt.datetime


def test_runs_assign_each_instant_to_the_next_multiple_of_three_hours(spark):
    rows = [
        (T(2026, 2, 2, 3, tzinfo=UTC), 1),
        (T(2026, 2, 2, 2, 59, 59, 999999, tzinfo=UTC), 1),
        (T(2026, 2, 2, 0, tzinfo=UTC), 1),
        (T(2026, 2, 2, 5, tzinfo=UTC), 2),
        (None, 1),
        (T(2026, 2, 2, 5, tzinfo=UTC), None),
    ]
    df = spark.createDataFrame([(t, u, None, None, None, None, None) for t, u in rows], LANDED_SCHEMA)
    got = {(r.run_time, r.user_id): r.events for r in reports.trailing_counts_by_run(df).collect()}
    assert got == {(T(2026, 2, 2, 3), 1): 2, (T(2026, 2, 2, 6), 1): 1, (T(2026, 2, 2, 6), 2): 1}


def test_rankings_break_ties_by_utf8_bytes_with_null_last(spark):
    actions = ["b", "B", "a", "a", "é", "é", None, None, None, ""]
    df = spark.createDataFrame([(None, 1, "x", a, "c", None) for a in actions], EVENT_SCHEMA)
    ranked = [(r.event_action, r.event_count, r.rank) for r in metrics.rank_actions(metrics.action_counts(df)).orderBy("rank").collect()]
    assert ranked == [("a", 2, 1), ("é", 2, 2), ("", 1, 3), ("B", 1, 4), ("b", 1, 5), (None, 0, 6)]
    assert metrics.most_popular_action(df).first().u_mp_ea == "a"
    ties = metrics.top_action_ties(df).first()
    assert (ties.top_count, ties.tied_actions, ties.chosen) == (2, ["a", "é"], "a")
    assert [r.rank for r in metrics.top_actions(df, 3).collect()] == [1, 2, 3]


def test_late_events_and_negative_delays(spark):
    rows = [
        (T(2026, 2, 2, 23, tzinfo=UTC), T(2026, 2, 3, 1, tzinfo=UTC)),
        (T(2026, 2, 2, 10, tzinfo=UTC), T(2026, 2, 2, 9, 59, 58, 500000, tzinfo=UTC)),
        (None, T(2026, 2, 2, 10, tzinfo=UTC)),
    ]
    df = spark.createDataFrame(rows, "event_time timestamp, timestamp timestamp")
    got = reports.late_event_counts(df).collect()
    assert [(r.event_date, r.events, r.late, r.max_delay_seconds) for r in got] == [(dt.date(2026, 2, 2), 2, 1, 7200)]
    only_early = reports.late_event_counts(df.limit(0).unionByName(spark.createDataFrame(rows[1:2], df.schema))).first()
    assert only_early.max_delay_seconds == -2


def test_preview_orders_nulls_first_and_numbers_rows(spark):
    rows = [(T(2026, 2, 2, tzinfo=UTC), 2, "a", None, None, None), (None, 1, None, None, None, None), (None, None, "z", None, None, None)]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = [(r.position, r.user_id) for r in reports.preview(df, 2).collect()]
    assert got == [(1, None), (2, 1)]


def test_audit_lists_columns_with_row_count(spark):
    df = spark.createDataFrame([(None, 1, "a", None, None, None)] * 3, EVENT_SCHEMA)
    got = [(r.position, r.column_name, r.data_type, r.row_count) for r in reports.audit(df).collect()]
    assert got[0] == (1, "event_time", "timestamp", 3) and got[-1] == (6, "event_value", "int", 3)


def test_top_action_equals_rank_one_on_sample(spark, data_root):
    from clickflow.plans import table
    from clickflow.sources.tables import read_landed

    landed = read_landed(spark, table(f"{data_root}/odd", "landed_events"))
    top = {r.user_id: r.u_mp_ea for r in metrics.most_popular_action(landed).collect()}
    first = {r.user_id: r.event_action for r in metrics.top_actions(landed, 1).collect()}
    assert top == first
