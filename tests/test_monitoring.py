"""Audience and monitoring jobs, against SQL and hand-written rows. All rows here are made up for the tests."""

import datetime as dt

import pytest

from clickflow.functions.messages import decode
from clickflow.operators import audience
from clickflow.plans import audience as audience_jobs
from clickflow.schema import LANDED_SCHEMA
from tests.compare import diff, duck_connection


def at(day, hour=0, micros=0):
    return dt.datetime(2026, 2, day, hour, 0, 0, micros, tzinfo=dt.timezone.utc)


def landed(spark, rows):
    """Rows of (time, user, app, action), some of them with a date that isn't the time's."""
    return spark.createDataFrame([(t, u, app, act, "x", None, dt.date(2026, 1, 1)) for t, u, app, act in rows], LANDED_SCHEMA)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (audience_jobs.rolling_active_users, audience_jobs.ROLLING_ACTIVE_USERS_SQL),
        (audience_jobs.purchase_last_app, audience_jobs.PURCHASE_LAST_APP_SQL),
    ],
    ids=["rolling_active_users", "purchase_last_app"],
)
def test_jobs_match_sql(spark, data_root, sample, job, sql):
    tables_dir = f"{data_root}/{sample}"
    spark_only, duck_only = diff(job(spark, tables_dir), duck_connection(tables_dir), sql)
    assert not spark_only and not duck_only


def test_rolling_users_on_dates_without_events(spark):
    rows = [(at(1), 1, None, None), (at(1, 5), 1, None, None), (at(1), 2, None, None), (at(5), 1, None, None),
            (at(10, 23), 3, None, None), (at(20), None, None, None), (None, 9, None, None)]
    got = [tuple(r) for r in audience.rolling_active_users(landed(spark, rows), (1, 3, 7)).orderBy("day").collect()]
    day = lambda n: dt.date(2026, 2, n)
    assert got == [
        (day(1), 2, 2, 2), (day(2), 0, 2, 2), (day(3), 0, 2, 2), (day(4), 0, 0, 2), (day(5), 1, 1, 2),
        (day(6), 0, 1, 2), (day(7), 0, 1, 2), (day(8), 0, 0, 1), (day(9), 0, 0, 1), (day(10), 1, 1, 2),
    ]
    assert audience.rolling_active_users(landed(spark, rows[5:])).count() == 0


def test_last_app_across_days_and_ties(spark):
    rows = [
        (at(1), 1, "web", "open"), (at(1), 1, "app", "open"), (at(1), 1, "shop", "purchase"), (at(4, 1), 1, None, "open"),
        (at(4, 2), 1, "shop", "purchase"), (at(4, 2), 1, None, "purchase"), (at(4, 2, 1), 1, "", "purchase"),
        (at(9), 1, "x", "Purchase"), (at(9), 2, "y", "purchase"), (at(9), None, "y", "purchase"), (None, 2, "y", "purchase"),
    ]
    got = sorted((r.user_id, r.event_time.timestamp(), str(r.app_name), r.last_app, r.last_app_time and r.last_app_time.timestamp())
                 for r in audience.last_app_before(landed(spark, rows)).collect())
    first, later = at(1).timestamp(), at(4, 2).timestamp()
    assert got == [
        (1, first, "shop", None, None), (1, later, "None", "app", first), (1, later, "shop", "app", first),
        (1, at(4, 2, 1).timestamp(), "", "shop", later), (2, at(9).timestamp(), "y", None, None),
    ]
