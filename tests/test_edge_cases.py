"""Cases that large or dirty inputs bring, with results written by hand.

All messages and request bodies here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.functions.messages import corrupt_messages, decode
from clickflow.functions.times import utc_date
from clickflow.operators import reports
from clickflow.plans.enrichment import run_enrichment
from clickflow.schema import LANDED_SCHEMA

UTC = dt.timezone.utc
TEN = dt.datetime(2026, 2, 2, 10)


@pytest.mark.parametrize(
    "text,time,user",
    [
        ('{"user_id":1}{"user_id":2}', None, None),
        ('{"user_id":1} junk}', None, None),
        ('{"user_id":1},{"user_id":2}', None, None),
        (' {"user_id":1} ', None, 1),
        ('{"event_time":"2026-02-02T12:00:00+0200","user_id":1}', TEN, 1),
        ('{"event_time":"2026-02-02T12:00:00+02","user_id":1}', TEN, 1),
        ('{"event_time":"2026-02-02T10:00Z","user_id":1}', TEN, 1),
        ('{"event_time":"2026-02-02 10:00:00.1234567","user_id":1}', TEN.replace(microsecond=123456), 1),
        ('{"event_time":"2026-02-0210:00:00","user_id":1}', None, 1),
        ('{"event_time":1770026400,"user_id":1}', TEN, 1),
        ('{"event_time":"1770026400","user_id":1}', None, 1),
    ],
)
def test_decoding(spark, text, time, user):
    (row,) = decode(spark.createDataFrame([(text,)], "value string")).collect()
    assert (row.event_time, row.user_id) == (time, user)


def test_a_fractional_epoch_number_is_not_corrupt(spark):
    texts = [(0, 1, '{"event_time":1770026400.5}'), (0, 2, '{"event_time":"soon"}'), (0, 3, '{"user_id":1}{"user_id":2}')]
    found = corrupt_messages(spark.createDataFrame(texts, "partition int, offset long, value string"))
    assert {r.offset for r in found.collect()} == {2, 3}


def test_dates_far_from_now(spark):
    times = ["2300-01-01 23:59:59.999999", "1969-12-31 23:59:59.999999", "0001-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(utc_date(F.col("t").cast("timestamp")).cast("string"))
    assert [r[0] for r in df.collect()] == [t[:10] for t in times]


@pytest.mark.parametrize("form", ["file://{}/event_date=2026-02-02", "{}//", "{}/x/../event_date=2026-02-02", "file:{}/.."])
def test_a_snapshot_never_overwrites_its_source(spark, tmp_path, form):
    source = f"{tmp_path}/tables/landed"
    row = (dt.datetime(2026, 2, 2, tzinfo=UTC), 1, "a", "x", "c", 1, dt.date(2026, 2, 2))
    spark.createDataFrame([row], LANDED_SCHEMA).write.partitionBy("event_date").parquet(source)
    with pytest.raises(ValueError):
        run_enrichment(spark, source, form.format(source))
    assert spark.read.parquet(source).count() == 1


def test_the_audit_shows_what_the_files_hold(spark, tmp_path):
    from clickflow.sources.tables import read_snapshot

    spark.createDataFrame([(1, "a")], "user_id int, app_name string").write.parquet(f"{tmp_path}/snapshot")
    found = reports.audit(read_snapshot(spark, f"{tmp_path}/snapshot")).collect()
    assert [(r.column_name, r.data_type, r.row_count) for r in found] == [("user_id", "int", 1), ("app_name", "string", 1)]


def test_sessions_and_daily_counts(spark):
    def event(minute, second=0, user=1, app="a"):
        time = None if minute is None else dt.datetime(2026, 2, 2, 23, tzinfo=UTC) + dt.timedelta(minutes=minute, seconds=second)
        return (time, user, app, "x", "c", 1, None)

    # Exactly 30 minutes keep a session; a second more ends it. Rows come in any order.
    rows = [event(60, 1), event(0), event(0), event(30), event(90), event(5, user=2), event(None), event(5, user=None, app=None)]
    landed = spark.createDataFrame(rows, LANDED_SCHEMA)
    found = reports.user_sessions(landed).collect()
    start = dt.datetime(2026, 2, 2, 23)
    assert sorted((r.user_id, r.session_start - start, r.length_seconds, r.events) for r in found) == [
        (1, dt.timedelta(0), 1800, 3),
        (1, dt.timedelta(minutes=60, seconds=1), 1799, 2),
        (2, dt.timedelta(minutes=5), 0, 1),
    ]
    daily = {(r.day, r.app_name): (r.events, r.users) for r in reports.app_category_daily(landed).collect()}
    second, third = dt.date(2026, 2, 2), dt.date(2026, 2, 3)
    assert daily == {(second, "a"): (4, 2), (third, "a"): (2, 1), (None, "a"): (1, 1), (second, None): (1, 0)}


class _Recorder:
    """Stands in for Spark's stream reader, batch reader and writer, and keeps what it is told."""

    def __init__(self):
        self.told = {}
        self.readStream = self.read = self.write = self

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, key, value):
        self.told[key] = value
        return self

    def select(self, *columns):
        self.told["columns"] = columns
        return self

    def load(self):
        return self

    def save(self):
        self.told["saved"] = True
