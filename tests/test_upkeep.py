"""Merging files, erasing users and removing repeats on small landed tables made up for the tests."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickflow.functions.messages import encode
from clickflow.operators import reports, upkeep
from clickflow.plans.enrichment import run_enrichment
from clickflow.schema import LANDED_SCHEMA
from clickflow.sources import rewrites
from clickflow.sources.rewrites import replaced_files
from clickflow.sources.tables import read_landed, read_snapshot


def at(day, hour=0, micro=0):
    return dt.datetime(2026, 2, day, hour, 0, 0, micro, tzinfo=dt.timezone.utc)


def event(time, user, action="page_open", date=None):
    return time, user, "app", action, "", 1, date or (time and time.date())


def bag(frame):
    return Counter(map(tuple, frame.collect()))


def files_by_date(frame):
    rows = Counter(name.split("event_date=")[1].split("/")[0] for name in frame.inputFiles())
    return dict(rows)


def holds(file, user):
    return user in pq.ParquetFile(file).read(["user_id"])["user_id"].to_pylist()


@pytest.fixture
def landed(spark, tmp_path):
    """A table of three small files a date, with repeats, NULLs and an empty row."""
    root = str(tmp_path / "landed table")
    rows = [event(at(d), u) for d in (1, 2, 3) for u in (1, 7)] + [event(None, 2), (None,) * 7, event(at(2), None)]
    for _ in range(3):
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").partitionBy("event_date").parquet(root)
    return root


def test_merging_keeps_every_row_and_leaves_today_alone(spark, landed):
    before = bag(read_landed(spark, landed))
    upkeep.compact_landed(spark, landed, "2026-02-03")
    after = read_landed(spark, landed)
    assert bag(after) == before
    assert files_by_date(after) == {"2026-02-01": 1, "2026-02-02": 1, "2026-02-03": 3, "__HIVE_DEFAULT_PARTITION__": 3}
    assert len(replaced_files(spark, landed)) == 6
    upkeep.compact_landed(spark, landed, "2026-02-03")
    assert bag(read_landed(spark, landed)) == before
    assert bag(read_landed(spark, landed, "2026-02-02", "2026-02-02")) == Counter({r: n for r, n in before.items() if r[6] == dt.date(2026, 2, 2)})


def test_erased_users_are_gone_from_both_tables(spark, landed, tmp_path):
    snapshot = str(tmp_path / "snapshot")
    run_enrichment(spark, landed, snapshot)
    rows, enriched = bag(read_landed(spark, landed)), bag(read_snapshot(spark, snapshot))
    upkeep.compact_landed(spark, landed, "2026-02-03")
    for _ in range(2):
        upkeep.erase_users(spark, landed, snapshot, [7, 99])
        assert bag(read_landed(spark, landed)) == Counter({r: n for r, n in rows.items() if r[1] != 7})
        user = read_snapshot(spark, snapshot).columns.index("user_id")
        assert bag(read_snapshot(spark, snapshot)) == Counter({r: n for r, n in enriched.items() if r[user] != 7})


def test_every_file_that_still_holds_an_erased_user_is_listed(spark, landed, tmp_path, monkeypatch):
    snapshot = str(tmp_path / "snapshot")
    run_enrichment(spark, landed, snapshot)

    def cut_off():
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(rewrites.time, "time_ns", cut_off)
        with pytest.raises(InterruptedError):
            upkeep.compact_landed(spark, landed, "2026-02-03")
    upkeep.erase_users(spark, landed, snapshot, [7])
    for root in (landed, snapshot):
        holding = {str(f) for f in Path(root).rglob("*.parquet") if f.is_file() and "index" not in f.parts and holds(f, 7)}
        assert holding and holding <= set(replaced_files(spark, root))


def test_erasing_the_only_user_leaves_an_empty_table(spark, tmp_path):
    root, snapshot = str(tmp_path / "landed"), str(tmp_path / "snapshot")
    spark.createDataFrame([event(at(1), 7)], LANDED_SCHEMA).write.partitionBy("event_date").parquet(root)
    run_enrichment(spark, root, snapshot)
    upkeep.erase_users(spark, root, snapshot, [7])
    assert read_landed(spark, root).count() == read_snapshot(spark, snapshot).count() == 0


def test_repeats_go_but_rows_without_a_time_stay(spark, tmp_path):
    rows = [event(at(1), 1), event(at(1), 1, date=dt.date(2026, 2, 9)), event(at(1, 0, 1), 1), *[event(None, 1, date=dt.date(2026, 2, 9))] * 2]
    upkeep.write_deduplicated(spark.createDataFrame(rows, LANDED_SCHEMA), str(tmp_path / "clean"))
    got = [(r.event_time and r.event_time.microsecond, r.event_date) for r in read_landed(spark, str(tmp_path / "clean")).collect()]
    assert sorted(got, key=str) == [(0, dt.date(2026, 2, 1)), (1, dt.date(2026, 2, 1)), (None, None), (None, None)]


def test_funnel_needs_the_order_and_the_week(spark):
    a, b = "open", "buy"
    rows = [
        *[event(at(1), 1, a), event(at(8), 1, b)],  # exactly a week
        *[event(at(1), 2, a), event(at(8, 0, 1), 2, b)],  # a microsecond more
        *[event(at(1), 3, a), event(at(9), 3, a), event(at(10), 3, b)],  # from a later start
        *[event(at(1), 4, a), event(at(1), 4, b)],  # at one time
        *[event(at(2), 5, a), event(at(1), 5, b)],  # the wrong way round
        *[event(at(1), 6, b), event(None, 6, a), event(at(1), None, a)],
    ]
    frame = spark.createDataFrame(rows, LANDED_SCHEMA)
    assert [tuple(r) for r in reports.action_funnel(frame, (a, b, "other")).collect()] == [(1, a, 5), (2, b, 2), (3, "other", 0)]
    assert [r.users for r in reports.action_funnel(frame, (a, a)).collect()] == [5, 0]
    assert [r.users for r in reports.action_funnel(frame.limit(0), (a, b)).collect()] == [0, 0]


def test_retention_counts_users_by_first_day(spark):
    rows = [event(at(1), 1), event(at(1, 5), 1), event(at(3), 1), event(at(1), 2), event(at(3), 3), event(None, 4), event(at(1), None)]
    got = {tuple(r) for r in reports.user_retention(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()}
    assert got == {(dt.date(2026, 2, 1), 0, 2), (dt.date(2026, 2, 1), 2, 1), (dt.date(2026, 2, 3), 0, 1)}
