"""Message encoding and decoding on hand-built rows, odd ones included.

All rows and message texts here, damaged ones included, are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from clickflow.functions.messages import corrupt_messages, decode, encode
from clickflow.schema import EVENT_SCHEMA

UTC = dt.timezone.utc

ROWS = [
    (dt.datetime(2026, 2, 2, 0, 0, 0, tzinfo=UTC), 7, "web", "page_open", "navigation", 3),
    (dt.datetime(2026, 2, 2, 0, 0, 0, 250000, tzinfo=UTC), -1, "", "", "Navigation ", 2147483647),
    (dt.datetime(2026, 2, 2, 23, 59, 59, 999999, tzinfo=UTC), 8, "a\tb\nc\x01", 'q"uo\\te', "café​", None),
    (None, None, None, None, None, None),
    (dt.datetime(2026, 3, 1, 12, 0, 0, 1, tzinfo=UTC), 9, "x" * 5000, "\U0001f600 emoji", "漢字", -2147483648),
]


def _events(spark):
    return spark.createDataFrame(ROWS, EVENT_SCHEMA)


def test_encode_writes_six_keys_and_collector_time_text(spark):
    out = encode(_events(spark)).select("message").collect()
    first = json.loads(out[0].message)
    assert list(first) == ["event_time", "user_id", "app_name", "event_action", "event_category", "event_value"]
    assert first["event_time"] == "2026-02-02 00:00:00"
    assert json.loads(out[1].message)["event_time"] == "2026-02-02 00:00:00.250000"
    assert json.loads(out[2].message)["app_name"] == "a\tb\nc\x01"
    assert json.loads(out[2].message)["event_value"] is None
    assert json.loads(out[3].message) == dict.fromkeys(first)
    assert json.loads(out[4].message)["event_time"] == "2026-03-01 12:00:00.000001"


def test_decode_of_encode_is_identity(spark):
    events = _events(spark)
    back = decode(encode(events), value="message")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, events.collect()), key=repr)


def _decode_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    return [tuple(r) for r in decode(df).collect()]


def test_decode_permissive_rules(spark):
    rows = _decode_text(
        spark,
        [
            '{"event_time": "2026-02-02 10:00:00.5", "user_id": 4, "app_name": 404, "event_action": true,'
            ' "event_category": {"name": "x"}, "event_value": "12"}',
            '{"event_time": "2026-02-02T05:00:00-05:00", "User_Id": 4, "user_id": 3000000000, "extra": 1}',
            '{"event_time": 1770000000, "event_value": 1.5}',
            '{"event_time": "yesterday", "user_id": 5}',
            '{"event_time": "2026-02-02", "user_id": 6}',
            '{"event_time": "2026-2-2 1:02:03", "user_id": 6}',
            '{"user_id": 7} trailing',
            "   ",
            "[1, 2, 3]",
            "not json",
            "",
            None,
            "{}",
        ],
    )
    utc = dt.datetime
    assert rows[0] == (utc(2026, 2, 2, 10, 0, 0, 500000), 4, "404", "true", '{"name":"x"}', None)
    assert rows[1] == (utc(2026, 2, 2, 10, 0, 0), None, None, None, None, None)
    assert rows[2] == (utc(2026, 2, 2, 2, 40, 0), None, None, None, None, None)
    assert rows[3] == (None, 5, None, None, None, None)
    assert rows[4] == rows[5] == (None, 6, None, None, None, None)
    assert all(r == (None,) * 6 for r in rows[6:])


def test_corrupt_flags(spark):
    texts = [
        ("clean", '{"user_id": 1, "app_name": 7, "event_action": [1], "unknown": {}}'),
        ("clean-empty-object", "{}"),
        ("clean-empty", ""),
        ("clean-null", None),
        ("clean-nulls", '{"event_time": null, "user_id": null}'),
        ("bad-time-text", '{"event_time": "12/02/2026 10:00"}'),
        ("bad-time-bool", '{"event_time": true}'),
        ("bad-time-date-only", '{"event_time": "2026-02-02"}'),
        ("bad-trailing-text", '{"user_id": 7} trailing'),
        ("bad-blank", "   "),
        ("bad-int-text", '{"user_id": "12"}'),
        ("bad-int-frac", '{"event_value": 1.5}'),
        ("bad-int-big", '{"user_id": 3000000000}'),
        ("bad-array", "[1, 2, 3]"),
        ("bad-truncated", '{"event_time": "2026-02-1'),
        ("bad-text", "<!doctype html>"),
    ]
    df = spark.createDataFrame(texts, "offset string, value string").withColumn("partition", F.lit(0))
    flagged = {r.offset for r in corrupt_messages(df).collect()}
    assert flagged == {name for name, _ in texts if name.startswith("bad")}


def test_text_beside_the_object_gives_only_nulls(spark):
    bodies = [
        '{"user_id":1},0],{"user_id":2}', '{"user_id":1},{"user_id":2}', '{"user_id":1}{"user_id":2}', '{"user_id":1} x',
        '{"user_id":1}]', '{"user_id":1}}', '{"user_id":1},"a":{"b":2}', '{"user_id":1}],"a":[{}', '[{"user_id":1}]', '{"user_id":1',
        'x{"user_id":1}', '{"user_id":1,"app_name":x}', "1}", '{"user_id":1},"0"],{}', "}", "",
    ]
    clean = ['{"user_id":1}', ' \n{"user_id":1}\t\n ', '{"user_id":1,"app_name":"}"}', '{"user_id":1,"more":{"a":{}}}', '{"user_id":1, "a":"{"}']
    df = spark.createDataFrame([(b,) for b in bodies + clean], "value string")
    rows = {r.value: r for r in decode(df, keep=("value",)).collect()}
    assert [b for b in bodies if any(v is not None for v in rows[b][1:])] == []
    assert [rows[b].user_id for b in clean] == [1] * len(clean)
    assert {r.value for r in corrupt_messages(df, keep=()).collect()} == {b for b in bodies if b}


def test_times_of_every_kind(spark):
    times = {
        '"2026-02-02 10:00:00"': 0, '"2026-02-02 10:00:00.500000"': 0.5, '"2026-02-02T12:00+02:00"': 0, '"2026-02-02T10:00:00Z"': 0,
        "1770026400": 0, '"1770026400"': None, "1770026400.5": None, '"2026-02-30 10:00:00"': None, "true": None, '{"a":1}': None, "null": None,
    }
    df = spark.createDataFrame([(t, f'{{"event_time":{t}}}') for t in times], "t string, value string")
    start = dt.datetime(2026, 2, 2, 10, tzinfo=UTC).timestamp()
    got = {r.t: r.at for r in decode(df, keep=("t",)).select("t", F.col("event_time").cast("double").alias("at")).collect()}
    assert got == {t: None if s is None else start + s for t, s in times.items()}
    flagged = {r.t for r in corrupt_messages(df, keep=("t",)).collect()}
    assert flagged == {'"1770026400"', '"2026-02-30 10:00:00"', "true", '{"a":1}'}
