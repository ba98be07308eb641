"""Property: message decoding agrees with a direct reading of the rules.

The generated messages are made up for the test.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.functions.messages import decode

FIELDS = ["event_time", "user_id", "app_name", "event_action", "event_category", "event_value"]
ABSENT = object()
ISO_TIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?")

times = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)).flatmap(
    lambda t: st.sampled_from(
        [t.strftime("%Y-%m-%d %H:%M:%S.%f"), t.strftime("%Y-%m-%dT%H:%M:%SZ"), t.strftime("%Y-%m-%d"), t.strftime("%Y-%m-%dT%H:%M:%S-05:00"),
         t.strftime("%Y-%m-%dT%H:%M:%S+0230"), t.strftime("%Y-%m-%d %H:%M+02"), t.strftime("%Y-%m-%d%H:%M:%S")]
    )
)
values = st.one_of(
    st.just(ABSENT),
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.text(max_size=6),
    times,
    st.lists(st.integers(min_value=0, max_value=9), max_size=2),
)
messages = st.lists(st.tuples(*[values] * 6, st.booleans()), min_size=1, max_size=40)


def _time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v) if -62135596800 <= v <= 253402300799 else None
    if isinstance(v, str) and ISO_TIME.fullmatch(v):
        parsed = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        if parsed.tzinfo is not None:
            parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return parsed
    return None


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def expected(fields: dict):
    get = {k: fields.get(k) for k in FIELDS}
    return (
        _time(get["event_time"]),
        _int(get["user_id"]),
        _text(get["app_name"]),
        _text(get["event_action"]),
        _text(get["event_category"]),
        _int(get["event_value"]),
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=messages, order=st.randoms(use_true_random=False))
def test_decoding_follows_the_rules(spark, batch, order):
    rows, want = [], {}
    for i, drawn in enumerate(batch):
        *drawn_fields, unknown = drawn
        fields = {k: v for k, v in zip(FIELDS, drawn_fields) if v is not ABSENT}
        if unknown:
            fields["sdk_version"] = "1.2.3"
        keys = list(fields)
        order.shuffle(keys)
        rows.append((i, json.dumps({k: fields[k] for k in keys}, ensure_ascii=order.random() < 0.5)))
        want[i] = expected(fields)
    df = spark.createDataFrame(rows, "offset long, value string")
    got = {r[0]: tuple(r[1:]) for r in decode(df, keep=("offset",)).collect()}
    assert got == want
