"""Property: decoding an encoded event returns the event exactly.

The generated rows are made up for the test.
"""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.functions.messages import decode, encode
from clickflow.schema import EVENT_SCHEMA

UTC = dt.timezone.utc

times = st.none() | st.datetimes(
    min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 12, 31)
).map(lambda t: t.replace(tzinfo=UTC))
ints = st.none() | st.integers(min_value=-(2**31), max_value=2**31 - 1)
texts = st.none() | st.text(st.characters(blacklist_categories=("Cs",)), max_size=40)
rows = st.lists(st.tuples(times, ints, texts, texts, texts, ints), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=rows)
def test_decode_of_encode_is_identity(spark, batch):
    events = spark.createDataFrame(batch, EVENT_SCHEMA)
    back = decode(encode(events), value="message")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, events.collect()))
