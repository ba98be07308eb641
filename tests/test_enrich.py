"""Enrichment edge cases, checked against hand-computed and brute-force results."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickflow.functions.times import parse_as_of
from clickflow.schema import EVENT_SCHEMA

AS_OF = "2024-01-15 12:00:00"
T = dt.datetime

# (event_time, user_id, event_action, u_count cumulative, u_count trailing, u_mp_ea)
EDGE_ROWS = [
    (T(2024, 1, 14, 12), 1, "view", 4, 1, "view"),
    (T(2024, 1, 15, 8, 59, 59, 999999), 1, "view", 4, 1, "view"),
    (T(2024, 1, 15, 9), 1, "click", 4, 1, "view"),
    (T(2024, 1, 15, 12), 1, None, 4, 1, "view"),
    (T(2024, 1, 15, 15, 0, 0, 999999), 2, "view", 1, None, "click"),
    (T(2024, 1, 15, 15, 0, 1), 2, "click", 1, None, "click"),
    (T(2024, 1, 15, 10), 3, None, 3, 3, "scroll"),
    (T(2024, 1, 15, 10), 3, None, 3, 3, "scroll"),
    (T(2024, 1, 15, 11), 3, "scroll", 3, 3, "scroll"),
    (T(2024, 1, 15, 11), 4, None, 1, 1, None),
    (T(2024, 1, 16), 5, "view", None, None, "view"),
    (None, 6, "click", None, None, "click"),
    (T(2024, 1, 15, 11), None, "view", None, None, None),
]


def _utc(t):
    return None if t is None else t.replace(tzinfo=dt.timezone.utc)


def _frame(spark, rows):
    data = [(_utc(t), u, "app", a, "cat", 1) for t, u, a, *_ in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def _brute_force(rows, as_of, kind, hours=3):
    ref = parse_as_of(as_of).replace(tzinfo=None)
    counts, actions = defaultdict(int), defaultdict(Counter)
    for t, u, a in rows:
        if u is None:
            continue
        if a is not None:
            actions[u][a] += 1
        if t is None:
            continue
        if kind == "cumulative":
            inside = t.replace(microsecond=0) <= ref.replace(microsecond=0) + dt.timedelta(hours=hours)
        else:
            inside = ref - dt.timedelta(hours=hours) <= t < ref
        counts[u] += inside
    out = Counter()
    for t, u, a in rows:
        top = None
        if u is not None and actions[u]:
            best = max(actions[u].values())
            top = min((x for x, n in actions[u].items() if n == best), key=lambda s: s.encode())
        out[(t, u, a, (counts[u] or None) if u is not None else None, top)] += 1
    return out


@pytest.mark.parametrize("value", [dt.datetime(2024, 1, 15, 12), "2024-01-15T12:00:00Z", "2024-01-15 07:00:00-05:00", 1705320000])
def test_as_of_forms(value):
    assert parse_as_of(value) == dt.datetime(2024, 1, 15, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("value", ["2024-01-15T12:00:00X", "soon", None, True, [1]])
def test_as_of_rejects_other_values(value):
    with pytest.raises((TypeError, ValueError)):
        parse_as_of(value)
