"""Generated events: deterministic draws and the enrichment's invariants."""

import datetime as dt
from clickflow.sources.synthetic import EVENT_ACTIONS, USER_IDS, generate


def test_draws_do_not_depend_on_partitioning(spark):
    one = generate(spark, 2000, seed=3).repartition(1)
    many = generate(spark, 2000, seed=3).repartition(7)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    values = {r.user_id for r in one.select("user_id").distinct().collect()}
    assert values == set(USER_IDS)
    assert {r.event_action for r in one.select("event_action").distinct().collect()} == set(EVENT_ACTIONS)
