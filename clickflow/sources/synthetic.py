"""Synthetic tracking events for load and invariant tests.

Each field is drawn independently and uniformly from a small domain, and
deterministically: the draw for row ``id``
and field ``f`` is the first 8 hex digits of ``md5('<seed>:<f>:<id>')``
modulo the domain size. The result is therefore the same for any number of
partitions, and ``spark.range`` spreads the work over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.times import parse_as_of, to_micros
from clickflow.schema import EVENT_COLUMNS

# Field domains of the demo load, in their usual order; None is NULL.
USER_IDS = [1, 2, 3, 4, 5, 6]
APP_NAMES = ["product_1", "product_2", "product_3"]
EVENT_ACTIONS = ["page_view", "button_click", "scroll", None]
EVENT_CATEGORIES = ["category_1", "category_2", "category_3"]
EVENT_VALUES = [37, 8, 5, 12, 54, None]


def _draw(seed: int, field: str, values: list, cast: str) -> F.Column:
    key = F.concat(F.lit(f"{seed}:{field}:"), F.col("id").cast("string"))
    index = F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(len(values)))
    options = F.array(*[F.lit(v).cast(cast) for v in values])
    return F.element_at(options, (index + 1).cast("int"))


def generate(spark: SparkSession, n: int, seed: int = 0, start="2026-02-02T00:00:00Z", step_micros: int = 1000) -> DataFrame:
    """``n`` events in the six event columns, one every ``step_micros`` from ``start``."""
    origin = to_micros(parse_as_of(start))
    rows = spark.range(n)
    return rows.select(
        F.timestamp_micros(F.lit(origin) + F.col("id") * F.lit(step_micros)).alias("event_time"),
        _draw(seed, "user_id", USER_IDS, "int").alias("user_id"),
        _draw(seed, "app_name", APP_NAMES, "string").alias("app_name"),
        _draw(seed, "event_action", EVENT_ACTIONS, "string").alias("event_action"),
        _draw(seed, "event_category", EVENT_CATEGORIES, "string").alias("event_category"),
        _draw(seed, "event_value", EVENT_VALUES, "int").alias("event_value"),
    ).select(*EVENT_COLUMNS)


__all__ = ["generate"]
