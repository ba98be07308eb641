"""Jobs on how an audience develops and what leads to purchases, with the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import audience
from clickflow.plans import table
from clickflow.sources.tables import read_landed

ROLLING_ACTIVE_USERS_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS seen
    FROM landed_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY)) AS DATE) AS day FROM active
)
SELECT day,
    count(DISTINCT user_id) FILTER (seen = day),
    count(DISTINCT user_id) FILTER (seen > day - 7),
    count(DISTINCT user_id)
FROM days LEFT JOIN active ON seen <= day AND seen > day - 28
GROUP BY day
"""

PURCHASE_LAST_APP_SQL = """
WITH visits AS (
    SELECT user_id, event_time, min(app_name) AS app
    FROM landed_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND app_name IS NOT NULL
    GROUP BY user_id, event_time
)
SELECT p.event_time, p.user_id, p.app_name, v.app, v.event_time
FROM landed_events p ASOF LEFT JOIN visits v ON p.user_id = v.user_id AND p.event_time > v.event_time
WHERE p.event_action = 'purchase' AND p.user_id IS NOT NULL AND p.event_time IS NOT NULL
"""


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every date."""
    return audience.rolling_active_users(read_landed(spark, table(tables_dir, "landed_events")))


def purchase_last_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the app that its user was in just before."""
    return audience.last_app_before(read_landed(spark, table(tables_dir, "landed_events")))
