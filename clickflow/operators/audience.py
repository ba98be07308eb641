"""Who is active, and what leads people to buy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.times import MICROS_PER_DAY, floor_div, utc_date


def rolling_active_users(landed: DataFrame, days: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Distinct users of each UTC date, and of the 7 and 28 dates ending with it (or others, by ``days``).

    Only rows with a user and a time count. One row for each date from the
    first to the last that has any. A user enters a window on an active date
    and leaves it so many dates later, or on the next active date, when they
    enter it again; so users are counted by adding up entries and exits, and
    not once more for every date of a window.
    """
    seen = landed.where("user_id IS NOT NULL AND event_time IS NOT NULL")
    active = seen.select("user_id", F.unix_date(utc_date(F.col("event_time"))).alias("at")).distinct()
    until_next = F.lead("at").over(Window.partitionBy("user_id").orderBy("at")) - F.col("at")

    def step(at, *changes):
        return F.struct(at.alias("at"), *[change.alias(f"change_{n}") for n, change in zip(days, changes)])

    entry = step(F.col("at"), *[F.lit(1)] * len(days))
    exits = [step(F.col("at") + F.least(F.lit(n), "until_next"), *[F.lit(-int(n == m)) for m in days]) for n in days]
    steps = active.withColumn("until_next", until_next).select(F.inline(F.array(entry, *exits)))
    by_date = steps.groupBy("at").agg(
        F.max(F.col(f"change_{days[0]}") > 0).alias("entered"), *[F.sum(f"change_{n}").alias(f"change_{n}") for n in days]
    )
    # From here on there are only as many rows as dates, so they can be put in order by one task.
    in_time, all_dates = Window.orderBy("at"), Window.partitionBy(F.lit(0))
    counted = by_date.select(
        "at",
        (F.lead("at").over(in_time) - 1).alias("before_next"),
        F.max(F.when(F.col("entered"), F.col("at"))).over(all_dates).alias("last"),
        *[F.sum(f"change_{n}").over(in_time).alias(f"users_{n}") for n in days],
    )
    # What holds on a date holds until the next one on which anything changes.
    dates = F.transform(F.sequence("at", F.coalesce(F.least("before_next", "last"), "at")), F.date_from_unix_date)
    return counted.where("at <= last").select(F.explode(dates).alias("day"), *[f"users_{n}" for n in days])


def last_app_before(landed: DataFrame, action: str = "purchase") -> DataFrame:
    """Every row with ``action`` and the app that its user was in just before.

    ``last_app`` is the app of the user's latest earlier row that names one
    (the lowest of several at that time), and ``last_app_time`` the time of
    that row; both are NULL if there is none. Rows without a user or a time
    don't count. A user's history is searched by days, and each day is handed
    the last app of those before it, so no task puts all rows of a busy user
    in order.
    """
    wanted = F.coalesce(F.col("event_action") == action, F.lit(False))
    rows = landed.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & (wanted | F.col("app_name").isNotNull()))
    moments = rows.groupBy("user_id", F.unix_micros("event_time").alias("at")).agg(
        F.min("app_name").alias("app"), F.collect_list(F.when(wanted, F.struct("app_name"))).alias("found")
    )
    moments = moments.select(
        "user_id", "at", floor_div(F.col("at"), MICROS_PER_DAY).alias("day"), "found",
        F.when(F.col("app").isNotNull(), F.struct("at", "app")).alias("visit"),
    )
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("user_id", "day").agg(F.max("visit").alias("visit"))
    handed = F.max("visit").over(earlier.partitionBy("user_id").orderBy("day"))
    days = days.select(F.col("user_id").alias("of_user"), F.col("day").alias("of_day"), handed.alias("handed"))
    same_day = F.max("visit").over(earlier.partitionBy("user_id", "day").orderBy("at"))
    found = moments.withColumn("same_day", same_day).where(F.size("found") > 0)
    joined = found.join(days, (F.col("user_id") == F.col("of_user")) & (F.col("day") == F.col("of_day")))
    last = F.coalesce("same_day", "handed")
    return joined.select("at", "user_id", F.explode("found").alias("row"), last.alias("last")).select(
        F.timestamp_micros("at").alias("event_time"), "user_id", "row.app_name",
        F.col("last.app").alias("last_app"), F.timestamp_micros("last.at").alias("last_app_time"),
    )
