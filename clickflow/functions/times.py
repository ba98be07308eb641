"""UTC time helpers that do not depend on the session time zone.

Times are Spark ``TIMESTAMP`` values (instants, microsecond precision). Every
helper here works on epoch microseconds, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt
import numbers

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# Instants a calendar date can name: years 0001 to 9999, in epoch microseconds.
FIRST_MICROS = -62_135_596_800_000_000
LAST_MICROS = 253_402_300_799_999_999
# ISO-8601 date-time text: date, T or space, time with optional seconds and
# fraction, optional Z or numeric offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)\z"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def parse_as_of(value) -> dt.datetime:
    """Normalise a reference time to an aware UTC datetime.

    Accepts a ``datetime`` (naive means UTC), ISO-8601 text (without a zone it
    is UTC) or epoch seconds as a number. Anything else raises, instead of
    silently turning every metric into NULL.
    """
    if isinstance(value, bool):
        raise TypeError(f"as_of must be a datetime, ISO text or epoch seconds, not {value!r}")
    if isinstance(value, dt.datetime):
        parsed = value
    elif isinstance(value, str):
        text = value.strip()
        if text.endswith(("Z", "z")):
            text = text[:-1] + "+00:00"
        try:
            parsed = dt.datetime.fromisoformat(text)
        except ValueError as exc:
            raise ValueError(f"as_of is not ISO-8601 date-time text: {value!r}") from exc
    elif isinstance(value, numbers.Real):
        parsed = _EPOCH + dt.timedelta(seconds=float(value))
    else:
        raise TypeError(f"as_of must be a datetime, ISO text or epoch seconds, not {value!r}")
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def to_micros(value: dt.datetime) -> int:
    """Epoch microseconds of an aware datetime, exactly."""
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant(micros: int) -> Column:
    """A timestamp literal from epoch microseconds (folded to a constant)."""
    return F.timestamp_micros(F.lit(micros))


def utc_date_literal(micros: int) -> Column:
    """The UTC calendar date of an epoch-microsecond instant, as a DATE literal."""
    return F.lit((_EPOCH + dt.timedelta(microseconds=micros)).date())


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp column; NULL stays NULL."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def floor_div(numerator: Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT column by a positive constant."""
    return F.call_function("div", numerator - F.pmod(numerator, F.lit(divisor)), F.lit(divisor))


def usual_text_instant(text: Column) -> Column:
    """The instant named by ``YYYY-MM-DD HH:MM:SS`` text in UTC, with or without a fraction; other text is NULL."""
    usual = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z")
    return F.when(usual, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def iso_text_instant(text: Column) -> Column:
    """The instant named by ISO date-time text; zone-less text is UTC, other text NULL.

    Minutes-only times (``10:00``) get ``:00`` seconds first, since the cast
    needs them before a zone.
    """
    with_seconds = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(\z|Z|[+-])", "$1:00$2")
    zoned = F.when(with_seconds.rlike(_HAS_ZONE), with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def epoch_seconds_instant(seconds: Column) -> Column:
    """The instant ``seconds`` (a decimal) after the epoch, to the microsecond.

    NULL when it falls outside years 0001-9999; overflow never raises.
    """
    micros = F.try_multiply(seconds, F.lit(1_000_000)).try_cast("long")
    in_range = micros.between(F.lit(FIRST_MICROS), F.lit(LAST_MICROS))
    return F.when(in_range, F.timestamp_micros(micros))


def hours_from(ts: Column, as_of) -> Column:
    """Signed hours from ``as_of`` to ``ts``, on whole epoch seconds.

    Positive for times after ``as_of``. Fractions of a second are dropped on
    both sides before subtracting, and the difference is divided by 3600
    without rounding. NULL times give NULL.
    """
    ref = to_micros(parse_as_of(as_of)) // MICROS_PER_SECOND
    return (F.unix_seconds(ts) - F.lit(ref)) / F.lit(3600)
