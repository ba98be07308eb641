"""The event message format: encoding rows as JSON and decoding broker values.

A message is a UTF-8 JSON object with exactly the six event keys, explicit
nulls, and ``event_time`` as ``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC, the
fraction omitted when the microsecond is zero.

Decoding is Spark's ``from_json`` under the fixed event schema, which is
permissive: unknown keys are ignored, key names match exactly (case matters),
and a missing key or a wrongly typed value makes only that field NULL. Text
that is not one JSON object gives a row of NULLs. Time text must be ISO-8601
date and time; without a zone it is UTC, with ``Z`` or an offset it is
converted, and a JSON integer is epoch seconds. Other time values are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickflow.functions.times import epoch_seconds_instant, iso_text_instant, usual_text_instant
from clickflow.schema import EVENT_COLUMNS, EVENT_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"

# Writer options: every key present (explicit nulls), microsecond UTC time.
_ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

_DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def message_text(*fields: Column) -> Column:
    """JSON text of the six event fields (in :data:`EVENT_COLUMNS` order)."""
    cols = list(fields) if fields else [F.col(c) for c in EVENT_COLUMNS]
    text = F.to_json(F.struct(*cols), _ENCODE_OPTIONS)
    # event_time is always the first key; drop an all-zero fraction.
    return F.regexp_replace(text, r'^\{"event_time":"([^"]*)\.000000"', '{"event_time":"$1"')


def encode(df: DataFrame, column: str = "message") -> DataFrame:
    """Add the message text of each row's six event fields as ``column``."""
    return df.withColumn(column, message_text(*[F.col(c) for c in EVENT_COLUMNS]))


def _decode_schema() -> StructType:
    """The event fields as read: event_time keeps the text of whatever JSON value it holds."""
    fields = [StructField(f.name, StringType()) if f.name == "event_time" else f for f in EVENT_SCHEMA.fields]
    return StructType([*fields, StructField(CORRUPT_COLUMN, StringType())])


def _closes_once(text: Column) -> Column:
    """True when ``text`` starts an object and its only closing brace is its last character.

    Such text is a single object if it can be read at all: nothing can follow.
    """
    return F.startswith(F.ltrim(text), F.lit("{")) & (F.instr(text, "}") == F.length(text))


def _is_one_item(text: Column) -> Column:
    """The same for any object: read as the first of two array items, it leaves a mark of its own text as the second."""
    mark = F.xxhash64(text).cast("string")
    items = F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    alone = (F.json_array_length(items) == 2) & (F.get_json_object(items, "$[1]") == mark)
    return F.coalesce(text.rlike(r"^\s*\{") & alone, F.lit(False))


def is_one_object(text: Column, readable: Column) -> Column:
    """True when ``text`` is a single JSON object, with nothing before or after it.

    The JSON reader stops at the end of the first value, so what follows needs
    a look of its own. ``readable`` says that the reader took the first value
    without a fault; then most texts are settled by their braces alone, and
    only the others are read again.
    """
    return F.coalesce(readable & _closes_once(text), F.lit(False)) | _is_one_item(text)


def decode(df: DataFrame, value: str = "value", keep: tuple[str, ...] = (), keep_corrupt: bool = False) -> DataFrame:
    """Decode the message in column ``value`` into the six event columns.

    ``value`` may be binary (a broker record) or text. Columns named in
    ``keep`` are carried through in front of the event fields. One output row
    per input row, whatever the value holds.

    With ``keep_corrupt`` there is also ``_corrupt_record``: the whole text
    when it is not one JSON object or when a known key holds a value its field
    cannot take. A number in ``event_time`` is never corrupt.
    """
    text = F.col(value).cast("string")
    read = df.select(*keep, text.alias("_text")).withColumn("_read", F.from_json("_text", _decode_schema(), _DECODE_OPTIONS))
    whole = is_one_object(F.col("_text"), F.col(f"_read.{CORRUPT_COLUMN}").isNull())
    parsed = read.select(*keep, "_text", F.when(whole, F.col("_read")).alias("_event"))
    given = F.col("_event.event_time")
    # No number looks like a date, so only what isn't one is read again, for its JSON type.
    other = F.when(given.isNotNull(), F.from_json("_text", "event_time variant")["event_time"])
    kind = F.schema_of_variant(other)
    number = epoch_seconds_instant(F.try_variant_get(other, "$", "decimal(38,6)"))
    time = F.coalesce(usual_text_instant(given), iso_text_instant(given), F.when(kind == "BIGINT", number))
    staged = parsed.withColumn("_time", time)
    fields = [(F.col("_time") if c == "event_time" else F.col(f"_event.{c}")).alias(c) for c in EVENT_COLUMNS]
    if keep_corrupt:
        bad_time = F.col("_time").isNull() & ~(kind.isin("BIGINT", "DOUBLE", "VOID") | kind.startswith("DECIMAL"))
        not_an_object = F.col("_event").isNull() & (F.col("_text") != "")
        corrupt = F.when(bad_time | not_an_object, F.col("_text")).otherwise(F.col(f"_event.{CORRUPT_COLUMN}"))
        fields.append(corrupt.alias(CORRUPT_COLUMN))
    return staged.select(*keep, *fields)


def corrupt_messages(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Records whose value does not decode cleanly, with the value as text.

    NULL and empty values, ``{}``, missing or unknown keys and explicit nulls
    are clean; so is any JSON value in a string field.
    """
    decoded = decode(df, value=value, keep=keep, keep_corrupt=True)
    # Exploding drops the clean records after decoding them once; a filter would be pushed below and decode them twice.
    return decoded.select(*keep, F.explode(F.array_compact(F.array(CORRUPT_COLUMN))).alias("value"))
