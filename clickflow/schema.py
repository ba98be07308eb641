"""The one place where the event data model is defined.

A tracking event is a flat record without an id, so every dataset built from it
is a bag: duplicates are real events and always count. Every column is nullable,
because a message that fails to decode still lands as a row.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six fields of an event, in the order the collector writes them.
EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType(), True),
        StructField("user_id", IntegerType(), True),
        StructField("app_name", StringType(), True),
        StructField("event_action", StringType(), True),
        StructField("event_category", StringType(), True),
        StructField("event_value", IntegerType(), True),
    ]
)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()

# The landed table: the event plus its UTC calendar date, the partition column.
LANDED_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField("event_date", DateType(), True)])

# The enriched snapshot: the event plus the two per-user metrics.
ENRICHED_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + [
        StructField("u_count", LongType(), True),
        StructField("u_mp_ea", StringType(), True),
    ]
)
ENRICHED_COLUMNS = ENRICHED_SCHEMA.fieldNames()

# A broker record as Spark's Kafka source yields it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# A raw HTTP request received by the collector.
REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("payload", StringType(), True),
    ]
)

# Required and optional request fields, with the kind of value each must hold.
# Kinds: "time" (date-time text or epoch number), "int" (32-bit integer), "str".
REQUEST_FIELDS = [
    ("event_time", "time", False),
    ("user_id", "int", True),
    ("app_name", "str", True),
    ("event_action", "str", False),
    ("event_category", "str", True),
    ("event_value", "int", False),
]

DEFAULT_TOPIC = "events"
