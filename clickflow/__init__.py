"""clickflow: clickstream event collection, landing and enrichment on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions with thin I/O at the
edges:

* ``functions``  column-level building blocks: JSON encode/decode, request
  contract checks, UTC time helpers.
* ``operators``  relational steps: per-user metrics, action rankings, the
  enrichment join, reports.
* ``sources``    reading and writing the landed table, the snapshot, requests,
  broker records and published messages (files or Kafka).
* ``streaming``  Structured Streaming jobs: landing, collecting, live per-user
  activity.
* ``plans``      end-to-end jobs over a folder of tables, one function per job.
"""

from clickflow.schema import (
    ENRICHED_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    LANDED_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
)

__all__ = [
    "ENRICHED_SCHEMA",
    "EVENT_COLUMNS",
    "EVENT_SCHEMA",
    "LANDED_SCHEMA",
    "MESSAGE_SCHEMA",
    "REQUEST_SCHEMA",
]
