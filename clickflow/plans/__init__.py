"""End-to-end jobs over a folder of tables.

Every function here takes a ``SparkSession`` and the folder that holds the
input tables as ``<name>.parquet`` (``landed_events``, ``event_messages``,
``tracking_requests``), runs one job and returns its result as a DataFrame.
Jobs that write put their outputs in a fresh folder under the session's
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

DEFAULT_AS_OF = "2026-02-16T12:00:00Z"
DEFAULT_HOURS = 3


def table(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_table(tables_dir: str, name: str) -> str:
    """The same path as a pattern, which a stream can read whether the table is one file or a folder of them."""
    return table(tables_dir, f"[{name[0]}]{name[1:]}")
