"""Bag comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

TABLES = ("landed_events", "event_messages", "tracking_requests")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, json_text: bool = False):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if json_text and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def normalise(rows, json_columns=()):
    out = []
    for row in rows:
        out.append(tuple(_norm(v, i in json_columns) for i, v in enumerate(row)))
    return Counter(out)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, con, sql: str, json_columns: tuple[int, ...] = ()):
    """(spark_only, duck_only) multisets; both empty when the bags agree."""
    got = normalise(spark_rows(spark_df), json_columns)
    want = normalise(con.execute(sql).fetchall(), json_columns)
    return got - want, want - got
