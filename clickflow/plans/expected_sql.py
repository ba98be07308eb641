"""DuckDB SQL that states, independently of Spark, what each job returns.

Each constant is one query over the input tables registered as views under
their own names (``landed_events``, ``event_messages``,
``tracking_requests``). The tests run these in DuckDB and compare the results
with the Spark jobs as bags of rows. Shared pieces (message decoding, request
checks, enrichment) are fragments composed into the full queries.
"""

AS_OF = "TIMESTAMPTZ '2026-02-16 12:00:00+00'"
TRAILING_START = "TIMESTAMPTZ '2026-02-16 09:00:00+00'"

# Event time cut to whole seconds at most as_of cut to seconds plus 3 hours.
def _cumulative(as_of: str = AS_OF) -> str:
    return f"epoch_us(event_time) // 1000000 <= epoch_us({as_of}) // 1000000 + 10800"


TRAILING = f"event_time >= {TRAILING_START} AND event_time < {AS_OF}"

EVENT_COLS = "event_time, user_id, app_name, event_action, event_category, event_value"


def _enriched(source: str, counted: str) -> str:
    """Every row of ``source`` with u_count over ``counted`` rows and u_mp_ea."""
    return f"""
WITH ev AS (SELECT {EVENT_COLS} FROM {source}),
counts AS (
  SELECT user_id, count(*) AS u_count FROM ev
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND ({counted})
  GROUP BY user_id),
ac AS (
  SELECT user_id, event_action, count(*) AS n FROM ev
  WHERE user_id IS NOT NULL AND event_action IS NOT NULL GROUP BY user_id, event_action),
tops AS (
  SELECT user_id, event_action AS u_mp_ea FROM ac
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, event_action) = 1)
SELECT ev.event_time, ev.user_id, ev.app_name, ev.event_action, ev.event_category, ev.event_value,
       CAST(counts.u_count AS BIGINT) AS u_count, tops.u_mp_ea
FROM ev LEFT JOIN counts ON ev.user_id = counts.user_id LEFT JOIN tops ON ev.user_id = tops.user_id
"""


def enrich_events_sql(as_of: str = AS_OF) -> str:
    """The cumulative snapshot of landed_events for a DuckDB ``as_of`` literal."""
    return _enriched("landed_events", _cumulative(as_of))


ENRICH_EVENTS = enrich_events_sql()
ENRICH_EVENTS_TRAILING = _enriched("landed_events", TRAILING)

USER_COUNTS_CUMULATIVE = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS u_count FROM landed_events
WHERE event_time IS NOT NULL AND {_cumulative()} GROUP BY user_id
"""

USER_COUNTS_TRAILING = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS u_count FROM landed_events
WHERE {TRAILING} GROUP BY user_id
"""

HOUR_OFFSETS = f"""
SELECT event_time, user_id,
       (floor(epoch_us(event_time) / 1000000.0) - epoch_us({AS_OF}) // 1000000) / 3600.0 AS hours_from_as_of
FROM landed_events
"""

HORIZON_FILTER = f"""
SELECT * FROM landed_events WHERE event_time IS NOT NULL AND {_cumulative()}
"""

ACTION_COUNTS = """
SELECT user_id, event_action, CAST(count(event_action) AS BIGINT) AS event_count
FROM landed_events GROUP BY user_id, event_action
"""

ACTION_RANKS = f"""
SELECT user_id, event_action, event_count,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_count DESC, event_action ASC NULLS LAST) AS INTEGER) AS rank
FROM ({ACTION_COUNTS})
"""

TOP_K_ACTIONS = f"""
SELECT user_id, rank, event_action, event_count FROM ({ACTION_RANKS}) WHERE rank <= 3
"""

MOST_POPULAR_ACTION = f"""
WITH users AS (SELECT DISTINCT user_id FROM landed_events),
tops AS (SELECT user_id, event_action FROM ({ACTION_RANKS}) WHERE rank = 1 AND event_action IS NOT NULL)
SELECT users.user_id, tops.event_action AS u_mp_ea
FROM users LEFT JOIN tops ON users.user_id IS NOT DISTINCT FROM tops.user_id
"""

USER_METRICS = f"""
WITH ev AS (SELECT * FROM landed_events WHERE user_id IS NOT NULL),
m AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS events,
         CAST(nullif(count(*) FILTER (WHERE event_time IS NOT NULL AND {_cumulative()}), 0) AS BIGINT) AS u_count,
         CAST(nullif(count(*) FILTER (WHERE {TRAILING}), 0) AS BIGINT) AS u_count_trailing
  FROM ev GROUP BY user_id),
ac AS (SELECT user_id, event_action, count(*) AS n FROM ev WHERE event_action IS NOT NULL GROUP BY ALL),
tops AS (SELECT user_id, event_action FROM ac
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, event_action) = 1)
SELECT m.user_id, m.events, m.u_count, m.u_count_trailing, tops.event_action AS u_mp_ea
FROM m LEFT JOIN tops USING (user_id)
"""

TOP_ACTION_TIES = """
WITH ac AS (
  SELECT user_id, event_action, count(*) AS n FROM landed_events
  WHERE user_id IS NOT NULL AND event_action IS NOT NULL GROUP BY ALL),
best AS (SELECT user_id, max(n) AS top_count FROM ac GROUP BY user_id),
tied AS (
  SELECT ac.user_id, CAST(best.top_count AS BIGINT) AS top_count,
         list(ac.event_action ORDER BY ac.event_action) AS tied_actions
  FROM ac JOIN best ON ac.user_id = best.user_id AND ac.n = best.top_count
  GROUP BY ac.user_id, best.top_count)
SELECT user_id, top_count, tied_actions, tied_actions[1] AS chosen FROM tied WHERE len(tied_actions) >= 2
"""

TRAILING_COUNTS_BY_RUN = """
SELECT make_timestamptz((epoch_us(event_time) // 10800000000 + 1) * 10800000000) AS run_time,
       user_id, CAST(count(*) AS BIGINT) AS events
FROM landed_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
"""

LANDED_DATE_COUNTS = """
SELECT event_date, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM landed_events GROUP BY event_date
"""

SCAN_LANDED = """
SELECT * FROM landed_events WHERE event_date BETWEEN DATE '2026-02-10' AND DATE '2026-02-12'
"""

AUDIT_SNAPSHOT = """
SELECT c.position, c.column_name, c.data_type, true AS nullable, n.row_count
FROM (VALUES (1, 'event_time', 'timestamp'), (2, 'user_id', 'int'), (3, 'app_name', 'string'),
             (4, 'event_action', 'string'), (5, 'event_category', 'string'), (6, 'event_value', 'int'),
             (7, 'u_count', 'bigint'), (8, 'u_mp_ea', 'string')) AS c(position, column_name, data_type),
     (SELECT CAST(count(*) AS BIGINT) AS row_count FROM landed_events) AS n
"""

SNAPSHOT_PREVIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time NULLS FIRST, user_id NULLS FIRST, app_name NULLS FIRST,
       event_action NULLS FIRST, event_category NULLS FIRST, event_value NULLS FIRST, u_count NULLS FIRST,
       u_mp_ea NULLS FIRST) AS INTEGER) AS position, *
FROM (
  SELECT * FROM ({ENRICH_EVENTS}) AS s
  ORDER BY event_time NULLS FIRST, user_id NULLS FIRST, app_name NULLS FIRST, event_action NULLS FIRST,
           event_category NULLS FIRST, event_value NULLS FIRST, u_count NULLS FIRST, u_mp_ea NULLS FIRST
  LIMIT 50)
"""


def _message(time_col: str) -> str:
    """The event message of the row, as DuckDB JSON text."""
    text = f"strftime({time_col} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
    return (
        f"CAST(json_object('event_time', CASE WHEN epoch_us({time_col}) % 1000000 = 0 "
        f"THEN strftime({time_col} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ELSE {text} END, "
        "'user_id', user_id, 'app_name', app_name, 'event_action', event_action, "
        "'event_category', event_category, 'event_value', event_value) AS VARCHAR)"
    )


ENCODE_EVENTS = f"SELECT {EVENT_COLS}, {_message('event_time')} AS message FROM landed_events"

# Messages decoded under the fixed event schema. ``j`` is the value text when
# it is one JSON object, else NULL (so every field is NULL).
_ZONE = r"'(Z|[+-]\d{2}(:?\d{2})?)$'"
_INT32 = "BETWEEN -2147483648 AND 2147483647"


def _text_instant(s: str) -> str:
    return (
        f"CASE WHEN regexp_matches({s}, {_ZONE}) THEN TRY_CAST({s} AS TIMESTAMPTZ) "
        f"ELSE TRY_CAST({s} AS TIMESTAMP) AT TIME ZONE 'UTC' END"
    )


# ISO date-time text, with or without seconds, fraction and zone.
_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$'"


def _message_instant(s: str) -> str:
    return f"CASE WHEN regexp_matches({s}, {_ISO}) THEN {_text_instant(s)} END"


def _epoch(j: str) -> str:
    """Epoch seconds of an integer event_time, NULL outside years 0001-9999."""
    n = f"TRY_CAST(json_extract({j}, '$.event_time') AS BIGINT)"
    return f"CASE WHEN {n} BETWEEN -62135596800 AND 253402300799 THEN to_timestamp({n}) END"


def _decoded(source: str, keep: str) -> str:
    def str_field(k: str) -> str:
        return (
            f"CASE WHEN json_type(j, '$.{k}') = 'VARCHAR' THEN json_extract_string(j, '$.{k}') "
            f"WHEN json_type(j, '$.{k}') <> 'NULL' THEN CAST(json_extract(j, '$.{k}') AS VARCHAR) END AS {k}"
        )

    def int_field(k: str) -> str:
        v = f"TRY_CAST(json_extract(j, '$.{k}') AS BIGINT)"
        return (
            f"CASE WHEN json_type(j, '$.{k}') IN ('UBIGINT', 'BIGINT') AND {v} {_INT32} "
            f"THEN CAST({v} AS INTEGER) END AS {k}"
        )

    time = (
        "CASE json_type(j, '$.event_time') "
        f"WHEN 'VARCHAR' THEN {_message_instant(chr(39).join(['json_extract_string(j, ', '$.event_time', ')']))} "
        f"WHEN 'UBIGINT' THEN {_epoch('j')} WHEN 'BIGINT' THEN {_epoch('j')} END AS event_time"
    )
    return f"""
SELECT {keep}, {time}, {int_field('user_id')}, {str_field('app_name')}, {str_field('event_action')},
       {str_field('event_category')}, {int_field('event_value')}
FROM (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                 AND (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT' THEN txt END AS j
  FROM (SELECT *, decode(value) AS txt FROM {source}))
"""


DECODE_MESSAGES = _decoded("event_messages", "partition, \"offset\"")

_DECODED_WITH_DATE = f"""
SELECT {EVENT_COLS}, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM ({_decoded("event_messages", "partition")})
"""

LAND_EVENTS = _DECODED_WITH_DATE

LAND_TO_SNAPSHOT = _enriched(f"({_DECODED_WITH_DATE})", _cumulative())

LATE_EVENT_COUNTS = f"""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)
                                   > CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS late,
       CAST(floor(max(epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM ({_decoded("event_messages", '"timestamp"')})
WHERE event_time IS NOT NULL
GROUP BY 1
"""

_FLAG_BAD_INT = (
    "(json_type(j, '$.{k}') NOT IN ('NULL', 'UBIGINT', 'BIGINT') "
    "OR (json_type(j, '$.{k}') IN ('UBIGINT', 'BIGINT') "
    "AND coalesce(TRY_CAST(json_extract(j, '$.{k}') AS BIGINT) " + _INT32 + ", false) = false))"
)

FLAG_CORRUPT_MESSAGES = f"""
SELECT partition, "offset", txt AS value
FROM (
  SELECT *, CASE WHEN json_valid(txt) AND (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT'
                 THEN txt END AS j
  FROM (SELECT *, decode(value) AS txt FROM event_messages))
WHERE txt IS NOT NULL AND txt <> '' AND (
  j IS NULL
  OR json_type(j, '$.event_time') IN ('BOOLEAN', 'ARRAY', 'OBJECT')
  OR (json_type(j, '$.event_time') = 'VARCHAR'
      AND {_message_instant("json_extract_string(j, '$.event_time')")} IS NULL)
  OR {_FLAG_BAD_INT.format(k='user_id')}
  OR {_FLAG_BAD_INT.format(k='event_value')})
"""

ENCODE_DECODE_ROUNDTRIP = f"SELECT {EVENT_COLS} FROM landed_events"

# Requests checked against the collector's contract.
_SCALARS = "('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'HUGEINT')"


def _req_int(k: str) -> str:
    s = f"json_extract_string(p, '$.{k}')"
    v = f"TRY_CAST(json_extract(p, '$.{k}') AS BIGINT)"
    return (
        f"CASE WHEN json_type(p, '$.{k}') IN ('UBIGINT', 'BIGINT') AND {v} {_INT32} THEN CAST({v} AS INTEGER) "
        f"WHEN json_type(p, '$.{k}') = 'VARCHAR' AND regexp_full_match({s}, '-?[0-9]+') "
        f"AND TRY_CAST({s} AS BIGINT) {_INT32} THEN CAST({s} AS INTEGER) END"
    )


def _req_str(k: str) -> str:
    return (
        f"CASE WHEN json_type(p, '$.{k}') = 'VARCHAR' THEN json_extract_string(p, '$.{k}') "
        f"WHEN json_type(p, '$.{k}') IN {_SCALARS} THEN CAST(json_extract(p, '$.{k}') AS VARCHAR) END"
    )


_REQ_TIME_TEXT = (
    r"regexp_replace(json_extract_string(p, '$.event_time'), "
    r"'^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})($|Z|[+-])', '\1:00\2')"
)
_REQ_TIME = (
    "CASE WHEN json_type(p, '$.event_time') = 'VARCHAR' AND regexp_matches("
    + _REQ_TIME_TEXT + ", " + _ISO + ") THEN "
    + _text_instant(_REQ_TIME_TEXT)
    + " WHEN json_type(p, '$.event_time') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN "
    "CASE WHEN TRY_CAST(json_extract(p, '$.event_time') AS DOUBLE) * 1000000 "
    "BETWEEN -62135596800000000 AND 253402300799999999 THEN "
    "make_timestamptz(CAST(round(TRY_CAST(json_extract(p, '$.event_time') AS DOUBLE) * 1000000) AS BIGINT)) END END"
)
_REQ_TIME_NUMBER = "json_type(p, '$.event_time') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def _present(k: str) -> str:
    return f"coalesce(json_type(p, '$.{k}'), 'NULL') <> 'NULL'"


_CHECKED = f"""
SELECT request_id, received_at, p,
  CASE WHEN p IS NULL THEN ['malformed_json'] ELSE list_filter([
    CASE WHEN {_present('event_time')} AND NOT {_REQ_TIME_NUMBER} AND ({_REQ_TIME}) IS NULL
         THEN 'invalid:event_time' END,
    CASE WHEN NOT {_present('user_id')} THEN 'missing:user_id'
         WHEN ({_req_int('user_id')}) IS NULL THEN 'invalid:user_id' END,
    CASE WHEN NOT {_present('app_name')} THEN 'missing:app_name'
         WHEN ({_req_str('app_name')}) IS NULL THEN 'invalid:app_name' END,
    CASE WHEN {_present('event_action')} AND ({_req_str('event_action')}) IS NULL THEN 'invalid:event_action' END,
    CASE WHEN NOT {_present('event_category')} THEN 'missing:event_category'
         WHEN ({_req_str('event_category')}) IS NULL THEN 'invalid:event_category' END,
    CASE WHEN {_present('event_value')} AND ({_req_int('event_value')}) IS NULL THEN 'invalid:event_value' END
  ], lambda x: x IS NOT NULL) END AS errors,
  {_REQ_TIME} AS client_time,
  {_req_int('user_id')} AS user_id, {_req_str('app_name')} AS app_name, {_req_str('event_action')} AS event_action,
  {_req_str('event_category')} AS event_category, {_req_int('event_value')} AS event_value
FROM (
  SELECT request_id, received_at,
         CASE WHEN payload IS NOT NULL AND json_valid(payload)
              AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT' THEN payload END AS p
  FROM tracking_requests)
"""

VALIDATE_REQUESTS = f"SELECT request_id, len(errors) = 0 AS accepted, errors FROM ({_CHECKED})"

REJECTION_SUMMARY = f"""
SELECT received_date, code, CAST(count(*) AS BIGINT) AS requests
FROM (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, unnest(list_distinct(errors)) AS code
      FROM ({_CHECKED}) WHERE len(errors) > 0)
GROUP BY ALL
"""

STAMP_EVENTS = f"""
SELECT request_id, client_time, received_at AS event_time FROM ({_CHECKED}) WHERE len(errors) = 0
"""

_ACCEPTED = f"""
SELECT request_id, received_at AS event_time, user_id, app_name, event_action, event_category, event_value
FROM ({_CHECKED}) WHERE len(errors) = 0
"""

COLLECT_EVENTS = f"SELECT *, {_message('event_time')} AS message FROM ({_ACCEPTED})"

COLLECT_TO_SNAPSHOT = _enriched(f"({_ACCEPTED})", _cumulative())

USER_ACTIVITY_STREAM = """
WITH ev AS (SELECT * FROM landed_events WHERE user_id IS NOT NULL),
m AS (SELECT user_id, CAST(count(*) AS BIGINT) AS events, CAST(count(event_action) AS BIGINT) AS actions,
             max(event_time) AS last_event_time FROM ev GROUP BY user_id),
ac AS (SELECT user_id, event_action, count(*) AS n FROM ev WHERE event_action IS NOT NULL GROUP BY ALL),
tops AS (SELECT user_id, event_action FROM ac
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, event_action) = 1)
SELECT m.user_id, m.events, m.actions, tops.event_action AS top_action, m.last_event_time
FROM m LEFT JOIN tops USING (user_id)
"""

USER_SESSIONS = """
WITH t AS (SELECT user_id, epoch_us(event_time) AS us FROM landed_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, coalesce(us - lag(us) OVER (PARTITION BY user_id ORDER BY us) > 1800000000, true) AS starts FROM t),
s AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY us RANGE UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, make_timestamptz(min(us)) AS session_start, make_timestamptz(max(us)) AS session_end,
       CAST((max(us) - min(us)) // 1000000 AS BIGINT) AS length_seconds, CAST(count(*) AS BIGINT) AS events
FROM s GROUP BY user_id, session
"""

APP_CATEGORY_DAILY = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, app_name, event_category,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM landed_events GROUP BY ALL
"""

ACTION_FUNNEL = """
WITH t AS (SELECT DISTINCT user_id, event_time, event_action FROM landed_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_action IN ('page_open', 'add_to_cart', 'purchase')),
a AS (SELECT user_id, event_time AS first FROM t WHERE event_action = 'page_open'),
b AS (SELECT a.user_id, t.event_time AS reached, max(first) AS first FROM a JOIN t USING (user_id)
      WHERE event_action = 'add_to_cart' AND t.event_time > first GROUP BY ALL),
c AS (SELECT b.user_id, t.event_time AS reached, max(first) AS first FROM b JOIN t USING (user_id)
      WHERE event_action = 'purchase' AND t.event_time > reached GROUP BY ALL)
SELECT 1 AS step, 'page_open' AS event_action, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM a
UNION ALL SELECT 2, 'add_to_cart', count(DISTINCT user_id) FROM b WHERE epoch_us(reached) - epoch_us(first) <= 604800000000
UNION ALL SELECT 3, 'purchase', count(DISTINCT user_id) FROM c WHERE epoch_us(reached) - epoch_us(first) <= 604800000000
"""

USER_RETENTION = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM landed_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_date FROM d GROUP BY user_id)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_later, CAST(count(*) AS BIGINT) AS users
FROM d JOIN f USING (user_id) GROUP BY ALL
"""

DEDUPLICATE_LANDED = """
WITH e AS (SELECT event_time, user_id, app_name, event_action, event_category, event_value FROM landed_events)
SELECT DISTINCT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM e WHERE event_time IS NOT NULL
UNION ALL SELECT *, NULL FROM e WHERE event_time IS NULL
"""

# Result names of the jobs and the SQL stating each one.
BY_JOB = {
    "enrich_events": ENRICH_EVENTS,
    "enrich_events_trailing": ENRICH_EVENTS_TRAILING,
    "user_counts_cumulative": USER_COUNTS_CUMULATIVE,
    "user_counts_trailing": USER_COUNTS_TRAILING,
    "hour_offsets": HOUR_OFFSETS,
    "horizon_filter": HORIZON_FILTER,
    "action_counts": ACTION_COUNTS,
    "action_ranks": ACTION_RANKS,
    "top_k_actions": TOP_K_ACTIONS,
    "most_popular_action": MOST_POPULAR_ACTION,
    "user_metrics": USER_METRICS,
    "top_action_ties": TOP_ACTION_TIES,
    "trailing_counts_by_run": TRAILING_COUNTS_BY_RUN,
    "landed_date_counts": LANDED_DATE_COUNTS,
    "scan_landed": SCAN_LANDED,
    "user_sessions": USER_SESSIONS,
    "app_category_daily": APP_CATEGORY_DAILY,
    "action_funnel": ACTION_FUNNEL,
    "user_retention": USER_RETENTION,
    "deduplicate_landed": DEDUPLICATE_LANDED,
    "audit_snapshot": AUDIT_SNAPSHOT,
    "snapshot_preview": SNAPSHOT_PREVIEW,
    "encode_events": ENCODE_EVENTS,
    "decode_messages": DECODE_MESSAGES,
    "flag_corrupt_messages": FLAG_CORRUPT_MESSAGES,
    "encode_decode_roundtrip": ENCODE_DECODE_ROUNDTRIP,
    "late_event_counts": LATE_EVENT_COUNTS,
    "land_events": LAND_EVENTS,
    "land_to_snapshot": LAND_TO_SNAPSHOT,
    "validate_requests": VALIDATE_REQUESTS,
    "rejection_summary": REJECTION_SUMMARY,
    "stamp_events": STAMP_EVENTS,
    "collect_events": COLLECT_EVENTS,
    "collect_to_snapshot": COLLECT_TO_SNAPSHOT,
    "user_activity_stream": USER_ACTIVITY_STREAM,
}
