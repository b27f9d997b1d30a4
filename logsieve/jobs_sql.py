"""Reference SQL (DuckDB dialect) for the jobs in ``logsieve.jobs``.

Each constant states, independently of the Spark code, what one job returns
when the tables ``app_logs``, ``app_logs_modified``, ``log_files`` and
``session_logs`` are registered as views under those names and the reference instant is
2025-01-01 00:00:00 UTC. The test suite runs them in DuckDB and compares
results row for row with the Spark jobs.
"""

from __future__ import annotations

# Valid event time: exact shape (ASCII digits, T and Z in either case) and a
# real calendar date and time.
_TIME_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}[Zz]"
_PARSE = (
    f"CASE WHEN regexp_full_match(timestamp, '{_TIME_SHAPE}') "
    "THEN try_strptime(upper(timestamp), '%Y-%m-%dT%H:%M:%SZ') END"
)
_AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"
_COLS = "log_id, timestamp, user_id, action, status, ip_address, region, version"
_RULES = (
    "null_user_id",
    "null_status",
    "invalid_status",
    "invalid_timestamp",
    "missing_ip",
    "invalid_region",
    "duplicate_log_id",
    "empty_action",
    "invalid_version",
    "future_timestamp",
)


def _flags(src: str, name: str = "flags") -> str:
    """CTEs giving every row of ``src`` with its parsed time ``ts`` and one flag per rule."""
    return f"""
{name}_dup AS (
  SELECT log_id FROM {src} WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1
),
{name} AS (
  SELECT p.*,
    p.user_id IS NULL AS null_user_id,
    p.status IS NULL AS null_status,
    coalesce(p.status NOT IN ('success', 'failed'), false) AS invalid_status,
    p.ts IS NULL AS invalid_timestamp,
    coalesce(trim(p.ip_address, ' '), '') = '' AS missing_ip,
    coalesce(p.region NOT IN ('IN', 'US', 'EU', 'AU'), false) AS invalid_region,
    coalesce(p.log_id IN (SELECT log_id FROM {name}_dup), false) AS duplicate_log_id,
    coalesce(trim(p.action, ' '), '') = '' AS empty_action,
    coalesce(NOT regexp_full_match(p.version, 'v[0-9]+\\.[0-9]+\\n?'), false) AS invalid_version,
    coalesce(p.ts > {_AS_OF}, false) AS future_timestamp
  FROM (SELECT *, {_PARSE} AS ts FROM {src}) p
)"""


_ANY_FAILED = " OR ".join(_RULES)


def _clean(src: str, name: str, more: str = "") -> str:
    return f"""{_flags(src, name + '_flags')},
{name} AS (
  SELECT DISTINCT log_id, ts AS timestamp, user_id, action, status, ip_address, region, version{more}
  FROM {name}_flags WHERE NOT ({_ANY_FAILED})
)"""


_WITH_FLAGS = "WITH " + _flags("app_logs")
_WITH_CLEAN = "WITH " + _clean("app_logs", "clean")
_WITH_BOTH = "WITH " + _clean("app_logs", "raw") + ",\n" + _clean("app_logs_modified", "modified")

CLEAN_RECORDS = f"{_WITH_CLEAN}\nSELECT * FROM clean"

CLEAN_MODIFIED_RECORDS = "WITH " + _clean("app_logs_modified", "clean") + "\nSELECT * FROM clean"

RULE_FAILURES = {
    rule: f"{_WITH_FLAGS}\nSELECT {_COLS} FROM flags WHERE {rule}" for rule in _RULES
}

BAD_RECORDS = (
    f"{_WITH_FLAGS}\n"
    + "\nUNION ALL\n".join(f"SELECT {_COLS}, '{r}' AS rule FROM flags WHERE {r}" for r in _RULES)
)

DQ_ANNOTATE = (
    f"{_WITH_FLAGS}\nSELECT {_COLS}, list_filter(["
    + ", ".join(f"CASE WHEN {r} THEN '{r}' END" for r in _RULES)
    + "], lambda x: x IS NOT NULL) AS violations FROM flags"
)

FILL_DEFAULTS = """
SELECT log_id, timestamp, coalesce(user_id, 'UNKNOWN_USER') AS user_id,
  coalesce(action, 'unknown') AS action, coalesce(status, 'unknown') AS status,
  coalesce(ip_address, '0.0.0.0') AS ip_address, coalesce(region, 'UNKNOWN') AS region,
  coalesce(version, 'v0.0') AS version
FROM app_logs"""

DIRTY_LOGS_LOAD = (
    f"WITH bad AS ({BAD_RECORDS})\n"
    "SELECT log_id, timestamp, coalesce(user_id, 'UNKNOWN_USER') AS user_id,\n"
    "  coalesce(action, 'unknown') AS action, coalesce(status, 'unknown') AS status,\n"
    "  coalesce(ip_address, '0.0.0.0') AS ip_address, coalesce(region, 'UNKNOWN') AS region,\n"
    "  coalesce(version, 'v0.0') AS version\nFROM bad"
)

DROP_NULL_USER_ID = f"""
SELECT log_id, {_PARSE} AS timestamp, user_id, action, status, ip_address, region, version
FROM app_logs WHERE user_id IS NOT NULL"""

PARSE_TIMESTAMP = f"""
SELECT log_id, {_PARSE} AS timestamp, user_id, action, status, ip_address, region, version
FROM app_logs"""

DQ_RUN_COUNTS = f"""{_WITH_FLAGS},
{_clean('app_logs', 'clean')[1:]}
SELECT count(*) AS raw_count, count(user_id) AS with_user_count,
  CAST(sum({' + '.join(f'CAST({r} AS BIGINT)' for r in _RULES)}) AS BIGINT) AS bad_count,
  CAST(sum({' + '.join(f'CAST({r} AS BIGINT)' for r in _RULES)}) AS BIGINT) AS filled_bad_count,
  (SELECT count(*) FROM clean) AS clean_count
FROM flags"""

DQ_RULE_COUNTS = (
    f"{_WITH_FLAGS}\n"
    + "\nUNION ALL\n".join(f"SELECT '{r}' AS rule, count_if({r}) AS failed_rows FROM flags" for r in _RULES)
)

DQ_DAILY_RULE_COUNTS = (
    f"{_WITH_FLAGS},\nbad AS (\n"
    + "\nUNION ALL\n".join(f"  SELECT CAST(ts AS DATE) AS day, '{r}' AS rule FROM flags WHERE {r}" for r in _RULES)
    + "\n)\nSELECT day, rule, count(*) AS failed_rows FROM bad GROUP BY day, rule"
)

DQ_DUPLICATE_GROUPS = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM app_logs WHERE log_id IS NOT NULL)
SELECT a.log_id, a.copies, b.distinct_rows FROM
  (SELECT log_id, count(*) AS copies FROM app_logs WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1) a
  JOIN (SELECT log_id, count(*) AS distinct_rows FROM d GROUP BY log_id) b USING (log_id)"""

FILTER_REGION_STATUS = f"{_WITH_CLEAN}\nSELECT * FROM clean WHERE region = 'IN' AND status = 'success'"

COUNT_BY_ACTION = f"{_WITH_CLEAN}\nSELECT action, count(*) AS count FROM clean GROUP BY action ORDER BY count DESC, action"

DAILY_ACTION_SUMMARY = (
    f"{_WITH_CLEAN}\nSELECT CAST(timestamp AS DATE) AS date, action, count(*) AS action_count "
    "FROM clean GROUP BY ALL ORDER BY date, action"
)

TOP_ACTIVE_USERS = (
    f"{_WITH_CLEAN}\nSELECT user_id, count(*) AS activity_count FROM clean "
    "GROUP BY user_id ORDER BY activity_count DESC, user_id"
)

TOP_K_USERS = f"""{_WITH_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY activity_count DESC, user_id) AS INTEGER) AS rank, user_id, activity_count
FROM (SELECT user_id, count(*) AS activity_count FROM clean GROUP BY user_id)
QUALIFY rank <= 10"""

VERSION_USAGE_STATS = (
    f"{_WITH_CLEAN}\nSELECT version, count(*) AS count FROM clean GROUP BY version "
    "ORDER BY count DESC, version NULLS LAST"
)

REGION_STATUS_PIVOT = (
    f"{_WITH_CLEAN}\nSELECT region, count_if(status = 'failed') AS failed, "
    "count_if(status = 'success') AS success FROM clean GROUP BY region"
)

REGION_FAILURE_RATE = (
    f"{_WITH_CLEAN}\nSELECT region, count(*) AS total, count_if(status = 'failed') AS failed, "
    "count_if(status = 'failed') / count(*) AS failure_rate FROM clean GROUP BY region"
)

HOURLY_ACTIVITY = (
    f"{_WITH_CLEAN}\nSELECT date_trunc('hour', timestamp) AS hour, region, count(*) AS events "
    "FROM clean GROUP BY ALL"
)

USER_DAILY_ACTIVITY = (
    f"{_WITH_CLEAN}\nSELECT user_id, CAST(timestamp AS DATE) AS date, count(*) AS events, "
    "count_if(status = 'failed') AS failed FROM clean GROUP BY ALL"
)

LOG_SUMMARY = f"{_WITH_CLEAN}\nSELECT count(*) AS total_logs, count_if(status = 'failed') AS failed_logs FROM clean"

REPORT_SUITE = f"""{_WITH_CLEAN}
SELECT 'filter_in_success' AS report, NULL AS group1, NULL AS group2,
  count_if(region = 'IN' AND status = 'success') AS count FROM clean
UNION ALL SELECT 'count_by_action', action, NULL, count(*) FROM clean GROUP BY action
UNION ALL SELECT 'daily_action_summary', strftime(CAST(timestamp AS DATE), '%Y-%m-%d'), action, count(*)
  FROM clean GROUP BY 2, 3
UNION ALL SELECT 'top_active_users', user_id, NULL, count(*) FROM clean GROUP BY user_id
UNION ALL SELECT 'version_usage', version, NULL, count(*) FROM clean GROUP BY version
UNION ALL SELECT 'region_status', region, status, count(*) FROM clean GROUP BY region, status"""

APPROX_HEAVY_USERS = f"""{_WITH_CLEAN}
SELECT user_id, count(*) AS est_count FROM clean GROUP BY user_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean)"""

SHARED_IP_USER_GROUPS = f"""WITH RECURSIVE {_clean('app_logs', 'clean')[1:]},
pairs AS (SELECT DISTINCT user_id, ip_address FROM clean),
edges AS (SELECT DISTINCT a.user_id AS src, b.user_id AS dst FROM pairs a JOIN pairs b USING (ip_address)),
reach(node, other) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
grp AS (SELECT node AS user_id, min(other) AS group_id FROM reach GROUP BY node)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp"""

_STAMP_MOD = "SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS event_time, '{flag}' AS cdc_flag FROM modified"
_STAMP_RAW = "SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS event_time, '{flag}' AS cdc_flag FROM raw"


def _upsert(target: str, source: str) -> str:
    """Source rows win on a matching non-NULL key; unmatched rows of both sides stay."""
    return f"""{_WITH_BOTH},
t AS ({target}),
s AS ({source})
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE log_id IS NULL OR log_id NOT IN (SELECT log_id FROM s WHERE log_id IS NOT NULL)"""


MERGE_UPSERT = _upsert(_STAMP_MOD.format(flag="inserted"), _STAMP_RAW.format(flag="updated"))
MERGE_NEWER_WINS = _upsert(_STAMP_RAW.format(flag="inserted"), _STAMP_MOD.format(flag="updated"))

CDC_STAMP = (
    f"{_WITH_CLEAN}\nSELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS event_time, 'updated' AS cdc_flag FROM clean"
)

_DIFFERS = " OR ".join(
    f"r.{c} IS DISTINCT FROM m.{c}"
    for c in ("timestamp", "user_id", "action", "status", "ip_address", "region", "version")
)

MERGE_COUNTS = f"""{_WITH_BOTH},
j AS (SELECT r.*, m.log_id AS m_id FROM raw r JOIN modified m ON r.log_id = m.log_id WHERE {_DIFFERS}),
jv AS (SELECT r.log_id FROM raw r JOIN modified m ON r.log_id = m.log_id WHERE r.version IS DISTINCT FROM m.version)
SELECT
  (SELECT count(*) FROM raw r JOIN modified m ON r.log_id = m.log_id) AS matched,
  (SELECT count(*) FROM j) AS matched_changed,
  (SELECT count(*) FROM jv) AS version_changed,
  (SELECT count(*) FROM raw WHERE log_id IS NOT NULL AND log_id NOT IN (SELECT log_id FROM modified WHERE log_id IS NOT NULL)) AS raw_only,
  (SELECT count(*) FROM modified WHERE log_id IS NOT NULL AND log_id NOT IN (SELECT log_id FROM raw WHERE log_id IS NOT NULL)) AS modified_only,
  (SELECT count(*) FROM raw WHERE log_id IS NULL) AS null_key_raw,
  (SELECT count(*) FROM modified WHERE log_id IS NULL) AS null_key_modified"""

SNAPSHOT_DIFF = f"""{_WITH_BOTH}
SELECT coalesce(r.log_id, m.log_id) AS log_id,
  CASE WHEN r.log_id IS NULL THEN 'added' WHEN m.log_id IS NULL THEN 'removed'
       WHEN {_DIFFERS} THEN 'changed' ELSE 'unchanged' END AS change
FROM (SELECT * FROM raw WHERE log_id IS NOT NULL) r
FULL OUTER JOIN (SELECT * FROM modified WHERE log_id IS NOT NULL) m ON r.log_id = m.log_id"""

CHANGED_COLUMNS = (
    f"{_WITH_BOTH}\n"
    + "\nUNION ALL\n".join(
        f"SELECT r.log_id, '{c}' AS \"column\", "
        + (
            f"strftime(r.{c}, '%Y-%m-%dT%H:%M:%SZ') AS old_value, strftime(m.{c}, '%Y-%m-%dT%H:%M:%SZ') AS new_value"
            if c == "timestamp"
            else f"r.{c} AS old_value, m.{c} AS new_value"
        )
        + f" FROM raw r JOIN modified m ON r.log_id = m.log_id WHERE r.{c} IS DISTINCT FROM m.{c}"
        for c in ("timestamp", "user_id", "action", "status", "ip_address", "region", "version")
    )
)

VERSION_TRANSITIONS = f"""{_WITH_BOTH}
SELECT r.version AS old_version, m.version AS new_version, count(*) AS keys
FROM raw r JOIN modified m ON r.log_id = m.log_id GROUP BY ALL"""

SALTED_REPARTITION_ROWS = CLEAN_RECORDS

# Landed JSON lines. A body is a record list when it is one JSON object or a
# non-empty JSON array whose elements are all objects.
_RECORD_LINES = """
lines AS (
  SELECT file_name, line_no, received_at, body,
    CASE WHEN body = '' OR NOT json_valid(body) THEN NULL
         WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
         WHEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0
              AND list_bool_and(list_transform(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
           THEN CAST(body AS JSON[])
    END AS records
  FROM log_files
)"""

_FIELDS = ", ".join(
    f"json_extract_string(rec, '$.\"{c}\"') AS {c}"
    for c in ("log_id", "timestamp", "user_id", "action", "status", "ip_address", "region", "version")
)

READ_JSON_LOGS = f"""WITH {_RECORD_LINES}
SELECT file_name, line_no, received_at, {_FIELDS}
FROM (SELECT file_name, line_no, received_at, unnest(records) AS rec FROM lines WHERE records IS NOT NULL)"""

JSON_QUARANTINE = f"""WITH {_RECORD_LINES}
SELECT file_name, line_no, received_at, body FROM lines WHERE body <> '' AND records IS NULL"""

JSON_KEY_COVERAGE = f"""WITH {_RECORD_LINES},
recs AS (SELECT unnest(records) AS rec FROM lines WHERE records IS NOT NULL),
keys AS (SELECT unnest(list_distinct(json_keys(rec))) AS key_name FROM recs)
SELECT key_name, count(*) AS records,
  key_name IN ('log_id', 'timestamp', 'user_id', 'action', 'status', 'ip_address', 'region', 'version') AS in_schema
FROM keys GROUP BY key_name"""

_PARTITIONED_COLS = "log_id, timestamp, user_id, action, status, ip_address, version, region"

SINK_PARQUET_PARTITIONED = f"{_WITH_CLEAN}\nSELECT {_PARTITIONED_COLS} FROM clean"

READ_REGION_PARTITION = f"{_WITH_CLEAN}\nSELECT {_PARTITIONED_COLS} FROM clean WHERE region = 'IN'"

VIEW_LOGIN = f"{_WITH_CLEAN}\nSELECT * FROM clean WHERE action = 'login'"
VIEW_REGION_IN = f"{_WITH_CLEAN}\nSELECT * FROM clean WHERE region = 'IN'"
VIEW_FAILED_STATUS = f"{_WITH_CLEAN}\nSELECT * FROM clean WHERE status = 'failed'"

TABLE_OVERWRITE_EVOLVE = (
    "WITH " + _clean("app_logs_modified", "clean")
    + "\nSELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS event_time, 'inserted' AS cdc_flag FROM clean"
)

# Landed lines with redelivered copies removed (copies are equal in every
# column), then parsed into records.
_UNIQUE_RECORDS = f"""{_RECORD_LINES.replace('FROM log_files', 'FROM (SELECT DISTINCT * FROM log_files)')},
recs AS (
  SELECT file_name, line_no, received_at, {_FIELDS}
  FROM (SELECT file_name, line_no, received_at, unnest(records) AS rec FROM lines WHERE records IS NOT NULL)
)"""

INGEST_JSON_FILES = f"WITH {_UNIQUE_RECORDS}\nSELECT * FROM recs"

STREAM_QUARANTINE = f"""WITH {_RECORD_LINES.replace('FROM log_files', 'FROM (SELECT DISTINCT * FROM log_files)')}
SELECT file_name, line_no, received_at, body FROM lines WHERE body <> '' AND records IS NULL"""

_WITH_STREAM_CLEAN = f"WITH {_UNIQUE_RECORDS},\n{_clean('recs', 'clean')[1:]}"

STREAM_CLEAN_LOGS = f"{_WITH_STREAM_CLEAN}\nSELECT * FROM clean"

STREAM_ACTION_COUNTS = (
    f"{_WITH_STREAM_CLEAN}\nSELECT CAST(timestamp AS DATE) AS date, action, count(*) AS action_count "
    "FROM clean GROUP BY ALL"
)

STREAM_LOG_SUMMARY = (
    f"{_WITH_STREAM_CLEAN}\nSELECT count(*) AS total_logs, count_if(status = 'failed') AS failed_logs FROM clean"
)

STREAM_LATE_ROWS = f"""WITH {_UNIQUE_RECORDS},
timed AS (SELECT *, {_PARSE} AS ts FROM recs)
SELECT file_name, line_no, received_at, log_id, timestamp,
  CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM timed WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 86400000000"""

RAW_LOGS = f"SELECT {_COLS} FROM app_logs"

ACTION_VARIANTS = f"""{_WITH_FLAGS},
g AS (
  SELECT lower(trim(regexp_replace(regexp_replace(action, '\\p{{Cf}}', '', 'g'), '[\\t\\n\\x0B\\f\\r ]+', ' ', 'g'))) AS normalized_action,
    action, count(*) AS rows, count_if(NOT ({_ANY_FAILED})) AS clean_rows
  FROM flags WHERE action IS NOT NULL GROUP BY ALL
)
SELECT normalized_action, action, rows, clean_rows FROM g
WHERE normalized_action IN (SELECT normalized_action FROM g GROUP BY 1 HAVING count(*) > 1)"""

REGION_HOPPING_USERS = f"""{_WITH_CLEAN}
SELECT user_id, CAST(timestamp AS DATE) AS date, count(DISTINCT region) AS regions, count(*) AS events
FROM clean GROUP BY ALL HAVING count(DISTINCT region) > 1"""

USER_SESSIONS = f"""{_WITH_CLEAN},
gaps AS (
  SELECT user_id, timestamp,
    CASE WHEN lag(timestamp) OVER w IS NULL
           OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_session
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)
),
numbered AS (
  SELECT user_id, timestamp,
    sum(new_session) OVER (PARTITION BY user_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps
)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, session_no"""

VERSION_SHARE_DAILY = f"""{_WITH_CLEAN},
daily AS (SELECT CAST(timestamp AS DATE) AS date, version, count(*) AS events FROM clean GROUP BY ALL)
SELECT date, version, events, events / sum(events) OVER (PARTITION BY date) AS share FROM daily"""

WEEKLY_USER_RETURN = f"""{_WITH_CLEAN},
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timestamp) AS DATE) AS week FROM clean),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, count(*) AS users, count(*) / any_value(size) AS share
FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week"""

REGION_FAILURE_ALERTS = f"""{_WITH_CLEAN},
daily AS (
  SELECT region, CAST(timestamp AS DATE) AS date, count_if(status = 'failed') AS failed, count(*) AS events
  FROM clean GROUP BY ALL
),
rates AS (
  SELECT d.region, d.date, any_value(d.failed / d.events) AS failure_rate, sum(b.failed) / sum(b.events) AS usual_rate
  FROM daily d LEFT JOIN daily b
    ON b.region IS NOT DISTINCT FROM d.region AND b.date < d.date AND b.date >= d.date - 7
  GROUP BY d.region, d.date
)
SELECT *, coalesce(failure_rate > 1.5 * usual_rate, false) AS alert FROM rates"""

_WITH_SESSIONS = "WITH " + _clean("session_logs", "clean", ", session_id, device_id")

SESSION_REPORT = f"""{_WITH_SESSIONS}
SELECT session_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
  date_diff('second', min(timestamp), max(timestamp)) AS duration_seconds, count(*) AS events,
  count_if(status = 'failed') AS failed, count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices
FROM clean WHERE session_id IS NOT NULL GROUP BY session_id"""

SESSION_FUNNEL = f"""{_WITH_SESSIONS},
s1 AS (SELECT session_id, min(timestamp) AS reached FROM clean WHERE action = 'view' AND session_id IS NOT NULL GROUP BY 1),
s2 AS (SELECT session_id, min(timestamp) AS reached FROM clean JOIN s1 USING (session_id)
       WHERE action = 'add_to_cart' AND timestamp >= reached GROUP BY 1),
s3 AS (SELECT session_id, min(timestamp) AS reached FROM clean JOIN s2 USING (session_id)
       WHERE action = 'purchase' AND timestamp >= reached GROUP BY 1),
steps AS (
  SELECT 1 AS step, 'view' AS action, count(*) AS sessions FROM s1
  UNION ALL SELECT 2, 'add_to_cart', count(*) FROM s2
  UNION ALL SELECT 3, 'purchase', count(*) FROM s3
)
SELECT *, coalesce(sessions / nullif((SELECT count(*) FROM s1), 0), 0) AS share FROM steps"""

FAILED_LOGIN_BURSTS = f"""{_WITH_SESSIONS},
attempts AS (
  SELECT ip_address, timestamp, user_id,
    coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 2 MINUTE, true) AS first_of_run
  FROM clean WHERE action = 'login' AND status = 'failed' WINDOW w AS (PARTITION BY ip_address ORDER BY timestamp)
),
numbered AS (
  SELECT *, count_if(first_of_run) OVER (
    PARTITION BY ip_address ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM attempts
)
SELECT ip_address, min(timestamp) AS burst_start, max(timestamp) AS burst_end, count(*) AS attempts,
  count(DISTINCT user_id) AS users
FROM numbered GROUP BY ip_address, run HAVING count(*) >= 5"""

NEW_DEVICE_ALERTS = f"""{_WITH_SESSIONS},
pairs AS (
  SELECT user_id, device_id, min(timestamp) AS first_seen FROM clean WHERE device_id IS NOT NULL GROUP BY ALL
)
SELECT p.user_id, p.device_id, p.first_seen, count(*) AS known_devices
FROM pairs p JOIN pairs q ON q.user_id = p.user_id AND q.first_seen < p.first_seen GROUP BY ALL"""

LOG_HISTORY = f"""{_WITH_BOTH},
kept AS (SELECT log_id FROM (SELECT * FROM raw INTERSECT SELECT * FROM modified) WHERE log_id IS NOT NULL)
SELECT *, TIMESTAMP '2024-06-01' AS valid_from,
  CASE WHEN log_id IN (SELECT log_id FROM modified WHERE log_id IS NOT NULL) AND log_id NOT IN (SELECT log_id FROM kept)
    THEN TIMESTAMP '2024-07-01' END AS valid_to
FROM raw
UNION ALL
SELECT *, TIMESTAMP '2024-07-01', NULL FROM modified WHERE log_id IS NULL OR log_id NOT IN (SELECT log_id FROM kept)"""

QUALITY_GATE = (
    "WITH " + _flags("app_logs", "old") + "," + _flags("app_logs_modified", "new") + ",\nshares AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{r}' AS rule, coalesce((SELECT count_if({r}) / count(*) FROM old), 0) AS old_share,"
        f" coalesce((SELECT count_if({r}) / count(*) FROM new), 0) AS new_share"
        for r in _RULES
    )
    + "\n)\nSELECT *, new_share - old_share <= 0.002 AS passed FROM shares"
)

# Each day's records are judged by themselves; the newest day's row of a log_id stays.
_WITH_DAILY = f"""WITH {_UNIQUE_RECORDS},
days AS (SELECT *, CAST(received_at AS DATE) AS load_date FROM recs),
judged AS (
  SELECT *, {_PARSE} AS ts, count(*) OVER (PARTITION BY load_date, log_id) AS copies FROM days
),
daily AS (
  SELECT DISTINCT log_id, ts AS timestamp, user_id, action, status, ip_address, region, version, load_date FROM judged
  WHERE user_id IS NOT NULL AND status IN ('success', 'failed') AND ts <= {_AS_OF}
    AND coalesce(trim(ip_address, ' '), '') <> '' AND coalesce(trim(action, ' '), '') <> ''
    AND coalesce(region IN ('IN', 'US', 'EU', 'AU'), true) AND (log_id IS NULL OR copies = 1)
    AND coalesce(regexp_full_match(version, 'v[0-9]+\\.[0-9]+\\n?'), true)
)"""

DAILY_LOAD = f"""{_WITH_DAILY}
SELECT * FROM daily WHERE log_id IS NULL
UNION ALL
SELECT * FROM daily WHERE log_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY load_date DESC) = 1"""

LOG_SUMMARY_HISTORY = f"""{_WITH_DAILY},
loads AS (SELECT DISTINCT CAST(received_at AS DATE) AS load_date FROM log_files),
seen AS (
  SELECT l.load_date, d.log_id, d.status,
    row_number() OVER (PARTITION BY l.load_date, d.log_id ORDER BY d.load_date DESC) AS age
  FROM loads l JOIN daily d ON d.load_date <= l.load_date
)
SELECT l.load_date, count(s.status) AS total_logs, count_if(s.status = 'failed') AS failed_logs
FROM loads l LEFT JOIN seen s ON s.load_date = l.load_date AND (s.log_id IS NULL OR s.age = 1)
GROUP BY l.load_date"""

_BLANKS = "' ' || chr(9) || chr(10) || chr(13)"
_REPAIRED_TIME = f"""CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[Tt ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?([Zz]|[+-](0[0-9]:[0-5][0-9]|1[0-7]:[0-5][0-9]|18:00))?')
  THEN coalesce(strftime(try_strptime(left(t, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S')
    - CASE WHEN regexp_matches(t, '[+-][0-9]{{2}}:[0-9]{{2}}$')
        THEN (CASE substr(t, -6, 1) WHEN '-' THEN -1 ELSE 1 END) * (CAST(substr(t, -5, 2) AS INT) * 60 + CAST(substr(t, -2) AS INT)) ELSE 0 END
      * INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%SZ'), t) ELSE t END"""

REPAIR = f"""{_WITH_CLEAN},
stripped AS (SELECT *, trim(timestamp, {_BLANKS}) AS t FROM app_logs),
repaired AS (
  SELECT DISTINCT log_id, {_REPAIRED_TIME} AS timestamp, user_id, action, lower(trim(status, {_BLANKS})) AS status, ip_address,
    upper(trim(region, {_BLANKS})) AS region, version
  FROM stripped
),
{_clean('repaired', 'rescued')}
SELECT * FROM rescued EXCEPT SELECT * FROM clean"""

OVERLAPPING_SESSIONS = f"""{_WITH_SESSIONS},
stays AS (
  SELECT user_id, session_id, device_id, min(timestamp) AS stay_start, max(timestamp) AS stay_end
  FROM clean WHERE session_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL
)
SELECT a.*, count(*) AS overlaps FROM stays a JOIN stays b
ON a.user_id = b.user_id AND a.device_id <> b.device_id AND a.stay_start <= b.stay_end AND b.stay_start <= a.stay_end
GROUP BY ALL"""

LAST_SUCCESS_BEFORE_FAILURE = f"""{_WITH_CLEAN},
successes AS (SELECT user_id, action, timestamp, min(version) AS version FROM clean WHERE status = 'success' GROUP BY ALL)
SELECT c.log_id, c.user_id, c.action, c.version, c.timestamp AS failed_at, s.timestamp AS last_success_at,
  s.version AS last_success_version, date_diff('second', s.timestamp, c.timestamp) AS seconds_since
FROM clean c ASOF LEFT JOIN successes s ON c.user_id = s.user_id AND c.action = s.action AND c.timestamp > s.timestamp
WHERE c.status = 'failed'"""

STREAM_MERGE = f"""WITH {_RECORD_LINES.replace('FROM log_files', 'FROM (SELECT DISTINCT * FROM log_files)')},
recs AS (
  SELECT file_name, line_no, received_at, place, {_FIELDS}
  FROM (SELECT file_name, line_no, received_at, unnest(records) AS rec, unnest(range(len(records))) AS place FROM lines WHERE records IS NOT NULL)
),
{_flags('recs')},
good AS (SELECT * FROM flags WHERE NOT ({_ANY_FAILED.replace('duplicate_log_id', 'false')}))
SELECT log_id, ts AS timestamp, user_id, action, status, ip_address, region, version, received_at FROM good
QUALIFY log_id IS NULL OR row_number() OVER (PARTITION BY log_id ORDER BY received_at DESC, file_name DESC, line_no DESC, place DESC) = 1"""

FREQUENT_ACTION_PATHS = f"""{_WITH_SESSIONS},
r AS (SELECT session_id, action, timestamp, row_number() OVER () AS id FROM clean WHERE session_id IS NOT NULL),
paths AS (
  SELECT DISTINCT a.session_id, a.action AS action_1, b.action AS action_2, NULL::VARCHAR AS action_3
  FROM r a JOIN r b ON a.session_id = b.session_id AND a.id <> b.id AND a.timestamp <= b.timestamp
  UNION ALL
  SELECT DISTINCT a.session_id, a.action, b.action, c.action
  FROM r a JOIN r b ON a.session_id = b.session_id AND a.id <> b.id AND a.timestamp <= b.timestamp
  JOIN r c ON c.session_id = b.session_id AND c.id NOT IN (a.id, b.id) AND b.timestamp <= c.timestamp
)
SELECT action_1, action_2, action_3, count(*) AS sessions, count(*) / (SELECT count(DISTINCT session_id) FROM r) AS share
FROM paths GROUP BY ALL HAVING share >= 0.05"""

_LEVELS = [[c for i, c in enumerate(("region", "version", "action")) if n >> i & 1] for n in range(8)]
FAILURE_BREAKDOWN = f"{_WITH_CLEAN}\n" + "\nUNION ALL\n".join(
    f"SELECT '{','.join(level) or 'all'}' AS level, "
    + ", ".join(c if c in level else f"NULL::VARCHAR AS {c}" for c in ("region", "version", "action"))
    + ", count(*) AS events, count_if(status = 'failed') AS failed, count_if(status = 'failed') / count(*) AS failure_rate,"
    " coalesce(count_if(status = 'failed') / nullif((SELECT count_if(status = 'failed') FROM clean), 0), 0) AS failure_share FROM clean"
    + (f" GROUP BY {', '.join(level)}" if level else " HAVING count(*) > 0")
    for level in _LEVELS
)

ARRIVAL_COMPLETENESS = f"""WITH {_UNIQUE_RECORDS},
timed AS (SELECT received_at, {_PARSE} AS ts FROM recs),
arrived AS (
  SELECT CAST(ts AS DATE) AS date, CAST(date_diff('day', CAST(ts AS DATE), CAST(received_at AS DATE)) AS INT) AS days_later,
    count(*) AS arrived
  FROM timed WHERE ts <= received_at GROUP BY ALL
)
SELECT a.*, CAST(sum(b.arrived) FILTER (b.days_later <= a.days_later) AS BIGINT) AS arrived_so_far,
  sum(b.arrived) FILTER (b.days_later <= a.days_later) / sum(b.arrived) AS share
FROM arrived a JOIN arrived b USING (date) GROUP BY ALL"""

USER_PROFILES = f"""{_WITH_CLEAN},
actions AS (SELECT user_id, action, count(*) AS n FROM clean GROUP BY ALL),
regions AS (SELECT user_id, region, count(*) AS n FROM clean WHERE region IS NOT NULL GROUP BY ALL)
SELECT user_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(DISTINCT CAST(timestamp AS DATE)) AS active_days,
  count(*) AS events, count_if(status = 'failed') AS failed,
  (SELECT a.action FROM actions a WHERE a.user_id = c.user_id ORDER BY n DESC, action LIMIT 1) AS top_action,
  (SELECT r.region FROM regions r WHERE r.user_id = c.user_id ORDER BY n DESC, region LIMIT 1) AS main_region,
  (SELECT v.version FROM clean v WHERE v.user_id = c.user_id AND v.version IS NOT NULL ORDER BY timestamp DESC, version LIMIT 1)
    AS last_version
FROM clean c GROUP BY user_id"""

RENAMED_MERGE = f"""{_WITH_BOTH},
alone AS (
  SELECT *, 'old' AS side FROM raw WHERE log_id NOT IN (SELECT log_id FROM modified WHERE log_id IS NOT NULL)
  UNION ALL
  SELECT *, 'new' FROM modified WHERE log_id NOT IN (SELECT log_id FROM raw WHERE log_id IS NOT NULL)
),
renamed AS (
  SELECT o.log_id AS old_log_id, n.log_id FROM alone o JOIN alone n USING (timestamp, user_id, action, ip_address)
  WHERE o.side = 'old' AND n.side = 'new' AND (
    SELECT count(*) FROM alone x
    WHERE x.timestamp = o.timestamp AND x.user_id = o.user_id AND x.action = o.action AND x.ip_address = o.ip_address) = 2
)
SELECT m.*, r.old_log_id FROM modified m LEFT JOIN renamed r ON m.log_id = r.log_id
UNION ALL
SELECT *, NULL FROM raw WHERE log_id IS NULL
  OR log_id NOT IN (SELECT log_id FROM modified WHERE log_id IS NOT NULL UNION ALL SELECT old_log_id FROM renamed)"""

BACKFILL = f"""{_WITH_BOTH}
SELECT * FROM raw WHERE CAST(timestamp AS DATE) NOT BETWEEN '2024-04-01' AND '2024-04-30'
UNION ALL
SELECT * FROM modified WHERE CAST(timestamp AS DATE) BETWEEN '2024-04-01' AND '2024-04-30'"""

ERASE_USERS = f"""{_WITH_CLEAN},
limits AS (
  SELECT user_id, max(timestamp) AS until FROM clean WHERE action = 'delete_account' AND status = 'success' GROUP BY user_id
)
SELECT {', '.join('f.' + c for c in _COLS.split(', '))} FROM clean_flags f LEFT JOIN limits l ON l.user_id = f.user_id
WHERE l.user_id IS NULL OR coalesce(f.ts > l.until AND f.ts <= {_AS_OF}, false)"""
