"""Reference SQL (DuckDB) for the jobs in :mod:`activity_engine.plans.jobs`.

The CSV rules in SQL: strip a trailing carriage return, skip line 1 and empty
lines, split on commas, remove quotes around a field, and accept a typed
value only in its declared text form.  Views are named after the tables.
"""

from __future__ import annotations

from activity_engine.plans.report_sql import session_ctes

TIMESTAMP_TEXT = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"
DATE_TEXT = r"\d{4}-\d{2}-\d{2}"
BIGINT_TEXT = r"[+-]?\d+"


def _fields(dataset: str, keep_empty: bool = False) -> str:
    empty = "" if keep_empty else " AND length(regexp_replace(line, '\\r$', '')) > 0"
    return f"""
SELECT file_name, line_no,
  list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                 lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS fs
FROM raw_csv_lines WHERE dataset = '{dataset}' AND line_no > 1{empty}"""


def _ts(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{TIMESTAMP_TEXT}') THEN TRY_CAST({v} AS TIMESTAMP) END"


def _date(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{DATE_TEXT}') THEN TRY_CAST({v} AS DATE) END"


def _bigint(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{BIGINT_TEXT}') THEN TRY_CAST({v} AS BIGINT) END"


PARSE_INTERACTION_CSV_SQL = f"""
SELECT file_name, line_no, nullif(fs[1], '') AS user_id, {_ts('fs[2]')} AS "timestamp",
  nullif(fs[3], '') AS action_type, nullif(fs[4], '') AS page_id, {_bigint('fs[5]')} AS duration_ms,
  nullif(fs[6], '') AS app_version
FROM ({_fields('user_interactions')})"""

PARSE_METADATA_CSV_SQL = f"""
SELECT file_name, line_no, nullif(fs[1], '') AS user_id, {_date('fs[2]')} AS join_date,
  nullif(fs[3], '') AS country, nullif(fs[4], '') AS device_type, nullif(fs[5], '') AS subscription_type
FROM ({_fields('user_metadata')})"""

CSV_TO_PARQUET_INTERACTIONS_SQL = f"""
SELECT * EXCLUDE (file_name, line_no) FROM ({PARSE_INTERACTION_CSV_SQL})"""

_VERDICTS = f"""
lines AS (
  SELECT file_name, line_no, dataset, line, regexp_replace(line, '\\r$', '') AS text
  FROM raw_csv_lines WHERE line_no > 1
), split AS (
  SELECT *, list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS fs
  FROM lines
), declared AS (
  SELECT DISTINCT dataset, position, data_type FROM dataset_columns
), widths AS (
  SELECT dataset, count(*) AS ncols FROM declared GROUP BY 1
), cells AS (
  SELECT s.file_name, s.line_no, d.data_type, s.fs[d.position] AS v
  FROM split s JOIN declared d ON s.dataset = d.dataset
), bad AS (
  SELECT file_name, line_no, bool_or(length(v) > 0 AND (CASE data_type
      WHEN 'timestamp' THEN {_ts('v')} IS NULL
      WHEN 'date' THEN {_date('v')} IS NULL
      WHEN 'bigint' THEN {_bigint('v')} IS NULL
      ELSE FALSE END)) AS any_bad
  FROM cells GROUP BY 1, 2
), verdicts AS (
  SELECT s.file_name, s.line_no, s.dataset, s.line,
    CASE WHEN length(s.text) = 0 THEN 'empty' WHEN len(s.fs) <> w.ncols THEN 'field_count'
         WHEN b.any_bad THEN 'bad_value' END AS reason
  FROM split s JOIN widths w ON s.dataset = w.dataset
  LEFT JOIN bad b ON s.file_name = b.file_name AND s.line_no = b.line_no
)"""

CSV_QUARANTINE_SQL = f"""
WITH {_VERDICTS.strip()}
SELECT file_name, line_no, dataset, line, reason FROM verdicts WHERE reason IS NOT NULL"""

CSV_VALIDATION_REPORT_SQL = f"""
WITH {_VERDICTS.strip()},
files AS (SELECT DISTINCT file_name, dataset FROM raw_csv_lines),
expected AS (SELECT dataset, string_agg(column_name, ',' ORDER BY position) AS header
             FROM (SELECT DISTINCT dataset, position, column_name FROM dataset_columns) GROUP BY 1),
heads AS (SELECT r.file_name, regexp_replace(regexp_replace(r.line, '\\r$', ''), '^\\x{{FEFF}}', '') = e.header AS ok
          FROM raw_csv_lines r LEFT JOIN expected e ON r.dataset = e.dataset WHERE r.line_no = 1),
counts AS (SELECT file_name, count(*) AS data_lines,
             count(*) FILTER (WHERE reason IS NULL) AS good_lines,
             count(*) FILTER (WHERE reason = 'empty') AS empty_lines,
             count(*) FILTER (WHERE reason = 'field_count') AS field_count_lines,
             count(*) FILTER (WHERE reason = 'bad_value') AS bad_value_lines
           FROM verdicts GROUP BY 1)
SELECT f.file_name, f.dataset, coalesce(c.data_lines, 0) AS data_lines, coalesce(c.good_lines, 0) AS good_lines,
  coalesce(c.empty_lines, 0) AS empty_lines, coalesce(c.field_count_lines, 0) AS field_count_lines,
  coalesce(c.bad_value_lines, 0) AS bad_value_lines, coalesce(h.ok, FALSE) AS header_ok
FROM files f LEFT JOIN counts c ON f.file_name = c.file_name LEFT JOIN heads h ON f.file_name = h.file_name"""

CONVERT_DATASETS_JOB_SQL = f"""
SELECT 'user_interactions' AS dataset, count(*) AS rows_written FROM ({PARSE_INTERACTION_CSV_SQL})
UNION ALL
SELECT 'user_metadata' AS dataset, count(*) AS rows_written FROM ({PARSE_METADATA_CSV_SQL})"""

ACTIVE_USERS_JOB_SQL = f"""
WITH p AS ({PARSE_INTERACTION_CSV_SQL}),
kept AS (SELECT user_id, CAST("timestamp" AS DATE) AS date FROM p
         WHERE "timestamp" >= TIMESTAMP '2024-04-01 00:00:00')
SELECT 'day' AS grain, date AS period_start, count(DISTINCT user_id) AS active_users FROM kept GROUP BY 2
UNION ALL
SELECT 'month' AS grain, CAST(date_trunc('month', date) AS DATE) AS period_start,
  count(DISTINCT user_id) AS active_users FROM kept GROUP BY 2"""

_CSV_SESSIONS = session_ctes(
    f"({PARSE_INTERACTION_CSV_SQL})",
    ", action_type ASC NULLS LAST, page_id ASC NULLS LAST, app_version ASC NULLS LAST",
).replace('epoch_us("timestamp")', "epoch_us(CAST(\"timestamp\" AS TIMESTAMP))")

SESSION_METRICS_JOB_SQL = f"""
WITH {_CSV_SESSIONS.strip()}
SELECT user_id,
  CAST(sum(session_ms) AS DOUBLE) / count(session_ms) / 1000 AS avg_session_duration_sec,
  CAST(sum(actions) AS DOUBLE) / count(*) AS avg_actions_per_session
FROM sessions GROUP BY user_id"""

CSV_FOLDER_REPORTS_SQL = f"""
WITH {_CSV_SESSIONS.strip()},
begun AS (SELECT CAST(make_timestamp(first_ms * 1000) AS DATE) AS date, session_ms FROM sessions
          WHERE make_timestamp(first_ms * 1000) >= TIMESTAMP '2024-04-01 00:00:00'),
grains AS (SELECT 'day' AS grain, date AS period_start, session_ms FROM begun
           UNION ALL SELECT 'month', CAST(date_trunc('month', date) AS DATE), session_ms FROM begun),
lengths AS (SELECT grain, period_start, count(*) AS sessions, avg(session_ms) / 1000 AS avg_session_duration_sec
            FROM grains GROUP BY 1, 2)
SELECT grain, period_start, active_users, coalesce(sessions, 0) AS sessions, avg_session_duration_sec
FROM ({ACTIVE_USERS_JOB_SQL}) LEFT JOIN lengths USING (grain, period_start)"""

OVERACTIVE_ACCOUNTS_JOB_SQL = """
WITH distinct_events AS (
  SELECT DISTINCT user_id, "timestamp", action_type, page_id, duration_ms, app_version
  FROM user_interactions WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), counted AS (
  SELECT user_id, "timestamp", count(*) OVER (PARTITION BY user_id ORDER BY epoch_us("timestamp")
    RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n FROM distinct_events
), peaks AS (SELECT *, max(n) OVER (PARTITION BY user_id) AS peak FROM counted)
SELECT user_id, count(*) AS actions, max(peak) AS peak_actions,
  timezone('UTC', min("timestamp") FILTER (n = peak)) AS peak_start
FROM peaks WHERE peak > 30 GROUP BY 1"""

REPAIR_USER_IDS_JOB_SQL = """
SELECT user_id, lower(trim(user_id)) AS repaired_id, count(*) AS events,
  lower(trim(user_id)) IN (SELECT user_id FROM user_metadata WHERE user_id IS NOT NULL) AS has_profile
FROM user_interactions WHERE user_id <> lower(trim(user_id)) GROUP BY 1"""

INTERACTIONS_DAILY_PARTITIONED_WRITE_SQL = """
SELECT user_id, timezone('UTC', "timestamp") AS "timestamp", action_type, page_id, duration_ms,
  app_version, timezone('UTC', received_at) AS received_at,
  CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM user_interactions"""

CSV_EXPORT_ROUNDTRIP_SQL = """
SELECT user_id, timezone('UTC', "timestamp") AS "timestamp", action_type, page_id, duration_ms,
  app_version, timezone('UTC', received_at) AS received_at
FROM user_interactions"""

#: Events, pages and time per user and date, over the good lines without repeats.
DAILY_ACTIVITY_SQL = f"""
WITH parsed AS ({PARSE_INTERACTION_CSV_SQL}), bad_lines AS ({CSV_QUARANTINE_SQL}), good AS (
  SELECT DISTINCT user_id, "timestamp", action_type, page_id, duration_ms, app_version
  FROM parsed ANTI JOIN bad_lines USING (file_name, line_no)
)
SELECT CAST("timestamp" AS DATE) AS date, user_id, count(*) AS events, count(DISTINCT page_id) AS pages,
  CAST(coalesce(sum(duration_ms) FILTER (WHERE duration_ms >= 0), 0) AS BIGINT) AS total_duration_ms
FROM good WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2"""
