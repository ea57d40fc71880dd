"""Reference SQL (DuckDB) for the reports in :mod:`activity_engine.plans.reports`.

Each constant states in plain SQL what one report returns, over views named
after the tables (``user_interactions``, ``user_metadata``).  Tests run them
with DuckDB and compare the Spark results row for row.  Timestamps are
returned as UTC wall-clock values without a zone.
"""

from __future__ import annotations

# Year before the reporting date 2025-04-01, from midnight UTC.
RECENT = "\"timestamp\" >= TIMESTAMPTZ '2024-04-01 00:00:00+00'"
UTC_DATE = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
EVENT_COLS = (
    "user_id, timezone('UTC', \"timestamp\") AS \"timestamp\", action_type, page_id, "
    "duration_ms, app_version"
)
INTERACTION_COLS = EVENT_COLS + ", timezone('UTC', received_at) AS received_at"

LATEST_PROFILE_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS versions,
      row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST,
        join_date ASC NULLS LAST, country ASC NULLS LAST, device_type ASC NULLS LAST,
        subscription_type ASC NULLS LAST) AS rn
    FROM user_metadata WHERE user_id IS NOT NULL)
  WHERE rn = 1)"""


def session_ctes(source: str, tiebreak: str) -> str:
    """CTEs ``gaps``, ``numbered`` and ``sessions`` over the rows of ``source``."""
    return f"""
timed AS (
  SELECT *, CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) * 1000 AS start_ms FROM {source}
), gaps AS (
  SELECT *, start_ms + duration_ms AS end_ms,
    start_ms - lag(start_ms + duration_ms) OVER (PARTITION BY user_id
      ORDER BY "timestamp" ASC NULLS FIRST, duration_ms ASC NULLS LAST{tiebreak}) AS gap_ms
  FROM timed
), numbered AS (
  SELECT *, CASE WHEN gap_ms IS NULL OR gap_ms > 1800000 THEN 1 ELSE 0 END AS is_start,
    CAST(sum(CASE WHEN gap_ms IS NULL OR gap_ms > 1800000 THEN 1 ELSE 0 END) OVER (
      PARTITION BY user_id ORDER BY "timestamp" ASC NULLS FIRST
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
  FROM gaps
), sessions AS (
  SELECT user_id, session_id,
    min(start_ms) AS first_ms,
    arg_max_null(end_ms, ("timestamp", duration_ms IS NULL, duration_ms)) AS last_ms,
    CAST(sum(duration_ms) + coalesce(sum(CASE WHEN is_start = 0 THEN gap_ms END), 0) AS BIGINT) AS session_ms,
    count(*) AS events, count(action_type) AS actions
  FROM numbered GROUP BY user_id, session_id
)"""


TABLE_TIEBREAK = (
    ", received_at ASC NULLS LAST, action_type ASC NULLS LAST, page_id ASC NULLS LAST, "
    "app_version ASC NULLS LAST"
)
SESSIONS = session_ctes("user_interactions", TABLE_TIEBREAK)

RECENT_EVENTS_SQL = f"SELECT {INTERACTION_COLS} FROM user_interactions WHERE {RECENT}"

CALENDAR_COLUMNS_SQL = f"""
SELECT {INTERACTION_COLS}, {UTC_DATE} AS date,
  CAST(year({UTC_DATE}) AS INTEGER) AS year, CAST(month({UTC_DATE}) AS INTEGER) AS month
FROM user_interactions"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {UTC_DATE} AS date, count(DISTINCT user_id) AS daily_active_users
FROM user_interactions WHERE {RECENT} GROUP BY 1"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year({UTC_DATE}) AS INTEGER) AS year, CAST(month({UTC_DATE}) AS INTEGER) AS month,
  count(DISTINCT user_id) AS monthly_active_users
FROM user_interactions WHERE {RECENT} GROUP BY 1, 2"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('week', {UTC_DATE}) AS DATE) AS week_start, count(DISTINCT user_id) AS weekly_active_users
FROM user_interactions WHERE {RECENT} GROUP BY 1"""

ROLLING_MONTHLY_ACTIVE_USERS_SQL = f"""
WITH pairs AS (SELECT DISTINCT user_id, {UTC_DATE} AS d FROM user_interactions WHERE "timestamp" IS NOT NULL),
days AS (SELECT DISTINCT {UTC_DATE} AS date FROM user_interactions WHERE {RECENT})
SELECT days.date, count(DISTINCT p.user_id) AS rolling_active_users
FROM days LEFT JOIN pairs p ON p.d BETWEEN days.date - 29 AND days.date
GROUP BY days.date"""

DAU_PREVIEW_SQL = f"SELECT * FROM ({DAILY_ACTIVE_USERS_SQL}) ORDER BY date LIMIT 20"

DAU_BY_COUNTRY_SQL = f"""
WITH {LATEST_PROFILE_CTE.strip()},
kept AS (SELECT DISTINCT {UTC_DATE} AS date, user_id FROM user_interactions
         WHERE {RECENT} AND user_id IS NOT NULL)
SELECT k.date, l.country, count(DISTINCT k.user_id) AS active_users
FROM kept k LEFT JOIN latest l ON k.user_id = l.user_id GROUP BY 1, 2"""

MAU_BY_SUBSCRIPTION_SQL = f"""
WITH {LATEST_PROFILE_CTE.strip()},
kept AS (SELECT DISTINCT CAST(year({UTC_DATE}) AS INTEGER) AS year,
           CAST(month({UTC_DATE}) AS INTEGER) AS month, user_id
         FROM user_interactions WHERE {RECENT} AND user_id IS NOT NULL)
SELECT k.year, k.month, l.subscription_type, count(DISTINCT k.user_id) AS active_users
FROM kept k LEFT JOIN latest l ON k.user_id = l.user_id GROUP BY 1, 2, 3"""

DAU_BY_APP_VERSION_SQL = f"""
SELECT {UTC_DATE} AS date, app_version, count(DISTINCT user_id) AS active_users
FROM user_interactions WHERE {RECENT} AND user_id IS NOT NULL GROUP BY 1, 2"""

DAU_MAU_STICKINESS_SQL = f"""
WITH d AS ({DAILY_ACTIVE_USERS_SQL}), m AS ({MONTHLY_ACTIVE_USERS_SQL}),
a AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
        avg(daily_active_users) AS avg_dau FROM d GROUP BY 1, 2)
SELECT m.year, m.month, a.avg_dau, m.monthly_active_users,
  a.avg_dau / m.monthly_active_users AS stickiness
FROM m JOIN a ON m.year = a.year AND m.month = a.month WHERE m.monthly_active_users > 0"""

NEW_VS_RETURNING_DAILY_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, {UTC_DATE} AS date FROM user_interactions
              WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
firsts AS (SELECT user_id, min(date) AS first_day FROM days GROUP BY 1)
SELECT d.date, count(*) FILTER (WHERE d.date = f.first_day) AS new_users,
  count(*) FILTER (WHERE d.date > f.first_day) AS returning_users
FROM days d JOIN firsts f USING (user_id) GROUP BY 1"""

DAILY_ACTION_MIX_SQL = f"""
SELECT {UTC_DATE} AS date, action_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM user_interactions WHERE {RECENT} GROUP BY 1, 2"""

MONTHLY_RETENTION_COHORTS_SQL = f"""
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', {UTC_DATE}) AS m FROM user_interactions
                WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
cohorts AS (SELECT user_id, min(m) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
  CAST((year(m.m) * 12 + month(m.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
  count(*) AS active_users, max(s.cohort_size) AS cohort_size
FROM months m JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_month) GROUP BY 1, 2"""

EVENT_GAPS_SQL = f"""
WITH {SESSIONS.strip()}
SELECT {INTERACTION_COLS}, make_timestamp(end_ms * 1000) AS event_end, gap_ms FROM gaps"""

SESSIONIZE_SQL = f"""
WITH {SESSIONS.strip()}
SELECT {INTERACTION_COLS}, gap_ms, session_id FROM numbered"""

SESSION_METRICS_SQL = f"""
WITH {SESSIONS.strip()}
SELECT user_id, session_id, session_ms, session_ms / 1000 AS session_duration_sec,
  actions AS actions_per_session, events FROM sessions"""

USER_SESSION_METRICS_SQL = f"""
WITH {SESSIONS.strip()}
SELECT user_id,
  CAST(sum(session_ms) AS DOUBLE) / count(session_ms) / 1000 AS avg_session_duration_sec,
  CAST(sum(actions) AS DOUBLE) / count(*) AS avg_actions_per_session
FROM sessions GROUP BY user_id"""

SESSION_TABLE_SQL = f"""
WITH {SESSIONS.strip()}
SELECT user_id, session_id, make_timestamp(first_ms * 1000) AS session_start,
  make_timestamp(last_ms * 1000) AS last_end, session_ms, events, actions FROM sessions"""

#: Counts the open sessions at every moment at which their number can peak.
PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH spans AS (
  SELECT session_start AS s, last_end AS e FROM ({SESSION_TABLE_SQL}) WHERE last_end > session_start
), moments AS (
  SELECT s AS moment FROM spans UNION SELECT date_trunc('day', s) FROM spans
), counted AS (
  SELECT moment, count(spans.s) AS n FROM moments LEFT JOIN spans ON spans.s <= moment AND spans.e > moment GROUP BY 1
)
SELECT CAST(moment AS DATE) AS date, max(n) AS peak_sessions, arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM counted GROUP BY 1"""

SESSION_ACTION_FUNNEL_SQL = f"""
WITH {SESSIONS.strip()},
v AS (SELECT *, min("timestamp") FILTER (lower(action_type) = 'view') OVER s AS viewed_at
      FROM numbered WINDOW s AS (PARTITION BY user_id, session_id)),
e AS (SELECT *, min("timestamp") FILTER (lower(action_type) = 'edit' AND "timestamp" > viewed_at) OVER s AS edited_at
      FROM v WINDOW s AS (PARTITION BY user_id, session_id)),
reached AS (
  SELECT CAST(make_timestamp(min(start_ms) * 1000) AS DATE) AS date,
    count(*) FILTER (lower(action_type) = 'view') > 0 AS viewed, count(edited_at) > 0 AS edited,
    count(*) FILTER (lower(action_type) = 'share' AND "timestamp" > edited_at) > 0 AS shared
  FROM e GROUP BY user_id, session_id)
SELECT date, count(*) AS sessions, count(*) FILTER (viewed) AS viewed_sessions,
  count(*) FILTER (edited) AS edited_sessions, count(*) FILTER (shared) AS shared_sessions,
  CAST(count(*) FILTER (shared) AS DOUBLE) / count(*) AS funnel_share
FROM reached GROUP BY 1"""

_DISTINCT_EVENTS = """(
  SELECT user_id, "timestamp", action_type, page_id, duration_ms, app_version, min(received_at) AS received_at
  FROM user_interactions WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL)"""

PAGE_TRANSITIONS_SQL = f"""
WITH {session_ctes(_DISTINCT_EVENTS, TABLE_TIEBREAK).strip()},
steps AS (
  SELECT user_id, page_id AS from_page, lead(page_id) OVER (PARTITION BY user_id, session_id
    ORDER BY "timestamp", duration_ms ASC NULLS LAST{TABLE_TIEBREAK}) AS to_page
  FROM numbered WHERE page_id IS NOT NULL)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS users,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps WHERE from_page <> to_page GROUP BY 1, 2"""

SESSIONS_PER_DAY_SQL = f"""
WITH {SESSIONS.strip()}
SELECT CAST(make_timestamp(first_ms * 1000) AS DATE) AS date, count(*) AS sessions,
  CAST(sum(session_ms) AS DOUBLE) / count(session_ms) / 1000 AS avg_session_sec,
  CAST(count(*) FILTER (WHERE events = 1) AS DOUBLE) / count(*) AS single_event_share
FROM sessions GROUP BY 1"""

SESSION_METRICS_BY_DEVICE_SQL = f"""
WITH {LATEST_PROFILE_CTE.strip()}, {SESSIONS.strip()}
SELECT l.device_type, count(*) AS sessions,
  CAST(sum(s.session_ms) AS DOUBLE) / count(s.session_ms) / 1000 AS avg_session_sec,
  CAST(sum(s.actions) AS DOUBLE) / count(*) AS avg_actions
FROM sessions s LEFT JOIN latest l ON s.user_id = l.user_id GROUP BY 1"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH {SESSIONS.strip()}
SELECT CASE WHEN session_ms IS NULL THEN 'unknown' WHEN session_ms < 0 THEN 'negative'
  WHEN session_ms < 10000 THEN '0-10s' WHEN session_ms < 60000 THEN '10s-1m'
  WHEN session_ms < 300000 THEN '1m-5m' WHEN session_ms < 1800000 THEN '5m-30m'
  WHEN session_ms < 7200000 THEN '30m-2h' ELSE '2h+' END AS band, count(*) AS sessions
FROM sessions GROUP BY 1"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {SESSIONS.strip()}
SELECT user_id, count(*) AS events, timezone('UTC', min("timestamp")) AS first_seen,
  timezone('UTC', max("timestamp")) AS last_seen, count(DISTINCT {UTC_DATE}) AS active_days,
  count(DISTINCT session_id) AS sessions
FROM numbered GROUP BY user_id"""

SESSION_DURATION_PERCENTILES_SQL = f"""
WITH {SESSIONS.strip()},
r AS (SELECT session_ms, row_number() OVER (ORDER BY session_ms) AS rn, count(*) OVER () AS n
      FROM sessions WHERE session_ms IS NOT NULL)
SELECT count(*) AS sessions,
  min(session_ms) FILTER (WHERE rn * 2 >= n) AS p50_ms,
  min(session_ms) FILTER (WHERE rn * 10 >= n * 9) AS p90_ms,
  min(session_ms) FILTER (WHERE rn * 100 >= n * 99) AS p99_ms
FROM r"""

KEY_FREQUENCIES_SQL = "SELECT user_id, count(*) AS rows FROM user_interactions GROUP BY 1"

TOP_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
  user_id, rows FROM ({KEY_FREQUENCIES_SQL}) QUALIFY rank <= 10"""


def _hot(key: str) -> str:
    return f"""
WITH f AS (SELECT {key}, count(*) AS rows FROM user_interactions GROUP BY 1),
t AS (SELECT sum(rows) AS total FROM f),
top AS (SELECT * FROM f ORDER BY rows DESC, {key} ASC NULLS LAST LIMIT 10)
SELECT top.{key}, top.rows, CAST(top.rows AS DOUBLE) / t.total AS share
FROM top, t WHERE top.rows > 0.05 * t.total"""


HOT_KEYS_SQL = _hot("user_id")
HOT_PAGES_SQL = _hot("page_id")

LATEST_USER_PROFILE_SQL = f"""
WITH {LATEST_PROFILE_CTE.strip()}
SELECT user_id, join_date, country, device_type, subscription_type,
  timezone('UTC', updated_at) AS updated_at, versions FROM latest"""

USER_PROFILE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT user_id, join_date, country, device_type, subscription_type, updated_at
           FROM user_metadata WHERE user_id IS NOT NULL AND updated_at IS NOT NULL)
SELECT user_id, join_date, country, device_type, subscription_type,
  timezone('UTC', updated_at) AS valid_from, timezone('UTC', lead(updated_at) OVER w) AS valid_to,
  lead(1) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, join_date NULLS LAST,
  country NULLS LAST, device_type NULLS LAST, subscription_type NULLS LAST)"""

SUBSCRIPTION_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT user_id, join_date, country, device_type, subscription_type, updated_at
           FROM user_metadata
           WHERE user_id IS NOT NULL AND updated_at IS NOT NULL AND subscription_type IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at, join_date NULLS LAST,
             country NULLS LAST, device_type NULLS LAST, subscription_type) AS n FROM v),
typed AS (SELECT *, lag(subscription_type) OVER (PARTITION BY user_id ORDER BY n) AS from_type FROM placed),
begins AS (SELECT *, lag(updated_at) OVER (PARTITION BY user_id ORDER BY n) AS began
           FROM typed WHERE from_type IS NULL OR from_type <> subscription_type)
SELECT CAST(date_trunc('month', timezone('UTC', updated_at)) AS DATE) AS month, from_type,
  subscription_type AS to_type, count(*) AS changes,
  avg((epoch_us(updated_at) - epoch_us(began)) / 86400000000.0) AS avg_days_before
FROM begins WHERE from_type IS NOT NULL GROUP BY 1, 2, 3"""

PROFILE_MERGE_UPSERT_SQL = """
SELECT user_id, join_date, country, device_type, subscription_type,
  timezone('UTC', updated_at) AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
    join_date ASC NULLS LAST, country ASC NULLS LAST, device_type ASC NULLS LAST,
    subscription_type ASC NULLS LAST) AS rn
  FROM user_metadata WHERE user_id IS NOT NULL AND updated_at IS NOT NULL)
WHERE rn = 1"""

ENRICH_EVENTS_LATEST_PROFILE_SQL = f"""
WITH {LATEST_PROFILE_CTE.strip()}
SELECT e.user_id, timezone('UTC', e."timestamp") AS "timestamp", e.action_type, e.page_id,
  e.duration_ms, e.app_version, timezone('UTC', e.received_at) AS received_at,
  l.join_date, l.country, l.device_type, l.subscription_type
FROM user_interactions e LEFT JOIN latest l ON e.user_id = l.user_id"""

EVENTS_WITH_PROFILE_AS_OF_SQL = """
WITH e AS (SELECT row_number() OVER () AS eid, * FROM user_interactions),
c AS (
  SELECT e.eid, m.join_date, m.country, m.device_type, m.subscription_type, m.updated_at,
    row_number() OVER (PARTITION BY e.eid ORDER BY m.updated_at DESC, m.join_date ASC NULLS LAST,
      m.country ASC NULLS LAST, m.device_type ASC NULLS LAST, m.subscription_type ASC NULLS LAST) AS rn
  FROM e JOIN user_metadata m ON e.user_id = m.user_id
  WHERE m.updated_at IS NOT NULL AND m.updated_at <= e."timestamp")
SELECT e.user_id, timezone('UTC', e."timestamp") AS "timestamp", e.action_type, e.page_id,
  e.duration_ms, e.app_version, timezone('UTC', e.received_at) AS received_at,
  c.join_date, c.country, c.device_type, c.subscription_type,
  timezone('UTC', c.updated_at) AS profile_updated_at
FROM e LEFT JOIN c ON e.eid = c.eid AND c.rn = 1"""

METADATA_DUPLICATE_KEYS_SQL = """
SELECT user_id, count(*) AS profile_rows,
  count(DISTINCT (join_date, country, device_type, subscription_type, updated_at)) AS distinct_rows
FROM user_metadata GROUP BY user_id HAVING count(*) > 1"""

ORPHAN_EVENTS_SQL = """
SELECT user_id, count(*) AS events FROM user_interactions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_metadata WHERE user_id IS NOT NULL)
GROUP BY 1"""

IDLE_USERS_SQL = f"""
WITH {LATEST_PROFILE_CTE.strip()}
SELECT user_id, join_date FROM latest
WHERE user_id NOT IN (SELECT user_id FROM user_interactions WHERE user_id IS NOT NULL)"""

JOIN_DATE_AFTER_FIRST_EVENT_SQL = f"""
WITH f AS (SELECT user_id, min({UTC_DATE}) AS first_event_date FROM user_interactions
           WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1),
j AS (SELECT user_id, min(join_date) AS min_join_date FROM user_metadata
      WHERE user_id IS NOT NULL AND join_date IS NOT NULL GROUP BY 1)
SELECT user_id, first_event_date, min_join_date,
  CAST(min_join_date - first_event_date AS INTEGER) AS days_late
FROM f JOIN j USING (user_id) WHERE min_join_date > first_event_date"""

DEDUPE_INTERACTIONS_SQL = f"""
SELECT {EVENT_COLS}, timezone('UTC', min(received_at)) AS received_at
FROM user_interactions GROUP BY user_id, "timestamp", action_type, page_id, duration_ms, app_version"""

REDELIVERED_EVENTS_SQL = f"""
SELECT {EVENT_COLS}, count(*) AS deliveries, timezone('UTC', min(received_at)) AS first_received,
  timezone('UTC', max(received_at)) AS last_received
FROM user_interactions GROUP BY user_id, "timestamp", action_type, page_id, duration_ms, app_version
HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = f"""
SELECT {UTC_DATE} AS date, count(*) AS rows,
  count(*) FILTER (WHERE floor((epoch_us(received_at) - epoch_us("timestamp")) / 1000000.0) > 3600) AS late_rows,
  CAST(max(floor((epoch_us(received_at) - epoch_us("timestamp")) / 1000000.0)) AS BIGINT) AS max_delay_sec
FROM user_interactions WHERE "timestamp" IS NOT NULL GROUP BY 1"""

CLOCK_OUTLIERS_SQL = """
SELECT CASE WHEN "timestamp" IS NULL THEN 'missing' WHEN "timestamp" > received_at THEN 'future'
  WHEN epoch_us(received_at) - epoch_us("timestamp") > 2592000000000 THEN 'stale' ELSE 'ok' END AS category,
  count(*) AS rows
FROM user_interactions GROUP BY 1"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"count(DISTINCT \"{c}\") AS distinct_values FROM user_interactions"
    for c in ["user_id", "timestamp", "action_type", "page_id", "duration_ms", "app_version", "received_at"]
)

TOP_PAGES_DAILY_SQL = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, page_id, rows FROM (
  SELECT date, page_id, rows, row_number() OVER (PARTITION BY date ORDER BY rows DESC, page_id) AS rank
  FROM (SELECT {UTC_DATE} AS date, page_id, count(*) AS rows FROM user_interactions
        WHERE "timestamp" IS NOT NULL AND page_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

SKEW_JOIN_SQL = """
SELECT e.user_id, timezone('UTC', e."timestamp") AS "timestamp", e.action_type, e.page_id,
  e.duration_ms, e.app_version, timezone('UTC', e.received_at) AS received_at,
  m.join_date, m.country, m.device_type, m.subscription_type, timezone('UTC', m.updated_at) AS updated_at
FROM user_interactions e JOIN user_metadata m ON e.user_id = m.user_id"""

# Totals per date over all rows, the result a refreshed or streamed DAU table converges to.
ALL_TIME_DAILY_ACTIVE_USERS_SQL = f"""
SELECT {UTC_DATE} AS date, count(DISTINCT user_id) AS daily_active_users
FROM user_interactions WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1"""

HOT_KEY_MONITOR_SQL = """
WITH f AS (SELECT user_id, count(*) AS rows FROM user_interactions GROUP BY 1)
SELECT user_id, rows, rows > 0.05 * (SELECT sum(rows) FROM f) AS hot FROM f"""

PAGE_DWELL_TIME_SQL = """
WITH s AS (SELECT page_id, CASE WHEN duration_ms >= 0 THEN duration_ms END AS d
           FROM user_interactions WHERE page_id IS NOT NULL),
t AS (SELECT page_id, count(*) AS actions, count(d) AS timed_actions, sum(d) AS total_ms FROM s GROUP BY 1),
v AS (SELECT page_id, d, count(*) AS c FROM s WHERE d IS NOT NULL GROUP BY 1, 2),
c AS (SELECT page_id, d, sum(c) OVER (PARTITION BY page_id ORDER BY d
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM v),
q AS (SELECT c.page_id, min(c.d) FILTER (WHERE c.cum * 2 >= t.timed_actions) AS median_ms,
        min(c.d) FILTER (WHERE c.cum * 10 >= t.timed_actions * 9) AS p90_ms
      FROM c JOIN t ON c.page_id = t.page_id GROUP BY 1)
SELECT t.page_id, t.actions, t.timed_actions, CAST(t.total_ms AS BIGINT) AS total_ms, q.median_ms, q.p90_ms
FROM t LEFT JOIN q ON t.page_id = q.page_id"""
