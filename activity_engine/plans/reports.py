"""Standard reports over a dataset folder.

Active-user reports look back one year from a reporting date; they default to
``REPORT_AS_OF`` so that reruns are reproducible, and callers pass their own.
Reports that store results write under the session's shared folder (see
:mod:`activity_engine.runtime`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine import runtime
from activity_engine.functions.time import cutoff_timestamp, utc_date
from activity_engine.operators import active_users as au
from activity_engine.operators import concurrency, journeys
from activity_engine.operators import profiles as pr
from activity_engine.operators import quality as qa
from activity_engine.operators import sessions as se
from activity_engine.operators import sketches as sk
from activity_engine.operators import skew
from activity_engine.operators.sampling import sample_users
from activity_engine.sources import tables
from activity_engine.sources.files import write_parquet

REPORT_AS_OF = dt.date(2025, 4, 1)
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
PERCENTILES = [0.5, 0.9, 0.99]

# Session length bands: label and lower bound in ms (upper bound is the next).
LENGTH_BANDS = [
    ("0-10s", 0),
    ("10s-1m", 10_000),
    ("1m-5m", 60_000),
    ("5m-30m", 300_000),
    ("30m-2h", 1_800_000),
    ("2h+", 7_200_000),
]


def _recent(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return au.recent_events(tables.interactions(spark, root), as_of)


# Active users -------------------------------------------------------------


def recent_events(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Interaction rows of the year before ``as_of`` (no upper bound)."""
    return _recent(spark, root, as_of)


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every interaction with its UTC date, year and month."""
    return au.with_calendar(tables.interactions(spark, root))


def daily_active_users(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Distinct users per UTC day over the year before ``as_of``."""
    return au.daily_active_users(_recent(spark, root, as_of))


def monthly_active_users(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Distinct users per UTC calendar month over the year before ``as_of``."""
    return au.monthly_active_users(_recent(spark, root, as_of))


def weekly_active_users(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Distinct users per UTC week (Monday start) over the year before ``as_of``."""
    return au.weekly_active_users(_recent(spark, root, as_of))


def rolling_monthly_active_users(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Per active day of the year before ``as_of``, distinct users in the 30 days ending that day.

    The first days also count users of the 29 days before that year.
    """
    events = au.recent_events(tables.interactions(spark, root), as_of, days=365 + 29)
    rolling = au.rolling_active_users(events, days=30)
    return rolling.where(F.col("date") >= F.to_date(cutoff_timestamp(as_of, 365)))


def dau_preview(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The first twenty days of the DAU report, in date order."""
    return au.first_rows_by(daily_active_users(spark, root, as_of), ["date"], 20)


def dau_by_country(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """DAU split by each user's current country."""
    latest = pr.latest_user_profile(tables.profiles(spark, root))
    return au.active_users_by_attribute(_recent(spark, root, as_of), latest, "country", grain="day")


def mau_by_subscription(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """MAU split by each user's current subscription type."""
    latest = pr.latest_user_profile(tables.profiles(spark, root))
    return au.active_users_by_attribute(
        _recent(spark, root, as_of), latest, "subscription_type", grain="month"
    )


def dau_by_app_version(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Distinct daily users per app version."""
    return au.active_users_by_column(_recent(spark, root, as_of), "app_version")


def dau_mau_stickiness(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Mean DAU over MAU per month."""
    recent = _recent(spark, root, as_of)
    return au.stickiness(au.daily_active_users(recent), au.monthly_active_users(recent))


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, first-time users and returning users (whole history)."""
    return au.new_vs_returning_daily(tables.interactions(spark, root))


def daily_action_mix(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Rows and distinct users per day and action type."""
    return au.daily_action_mix(_recent(spark, root, as_of))


def monthly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Users per first-activity month, active in each later month."""
    return au.monthly_retention_cohorts(tables.interactions(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Estimated DAU (HyperLogLog++, 2% relative standard error)."""
    return au.approx_daily_active_users(_recent(spark, root, as_of))


def approx_monthly_active_users(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Estimated MAU (HyperLogLog++, 2% relative standard error)."""
    return au.approx_monthly_active_users(_recent(spark, root, as_of))


# Sessions -----------------------------------------------------------------


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return se.session_table(tables.interactions(spark, root))


def event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every interaction with its end time and the idle gap before it."""
    return se.event_gaps(tables.interactions(spark, root))


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Every interaction with its gap and session id."""
    return se.sessionize(tables.interactions(spark, root))


def session_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Length and action count of every session."""
    return se.session_metrics(_sessions(spark, root))


def user_session_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean session length and actions per session for every user."""
    return se.user_session_metrics(_sessions(spark, root))


def session_table(spark: SparkSession, root: str) -> DataFrame:
    """The session table, stored as Parquet and read back."""
    path = runtime.new_work_dir(spark, "sessions")
    write_parquet(_sessions(spark, root), path)
    return spark.read.parquet(path)


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the most sessions open at once and when that was reached first."""
    return concurrency.peak_concurrent_sessions(_sessions(spark, root))


def session_action_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the sessions with a view, then an edit, then a share."""
    return journeys.session_action_funnel(tables.interactions(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often one page follows another within a session, each event taken once."""
    return journeys.page_transitions(qa.dedupe_interactions(tables.interactions(spark, root)))


def sessions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Sessions started per UTC day, their mean length, share of one-event sessions."""
    s = _sessions(spark, root)
    return s.groupBy(utc_date("session_start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum("session_ms") / F.count("session_ms") / F.lit(1000)).alias("avg_session_sec"),
        (F.count(F.when(F.col("events") == 1, 1)) / F.count(F.lit(1))).alias("single_event_share"),
    )


def session_metrics_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Mean session length and actions per session by current device type.

    Sessions are summed per user before joining the one-row-per-user
    profile, so the join never sees a user's sessions one by one.
    """
    per_user = _sessions(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("session_ms").alias("_ms"),
        F.count("session_ms").alias("_known"),
        F.sum("actions").alias("_actions"),
    )
    device = pr.latest_user_profile(tables.profiles(spark, root)).select("user_id", "device_type")
    joined = per_user.join(device, "user_id", "left")
    return joined.groupBy("device_type").agg(
        F.sum("_n").alias("sessions"),
        (F.sum("_ms") / F.sum("_known") / F.lit(1000)).alias("avg_session_sec"),
        (F.sum("_actions") / F.sum("_n")).alias("avg_actions"),
    )


def session_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per length band."""
    ms = F.col("session_ms")
    band = F.when(ms.isNull(), "unknown").when(ms < 0, "negative")
    uppers = [low for _, low in LENGTH_BANDS[1:]]
    for (label, _), upper in zip(LENGTH_BANDS, uppers):
        band = band.when(ms < upper, label)
    band = band.otherwise(LENGTH_BANDS[-1][0])
    return _sessions(spark, root).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("sessions"))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: events, first and last activity, active days and sessions."""
    events = tables.interactions(spark, root)
    activity = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct(utc_date("timestamp")).alias("active_days"),
    )
    sessions = se.session_table(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    joined = activity.join(sessions, activity["user_id"].eqNullSafe(sessions["user_id"]), "left")
    return joined.select(
        activity["user_id"], "events", "first_seen", "last_seen", "active_days",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
    )


def _percentile_row(spark: SparkSession, n: int, values: list) -> DataFrame:
    return spark.createDataFrame(
        [(n, *values)], "sessions bigint, p50_ms bigint, p90_ms bigint, p99_ms bigint"
    )


def session_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of session length."""
    n, values = sk.exact_quantiles(_sessions(spark, root), "session_ms", PERCENTILES)
    return _percentile_row(spark, n, values)


def approx_session_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of session length (rank error 1e-4)."""
    q = sk.approx_quantiles(_sessions(spark, root), "session_ms", PERCENTILES)
    return q.select(
        F.col("n").alias("sessions"),
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])],
    )


def sampled_user_session_metrics(
    spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """User session metrics on a reproducible sample of users (whole timelines)."""
    sampled = sample_users(tables.interactions(spark, root), fraction, seed)
    return se.user_session_metrics(se.session_table(sampled))


# Keys and skew ------------------------------------------------------------


def key_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Interaction rows per user id."""
    return skew.key_frequencies(tables.interactions(spark, root), "user_id")


def top_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten user ids with most rows, ranked."""
    return skew.top_keys(tables.interactions(spark, root), "user_id", 10)


def hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten user ids holding more than 5% of all rows."""
    return skew.hot_keys(tables.interactions(spark, root), "user_id", k=10, min_share=0.05)


def hot_pages(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten page ids holding more than 5% of all rows."""
    return skew.hot_keys(tables.interactions(spark, root), "page_id", k=10, min_share=0.05)


def salt_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every interaction with its salt bucket (hot user ids over ten buckets)."""
    events = tables.interactions(spark, root)
    hot = skew.plan_hot_keys(events, "user_id", k=10, min_share=0.05, buckets=10)
    return skew.salt_keys(events, "user_id", hot)


def approx_top_users(spark: SparkSession, root: str) -> DataFrame:
    """Heaviest user ids and their estimated rows, from bounded summaries."""
    return sk.approx_top_keys(tables.interactions(spark, root), "user_id", k=10)


# Profiles -------------------------------------------------------------------


def latest_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """One current profile row per user with its version count."""
    return pr.latest_user_profile(tables.profiles(spark, root))


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every profile version with its validity interval."""
    return pr.user_profile_history(tables.profiles(spark, root))


def subscription_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per month, changes from one subscription type to another and the time before them."""
    return pr.subscription_changes(tables.profiles(spark, root))


def profile_merge_upsert(
    spark: SparkSession, root: str, split: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Store profiles known before ``split``, then merge the later ones in place."""
    rows = tables.profiles(spark, root)
    cut = F.lit(dt.datetime.combine(split, dt.time(), tzinfo=dt.timezone.utc))
    path = runtime.new_work_dir(spark, "profiles")
    write_parquet(pr.current_profiles(rows.where(F.col("updated_at") < cut)), path)
    merge_into(spark, path, rows.where(F.col("updated_at") >= cut))
    return spark.read.parquet(path)


def merge_into(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge ``batch`` into the current-profile table stored at ``path``.

    The merged table is written to its own folder before it replaces the
    stored files, so the overwrite never reads the files it is replacing.
    """
    merged = runtime.materialized(pr.merge_profiles(spark.read.parquet(path), batch), "profiles-merged")
    write_parquet(merged, path)


def enrich_events_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every interaction with its user's current profile attributes."""
    return pr.enrich_with_latest_profile(tables.interactions(spark, root), tables.profiles(spark, root))


def events_with_profile_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every interaction with the profile version in effect at its time."""
    return pr.events_with_profile_as_of(tables.interactions(spark, root), tables.profiles(spark, root))


def metadata_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """User ids with more than one profile row."""
    return qa.metadata_duplicate_keys(tables.profiles(spark, root))


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Acting users without a profile, with their event counts."""
    return qa.orphan_events(tables.interactions(spark, root), tables.profiles(spark, root))


def idle_users(spark: SparkSession, root: str) -> DataFrame:
    """Profiled users who never act."""
    latest = pr.latest_user_profile(tables.profiles(spark, root))
    return qa.idle_users(tables.interactions(spark, root), latest)


def join_date_after_first_event(spark: SparkSession, root: str) -> DataFrame:
    """Users whose sign-up date is after their first activity day."""
    return qa.join_date_after_first_event(tables.interactions(spark, root), tables.profiles(spark, root))


# Quality ----------------------------------------------------------------------


def dedupe_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated interaction table, written and read back."""
    path = runtime.new_work_dir(spark, "deduped")
    write_parquet(qa.dedupe_interactions(tables.interactions(spark, root)), path)
    return spark.read.parquet(path)


def redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once."""
    return qa.redelivered_events(tables.interactions(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, rows arriving over an hour late and the worst delay."""
    return qa.late_arrivals(tables.interactions(spark, root))


def clock_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rows per client-clock trust category."""
    return qa.clock_outliers(tables.interactions(spark, root))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and distinct values per interaction column."""
    return qa.column_null_profile(tables.interactions(spark, root))


def page_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    """Per page: actions, total time spent and typical time per action."""
    return qa.page_dwell_time(tables.interactions(spark, root))


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten most visited pages per UTC day."""
    return qa.top_pages_daily(tables.interactions(spark, root))
