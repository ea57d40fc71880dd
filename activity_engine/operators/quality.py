"""Data-quality reports on the interaction and profile tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.time import utc_date
from activity_engine.schemas import EVENT_COLUMNS

LATENESS_SECONDS = 3600
STALE_SECONDS = 30 * 86400
HOUR_MICROS = 3_600_000_000
#: Durations that agree above these low bits (of milliseconds) form a band.
BAND_BITS = 12


def dedupe_interactions(df: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per distinct event (nulls equal) with its first ``received_at``."""
    return df.groupBy(*columns).agg(F.min("received_at").alias("received_at"))


def redelivered_events(df: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Events delivered more than once, with delivery count and time span."""
    return (
        df.groupBy(*columns)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("deliveries") > 1)
    )


def overactive_accounts(df: DataFrame, limit: int, *, user: str = "user_id", ts: str = "timestamp") -> DataFrame:
    """Users with more than ``limit`` actions within some 60 minutes.

    Every action opens such a period.  Rows are counted by hour of the clock, and
    each also appears in the hour before, whose periods may reach it; so no
    user's whole timeline meets in one task.  Rows without a user or a time are
    left out; repeated rows should be removed before.

    Returns the user, their ``actions``, the most in one period as
    ``peak_actions``, and ``peak_start``, when the first such period begins.
    """
    at = F.unix_micros(ts)
    hour = F.floor(at / F.lit(HOUR_MICROS))
    places = F.array(
        F.struct(hour.alias("hour"), F.lit(True).alias("own")), F.struct((hour - 1).alias("hour"), F.lit(False).alias("own"))
    )
    rows = df.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).select(user, at.alias("_at"), F.inline(places))
    period = Window.partitionBy(user, "hour").orderBy("_at").rangeBetween(0, HOUR_MICROS - 1)
    counted = rows.withColumn("_n", F.count(F.lit(1)).over(period)).where("own")
    # Of equal counts, the earliest has the largest negated time.
    peak = F.max(F.struct("_n", (-F.col("_at")).alias("_at")))
    return (
        counted.groupBy(user)
        .agg(F.count(F.lit(1)).alias("actions"), peak.alias("_peak"))
        .where(F.col("_peak._n") > limit)
        .select(user, "actions", F.col("_peak._n").alias("peak_actions"), F.timestamp_micros(-F.col("_peak._at")).alias("peak_start"))
    )


def late_arrivals(df: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Per event day: rows, rows later than ``lateness_seconds``, worst delay."""
    delay = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1_000_000)
    ).cast("long")
    return (
        df.where(F.col("timestamp").isNotNull())
        .select(utc_date("timestamp").alias("date"), delay.alias("_delay"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > lateness_seconds, 1)).alias("late_rows"),
            F.max("_delay").alias("max_delay_sec"),
        )
    )


def clock_outliers(df: DataFrame, stale_seconds: int = STALE_SECONDS) -> DataFrame:
    """Rows per trust category of the client clock: missing, future, stale, ok."""
    age_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    category = (
        F.when(F.col("timestamp").isNull(), "missing")
        .when(F.col("timestamp") > F.col("received_at"), "future")
        .when(age_us > F.lit(stale_seconds * 1_000_000), "stale")
        .otherwise("ok")
    )
    return df.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("rows"))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: null count and distinct non-null values.

    Each column is read and grouped by itself.  Counting all of them side by side
    would make a row as wide as the table for every value of every column.
    """

    def profile(column: str) -> DataFrame:
        values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0))
        return values.agg(F.coalesce(nulls, F.lit(0)).alias("nulls"), F.count("value").alias("distinct_values")).select(
            F.lit(column).alias("column_name"), "nulls", "distinct_values"
        )

    return reduce(DataFrame.unionByName, map(profile, df.columns))


def metadata_duplicate_keys(profiles: DataFrame, user: str = "user_id") -> DataFrame:
    """User ids with more than one profile row, and how many distinct rows."""
    full = F.struct(*[F.col(c) for c in profiles.columns])
    return (
        profiles.groupBy(user)
        .agg(F.count(F.lit(1)).alias("profile_rows"), F.count_distinct(full).alias("distinct_rows"))
        .where(F.col("profile_rows") > 1)
    )


def _event_counts(events: DataFrame, user: str) -> DataFrame:
    return events.where(F.col(user).isNotNull()).groupBy(user).agg(F.count(F.lit(1)).alias("events"))


def orphan_events(events: DataFrame, profiles: DataFrame, user: str = "user_id") -> DataFrame:
    """Acting users without any profile row, with their event counts.

    Events are counted per user before the anti join, so the join sees one
    row per user however skewed the events are.
    """
    known = profiles.where(F.col(user).isNotNull()).select(user).distinct()
    return _event_counts(events, user).join(known, user, "left_anti")


def idle_users(
    events: DataFrame, latest_profiles: DataFrame, user: str = "user_id"
) -> DataFrame:
    """Profiled users who never act, with their current ``join_date``."""
    acting = events.where(F.col(user).isNotNull()).select(user).distinct()
    return latest_profiles.select(user, "join_date").join(acting, user, "left_anti")


def join_date_after_first_event(
    events: DataFrame, profiles: DataFrame, user: str = "user_id"
) -> DataFrame:
    """Users whose earliest sign-up date is after the day of their first event."""
    first = (
        events.where(F.col(user).isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(user)
        .agg(F.min("timestamp").alias("_t"))
        .select(user, utc_date("_t").alias("first_event_date"))
    )
    joined_on = (
        profiles.where(F.col(user).isNotNull() & F.col("join_date").isNotNull())
        .groupBy(user)
        .agg(F.min("join_date").alias("min_join_date"))
    )
    both = first.join(joined_on, user, "inner").where(F.col("min_join_date") > F.col("first_event_date"))
    return both.select(
        user,
        "first_event_date",
        "min_join_date",
        F.datediff("min_join_date", "first_event_date").alias("days_late"),
    )


def top_pages_daily(df: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` pages with most rows, ranked (ties by page id)."""
    counts = (
        df.where(F.col("timestamp").isNotNull() & F.col("page_id").isNotNull())
        .groupBy(utc_date("timestamp").alias("date"), "page_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("date").orderBy(F.desc("rows"), F.asc("page_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "page_id", "rows")


def page_dwell_time(df: DataFrame) -> DataFrame:
    """Per page: actions, total time spent, exact median and 90th percentile.

    Only known, non-negative durations count as time spent; a percentile is
    the smallest duration with at least that share of the page's timed
    actions at or below it.  Rows are first reduced to (page, duration)
    counts.  A running count over bands of some four seconds finds the bands
    that hold a percentile, and only within those are single durations walked,
    so no window grows with a page's popularity.
    """
    spent = df.where(F.col("page_id").isNotNull()).select(
        "page_id", F.when(F.col("duration_ms") >= 0, F.col("duration_ms")).alias("_d")
    )
    totals = spent.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count("_d").alias("timed_actions"),
        F.sum("_d").alias("total_ms"),
    )
    values = spent.where(F.col("_d").isNotNull()).groupBy("page_id", "_d").agg(F.count(F.lit(1)).alias("_c"))
    values = values.withColumn("_band", F.shiftright("_d", BAND_BITS))

    def reached(count: str) -> Column:
        """How many of the two percentiles lie at or below a running count."""
        median, p90 = F.col(count) * 2 >= F.col("timed_actions"), F.col(count) * 10 >= F.col("timed_actions") * 9
        return median.cast("int") + p90.cast("int")

    over_bands = Window.partitionBy("page_id").orderBy("_band").rowsBetween(Window.unboundedPreceding, 0)
    bands = (
        values.groupBy("page_id", "_band").agg(F.sum("_c").alias("_n"))
        .withColumn("_upto", F.sum("_n").over(over_bands))
        .withColumn("_before", F.col("_upto") - F.col("_n"))
        .join(totals.select("page_id", "timed_actions"), "page_id")
        .where(reached("_upto") > reached("_before"))
    )
    within = Window.partitionBy("page_id", "_band").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    cum = values.join(bands, ["page_id", "_band"]).withColumn("_cum", F.col("_before") + F.sum("_c").over(within))
    quantiles = cum.groupBy("page_id").agg(
        F.min(F.when(F.col("_cum") * 2 >= F.col("timed_actions"), F.col("_d"))).alias("median_ms"),
        F.min(F.when(F.col("_cum") * 10 >= F.col("timed_actions") * 9, F.col("_d"))).alias("p90_ms"),
    )
    return totals.join(quantiles, "page_id", "left").select(
        "page_id", "actions", "timed_actions", "total_ms", "median_ms", "p90_ms"
    )
