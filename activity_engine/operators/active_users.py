"""Active-user reports: DAU, MAU, their splits, stickiness and retention.

Buckets are UTC calendar days and months.  Distinct counts are exact and go
through Spark's two-phase distinct aggregation: (bucket, user) pairs are
deduplicated map-side before the shuffle, so a very active account costs one
row per bucket rather than one per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.time import cutoff_timestamp, month_start, utc_date


def recent_events(
    df: DataFrame, as_of: dt.date | str, *, days: int = 365, ts: str = "timestamp"
) -> DataFrame:
    """Rows at or after midnight UTC of ``as_of`` minus ``days``; no upper bound.

    The cut-off is a literal, so Spark pushes it into the Parquet scan.
    """
    return df.where(F.col(ts) >= cutoff_timestamp(as_of, days))


def with_calendar(df: DataFrame, *, ts: str = "timestamp") -> DataFrame:
    """Add the UTC ``date`` of each row and its ``year`` and ``month``."""
    date = utc_date(ts)
    return df.withColumns({"date": date}).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )


def daily_active_users(df: DataFrame, *, user: str = "user_id", ts: str = "timestamp") -> DataFrame:
    """Distinct non-null users per UTC day, for days with any row."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(utc_date(ts).alias("date"))
        .agg(F.count_distinct(user).alias("daily_active_users"))
    )


def monthly_active_users(df: DataFrame, *, user: str = "user_id", ts: str = "timestamp") -> DataFrame:
    """Distinct non-null users per UTC calendar month, for months with any row."""
    dated = df.where(F.col(ts).isNotNull()).select(user, utc_date(ts).alias("date"))
    return dated.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.count_distinct(user).alias("monthly_active_users"))


def active_users_by_grain(df: DataFrame, *, user: str = "user_id", ts: str = "timestamp") -> DataFrame:
    """Daily and monthly active users in one table: ``grain``, ``period_start``.

    Each row contributes one (day, user) and one (month, user) pair to a
    single distinct count, so the input is read and parsed once for both
    reports and deduplicated map-side before the shuffle.
    """
    dated = df.where(F.col(ts).isNotNull()).select(F.col(user).alias("_u"), utc_date(ts).alias("_d"))
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("_d").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start("_d").alias("period_start")),
    )
    both = dated.select("_u", F.explode(periods).alias("_p")).select("_p.grain", "_p.period_start", "_u")
    return both.groupBy("grain", "period_start").agg(F.count_distinct("_u").alias("active_users"))


def active_users_by_attribute(
    df: DataFrame,
    profiles: DataFrame,
    attribute: str,
    *,
    grain: str = "day",
    user: str = "user_id",
    ts: str = "timestamp",
) -> DataFrame:
    """Distinct active users per bucket split by a current-profile attribute.

    ``profiles`` must hold at most one row per user (see
    ``latest_user_profile``).  Events are first reduced to distinct
    (bucket, user) pairs, so the join sees one row per user and bucket and a
    hot account cannot overload a join task.  Users without a profile fall
    under a null attribute.
    """
    dated = df.where(F.col(ts).isNotNull() & F.col(user).isNotNull()).select(
        F.col(user).alias("_u"), utc_date(ts).alias("date")
    )
    if grain == "day":
        keys = ["date"]
        pairs = dated.distinct()
    elif grain == "month":
        keys = ["year", "month"]
        pairs = dated.select("_u", F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    else:
        raise ValueError(f"unknown grain {grain!r}")
    attrs = profiles.select(F.col(user).alias("_u"), F.col(attribute))
    joined = pairs.join(attrs, on="_u", how="left")
    return joined.groupBy(*keys, attribute).agg(F.count_distinct("_u").alias("active_users"))


def active_users_by_column(
    df: DataFrame, column: str, *, user: str = "user_id", ts: str = "timestamp"
) -> DataFrame:
    """Distinct active users per UTC day and value of an event column."""
    return (
        df.where(F.col(ts).isNotNull() & F.col(user).isNotNull())
        .groupBy(utc_date(ts).alias("date"), F.col(column))
        .agg(F.count_distinct(user).alias("active_users"))
    )


def weekly_active_users(df: DataFrame, *, user: str = "user_id", ts: str = "timestamp") -> DataFrame:
    """Distinct non-null users per UTC calendar week (weeks start on Monday)."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.date_trunc("week", utc_date(ts)).cast("date").alias("week_start"))
        .agg(F.count_distinct(user).alias("weekly_active_users"))
    )


def rolling_active_users(
    df: DataFrame, *, days: int = 30, user: str = "user_id", ts: str = "timestamp"
) -> DataFrame:
    """For every day with activity, distinct users active in the ``days`` days ending then.

    A user's active day covers the days up to their next active day, ``days``
    of them at most, so each user covers a date once.  Adding where cover
    begins and subtracting where it ends leaves one row per date to sum up.
    """
    pairs = (
        df.where(F.col(ts).isNotNull())
        .select(F.col(user).alias("_u"), utc_date(ts).alias("_d"))
        .distinct()
    )
    following = F.lead("_d").over(Window.partitionBy("_u").orderBy("_d"))
    cover = pairs.where(F.col("_u").isNotNull()).select("_d", F.least(F.date_add("_d", days), following).alias("_end"))
    changes = cover.select(
        F.inline(
            F.array(
                F.struct(F.col("_d").alias("date"), F.lit(1).alias("_change")),
                F.struct(F.col("_end").alias("date"), F.lit(-1).alias("_change")),
            )
        )
    ).unionByName(pairs.select(F.col("_d").alias("date"), F.lit(0).alias("_change")).distinct())
    report_days = pairs.select(F.col("_d").alias("date")).distinct()
    counts = changes.groupBy("date").agg(F.sum("_change").alias("_change"))
    running = counts.select("date", F.sum("_change").over(Window.orderBy("date")).alias("rolling_active_users"))
    return running.join(report_days, "date", "left_semi")


def stickiness(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per month: mean DAU over the month's reported days, MAU and their ratio."""
    per_month = daily.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.avg("daily_active_users").alias("avg_dau"))
    joined = monthly.where(F.col("monthly_active_users") > 0).join(per_month, ["year", "month"], "inner")
    return joined.select(
        "year",
        "month",
        "avg_dau",
        "monthly_active_users",
        (F.col("avg_dau") / F.col("monthly_active_users")).alias("stickiness"),
    )


def _user_days(df: DataFrame, user: str, ts: str) -> DataFrame:
    return (
        df.where(F.col(ts).isNotNull() & F.col(user).isNotNull())
        .select(F.col(user).alias("_u"), utc_date(ts).alias("date"))
        .distinct()
    )


def new_vs_returning_daily(df: DataFrame, *, user: str = "user_id", ts: str = "timestamp") -> DataFrame:
    """Per UTC day: users active for the first time ever, and the others.

    A user's first day is the minimum over its distinct active days; both
    steps are aggregates, so no per-user timeline is materialised.
    """
    days = _user_days(df, user, ts)
    first = days.groupBy("_u").agg(F.min("date").alias("_first"))
    tagged = days.join(first, "_u", "inner")
    return tagged.groupBy("date").agg(
        F.sum(F.when(F.col("date") == F.col("_first"), 1).otherwise(0)).cast("long").alias("new_users"),
        F.sum(F.when(F.col("date") > F.col("_first"), 1).otherwise(0)).cast("long").alias("returning_users"),
    )


def daily_action_mix(df: DataFrame, *, user: str = "user_id", ts: str = "timestamp") -> DataFrame:
    """Per UTC day and action type: rows and distinct non-null users."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(utc_date(ts).alias("date"), F.col("action_type"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(user).alias("users"))
    )


def monthly_retention_cohorts(df: DataFrame, *, user: str = "user_id", ts: str = "timestamp") -> DataFrame:
    """Users by month of first activity, counted in each later active month."""
    months = (
        df.where(F.col(ts).isNotNull() & F.col(user).isNotNull())
        .select(F.col(user).alias("_u"), month_start(utc_date(ts)).alias("_m"))
        .distinct()
    )
    cohort = months.groupBy("_u").agg(F.min("_m").alias("cohort_month"))
    tagged = months.join(cohort, "_u", "inner").withColumn(
        "month_offset", F.months_between("_m", "cohort_month").cast("int")
    )
    counts = tagged.groupBy("cohort_month", "month_offset").agg(F.count("_u").alias("active_users"))
    sizes = cohort.groupBy("cohort_month").agg(F.count("_u").alias("cohort_size"))
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "month_offset", "active_users", "cohort_size"
    )


def approx_daily_active_users(
    df: DataFrame, *, rsd: float = 0.02, user: str = "user_id", ts: str = "timestamp"
) -> DataFrame:
    """HyperLogLog++ estimate of DAU (relative standard error ``rsd``).

    Each task keeps a fixed-size sketch per day instead of the set of users,
    so memory does not grow with the number of users.
    """
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(utc_date(ts).alias("date"))
        .agg(F.approx_count_distinct(user, rsd).alias("approx_active_users"))
    )


def approx_monthly_active_users(
    df: DataFrame, *, rsd: float = 0.02, user: str = "user_id", ts: str = "timestamp"
) -> DataFrame:
    """HyperLogLog++ estimate of MAU (relative standard error ``rsd``)."""
    dated = df.where(F.col(ts).isNotNull()).select(user, utc_date(ts).alias("date"))
    return dated.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.approx_count_distinct(user, rsd).alias("approx_active_users")
    )


def first_rows_by(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)

