"""Profile history: current profile, validity intervals, upserts, as-of joins.

A user can have several profile versions over time.  Joining events to the
raw profile table multiplies events, so reports join to one current row per
user, or to the version valid at each event's time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.time import MICROS_PER_DAY, month_start, utc_date
from activity_engine.operators.skew import plan_hot_keys, salted_join
from activity_engine.schemas import PROFILE_ATTRIBUTES


def _preference(updated_first: bool = True) -> list[Column]:
    """Sort key preferring the newest version, then smallest attributes, nulls last."""
    key = [F.col("updated_at").isNull(), -F.unix_micros("updated_at")] if updated_first else []
    for c in PROFILE_ATTRIBUTES:
        key += [F.col(c).isNull(), F.col(c)]
    return key


def _pick_newest(df: DataFrame, user: str = "user_id") -> DataFrame:
    """One row per user: newest ``updated_at``, ties by smallest attributes.

    An aggregate (``min_by`` over a preference key), so each task combines
    partial winners and no user's history is gathered in one place.
    """
    cols = [user, *PROFILE_ATTRIBUTES, "updated_at"]
    picked = df.groupBy(user).agg(
        F.min_by(F.struct(*cols), F.struct(*_preference())).alias("_p"),
        F.count(F.lit(1)).alias("versions"),
    )
    return picked.select(*[F.col(f"_p.{c}").alias(c) for c in cols], "versions")


def latest_user_profile(profiles: DataFrame, user: str = "user_id") -> DataFrame:
    """The current profile per user and how many versions (rows) it has."""
    return _pick_newest(profiles.where(F.col(user).isNotNull()), user)


VERSION_BUCKET_SECONDS = 86400


def _with_next_time(df: DataFrame, user: str, time_col: str, order: list[Column]) -> DataFrame:
    """Add ``_next``: the ``time_col`` of the user's next row in ``order``.

    Rows are windowed per (user, day of ``time_col``), and the last row of a
    day takes the earliest time of the user's next day with rows, from a
    small per-(user, day) table, so no user's whole history meets in one task.
    """
    day = F.floor(F.unix_seconds(F.col(time_col)) / F.lit(VERSION_BUCKET_SECONDS)).cast("long")
    keyed = df.withColumn("_day", day)
    within = keyed.withColumn("_next", F.lead(time_col).over(Window.partitionBy(user, "_day").orderBy(*order)))
    days = keyed.groupBy(user, "_day").agg(F.min(time_col).alias("_first"))
    after = days.select(
        user, "_day", F.lead("_first").over(Window.partitionBy(user).orderBy("_day")).alias("_after")
    )
    joined = within.join(after, [user, "_day"], "inner")
    return joined.withColumn("_next", F.coalesce(F.col("_next"), F.col("_after"))).drop("_day", "_after")


def _with_previous(df: DataFrame, user: str, time_col: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value``, never null, of the user's previous row in ``order``.

    As in :func:`_with_next_time`, rows are windowed per (user, day), and the
    first row of a day takes the last value of the user's previous day with rows.
    """
    day = F.floor(F.unix_seconds(F.col(time_col)) / F.lit(VERSION_BUCKET_SECONDS)).cast("long")
    in_day = Window.partitionBy(user, "_day").orderBy(*order)
    within = df.withColumn("_day", day).withColumns(
        {name: F.lag(value).over(in_day), "_closes": F.lead(F.lit(1)).over(in_day).isNull()}
    )
    before = within.where("_closes").select(
        user, "_day", F.lag(value).over(Window.partitionBy(user).orderBy("_day")).alias("_before")
    )
    joined = within.join(before, [user, "_day"], "inner")
    return joined.withColumn(name, F.coalesce(F.col(name), F.col("_before"))).drop("_day", "_closes", "_before")


def _distinct_versions(profiles: DataFrame, user: str) -> DataFrame:
    """The versions of known users at known times, exact copies once."""
    return profiles.where(F.col(user).isNotNull() & F.col("updated_at").isNotNull()).dropDuplicates(
        [user, *PROFILE_ATTRIBUTES, "updated_at"]
    )


def _version_order() -> list[Column]:
    return [F.col("updated_at").asc()] + [F.col(c).asc_nulls_last() for c in PROFILE_ATTRIBUTES]


def subscription_changes(profiles: DataFrame, user: str = "user_id") -> DataFrame:
    """Per month and pair of subscription types, how many changes from one to the other.

    Versions without a type are left out, and versions that repeat the type
    before them alter nothing.  Returns ``month`` (its first day, UTC),
    ``from_type``, ``to_type``, ``changes`` and ``avg_days_before``: the mean time
    since the user's previous change, or their first version, in days.
    """
    versions = _distinct_versions(profiles, user).where(F.col("subscription_type").isNotNull())
    typed = _with_previous(versions, user, "updated_at", _version_order(), "subscription_type", "from_type")
    # The first version and all changes: where a stay on one type begins.
    begins = typed.where(F.col("from_type").isNull() | (F.col("from_type") != F.col("subscription_type")))
    stays = _with_previous(begins, user, "updated_at", _version_order(), "updated_at", "_began")
    micros = F.unix_micros("updated_at") - F.unix_micros("_began")
    return (
        stays.where(F.col("from_type").isNotNull())
        .groupBy(month_start(utc_date("updated_at")).cast("date").alias("month"), "from_type", F.col("subscription_type").alias("to_type"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            # Whole numbers are summed up, so the order of rows makes no difference.
            (F.sum(micros.cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / F.lit(MICROS_PER_DAY)).alias("avg_days_before"),
        )
    )


def user_profile_history(profiles: DataFrame, user: str = "user_id") -> DataFrame:
    """Every distinct version with ``valid_from``/``valid_to`` and ``is_current``.

    Versions are ordered by ``updated_at`` then the attributes; each is
    valid until the next version's ``updated_at``.
    """
    linked = _with_next_time(_distinct_versions(profiles, user), user, "updated_at", _version_order())
    return linked.select(
        user,
        *PROFILE_ATTRIBUTES,
        F.col("updated_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def merge_profiles(stored: DataFrame, batch: DataFrame, user: str = "user_id") -> DataFrame:
    """Upsert a batch into a current-profile table (one row per user each).

    A batch row is inserted for a new user and replaces the stored row only
    when its ``updated_at`` is later, so merging the same batch twice is a
    no-op.  Both sides hold one row per user, so the full outer join is
    balanced.
    """
    cols = [user, *PROFILE_ATTRIBUTES, "updated_at"]
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    b = _pick_newest(batch.where(F.col(user).isNotNull() & F.col("updated_at").isNotNull()), user).select(
        *[F.col(c).alias(f"b_{c}") for c in cols]
    )
    joined = s.join(b, F.col(f"s_{user}") == F.col(f"b_{user}"), "full_outer")
    take_batch = F.col(f"s_{user}").isNull() | (
        F.col(f"b_{user}").isNotNull() & (F.col("b_updated_at") > F.col("s_updated_at"))
    )
    return joined.select(
        *[F.when(take_batch, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in cols]
    )


def current_profiles(rows: DataFrame, user: str = "user_id") -> DataFrame:
    """One newest row per user from rows with a user id and ``updated_at``."""
    clean = rows.where(F.col(user).isNotNull() & F.col("updated_at").isNotNull())
    return _pick_newest(clean, user).drop("versions")


def profile_as_of_intervals(profiles: DataFrame, user: str = "user_id") -> DataFrame:
    """Per user and distinct ``updated_at``: the winning version and its interval.

    The winner among versions sharing an ``updated_at`` has the smallest
    attributes; it is in effect from that instant until the next distinct
    ``updated_at`` of the user.
    """
    clean = profiles.where(F.col(user).isNotNull() & F.col("updated_at").isNotNull())
    winners = clean.groupBy(user, "updated_at").agg(
        F.min_by(F.struct(*PROFILE_ATTRIBUTES), F.struct(*_preference(updated_first=False))).alias("_p")
    )
    linked = _with_next_time(winners, user, "updated_at", [F.col("updated_at").asc()])
    return linked.select(
        user,
        *[F.col(f"_p.{c}").alias(c) for c in PROFILE_ATTRIBUTES],
        F.col("updated_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
    )


def events_with_profile_as_of(
    events: DataFrame, profiles: DataFrame, *, user: str = "user_id", ts: str = "timestamp"
) -> DataFrame:
    """Each event with the profile version in effect at its time (left join).

    A range join: equal user and ``valid_from <= ts < valid_to``.  Each event
    matches at most one interval.  Hot users are salted, so one busy account
    is spread over several join tasks.
    """
    intervals = profile_as_of_intervals(profiles, user)
    hot = plan_hot_keys(events, user, k=10, min_share=0.01)
    cond = (F.col(f"_e.{ts}") >= F.col("_d.valid_from")) & (
        F.col("_d.valid_to").isNull() | (F.col(f"_e.{ts}") < F.col("_d.valid_to"))
    )
    joined = salted_join(events, intervals, user, hot, how="left", condition=cond, strategy="auto")
    return joined.select(
        *events.columns,
        *PROFILE_ATTRIBUTES,
        F.col("valid_from").alias("profile_updated_at"),
    )


def enrich_with_latest_profile(
    events: DataFrame, profiles: DataFrame, *, user: str = "user_id"
) -> DataFrame:
    """Each event with its user's current profile attributes (left join)."""
    latest = latest_user_profile(profiles, user).select(user, *PROFILE_ATTRIBUTES)
    hot = plan_hot_keys(events, user, k=10, min_share=0.01)
    return salted_join(events, latest, user, hot, how="left", strategy="auto")
