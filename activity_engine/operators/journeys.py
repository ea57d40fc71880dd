"""What users do in the course of a session: steps taken in order, moves between pages.

One account can keep a single session open for months, so no session is put in
order as a whole.  Rows are ordered within each hour of a session, and what an
hour hands on to the next, a few values, is put together afterwards: at most one
row per session and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.time import utc_date
from activity_engine.operators import sessions as se
from activity_engine.runtime import materialized

FUNNEL_STEPS = ("view", "edit", "share")


def session_action_funnel(
    events: DataFrame,
    steps: tuple[str, str, str] = FUNNEL_STEPS,
    *,
    user: str = "user_id",
    ts: str = "timestamp",
    dur: str = "duration_ms",
    action: str = "action_type",
) -> DataFrame:
    """Per UTC date on which sessions start, how many of them reach each of three steps.

    A session reaches the first step with any such action, and each further one
    with an action strictly later than one that reached the step before.  Other
    actions may lie between, and letter case makes no difference.  Actions
    without a time are later than nothing.  Sessions without a start form the null date.

    Returns ``date``, ``sessions``, those that reach the first, second and third
    step as ``viewed_sessions``, ``edited_sessions`` and ``shared_sessions``, and
    ``funnel_share``, the share that reaches the third.
    """
    done = F.lower(action)
    first, second, third = (F.when(done == step, F.col(ts)) for step in steps)
    keys = [*se.HOUR_KEYS, user, "session_id"]
    rows = se.sessionize_by_hour(events.select(user, ts, dur, action), user=user, ts=ts, dur=dur)
    rows = rows.withColumn("_since", F.min(first).over(Window.partitionBy(*keys).orderBy(ts)))
    hours = rows.groupBy(*keys).agg(
        F.min(ts).alias("_start"),
        F.count(F.when(done == steps[0], 1)).alias("_firsts"),
        F.min(first).alias("_first"),
        F.min(second).alias("_second"),
        F.min(F.when(second > F.col("_since"), second)).alias("_second_after"),
        F.max(third).alias("_third"),
    )
    # In the hour of the first step, only what follows it counts; in later hours, all does.
    since = F.min("_first").over(Window.partitionBy(user, "session_id"))
    second_at = F.when(F.col("_second") > F.col("_since"), F.col("_second")).otherwise(F.col("_second_after"))
    sessions = (
        hours.withColumn("_since", since)
        .groupBy(user, "session_id")
        .agg(
            F.min("_start").alias("_start"),
            (F.sum("_firsts") > 0).alias("_viewed"),
            F.min(second_at).alias("_edited"),
            F.max("_third").alias("_third"),
        )
    )
    shared = F.count(F.when(F.col("_third") > F.col("_edited"), 1))
    return sessions.groupBy(utc_date("_start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("_viewed"), 1)).alias("viewed_sessions"),
        F.count("_edited").alias("edited_sessions"),
        shared.alias("shared_sessions"),
        (shared / F.count(F.lit(1))).alias("funnel_share"),
    )


def page_transitions(
    events: DataFrame,
    *,
    user: str = "user_id",
    ts: str = "timestamp",
    dur: str = "duration_ms",
    page: str = "page_id",
) -> DataFrame:
    """How often one page follows another within a session, by how many users.

    Rows without a user or a time are left out before sessions are formed, and
    rows without a page afterwards, so the pages around them are neighbours.
    Staying on a page is no move.  Repeated rows should be removed before.

    Returns ``from_page``, ``to_page``, ``moves``, ``users`` and ``share``, the
    part of all moves from that page.
    """
    known = events.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
    rows = se.sessionize_by_hour(known, user=user, ts=ts, dur=dur).where(F.col(page).isNotNull())
    in_hour = Window.partitionBy(*se.HOUR_KEYS, "session_id").orderBy(*se.event_order(rows, ts, dur))
    steps = rows.select(
        F.col(user).alias("user"),
        "session_id",
        F.floor(F.unix_seconds(ts) / F.lit(3600)).alias("hour"),
        F.col(page).alias("from_page"),
        F.lead(page).over(in_hour).alias("to_page"),
        (F.row_number().over(in_hour) == 1).alias("opens"),
    )
    # Most rows that stay on a page are needed no more.
    moved = F.col("to_page").isNull() | (F.col("from_page") != F.col("to_page"))
    steps = materialized(steps.where(moved | F.col("opens")), "page-steps")

    ends = steps.where(F.col("opens") | F.col("to_page").isNull()).groupBy("user", "session_id", "hour").agg(
        F.max(F.when(F.col("opens"), F.col("from_page"))).alias("first"),
        F.max(F.when(F.col("to_page").isNull(), F.col("from_page"))).alias("last"),
    )
    next_hour = Window.partitionBy("user", "session_id").orderBy("hour")
    between = ends.select("user", F.col("last").alias("from_page"), F.lead("first").over(next_hour).alias("to_page"))
    moves = (
        steps.select("user", "from_page", "to_page").unionByName(between).where("from_page <> to_page")
        .groupBy("from_page", "to_page", "user").agg(F.count(F.lit(1)).alias("moves"))
        .groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))
    )
    moves = materialized(moves, "page-moves")
    leaving = moves.groupBy("from_page").agg(F.sum("moves").alias("_all"))
    return moves.join(leaving, "from_page").select(
        "from_page", "to_page", "moves", "users", (F.col("moves") / F.col("_all")).alias("share")
    )
