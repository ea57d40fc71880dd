"""Duration-aware sessions.

An event starts at its timestamp cut to whole seconds and ends ``duration_ms``
later.  The idle gap before an event is its start minus the end of the same
user's previous event (in timestamp order), so a long action keeps a session
open.  A gap over 30 minutes, or a missing gap (first event, missing time or
duration), starts a new session.  Session ids are the running count of starts
over timestamps, so events sharing a timestamp share a session id.

Skew.  A single account can hold a large share of all events, and a window
partitioned by user would put its whole timeline into one task.  Each user's
timeline is therefore cut into time buckets of one hour.  (A caller that knows
its heavy users may name them; everybody else then gets buckets of one week.)

1. rows are shuffled once by (user, bucket); one sort and window pass
   computes gaps inside each bucket, treating each bucket's first event as
   a provisional session start, and numbers sessions locally;
2. rows are reduced to segments, one per (user, bucket, local session),
   carrying sums, counts and the bucket's first start and last end;
3. a small per-user window over buckets hands each bucket the previous
   bucket's last end, fixes the first event's gap and start flag, and sums
   the starts of earlier buckets into an offset;
4. offset plus local number gives the user's global session id.

Steps 3 and 4 touch at most one row per user and hour of activity (bounded
by the time span, not the data volume) or per segment.  Events without a
timestamp have no gap and all share one session id (the number of such
events), so they are spread over hash buckets instead of one group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.time import start_ms
from activity_engine.runtime import materialized

SESSION_GAP_MS = 30 * 60 * 1000
BUCKET_SECONDS = 3600
COARSE_BUCKET_SECONDS = 7 * 86400
HEAVY_USERS = 1000
HEAVY_MIN_ROWS = 10_000
UNTIMED_SPREAD = 64

# Order of a user's events: time first, then duration, then the remaining
# columns so that the previous event is well defined for every row.
TIEBREAK_COLUMNS = ["received_at", "action_type", "page_id", "app_version"]

_KEYS = ["_un", "_uk", "_tb", "_b"]
_USER = ["_un", "_uk"]
HOUR_KEYS = _KEYS


def _end_order(ts: str, dur: str) -> Column:
    """A DECIMAL(38,0) that orders events by (time, duration nulls last).

    Events tied on it end at the same instant, so ``max_by(end, key)``
    returns the end of the last event in order; unlike a struct key it keeps
    the aggregate hash-based.
    """
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    late = F.col(dur).isNull().cast("int").cast("decimal(38,0)")
    dur_part = F.coalesce(F.col(dur), F.lit(0)).cast("decimal(38,0)") + _decimal(1 << 63)
    return ((micros * F.lit(2) + late) * _decimal(1 << 64) + dur_part).cast("decimal(38,0)")


def _decimal(value: int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def event_order(df: DataFrame, ts: str, dur: str) -> list[Column]:
    cols = [F.col(ts).asc_nulls_first(), F.col(dur).asc_nulls_last()]
    cols += [F.col(c).asc_nulls_last() for c in TIEBREAK_COLUMNS if c in df.columns]
    return cols


def heavy_users(df: DataFrame, user: str = "user_id", *, k: int = HEAVY_USERS, min_rows: int = HEAVY_MIN_ROWS) -> list:
    """The ``k`` users with most rows (at least ``min_rows``), for fine buckets.

    At most ``k`` values reach the driver.  A user outside the list holds
    fewer rows than the ``k``-th heaviest, so at most ``1/k`` of all rows.
    """
    top = (
        df.groupBy(user)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= min_rows)
        .orderBy(F.desc("_rows"))
        .limit(k)
        .collect()
    )
    return [r[user] for r in top]


def _is_heavy(user: str, heavy: list) -> Column:
    values = [v for v in heavy if v is not None]
    cond = F.col(user).isin(values) if values else F.lit(False)
    if any(v is None for v in heavy):
        cond = cond | F.col(user).isNull()
    return F.coalesce(cond, F.lit(False))


def _with_buckets(
    df: DataFrame, user: str, ts: str, dur: str, bucket_seconds: int, heavy: list | None
) -> DataFrame:
    """Shuffle rows by (user, bucket) and add start/end in epoch ms.

    Only the key columns are computed before the exchange, and the user id
    travels once (inside the key); start, end and the user id are derived
    after it, which keeps the shuffled rows narrow.
    """
    # Untimed events are spread by (user, duration) only, so that passes over
    # different column subsets place every event in the same bucket.
    spread = F.pmod(F.xxhash64(F.col(user), F.col(dur)), F.lit(UNTIMED_SPREAD))
    timed = F.col(ts).isNotNull()
    if heavy is None:
        width = F.lit(bucket_seconds)
    else:
        width = F.when(_is_heavy(user, heavy), F.lit(bucket_seconds)).otherwise(F.lit(COARSE_BUCKET_SECONDS))
    bucket = F.when(timed, F.floor(F.unix_seconds(F.col(ts)) / width)).otherwise(spread)
    keyed = df.withColumns(
        {
            "_un": F.col(user).isNull(),
            "_uk": F.coalesce(F.col(user), F.lit("")),
            "_tb": F.when(timed, F.lit(1)).otherwise(F.lit(0)),
            "_b": F.coalesce(bucket.cast("long"), F.lit(0).cast("long")),
        }
    ).drop(user)
    start = start_ms(ts)
    return keyed.repartition(*_KEYS).withColumns(
        {
            user: F.when(F.col("_un"), F.lit(None).cast("string")).otherwise(F.col("_uk")),
            "_start": start,
            "_end": start + F.col(dur),
        }
    )


def _local_pass(
    df: DataFrame, user: str, ts: str, dur: str, gap_ms: int, bucket_seconds: int, heavy: list | None
) -> DataFrame:
    """One shuffle and sort: provisional gaps, start flags and local session numbers.

    The first event of every bucket is provisionally a session start with an
    unknown gap; :func:`_bucket_fixes` corrects it.
    """
    rows = _with_buckets(df, user, ts, dur, bucket_seconds, heavy)
    in_bucket = Window.partitionBy(*_KEYS).orderBy(*event_order(df, ts, dur))
    peers = Window.partitionBy(*_KEYS).orderBy(F.col(ts).asc_nulls_first())
    gap = F.col("_start") - F.lag("_end").over(in_bucket)
    out = rows.withColumns(
        {
            "_gap": gap,
            "_first": F.row_number().over(in_bucket) == 1,
            "_bucket_last": F.lead(F.lit(1)).over(in_bucket).isNull(),
        }
    ).withColumn(
        "_starts",
        F.when(F.col("_gap").isNull() | (F.col("_gap") > F.lit(gap_ms)), 1).otherwise(0),
    )
    return out.withColumn("_local", F.sum("_starts").over(peers))


def _bucket_fixes(buckets: DataFrame, gap_ms: int) -> DataFrame:
    """Per (user, bucket): first-event gap, correction and global offset.

    ``buckets`` has one row per (user, bucket) with ``_bfirst`` (earliest
    start), ``_blast`` (end of the last event) and ``_n`` (provisional
    starts).  A small per-user window hands each bucket its predecessor.
    """
    by_user = Window.partitionBy(*_USER).orderBy("_tb", "_b")
    earlier = by_user.rowsBetween(Window.unboundedPreceding, -1)
    whole_user = Window.partitionBy(*_USER)
    first_gap = F.col("_bfirst") - F.lag("_blast").over(by_user)
    fixed = buckets.withColumn("_fgap", first_gap).withColumn(
        "_adj",
        F.when(F.col("_fgap").isNotNull() & (F.col("_fgap") <= F.lit(gap_ms)), 1).otherwise(0),
    )
    fixed = fixed.withColumn("_real", F.col("_n") - F.col("_adj"))
    return fixed.select(
        *_KEYS,
        "_fgap",
        "_adj",
        F.coalesce(F.sum("_real").over(earlier), F.lit(0)).alias("_offset"),
        F.sum(F.when(F.col("_tb") == 0, F.col("_real")).otherwise(0)).over(whole_user).alias("_untimed"),
    )


def _global_id() -> Column:
    return (
        F.when(F.col("_tb") == 0, F.col("_untimed"))
        .otherwise(F.col("_offset") + F.col("_local") - F.col("_adj"))
        .cast("long")
    )


def _row_level(
    df: DataFrame, user: str, ts: str, dur: str, gap_ms: int, bucket_seconds: int, heavy: list | None
) -> DataFrame:
    """Rows with corrected ``gap_ms`` and global ``session_id`` (plus helpers)."""
    rows = _local_pass(df, user, ts, dur, gap_ms, bucket_seconds, heavy)
    # Both sides of the join order events by the same columns, so Spark reads
    # and shuffles the events once and uses that shuffle for both.
    buckets = rows.groupBy(*_KEYS).agg(
        F.min("_start").alias("_bfirst"),
        F.max(F.when(F.col("_bucket_last"), F.col("_end"))).alias("_blast"),
        F.max("_local").alias("_n"),
    )
    fixed = rows.join(_bucket_fixes(buckets, gap_ms), on=_KEYS, how="inner")
    return fixed.withColumns(
        {
            "gap_ms": F.when(F.col("_first"), F.col("_fgap")).otherwise(F.col("_gap")).cast("long"),
            "session_id": _global_id(),
        }
    )


def event_gaps(
    df: DataFrame,
    *,
    user: str = "user_id",
    ts: str = "timestamp",
    dur: str = "duration_ms",
    bucket_seconds: int = BUCKET_SECONDS,
    heavy: list | None = None,
) -> DataFrame:
    """Each event with the end of its action and the idle time before it.

    Adds ``event_end`` (timestamp cut to seconds plus the duration) and
    ``gap_ms`` (start minus the end of the user's previous event; null for a
    user's first event or when either side is unknown; may be negative).
    """
    out = _row_level(df, user, ts, dur, SESSION_GAP_MS, bucket_seconds, heavy)
    return out.select(*df.columns, F.timestamp_millis("_end").alias("event_end"), "gap_ms")


def sessionize(
    df: DataFrame,
    *,
    user: str = "user_id",
    ts: str = "timestamp",
    dur: str = "duration_ms",
    gap_ms: int = SESSION_GAP_MS,
    bucket_seconds: int = BUCKET_SECONDS,
    heavy: list | None = None,
) -> DataFrame:
    """Each event with ``gap_ms`` and its user's ``session_id`` (1, 2, ...).

    ``heavy`` lists the users that get fine time buckets, by default all.
    """
    out = _row_level(df, user, ts, dur, gap_ms, bucket_seconds, heavy)
    return out.select(*df.columns, "gap_ms", "session_id")


def sessionize_by_hour(
    df: DataFrame, *, user: str = "user_id", ts: str = "timestamp", dur: str = "duration_ms"
) -> DataFrame:
    """As :func:`sessionize`, with the ``HOUR_KEYS`` of each event's user and hour.

    Events that agree in them are in one task already, so grouping by them and
    further columns shuffles nothing.  Events without a time are spread over
    groups by their duration.
    """
    out = _row_level(df, user, ts, dur, SESSION_GAP_MS, BUCKET_SECONDS, None)
    return out.select(*df.columns, "gap_ms", "session_id", *HOUR_KEYS)


def session_segments(
    df: DataFrame,
    *,
    user: str = "user_id",
    ts: str = "timestamp",
    dur: str = "duration_ms",
    action: str = "action_type",
    gap_ms: int = SESSION_GAP_MS,
    bucket_seconds: int = BUCKET_SECONDS,
    heavy: list | None = None,
) -> DataFrame:
    """Events reduced to segments: one row per (user, bucket, local session).

    A segment carries its events' duration sum, inner gaps, counts, first
    start and last end, and whether it holds its bucket's first event.
    ``heavy=None`` gives every user ``bucket_seconds`` buckets, a layout that
    does not change as data grows (used by incremental maintenance).
    """
    # Events tied on time and duration share start, end and session id, so
    # per-session results do not depend on any further ordering columns;
    # only the four columns used travel through the shuffle.
    df = df.select(user, ts, dur, action)
    rows = _local_pass(df, user, ts, dur, gap_ms, bucket_seconds, heavy).withColumn(
        "_ord", _end_order(ts, dur)
    )
    return rows.groupBy(*_KEYS, "_local", user).agg(
        F.sum(dur).alias("_dur"),
        F.sum(F.when(F.col("_starts") == 0, F.col("_gap"))).alias("_inner"),
        F.count(action).alias("_actions"),
        F.count(F.lit(1)).alias("_events"),
        F.min("_start").alias("_sfirst"),
        F.max("_ord").alias("_sord"),
        F.max_by("_end", "_ord").alias("_slast"),
        F.max(F.col("_first").cast("int")).alias("_hasfirst"),
    )


def sessions_from_segments(
    segments: DataFrame, *, user: str = "user_id", gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Sessions from a complete set of segments of the users present.

    Columns as :func:`session_table`.  Every segment of a user must be
    present, since session ids count the starts of all earlier buckets.
    """
    buckets = segments.groupBy(*_KEYS).agg(
        F.min("_sfirst").alias("_bfirst"),
        F.max_by("_slast", "_sord").alias("_blast"),
        F.max("_local").alias("_n"),
    )
    placed = segments.join(_bucket_fixes(buckets, gap_ms), on=_KEYS, how="inner")
    # The segment holding the bucket's first event gets that event's gap when
    # it turns out not to start a session.
    continues = (F.col("_hasfirst") == 1) & (F.col("_adj") == 1)
    placed = placed.withColumns(
        {
            "session_id": _global_id(),
            "_inner": F.when(continues, F.coalesce(F.col("_inner"), F.lit(0)) + F.col("_fgap")).otherwise(
                F.col("_inner")
            ),
        }
    )
    sessions = placed.groupBy(user, "session_id").agg(
        F.sum("_dur").alias("_dur"),
        F.sum("_inner").alias("_inner"),
        F.sum("_events").alias("events"),
        F.sum("_actions").alias("actions"),
        F.min("_sfirst").alias("_first"),
        F.max_by("_slast", "_sord").alias("_last"),
    )
    return sessions.select(
        user,
        "session_id",
        F.timestamp_millis("_first").alias("session_start"),
        F.timestamp_millis("_last").alias("last_end"),
        (F.col("_dur") + F.coalesce(F.col("_inner"), F.lit(0))).cast("long").alias("session_ms"),
        F.col("events").cast("long").alias("events"),
        F.col("actions").cast("long").alias("actions"),
    )


def session_table(
    df: DataFrame,
    *,
    user: str = "user_id",
    ts: str = "timestamp",
    dur: str = "duration_ms",
    action: str = "action_type",
    gap_ms: int = SESSION_GAP_MS,
    bucket_seconds: int = BUCKET_SECONDS,
    heavy: list | None = None,
) -> DataFrame:
    """One row per user session.

    Columns: user, ``session_id``, ``session_start`` (earliest start),
    ``last_end`` (end of the session's last event), ``session_ms`` (durations
    plus inner gaps; null when no duration is known), ``events`` and
    ``actions`` (events with a known action type).

    Rows are reduced to segments right after the window pass, so every later
    step handles segments rather than events.  The segments are written as a
    table in the shared folder: both the per-bucket table and the final join
    read it, so the window pass runs once, and a lost executor does not send
    the job back to the raw events.  ``heavy`` lists the users that get
    fine time buckets, by default all.
    """
    segments = session_segments(
        df, user=user, ts=ts, dur=dur, action=action, gap_ms=gap_ms, bucket_seconds=bucket_seconds, heavy=heavy
    )
    return sessions_from_segments(materialized(segments, "session-segments"), user=user, gap_ms=gap_ms)


def segment_day(bucket_seconds: int = BUCKET_SECONDS) -> Column:
    """UTC day of a timed segment (null for untimed ones), for uniform buckets."""
    day = F.floor(F.col("_b") * F.lit(bucket_seconds) / F.lit(86400)).cast("int")
    return F.when(F.col("_tb") == 1, F.date_from_unix_date(day))


def session_metrics(sessions: DataFrame, *, user: str = "user_id") -> DataFrame:
    """Per session: length in ms and seconds, action count and event count."""
    return sessions.select(
        user,
        "session_id",
        "session_ms",
        (F.col("session_ms") / F.lit(1000)).alias("session_duration_sec"),
        F.col("actions").alias("actions_per_session"),
        "events",
    )


def user_session_metrics(sessions: DataFrame, *, user: str = "user_id") -> DataFrame:
    """Per user: mean session length (s) and mean actions per session.

    Means are unweighted over sessions; sessions without a known length are
    left out of the length mean.  Sums stay in integer milliseconds until the
    final division, so results do not depend on summation order.
    """
    return sessions.groupBy(user).agg(
        (F.sum("session_ms") / F.count("session_ms") / F.lit(1000)).alias("avg_session_duration_sec"),
        (F.sum("actions") / F.count(F.lit(1))).alias("avg_actions_per_session"),
    )
