"""How many sessions are open at once.

Every session adds one at its start and takes one away at its end; the number
open at a moment is the sum of all changes up to it.  A running sum over all
changes would need them in one task, so changes are summed within each hour, and
each hour starts from the sum of all hours before it.  That second sum has one row
per hour of the calendar, however many sessions there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.time import utc_date
from activity_engine.runtime import materialized


def peak_concurrent_sessions(
    sessions: DataFrame, *, start: str = "session_start", end: str = "last_end"
) -> DataFrame:
    """Per UTC date on which a session starts: ``peak_sessions`` and ``peak_at``.

    A session is open from its start, included, to its end, excluded, and may
    span days.  ``peak_at`` is the earliest moment of the date with the most open
    sessions: midnight, or the start of a session.  Sessions without a start or
    an end, or that end no later than they start, are left out.
    """
    spans = sessions.where(F.col(end) > F.col(start)).select(F.col(start).alias("start"), F.col(end).alias("end"))
    midnights = spans.select(F.date_trunc("day", "start").alias("at")).distinct()
    one = F.lit(1).cast("long")
    changes = (
        spans.select(F.inline(F.array(
            F.struct(F.col("start").alias("at"), one.alias("change"), one.alias("starts")),
            F.struct(F.col("end").alias("at"), (-one).alias("change"), (one - 1).alias("starts")),
        )))
        .unionByName(midnights.select("at", (one - 1).alias("change"), (one - 1).alias("starts")))
        .groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
        .withColumn("hour", F.date_trunc("hour", "at"))
    )
    changes = materialized(changes, "session-changes")
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("hour").agg(F.sum("change").alias("change"))
    hours = hours.select("hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour").orderBy("at")
    moments = changes.withColumn("open", F.sum("change").over(within)).join(hours, "hour")
    # The latest moment sorts lowest, so of equal numbers the earliest wins.
    peak = F.max(F.struct((F.col("open") + F.col("carried")).alias("open"), (-F.unix_micros("at")).alias("at")))
    return (
        moments.groupBy(utc_date("at").alias("date"))
        .agg(peak.alias("peak"), F.sum("starts").alias("starts"))
        .where("starts > 0")
        .select("date", F.col("peak.open").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at"))
    )
