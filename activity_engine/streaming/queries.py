"""Continuous jobs over interaction and profile streams.

Each ``start_*`` function starts a streaming query with its checkpoint at
``checkpoint`` and its output under ``sink`` and returns the
``StreamingQuery``; ``trigger_once=True`` processes what is available and
stops, which is how backfills and tests drive them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from activity_engine.functions.time import utc_date
from activity_engine.operators.profiles import current_profiles
from activity_engine.operators.sessions import segment_day, session_segments, sessions_from_segments
from activity_engine.schemas import EVENT_COLUMNS, INTERACTION_CSV_SCHEMA
from activity_engine.sources.files import is_complete, stored_table, write_parquet

HOT_SHARE = 0.05
USER_PARTITIONS = 64


def _start(df: DataFrame, name: str, checkpoint: str, trigger_once: bool, **kw) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    for k, v in kw.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    return writer.start()


def start_daily_active_users(
    events: DataFrame, sink: str, checkpoint: str, *, trigger_once: bool = False
) -> StreamingQuery:
    """Exact distinct daily users, late rows included.

    Each micro-batch stores its (date, user) pairs next to ``sink``, in a
    folder named by batch id that a replayed batch replaces, and recounts the
    dates it touched from all their pairs.  So the stored table always equals
    a full recount, and no task holds the pairs of earlier batches in memory.
    """
    pairs = f"{sink.rstrip('/')}_users"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = f"{pairs}/batch={batch_id}"
        found = batch.select(utc_date("timestamp").alias("date"), "user_id").dropna().distinct()
        # Sorted, so that a recount can skip the parts of files with other dates.
        write_parquet(found.sortWithinPartitions("date"), new)
        dates = [r["date"] for r in spark.read.parquet(new).select("date").distinct().collect()]
        users = spark.read.parquet(pairs).where(F.col("date").isin(dates)).select("date", "user_id").distinct()
        counts = users.groupBy("date").agg(F.count(F.lit(1)).alias("daily_active_users"))
        # Else one task would write the files of all dates, one after the other.
        spread = counts.repartition(spark.sparkContext.defaultParallelism, "date")
        write_parquet(spread, sink, partition_by=["date"])

    return _start(events, "daily_active_users", checkpoint, trigger_once, foreachBatch=write)


def start_hot_key_monitor(
    events: DataFrame, sink: str, checkpoint: str, *, key: str = "user_id", trigger_once: bool = False
) -> StreamingQuery:
    """Running row count per key with a flag for keys above 5% of all rows so far.

    State is one counter per key; each micro-batch sees the complete counts,
    computes the running total from them and replaces the stored table.
    """
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        total = batch.agg(F.sum("rows").cast("double")).scalar()
        flagged = batch.withColumn("hot", F.col("rows") > F.lit(HOT_SHARE) * total)
        write_parquet(flagged, sink)

    return _start(counts, "hot_key_monitor", checkpoint, trigger_once, outputMode="complete", foreachBatch=write)


def _event_timed(events: DataFrame) -> DataFrame:
    """Timed events with ``event_time``, never after the event was received.

    A client clock set ahead would else move the watermark past all that other
    clients still send.
    """
    return events.where(F.col("timestamp").isNotNull()).withColumn(
        "event_time", F.least("timestamp", "received_at")
    )


def start_dedupe(events: DataFrame, sink: str, checkpoint: str, *, trigger_once: bool = False) -> StreamingQuery:
    """Emit each event once, at its first delivery; duplicates are never forgotten.

    Events arrive in ``received_at`` order.  Each micro-batch keeps the
    earliest delivery of each event in the batch and drops events already in
    the output table, which is partitioned by event date so that only the
    batch's dates are read.  A replayed batch adds nothing new.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = [*EVENT_COLUMNS, "received_at"]
        rows = batch.select(*columns, F.lit(False).alias("_seen"))
        stored = stored_table(spark, sink)
        if stored is not None:
            dates = [r[0] for r in batch.select(utc_date("timestamp")).distinct().collect()]
            seen = stored.where(_in(F.col("event_date"), dates))
            rows = rows.unionByName(seen.select(*columns, F.lit(True).alias("_seen")))
        first = rows.groupBy(*EVENT_COLUMNS).agg(
            F.min("received_at").alias("received_at"), F.max("_seen").alias("_seen")
        )
        new = first.where(~F.col("_seen")).drop("_seen").withColumn("event_date", utc_date("timestamp"))
        # Else each task would write a file for each date.
        new.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(sink)

    return _start(events, "dedupe", checkpoint, trigger_once, foreachBatch=write)


def start_profile_upsert(
    profiles: DataFrame, table: str, checkpoint: str, *, trigger_once: bool = False
) -> StreamingQuery:
    """Upsert each micro-batch's newest row per user into a current-profile table.

    The table is what one pass over all rows so far would pick: the latest
    ``updated_at``, of equal ones the smallest attributes.  Replaying a batch
    after a restart changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{table.rstrip('/')}_batch_{batch_id}"
        if not is_complete(spark, staged):
            stored = stored_table(spark, table)
            rows = batch if stored is None else stored.unionByName(batch.select(*stored.columns))
            write_parquet(current_profiles(rows), staged)
        # The merged batch is complete before the table is replaced, so a
        # failure during the replace is repaired by replaying the batch.
        write_parquet(spark.read.parquet(staged), table)

    return _start(profiles, "profile_upsert", checkpoint, trigger_once, foreachBatch=write)


def start_session_metrics(
    events: DataFrame,
    store: str,
    sink: str,
    checkpoint: str,
    *,
    user_parts: int = USER_PARTITIONS,
    days_per_partition: int = 1,
    trigger_once: bool = False,
) -> StreamingQuery:
    """Keep per-session metrics current, revising sessions hit by late events.

    Three tables, each rewritten per partition so that a replayed
    micro-batch changes nothing:

    * ``store/events``: raw events by event period (``days_per_partition``
      UTC days);
    * ``store/segments``: session segments by user part and period; a batch
      recomputes only the periods its events fall in, reading only those
      periods of events;
    * ``sink``: session metrics by user part; a batch rebuilds the parts of
      its users from their segments, so a late event can merge or split
      sessions that were already reported.

    ``user_parts`` and ``days_per_partition`` size the recompute units to
    the data volume; results do not depend on them.  Every user gets hourly
    buckets here, so an event's segment never moves as the data grows.
    """

    def period(day: Column) -> Column:
        return F.date_from_unix_date(
            (F.floor(F.unix_date(day) / F.lit(days_per_partition)) * F.lit(days_per_partition)).cast("int")
        )

    def part() -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(user_parts))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn("_period", period(utc_date("timestamp")))
        write_parquet(dated, f"{store}/events/batch={batch_id}", partition_by=["_period"])
        periods = [r[0] for r in dated.select("_period").distinct().collect()]
        parts = [r[0] for r in batch.select(part()).distinct().collect()]
        history = spark.read.parquet(f"{store}/events").where(_in(F.col("_period"), periods))
        segments = session_segments(history.drop("batch", "_period")).withColumns(
            {"_period": period(segment_day()), "_part": part()}
        )
        # Else each task would write a file for each user part and period.
        write_parquet(
            segments.hint("rebalance", "_part", "_period"), f"{store}/segments", partition_by=["_part", "_period"]
        )
        mine = spark.read.parquet(f"{store}/segments").where(F.col("_part").isin(parts))
        sessions = sessions_from_segments(mine.drop("_part", "_period"))
        metrics = sessions.select(
            "user_id",
            "session_id",
            "session_ms",
            (F.col("session_ms") / F.lit(1000)).alias("session_duration_sec"),
            F.col("actions").alias("actions_per_session"),
            "events",
            part().alias("_part"),
        )
        write_parquet(metrics, sink, partition_by=["_part"])

    return _start(events, "session_metrics", checkpoint, trigger_once, foreachBatch=write)


def _in(col: Column, values: list) -> Column:
    """``col`` is one of ``values``, where a None value matches null."""
    known = [v for v in values if v is not None]
    cond = col.isin(known) if known else F.lit(False)
    return cond | col.isNull() if None in values else cond


def start_sessions_with_watermark(
    events: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    lateness: str = "1 hour",
    trigger_once: bool = False,
) -> StreamingQuery:
    """Close sessions in event time once the watermark passes them.

    Uses Spark's session windows with a per-event gap of 30 minutes plus the
    event's own duration, so an action keeps its session open while it
    lasts.  Sessions are emitted once, when closed; events older than the
    watermark are dropped.
    """
    gap = F.concat(
        (F.lit(1800) + F.coalesce(F.greatest(F.col("duration_ms"), F.lit(0)), F.lit(0)) / 1000).cast("long").cast("string"),
        F.lit(" seconds"),
    )
    sessions = (
        _event_timed(events)
        .withWatermark("event_time", lateness)
        .groupBy(F.session_window("event_time", gap).alias("w"), "user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("action_type").alias("actions"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
        .select(
            "user_id",
            F.col("w.start").alias("session_start"),
            F.col("w.end").alias("session_end"),
            "events",
            "actions",
            "total_duration_ms",
        )
    )
    return _start(sessions, "sessions_with_watermark", checkpoint, trigger_once, outputMode="append", format="parquet", option=("path", sink))


def start_daily_counts_with_watermark(
    events: DataFrame, sink: str, checkpoint: str, *, lateness: str = "1 hour", trigger_once: bool = False
) -> StreamingQuery:
    """Events and distinct users per event-time day, final once the watermark passes.

    A day is emitted once, when the watermark (latest event time minus
    ``lateness``) passes its end; later rows for it are dropped.  Counts are
    exact: a first aggregation keeps one counter per (open day, user), a
    second sums them per day, and both states are purged as days close.
    """
    per_user = (
        _event_timed(events)
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"), "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    daily = per_user.groupBy("w").agg(
        F.sum("_n").alias("events"), F.count("user_id").alias("users")
    ).select(utc_date(F.col("w.start")).alias("date"), "events", "users")
    return _start(daily, "daily_counts_with_watermark", checkpoint, trigger_once, outputMode="append", format="parquet", option=("path", sink))
