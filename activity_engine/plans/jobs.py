"""The batch jobs: CSV ingestion, conversion, active users, sessions, skew joins.

CSV exports arrive as lines (``raw_csv_lines``); the jobs parse them with the
declared schemas from ``dataset_columns`` and write typed Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_engine import runtime
from activity_engine.functions.time import month_start, utc_date
from activity_engine.operators import active_users as au
from activity_engine.operators import quality as qa
from activity_engine.operators import sessions as se
from activity_engine.operators import skew
from activity_engine.plans.reports import REPORT_AS_OF
from activity_engine.plans.user_tables import repair_user_ids
from activity_engine.schemas import (
    INTERACTION_CSV_SCHEMA,
    INTERACTION_SCHEMA,
    INTERACTIONS,
    PROFILE_CSV_SCHEMA,
    PROFILES,
    declared_datasets,
)
from activity_engine.sources import tables
from activity_engine.sources.csv_lines import header_matches, line_verdicts, parse_csv_lines
from activity_engine.sources.files import (
    csv_to_parquet,
    read_exported_csv,
    write_csv,
    write_parquet,
)


def _lines(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return tables.csv_lines(spark, root).where(F.col("dataset") == dataset)


def parse_interaction_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed interaction rows from the CSV export, with file name and line."""
    return parse_csv_lines(_lines(spark, root, INTERACTIONS), INTERACTION_CSV_SCHEMA)


def parse_metadata_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed profile rows from the CSV export, with file name and line."""
    return parse_csv_lines(_lines(spark, root, PROFILES), PROFILE_CSV_SCHEMA)


def _verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every declared dataset with its validation reason."""
    lines = tables.csv_lines(spark, root)
    declared = declared_datasets(tables.dataset_columns(spark, root))
    parts = [line_verdicts(lines.where(F.col("dataset") == d.name), d.schema) for d in declared.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load good CSV lines as typed rows per dataset; set bad lines aside.

    Writes ``<out>/good/<dataset>`` (typed Parquet) and ``<out>/quarantine``
    (bad lines with their reason); a line lands in exactly one of them.
    Returns the quarantine read back.
    """
    out = runtime.new_work_dir(spark, "csv-quarantine")
    verdicts = runtime.materialized(_verdicts(spark, root), "csv-verdicts")
    declared = declared_datasets(tables.dataset_columns(spark, root))
    for d in declared.values():
        good = verdicts.where((F.col("dataset") == d.name) & F.col("reason").isNull())
        write_parquet(parse_csv_lines(good, d.schema), f"{out}/good/{d.name}")
    bad = verdicts.where(F.col("reason").isNotNull()).select("file_name", "line_no", "dataset", "line", "reason")
    write_parquet(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def csv_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV file: data lines by validation outcome and whether the header matches."""
    lines = tables.csv_lines(spark, root)
    declared = declared_datasets(tables.dataset_columns(spark, root))
    headers = spark.createDataFrame(
        [(d.name, ",".join(f.name for f in d.schema.fields)) for d in declared.values()],
        "dataset string, _expected string",
    )
    counts = _verdicts(spark, root).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"),
        F.count(F.when(F.col("reason") == "empty", 1)).alias("empty_lines"),
        F.count(F.when(F.col("reason") == "field_count", 1)).alias("field_count_lines"),
        F.count(F.when(F.col("reason") == "bad_value", 1)).alias("bad_value_lines"),
    )
    files = lines.select("file_name", "dataset").distinct()
    firsts = lines.where(F.col("line_no") == 1).join(F.broadcast(headers), "dataset", "left")
    header_ok = header_matches(firsts, F.col("_expected"))
    report = files.join(counts, "file_name", "left").join(header_ok, "file_name", "left")
    zero = F.lit(0).cast("long")
    return report.select(
        "file_name",
        "dataset",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["data_lines", "good_lines", "empty_lines", "field_count_lines", "bad_value_lines"]],
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
    )


def csv_to_parquet_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Convert the interaction export to one Snappy Parquet folder, read back."""
    out = runtime.new_work_dir(spark, "interactions-parquet")
    rows = parse_csv_lines(_lines(spark, root, INTERACTIONS), INTERACTION_CSV_SCHEMA, keep_position=False)
    write_parquet(rows, out)
    return spark.read.parquet(out)


def csv_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the interaction table as CSV and read it back losslessly."""
    out = runtime.new_work_dir(spark, "interactions-csv")
    write_csv(tables.interactions(spark, root), out)
    return read_exported_csv(spark, out, INTERACTION_SCHEMA)


def write_interactions_by_date(df: DataFrame, path: str, dates: list[dt.date] | None = None) -> None:
    """Write interactions partitioned by UTC ``event_date``.

    Without ``dates``, the whole table is replaced.  With them, exactly those
    dates are: one without rows any more is left with none, and other dates'
    folders are untouched.
    """
    rows = df.withColumn("event_date", utc_date("timestamp"))
    if dates is not None:
        rows = rows.where(F.col("event_date").isin(list(dates)))
    # Range-partition by date (then arrival time) so each task writes a few
    # date folders, while a very busy date is still split over many tasks.
    rows = rows.repartitionByRange("event_date", "received_at")
    write_parquet(rows, path, partition_by=["event_date"], whole=dates is None)
    if dates is not None:
        written = {r["event_date"] for r in rows.select("event_date").distinct().collect()}
        for date in set(dates) - written:
            write_parquet(df.limit(0), f"{path.rstrip('/')}/event_date={date}")


def interactions_daily_partitioned_write(
    spark: SparkSession, root: str, rewrite: tuple[dt.date, ...] = (dt.date(2024, 6, 1),)
) -> DataFrame:
    """Write all dates, rewrite some dates alone, and read everything back."""
    out = runtime.new_work_dir(spark, "interactions-by-date")
    events = tables.interactions(spark, root)
    write_interactions_by_date(events, out)
    write_interactions_by_date(events, out, list(rewrite))
    schema = T.StructType(INTERACTION_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(out)


def convert_datasets(
    spark: SparkSession, lines: DataFrame, dataset_columns: DataFrame, out: str, names: list[str] | None = None
) -> dict[str, str]:
    """Convert named CSV datasets (all declared ones by default) to Parquet.

    Unknown names fail before anything is written.  Each dataset goes to its
    own folder ``<out>/<name>``, replacing earlier output.  Returns the
    folder of each converted dataset.
    """
    declared = declared_datasets(dataset_columns)
    chosen = list(names) if names else sorted(declared)
    unknown = [n for n in chosen if n not in declared]
    if unknown:
        raise ValueError(f"unknown datasets: {', '.join(unknown)}")
    written = {}
    for name in chosen:
        path = f"{out.rstrip('/')}/{name}"
        rows = parse_csv_lines(lines.where(F.col("dataset") == name), declared[name].schema, keep_position=False)
        write_parquet(rows, path)
        written[name] = path
    return written


def convert_datasets_job(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Convert the named datasets and report the rows written to each folder."""
    out = runtime.new_work_dir(spark, "datasets")
    written = convert_datasets(
        spark, tables.csv_lines(spark, root), tables.dataset_columns(spark, root), out, names
    )
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("dataset"), "rows_written"
        )
        for name, path in written.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def active_users(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily, then monthly active users of the year before ``as_of``, in order of time."""
    return au.active_users_by_grain(au.recent_events(events, as_of)).orderBy("grain", "period_start")


def active_users_job(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Daily and monthly active users from the interaction CSV export."""
    rows = parse_csv_lines(_lines(spark, root, INTERACTIONS), INTERACTION_CSV_SCHEMA, keep_position=False)
    return active_users(rows, as_of)


def session_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-user mean session length and actions from the interaction CSV export."""
    rows = parse_csv_lines(_lines(spark, root, INTERACTIONS), INTERACTION_CSV_SCHEMA, keep_position=False)
    return se.user_session_metrics(se.session_table(rows))


def csv_folder_reports(
    spark: SparkSession, interaction_files: str, profile_files: str, out: str, as_of: dt.date
) -> DataFrame:
    """Convert two folders of CSV files and report active users and sessions.

    Writes below ``out``, replacing earlier output: both datasets as typed Parquet,
    and ``user_session_metrics``.  Returns, by day and by month of the year before
    ``as_of`` (with no upper bound), ``active_users``, the ``sessions`` that start
    in the period and their mean length, in order of time.  Sessions are formed
    over all rows, so one that began before the year is not cut.
    """
    out = out.rstrip("/")
    csv_to_parquet(spark, profile_files, f"{out}/{PROFILES}", PROFILE_CSV_SCHEMA)
    csv_to_parquet(spark, interaction_files, f"{out}/{INTERACTIONS}", INTERACTION_CSV_SCHEMA)
    events = spark.read.parquet(f"{out}/{INTERACTIONS}")
    sessions = runtime.materialized(se.session_table(events), "sessions")
    write_parquet(se.user_session_metrics(sessions), f"{out}/user_session_metrics")

    users = au.active_users_by_grain(au.recent_events(events, as_of))
    begun = au.recent_events(sessions, as_of, ts="session_start").withColumn("_date", utc_date("session_start"))
    per_day = begun.groupBy("_date").agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("session_ms").alias("_ms"), F.count("session_ms").alias("_known")
    )
    periods = F.create_map(F.lit("day"), F.col("_date"), F.lit("month"), month_start("_date"))
    lengths = (
        per_day.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("_sessions").alias("sessions"),
            (F.sum("_ms") / F.sum("_known") / F.lit(1000)).alias("avg_session_duration_sec"),
        )
    )
    return (
        users.join(lengths, ["grain", "period_start"], "left")
        .withColumn("sessions", F.coalesce("sessions", F.lit(0).cast("long")))
        .orderBy("grain", "period_start")
    )


def session_metrics_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-user mean session length and actions from the typed Parquet table."""
    return se.user_session_metrics(se.session_table(tables.interactions(spark, root)))


def repair_user_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the interactions with repaired user ids; returns the ids that were changed."""
    out = runtime.new_work_dir(spark, "repaired-interactions")
    return repair_user_ids(tables.interactions(spark, root), tables.profiles(spark, root), out)


def without_overactive_accounts(events: DataFrame, path: str, limit: int) -> DataFrame:
    """Write ``events`` without the users who act too often; returns those users.

    All other rows stay as they are, repeated ones and those without a user too.
    ``path`` is replaced and must not be where ``events`` are read from.
    """
    found = runtime.materialized(qa.overactive_accounts(qa.dedupe_interactions(events), limit), "overactive-accounts")
    write_parquet(events.join(found.select("user_id"), "user_id", "left_anti").select(*events.columns), path)
    return found


def overactive_accounts_job(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """Write the interactions without accounts of over ``limit`` actions in 60 minutes; returns these."""
    out = runtime.new_work_dir(spark, "interactions-of-people")
    return without_overactive_accounts(tables.interactions(spark, root), out, limit)


def skew_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Events joined to all their profile rows, top-ten user ids salted, broadcast join."""
    return skew.enrich_events(
        tables.interactions(spark, root),
        tables.profiles(spark, root),
        "user_id",
        how="inner",
        strategy="broadcast",
        k=10,
        min_share=0.0,
    )


def skew_join_optimized_job(spark: SparkSession, root: str, partitions: int = 75) -> DataFrame:
    """Events joined to all their profile rows, keys over 5% salted, partitioned merge join."""
    return skew.enrich_events(
        tables.interactions(spark, root),
        tables.profiles(spark, root),
        "user_id",
        how="inner",
        strategy="merge",
        k=10,
        min_share=0.05,
        partitions=partitions,
    )
