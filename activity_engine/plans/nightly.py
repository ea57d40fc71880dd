"""The nightly load: from newly landed CSV files to activity per user and day.

Each load writes what it adds under its own number and only then records its
files.  A load that is stopped before that is repeated under the same number and
replaces what it left behind, so no file is skipped or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_engine.functions.time import utc_date
from activity_engine.runtime import materialized
from activity_engine.schemas import INTERACTION_CSV_SCHEMA
from activity_engine.sources.csv_lines import line_verdicts, parse_csv_lines
from activity_engine.sources.files import stored_table, write_parquet

_ROW = [f.name for f in INTERACTION_CSV_SCHEMA.fields]


class NightlyLoad:
    """Four tables below one folder.

    ``ledger``: loaded files and the number of their load.  ``quarantine``: bad
    lines with their reason, each once.  ``interactions``: typed rows without
    repeats, by load and date.  ``activity``: events, pages and time per user and
    date, by date.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType = INTERACTION_CSV_SCHEMA):
        self.spark = spark
        self.schema = schema
        self.ledger, self.quarantine, self.interactions, self.activity = (
            f"{folder.rstrip('/')}/{name}" for name in ("ledger", "quarantine", "interactions", "activity")
        )

    def _pending(self, lines: DataFrame) -> tuple[int, DataFrame]:
        """The number of this load and the names of the files that no earlier one recorded."""
        files = lines.select("file_name").distinct()
        done = stored_table(self.spark, self.ledger)
        if done is None:
            return 0, files
        last = done.agg(F.max("load")).first()[0]
        return (-1 if last is None else last) + 1, files.join(done, "file_name", "left_anti")

    def _loaded(self, before: int) -> DataFrame | None:
        """The typed rows of the loads up to ``before``, that one left out."""
        stored = stored_table(self.spark, self.interactions) if before else None
        return None if stored is None else stored.where(F.col("load") < before)

    def store(self, lines: DataFrame) -> tuple[int, DataFrame]:
        """Write the tables for all pending files, without recording those; returns load and files."""
        load, files = self._pending(lines)
        files = materialized(files, "pending-files")
        if files.isEmpty():
            return load, files
        checked = materialized(
            line_verdicts(lines.join(files, "file_name", "left_semi"), self.schema), "checked-lines"
        )
        bad = checked.where("reason is not null").select("file_name", "line_no", "line", "reason")
        write_parquet(bad, f"{self.quarantine}/load={load}")

        good = parse_csv_lines(checked.where("reason is null"), self.schema, keep_position=False)
        fresh = good.dropDuplicates(_ROW).withColumn("date", utc_date("timestamp"))
        fresh = materialized(fresh, "parsed-rows")
        known = self._loaded(load)
        if known is not None:
            # Equal rows have equal dates, so only those dates are read again.
            old = self._on_dates(known, fresh).alias("old")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in _ROW]
            fresh = fresh.alias("new").join(old, same, "left_anti")
        write_parquet(fresh.repartitionByRange("date", *_ROW), f"{self.interactions}/load={load}", partition_by=["date"], whole=True)
        self._count_again(load)
        return load, files

    def _on_dates(self, rows: DataFrame, of: DataFrame) -> DataFrame:
        """The rows on the dates that occur in ``of``; the calendar bounds their number."""
        dates = [r["date"] for r in of.select("date").distinct().collect()]
        chosen = F.col("date").isin([d for d in dates if d is not None])
        return rows.where(chosen | F.col("date").isNull() if None in dates else chosen)

    def _count_again(self, load: int) -> None:
        """Replace the activity of the dates on which this load added rows."""
        rows = self._loaded(load + 1)
        if rows is None:
            return
        rows = rows.where("date is not null and user_id is not null")
        spent = F.coalesce(F.sum(F.when(F.col("duration_ms") >= 0, F.col("duration_ms"))), F.lit(0))
        counted = (
            self._on_dates(rows, rows.where(F.col("load") == load))
            .groupBy("date", "user_id")
            .agg(
                F.count("*").alias("events"),
                F.count_distinct("page_id").alias("pages"),
                spent.cast("long").alias("total_duration_ms"),
            )
        )
        write_parquet(counted.repartitionByRange("date", "user_id"), self.activity, partition_by=["date"])

    def run(self, lines: DataFrame) -> int:
        """Load all files of ``lines`` that no completed load has; returns their number.

        ``lines`` has ``file_name``, ``line_no`` and ``line``.  Without new files
        nothing is written.
        """
        load, files = self.store(lines)
        count = files.count()
        if count:
            files.withColumn("load", F.lit(load)).write.mode("append").parquet(self.ledger)
        return count

    def daily_activity(self) -> DataFrame:
        """The stored activity: date, user_id, events, pages, total_duration_ms."""
        columns = ["date", "user_id", "events", "pages", "total_duration_ms"]
        schema = "user_id string, events long, pages long, total_duration_ms long, date date"
        stored = stored_table(self.spark, self.activity)
        if stored is None:
            return self.spark.createDataFrame([], schema).select(*columns)
        return self.spark.read.schema(schema).parquet(self.activity).select(*columns)
