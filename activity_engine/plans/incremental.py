"""Incremental batch jobs: file-by-file CSV loads and touched-date refreshes.

Both keep state in plain Parquet folders under a location the caller
chooses.  Writes replace whole partitions (a file's rows, a date's count),
so a run that is stopped and started again rewrites the same partitions
instead of adding rows twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.functions.time import on_dates, utc_date
from activity_engine.schemas import INTERACTION_CSV_SCHEMA
from activity_engine.sources.csv_lines import parse_csv_lines
from activity_engine.sources.files import stored_table, write_parquet


class CsvFileLoader:
    """Loads CSV export files into a typed table, each file exactly once.

    ``table`` holds the parsed rows partitioned by source file; ``ledger``
    records the files of every completed load.  A load writes the new
    files' partitions first and records them after, so a load stopped in
    between is simply repeated: the files are rewritten, not duplicated.
    """

    def __init__(self, spark: SparkSession, table: str, ledger: str, schema=INTERACTION_CSV_SCHEMA):
        self.spark = spark
        self.table = table
        self.ledger = ledger
        self.schema = schema

    def pending(self, lines: DataFrame) -> DataFrame:
        """Lines of files not recorded in the ledger.

        The ledger is compared with the distinct file names first, so the
        line-level step is a semi join with the (usually few) new files,
        which Spark broadcasts or splits adaptively when one file is huge.
        """
        done = stored_table(self.spark, self.ledger)
        if done is None:
            return lines
        files = lines.select("file_name").distinct()
        new_files = files.join(done.select("file_name"), "file_name", "left_anti")
        return lines.join(new_files, "file_name", "left_semi")

    def write_files(self, lines: DataFrame) -> DataFrame:
        """Parse and write the pending files; return their names (not yet recorded)."""
        todo = self.pending(lines)
        rows = parse_csv_lines(todo, self.schema).withColumn("_file", F.col("file_name"))
        write_parquet(rows, self.table, partition_by=["_file"])
        return todo.select("file_name").distinct()

    def record(self, files: DataFrame, run_at: dt.datetime | None = None) -> None:
        """Append the loaded files to the ledger."""
        stamp = F.lit(run_at) if run_at else F.current_timestamp()
        files.withColumn("loaded_at", stamp).write.mode("append").parquet(self.ledger)

    def run(self, lines: DataFrame) -> None:
        """Load every file not loaded by an earlier completed run."""
        # A file of only a header has no rows but is loaded all the same.
        self.record(self.write_files(lines))

    def read(self) -> DataFrame:
        """The loaded rows, with file name and line number."""
        return self.spark.read.parquet(self.table).drop("_file")


def refresh_daily_active_users(history: DataFrame, new_rows: DataFrame, table: str) -> None:
    """Recount the UTC dates touched by ``new_rows`` from ``history`` and store them.

    ``history`` is every row received so far (``new_rows`` included).  Only
    the touched dates' partitions of ``table`` are replaced, and only their
    time ranges are read from ``history``.
    """
    def counted(df: DataFrame) -> DataFrame:
        return df.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
            "date", utc_date("timestamp")
        )

    touched = [r["date"] for r in counted(new_rows).select("date").distinct().collect()]
    recount = (
        counted(history.where(on_dates("timestamp", touched)))
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias("daily_active_users"))
    )
    write_parquet(recount, table, partition_by=["date"])
