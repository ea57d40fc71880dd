"""CSV and Parquet files: typed reads, lossless writes, conversions.

Writes replace their target folder (Snappy Parquet by default) and never
deduplicate or clean; partitioned writes replace only the partitions they
contain.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_engine.sources.csv_lines import CSV_OPTIONS

# Microsecond timestamps in UTC: the form CSV exports are written in, and one
# of the forms accepted on read.
CSV_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# A file with line breaks inside fields can only be read as a whole, by one task.
CSV_ROWS_PER_FILE = 500_000


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header line and a fixed schema (never inferred).

    Every file below ``path`` is read, whatever the folder names look like
    (no partition columns are inferred).  Columns bind by position;
    unparseable fields become null.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files, each with one header line, losslessly.

    Fields holding commas, quotes or line breaks are quoted (quotes doubled
    inside); surrounding spaces are kept; an empty string is written as
    ``""`` and a null as nothing, so the two stay distinct; timestamps keep
    their microseconds.  No file has more than ``CSV_ROWS_PER_FILE`` rows.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_WRITE_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .csv(path)
    )


# Stand-in the reader gives a quoted empty field, so that it can be told
# apart from a missing (null) field and turned back into an empty string.
_EMPTY_MARK = "\u0001\u0002"


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back with their schema."""
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_WRITE_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_parquet(
    df: DataFrame, path: str, *, partition_by: list[str] | None = None, whole: bool = False
) -> None:
    """Replace ``path`` with Snappy Parquet.

    With ``partition_by``, only the partitions present in ``df`` are
    replaced (dynamic partition overwrite) and other partitions stay, unless
    the ``whole`` table is to be replaced.
    """
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: T.StructType) -> None:
    """Convert CSV files to one unpartitioned Parquet folder, without cleaning."""
    write_parquet(read_csv(spark, src, schema), dst)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path is missing or holds no files.

    Any other failure to read it is raised: a table that can't be read just
    now must not be taken for one that was never written.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ended, as the marker file tells that Spark leaves then."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
