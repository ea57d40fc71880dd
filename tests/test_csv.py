"""CSV line parsing, validation and lossless export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from activity_engine import runtime
from activity_engine.sources.files import read_exported_csv, write_csv

SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)
LINES = [
    "x,y,z",
    "a,2024-01-01 00:00:00,5",
    "b,not-a-time,5",
    "c,2024-01-01 00:00:00,five",
    "d,2024-01-01 00:00:00",
    "e,2024-01-01 00:00:00,5,extra",
    ",2024-01-01 00:00:00,5",
    '"q",2024-01-01 00:00:00.123456,7\r',
    "",
    "\r",
    "f,2024-02-30 00:00:00,1",
    "x,y,z",
]


def _lines(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_csv_export_round_trip_is_lossless(spark):
    # Made-up values chosen to stress quoting, spaces, empties and Unicode.
    rows = [
        ("a", "", None, dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
        (None, " x ", 'q"uo,te', None),
        ("é", "line\nbreak", "", dt.datetime(1969, 12, 31, 23, 59, 59, 500000)),
    ]
    schema = "a string, b string, c string, t timestamp"
    df = spark.createDataFrame(rows, schema)
    path = runtime.new_work_dir(spark, "csv-test")
    write_csv(df, path)
    back = read_exported_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
