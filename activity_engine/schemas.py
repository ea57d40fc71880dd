"""Schemas of the two datasets and of their CSV exports.

The CSV exports carry six interaction columns and five profile columns in a
fixed order; the typed tables add collector and versioning timestamps.  The
``dataset_columns`` table declares each CSV dataset's columns, so conversions
can be driven by data instead of code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

INTERACTIONS = "user_interactions"
PROFILES = "user_metadata"

# Columns of the interaction CSV export, in file order.
INTERACTION_CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("page_id", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("app_version", T.StringType()),
    ]
)

# Columns of the profile CSV export, in file order.
PROFILE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("subscription_type", T.StringType()),
    ]
)

INTERACTION_SCHEMA = T.StructType(
    INTERACTION_CSV_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())]
)
PROFILE_SCHEMA = T.StructType(
    PROFILE_CSV_SCHEMA.fields + [T.StructField("updated_at", T.TimestampType())]
)

INTERACTION_COLUMNS = [f.name for f in INTERACTION_SCHEMA.fields]
EVENT_COLUMNS = [f.name for f in INTERACTION_CSV_SCHEMA.fields]
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]
PROFILE_ATTRIBUTES = ["join_date", "country", "device_type", "subscription_type"]

# Type names used in dataset_columns and the Spark types they declare.
DECLARED_TYPES = {
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class Dataset:
    """A named CSV dataset: its declared columns in file order."""

    name: str
    schema: T.StructType


def declared_datasets(dataset_columns: DataFrame) -> dict[str, Dataset]:
    """Read the per-dataset column declarations into schemas.

    ``dataset_columns`` has one row per declared column (a handful of rows in
    total), so collecting it is bounded by the number of declared columns.
    """
    rows = (
        dataset_columns.select("dataset", "position", "column_name", "data_type", "nullable")
        .dropDuplicates(["dataset", "position"])
        .collect()
    )
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r["dataset"], []).append(r)
    out = {}
    for name, cols in by_name.items():
        cols.sort(key=lambda r: r["position"])
        fields = []
        for r in cols:
            kind = r["data_type"].strip().lower()
            if kind not in DECLARED_TYPES:
                raise ValueError(f"dataset {name}: unsupported type {r['data_type']!r}")
            fields.append(T.StructField(r["column_name"], DECLARED_TYPES[kind], bool(r["nullable"])))
        out[name] = Dataset(name, T.StructType(fields))
    return out
