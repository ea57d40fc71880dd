"""Access to the typed tables of a dataset folder (one Parquet folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_engine.schemas import INTERACTIONS, PROFILES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def interactions(spark: SparkSession, root: str) -> DataFrame:
    """The typed interaction events."""
    return read_table(spark, root, INTERACTIONS)


def profiles(spark: SparkSession, root: str) -> DataFrame:
    """The user profile versions."""
    return read_table(spark, root, PROFILES)


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The CSV export files as delivered, one row per physical line."""
    return read_table(spark, root, "raw_csv_lines")


def dataset_columns(spark: SparkSession, root: str) -> DataFrame:
    """The declared columns of each CSV dataset."""
    return read_table(spark, root, "dataset_columns")
