"""Model-based reports: engagement segments and churn risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from activity_engine.operators import modeling as ml
from activity_engine.sources import tables

# Features use the activity before this date; churn is inactivity in the 30 days after it.
MODEL_AS_OF = dt.date(2025, 3, 1)


def user_engagement_segments(spark: SparkSession, root: str, as_of: dt.date = MODEL_AS_OF) -> DataFrame:
    """Users clustered into four engagement segments (0 = least engaged)."""
    return ml.engagement_segments(tables.interactions(spark, root), as_of, k=4)


def churn_risk_model(spark: SparkSession, root: str, as_of: dt.date = MODEL_AS_OF) -> DataFrame:
    """Each user's modelled risk of no activity in the 30 days after ``as_of``."""
    return ml.churn_risk(tables.interactions(spark, root), tables.profiles(spark, root), as_of)
