"""Per-user features, engagement segments and a churn-risk model (Spark ML).

Features are aggregates over each user's events and sessions, so they are
computed with the same partial aggregation as the reports; training runs on
Spark ML's distributed estimators.  These pass over their input many times, so
the features are stored first, one row per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.time import cutoff_timestamp, utc_date
from activity_engine.operators.profiles import latest_user_profile
from activity_engine.operators.sessions import session_table
from activity_engine.runtime import materialized

ACTIVITY_FEATURES = [
    "events",
    "active_days",
    "sessions",
    "avg_session_sec",
    "avg_actions",
    "days_since_last",
]


def user_features(events: DataFrame, as_of: dt.date, *, user: str = "user_id") -> DataFrame:
    """Activity features per non-null user from events before ``as_of``."""
    before = events.where(F.col(user).isNotNull() & (F.col("timestamp") < cutoff_timestamp(as_of, 0)))
    activity = before.groupBy(user).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(utc_date("timestamp")).alias("active_days"),
        F.max("timestamp").alias("_last"),
    )
    sessions = session_table(before).groupBy(user).agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.avg("session_ms") / 1000).alias("avg_session_sec"),
        F.avg("actions").alias("avg_actions"),
    )
    feats = activity.join(sessions, user, "inner").withColumn(
        "days_since_last", F.datediff(F.lit(as_of), utc_date("_last")).cast("double")
    )
    return feats.drop("_last").na.fill(0.0, subset=ACTIVITY_FEATURES)


def engagement_segments(
    events: DataFrame, as_of: dt.date, *, k: int = 4, seed: int = 7, user: str = "user_id"
) -> DataFrame:
    """Cluster users on log-scaled, standardised activity features (k-means).

    Segments are numbered by increasing mean event count, so segment 0 is the
    least engaged group whatever order k-means finds them in.
    """
    feats = materialized(user_features(events, as_of, user=user), "user-features")
    logged = feats.select(user, *ACTIVITY_FEATURES, *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"l_{c}") for c in ACTIVITY_FEATURES])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"l_{c}" for c in ACTIVITY_FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed),
        ]
    )
    scored = pipeline.fit(logged).transform(logged)
    order = scored.groupBy("_cluster").agg(F.avg("events").alias("_m"))
    ranked = order.select("_cluster", F.row_number().over(Window.orderBy("_m")).alias("_r"))
    return scored.join(F.broadcast(ranked), "_cluster").select(
        user, (F.col("_r") - 1).cast("int").alias("segment"), *ACTIVITY_FEATURES
    )


def churn_risk(
    events: DataFrame,
    profiles: DataFrame,
    as_of: dt.date,
    *,
    horizon_days: int = 30,
    holdout_percent: int = 20,
    seed: int = 11,
    user: str = "user_id",
) -> DataFrame:
    """Score each user's risk of no activity in the ``horizon_days`` after ``as_of``.

    Trains a logistic regression on activity features before ``as_of`` and
    the profile as recorded by then, labelled by whether the user is inactive in
    the horizon.  A hash of the user id holds out ``holdout_percent`` of the
    users from training (``held_out``), so accuracy can be measured on users
    the model has not seen.  Returns each user's label and predicted risk.
    """
    feats = user_features(events, as_of, user=user)
    start = cutoff_timestamp(as_of, 0)
    end = cutoff_timestamp(as_of, -horizon_days)
    later = (
        events.where(F.col(user).isNotNull() & (F.col("timestamp") >= start) & (F.col("timestamp") < end))
        .select(user)
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    # Versions recorded later would tell the model about the time it predicts.
    known = profiles.where(F.col("updated_at") < start)
    prof = latest_user_profile(known, user).select(user, "device_type", "subscription_type")
    data = (
        feats.join(later, user, "left")
        .join(prof, user, "left")
        .withColumn("churned", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
        .withColumn("held_out", F.pmod(F.xxhash64(F.lit(seed), F.col(user)), F.lit(100)) < holdout_percent)
        .na.fill("unknown", subset=["device_type", "subscription_type"])
    )
    data = materialized(data, "user-features")
    cats = ["device_type", "subscription_type"]
    pipeline = Pipeline(
        stages=[
            *[StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep") for c in cats],
            OneHotEncoder(inputCols=[f"_{c}_i" for c in cats], outputCols=[f"_{c}_v" for c in cats]),
            VectorAssembler(
                inputCols=[*ACTIVITY_FEATURES, *[f"_{c}_v" for c in cats]], outputCol="_raw"
            ),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=False, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="churned", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        user,
        F.col("churned").cast("int").alias("churned_next_30d"),
        vector_to_array("probability")[1].alias("churn_risk"),
        "held_out",
        *ACTIVITY_FEATURES,
    )
