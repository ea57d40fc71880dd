"""How jobs divide large tables: what a task holds, and how often rows are shuffled or read."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from activity_engine.operators import modeling, quality, sessions
from activity_engine.schemas import INTERACTION_SCHEMA, PROFILE_SCHEMA
from activity_engine.sources import files


@pytest.fixture
def events(spark):
    """Made-up actions, one a minute, of three users."""
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(minutes=i) for i in range(90)]
    rows = [(f"u{i % 3}", t, "view", f"p{i % 7}" if i % 5 else None, i, "a\nb", t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, INTERACTION_SCHEMA)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_columns_are_profiled_one_by_one(events):
    found = quality.column_null_profile(events)
    assert "Expand" not in plan(found)
    assert ("page_id", 18, 7) in [tuple(r) for r in found.collect()]


def test_csv_exports_are_cut_into_files(spark, events, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_ROWS_PER_FILE", 10)
    files.write_csv(events.coalesce(1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 9
    back = files.read_exported_csv(spark, str(tmp_path / "out"), INTERACTION_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(events.collect(), key=str)


def test_hours_of_a_session_need_no_further_shuffle(events):
    rows = sessions.sessionize_by_hour(events)
    in_hour = Window.partitionBy(*sessions.HOUR_KEYS, "session_id").orderBy("timestamp")
    numbered = rows.withColumn("step", F.row_number().over(in_hour))
    assert plan(numbered).count("Exchange") == plan(rows).count("Exchange")


def test_session_ids_take_one_scan_and_one_shuffle_of_the_events(spark, events, tmp_path):
    # An event that came twice, one without a user and one without a time.
    odd = events.where("duration_ms < 3").unionByName(events.limit(1).withColumn("user_id", F.lit(None).cast("string")))
    odd = odd.unionByName(events.limit(1).withColumn("timestamp", F.lit(None).cast("timestamp")))
    events.unionByName(odd).write.parquet(str(tmp_path / "events"))
    distinct = quality.dedupe_interactions(spark.read.parquet(str(tmp_path / "events")))
    rows = sessions.sessionize_by_hour(distinct)
    found = rows.groupBy("user_id").agg(F.count("*").alias("n"), F.max("session_id").alias("last")).collect()
    assert {(r.user_id, r.n, r["last"]) for r in found} == {(None, 1, 1), ("u0", 31, 2), ("u1", 30, 1), ("u2", 30, 1)}
    rows.collect()
    ran = plan(rows).split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1 and "ReusedExchange" in ran


@pytest.mark.parametrize("model", ["segments", "churn"])
def test_models_learn_from_stored_features(spark, events, monkeypatch, model):
    class Learning(Exception):
        pass

    def fit(_, data):
        raise Learning(plan(data))

    monkeypatch.setattr(modeling.Pipeline, "fit", fit)
    with pytest.raises(Learning) as learning:
        if model == "segments":
            modeling.engagement_segments(events, dt.date(2025, 2, 1))
        else:
            modeling.churn_risk(events, spark.createDataFrame([], PROFILE_SCHEMA), dt.date(2025, 2, 1))
    assert "Scan parquet" in str(learning.value) and "Aggregate" not in str(learning.value)
