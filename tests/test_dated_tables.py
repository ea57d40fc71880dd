"""Tables kept by date: rewriting some dates, and refreshing those that new rows touch."""

from __future__ import annotations

import datetime as dt

from activity_engine import runtime
from activity_engine.functions.time import on_dates
from activity_engine.plans.incremental import refresh_daily_active_users
from activity_engine.plans.jobs import write_interactions_by_date

SCHEMA = "user_id string, timestamp timestamp, received_at timestamp"


def _events(spark, *rows):
    return spark.createDataFrame([(u, dt.datetime(2024, 1, d), dt.datetime(2024, 2, 1)) for u, d in rows], SCHEMA)


def _stored(spark, path):
    return sorted((r["user_id"], r["event_date"].day) for r in spark.read.parquet(path).collect())


def test_rewriting_dates_replaces_exactly_those(spark):
    path = runtime.new_work_dir(spark, "dated-test")
    write_interactions_by_date(_events(spark, ("a", 1), ("b", 2), ("c", 3)), path)
    # The second date has no rows any more, and the third isn't asked for.
    write_interactions_by_date(_events(spark, ("d", 1), ("e", 3)), path, [dt.date(2024, 1, 1), dt.date(2024, 1, 2)])
    assert _stored(spark, path) == [("c", 3), ("d", 1)]
    write_interactions_by_date(_events(spark, ("f", 4)), path)
    assert _stored(spark, path) == [("f", 4)]


def test_refresh_recounts_only_touched_dates(spark):
    table = runtime.new_work_dir(spark, "refresh-test")
    first, late = _events(spark, ("a", 1), ("b", 2)), _events(spark, ("c", 2), ("d", 3), (None, 4))
    refresh_daily_active_users(first, first, table)
    refresh_daily_active_users(first.union(late), late, table)
    assert {r["date"].day: r["daily_active_users"] for r in spark.read.parquet(table).collect()} == {1: 1, 2: 2, 3: 1}


def test_touched_dates_reach_the_scan(spark):
    path = runtime.new_work_dir(spark, "scan-test")
    _events(spark, ("a", 1), ("b", 2), ("c", 3), ("d", 5)).write.parquet(path)
    found = spark.read.parquet(path).where(on_dates("timestamp", [dt.date(2024, 1, d) for d in (5, 2, 1)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan.split("PushedFilters")[1]
    assert sorted(r["user_id"] for r in found.collect()) == ["a", "b", "d"]
