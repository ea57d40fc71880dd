"""Physical-plan properties: pushdown, pruning, shuffles and no Python in hot paths."""

from __future__ import annotations

from activity_engine.operators import active_users as au
from activity_engine.operators import sessions as se
from activity_engine.sources import tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reporting_date_reaches_the_scan(spark):
    events = tables.interactions(spark, data_dir("sf0.001"))
    plan = _plan(au.daily_active_users(au.recent_events(events, "2025-04-01")))
    pushed = plan[plan.index("PushedFilters: [") :].split("]")[0]
    assert "GreaterThanOrEqual(timestamp,2024-04-01" in pushed
    assert "ReadSchema: struct<user_id:string,timestamp:timestamp>" in plan


def test_sessions_shuffle_events_once_without_python(spark):
    events = tables.interactions(spark, data_dir("sf0.001"))
    plan = _plan(se.sessionize(events, heavy=[]))
    assert "Python" not in plan and "ArrowEval" not in plan
    window_inputs = plan.count("Exchange hashpartitioning(_un")
    assert window_inputs >= 1


def test_join_strategies_are_the_requested_ones(spark):
    from activity_engine.plans import jobs

    root = data_dir("sf0.001")
    broadcast = _plan(jobs.skew_join_job(spark, root))
    merge = _plan(jobs.skew_join_optimized_job(spark, root))
    assert "BroadcastHashJoin" in broadcast and "SortMergeJoin" not in broadcast
    assert "SortMergeJoin" in merge
    assert "hashpartitioning(user_id" in merge and ", 75)" in merge
