"""Steps and page moves within sessions, on dense made-up rows that cross many hours."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from activity_engine.operators.journeys import page_transitions, session_action_funnel
from activity_engine.operators.profiles import subscription_changes
from activity_engine.operators.quality import dedupe_interactions
from activity_engine.plans import job_sql, report_sql
from activity_engine.plans.jobs import without_overactive_accounts
from activity_engine.plans.user_tables import repair_user_ids
from activity_engine.runtime import new_work_dir
from activity_engine.schemas import INTERACTION_SCHEMA, PROFILE_SCHEMA
from tests.conftest import assert_same_rows, rows_of

START = dt.datetime(2024, 5, 1, 22, tzinfo=dt.timezone.utc)


def stored(spark, rows, schema, table):
    """The rows as a DataFrame, and a DuckDB connection that knows them as ``table``."""
    path = new_work_dir(spark, table)
    spark.createDataFrame(rows, schema).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path.removeprefix('file:')}/*.parquet')")
    return spark.read.parquet(path), con


@pytest.mark.parametrize("seed", [1, 2])
def test_long_sessions_match_sql(spark, seed):
    rng = random.Random(seed)
    rows = []
    for user in ["a", "b", None, *(f"u{i}" for i in range(40))]:
        at = START
        for _ in range(rng.choice([3, 10, 60])):
            at += dt.timedelta(minutes=rng.choice([0, 0, 5, 20, 28, 45]))
            action = rng.choice(["view", "VIEW", "edit", "share", "search", None])
            page = rng.choice(["p1", "p2", "P2", "", None])
            rows.append((user, rng.choice([at] * 9 + [None]), action, page, rng.choice([0, 1000, None, 60_000]), "1", at))
    events, con = stored(spark, rows + rows[:20], INTERACTION_SCHEMA, "user_interactions")
    assert_same_rows(session_action_funnel(events), con, report_sql.SESSION_ACTION_FUNNEL_SQL)
    assert_same_rows(page_transitions(dedupe_interactions(events)), con, report_sql.PAGE_TRANSITIONS_SQL)


def test_steps_count_only_in_strict_order(spark):
    def session(user, *steps):
        return [(user, START + dt.timedelta(minutes=m), action, None, 0, None, START) for m, action in steps]

    rows = [
        *session("whole", (0, "edit"), (100, "view"), (125, "edit"), (150, "share")),
        *session("tied", (0, "view"), (0, "edit"), (0, "share")),
        *session("early share", (0, "view"), (1, "share"), (2, "edit")),
        ("no time", None, "view", None, 0, None, START),
    ]
    got = session_action_funnel(spark.createDataFrame(rows, INTERACTION_SCHEMA)).collect()
    assert sorted((str(r.date), r.sessions, r.viewed_sessions, r.edited_sessions, r.shared_sessions) for r in got) == [
        ("2024-05-01", 4, 3, 2, 1), ("None", 1, 1, 0, 0)
    ]


def test_empty_tables_give_empty_reports(spark):
    events = spark.createDataFrame([], INTERACTION_SCHEMA)
    assert session_action_funnel(events).count() == page_transitions(events).count() == 0
    assert subscription_changes(spark.createDataFrame([], PROFILE_SCHEMA)).count() == 0


def test_subscription_changes_within_and_across_days(spark):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        at = START
        for _ in range(rng.choice([1, 4, 30])):
            at += dt.timedelta(hours=rng.choice([0, 1, 9, 40]))
            rows.append((f"u{i}", None, rng.choice(["DE", None]), None, rng.choice(["free", "plus", "pro", None]), at))
    profiles, con = stored(spark, rows + rows[:30], PROFILE_SCHEMA, "user_metadata")
    assert_same_rows(subscription_changes(profiles), con, report_sql.SUBSCRIPTION_CHANGES_SQL)


def test_repaired_ids_need_no_second_repair(spark):
    events = spark.createDataFrame([(" A", 1), (" A", 1), ("a", 2), ("B ", 3), (None, 4), ("", 5)], "user_id string, n int")
    profiles = spark.createDataFrame([("a",), ("a",), ("B",), (None,)], "user_id string")
    path = new_work_dir(spark, "repaired")
    assert rows_of(repair_user_ids(events, profiles, path)) == {(" A", "a", 2, True): 1, ("B ", "b", 1, False): 1}
    written = spark.read.parquet(path)
    assert rows_of(written) == {("a", 1): 2, ("a", 2): 1, ("b", 3): 1, (None, 4): 1, ("", 5): 1}
    assert repair_user_ids(written, profiles, new_work_dir(spark, "again")).count() == 0


def test_overactive_accounts_are_found_across_hours_and_removed(spark):
    def acts(user, n, seconds):
        return [(user, START + dt.timedelta(minutes=40, seconds=i * seconds), "view", f"p{i}", 0, "1", START) for i in range(n)]

    # 31 actions in just under an hour, in exactly an hour, and 30 at once.
    rows = [*acts("busy", 31, 119), *acts("busy ", 31, 120), *acts("calm", 30, 0), *acts(None, 50, 1), ("calm", None, "view", None, 0, "1", START)]
    events, con = stored(spark, rows + rows[:31], INTERACTION_SCHEMA, "user_interactions")
    path = new_work_dir(spark, "kept")
    found = without_overactive_accounts(events, path, 30)
    assert [tuple(r)[:3] for r in found.collect()] == [("busy", 31, 31)]
    assert_same_rows(found, con, job_sql.OVERACTIVE_ACCOUNTS_JOB_SQL)
    kept = spark.read.parquet(path)
    assert rows_of(kept) == rows_of(events.where("user_id is null or user_id <> 'busy'"))
    assert without_overactive_accounts(kept, new_work_dir(spark, "again"), 30).count() == 0
