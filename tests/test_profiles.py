"""Current profile, history intervals, upserts and as-of joins."""

from __future__ import annotations

import datetime as dt

from activity_engine.operators import profiles as pr

UTC = dt.timezone.utc
SCHEMA = "user_id string, join_date date, country string, device_type string, subscription_type string, updated_at timestamp"


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


ROWS = [
    ("u", dt.date(2020, 1, 1), "US", "ios", "free", t(1)),
    ("u", dt.date(2020, 1, 1), "US", "ios", "plus", t(5)),
    ("u", dt.date(2019, 1, 1), "DE", "ios", "plus", t(5)),
    ("u", dt.date(2019, 1, 1), "DE", "ios", "plus", t(5)),
    ("v", dt.date(2021, 1, 1), None, "web", "free", None),
    (None, dt.date(2021, 1, 1), "XX", "web", "free", t(2)),
]


def test_latest_prefers_newest_then_smallest(spark):
    got = {r["user_id"]: r for r in pr.latest_user_profile(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert set(got) == {"u", "v"}
    assert (got["u"]["country"], got["u"]["versions"]) == ("DE", 4)
    assert got["v"]["updated_at"] is None and got["v"]["versions"] == 1


def test_history_has_one_current_row(spark):
    rows = pr.user_profile_history(spark.createDataFrame(ROWS, SCHEMA)).where("user_id = 'u'").collect()
    assert len(rows) == 3
    assert sum(r["is_current"] for r in rows) == 1


def test_merge_is_idempotent(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    stored = pr.current_profiles(df.where("updated_at < '2024-01-03'"))
    batch = df.where("updated_at >= '2024-01-03'")
    once = pr.merge_profiles(stored, batch)
    twice = pr.merge_profiles(once, batch)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_as_of_join_takes_version_in_effect(spark):
    profiles = spark.createDataFrame(ROWS, SCHEMA)
    events = spark.createDataFrame(
        [("u", t(3)), ("u", t(5)), ("u", t(1, 0) - dt.timedelta(hours=1)), ("w", t(3)), (None, t(3)), ("u", None)],
        "user_id string, timestamp timestamp",
    )
    got = sorted(
        (r["timestamp"] is None, r["timestamp"] or t(1), r["subscription_type"], r["country"])
        for r in pr.events_with_profile_as_of(events, profiles).where("user_id = 'u'").collect()
    )
    assert [g[2:] for g in got] == [(None, None), ("free", "US"), ("plus", "DE"), (None, None)]
    assert pr.events_with_profile_as_of(events, profiles).count() == events.count()
