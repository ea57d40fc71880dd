"""Sessionization: hand-worked cases, a brute-force model, and bucket independence."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from activity_engine.operators import sessions as se

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "user_id string, timestamp timestamp, action_type string, duration_ms bigint"


def at(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


# (user, [(seconds after T0, duration_ms)], expected session ids, avg duration s, avg actions)
CASES = [
    ("single", [(0, 5000)], [1], 5.0, 1.0),
    ("at_gap", [(0, 10000), (1810, 2000)], [1, 1], 1812.0, 2.0),
    ("over_gap", [(0, 9999), (1810, 2000)], [1, 2], 5.9995, 1.0),
    ("subsec", [(0.1, 0), (1800.9, 1000)], [1, 1], 1801.0, 2.0),
    ("overlap", [(0, 300000), (10, 1000)], [1, 1], 11.0, 2.0),
    ("prev_only", [(0, 4000000), (10, 1000), (2000, 1000)], [1, 1, 2], 6.0, 1.5),
    ("null_dur", [(0, None), (10, 4000)], [1, 2], 4.0, 1.0),
    ("null_tail", [(0, 1000), (10, None)], [1, 1], 10.0, 2.0),
    ("tie", [(0, 5000), (0, 1000)], [1, 1], 5.0, 2.0),
    ("null_ts", [(None, 1000), (None, 2000), (0, 4000)], [2, 2, 3], 3.5, 1.5),
    (None, [(0, 1000), (10, 1000)], [1, 1], 11.0, 2.0),
]


def _events(spark):
    rows = []
    for user, events, _, _, _ in CASES:
        for sec, dur in events:
            rows.append((user, at(sec), "view", dur))
    # The first action of this user has no type.
    rows.append(("null_action", at(0), None, 1000))
    rows.append(("null_action", at(10), "view", 1000))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("bucket_seconds", [3600, 1, 7])
def test_hand_worked_sessions(spark, bucket_seconds):
    events = _events(spark)
    heavy = [c[0] for c in CASES] + ["null_action"]
    table = se.session_table(events, bucket_seconds=bucket_seconds, heavy=heavy)
    got = {r["user_id"]: r for r in se.user_session_metrics(table).collect()}
    for user, _, _, avg_sec, avg_actions in CASES:
        assert got[user]["avg_session_duration_sec"] == pytest.approx(avg_sec)
        assert got[user]["avg_actions_per_session"] == pytest.approx(avg_actions)
    assert got["null_action"]["avg_session_duration_sec"] == pytest.approx(11.0)
    assert got["null_action"]["avg_actions_per_session"] == pytest.approx(1.0)
    ids = {}
    for r in se.sessionize(events, bucket_seconds=bucket_seconds, heavy=heavy).collect():
        ids.setdefault(r["user_id"], []).append((r["timestamp"] or T0 - dt.timedelta(days=1), r["duration_ms"] or 0, r["session_id"]))
    for user, evs, want, _, _ in CASES:
        assert sorted(i for _, _, i in ids[user]) == sorted(want), user


def brute_force_sessions(rows):
    """Sessions by the definition, one user at a time in plain Python."""
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    out = {}
    for user, evs in by_user.items():
        def key(r):
            ts, dur = r[1], r[3]
            return (ts is not None, ts or T0, dur is None, dur or 0, r[2] is None, r[2] or "")

        evs = sorted(evs, key=key)
        starts, prev_end = [], None
        for i, (_, ts, _, dur) in enumerate(evs):
            start = None if ts is None else math.floor(ts.timestamp()) * 1000
            end = None if start is None or dur is None else start + dur
            gap = None if i == 0 or start is None or prev_end is None else start - prev_end
            starts.append((start, end, gap, gap is None or gap > 1_800_000))
            prev_end = end
        # session id: starts among rows whose timestamp is at or before this one
        for i, (u, ts, action, dur) in enumerate(evs):
            sid = sum(
                1 for j, o in enumerate(evs) if starts[j][3] and (o[1] is None or (ts is not None and o[1] <= ts))
            )
            s = out.setdefault((user, sid), {"dur": None, "inner": 0, "events": 0, "actions": 0})
            s["events"] += 1
            s["actions"] += action is not None
            if dur is not None:
                s["dur"] = (s["dur"] or 0) + dur
            if not starts[i][3]:
                s["inner"] += starts[i][2]
    return {k: (None if v["dur"] is None else v["dur"] + v["inner"], v["events"], v["actions"]) for k, v in out.items()}


def _random_rows(seed, n):
    rnd = random.Random(seed)
    users = ["a", "b", None, "c "]
    rows = []
    for _ in range(n):
        sec = None if rnd.random() < 0.05 else rnd.choice([0, 1, 2, 1799, 1800, 1801, 3600]) + rnd.randint(0, 20000)
        ts = None if sec is None else T0 + dt.timedelta(seconds=sec, microseconds=rnd.choice([0, 500000]))
        dur = None if rnd.random() < 0.1 else rnd.choice([0, -1, -2_000_000, 1000, 1_800_000, 5_000_000, rnd.randint(0, 100000)])
        action = None if rnd.random() < 0.1 else "view"
        rows.append((rnd.choice(users), ts, action, dur))
    return rows


@settings(max_examples=15, deadline=None)
@given(seed=st.integers(0, 10_000), bucket=st.sampled_from([1, 60, 3600, 86400]), heavy=st.booleans())
def test_session_table_matches_brute_force(spark, seed, bucket, heavy):
    rows = _random_rows(seed, 60)
    events = spark.createDataFrame(rows, SCHEMA)
    table = se.session_table(events, bucket_seconds=bucket, heavy=["a", None] if heavy else [])
    got = {(r["user_id"], r["session_id"]): (r["session_ms"], r["events"], r["actions"]) for r in table.collect()}
    assert got == brute_force_sessions(rows)


def test_event_gaps_are_previous_end(spark):
    rows = [("u", at(0), "view", 4_000_000), ("u", at(10), "view", 1000), ("u", at(2000), "view", 1000)]
    events = spark.createDataFrame(rows, SCHEMA)
    gaps = sorted((r["timestamp"], r["gap_ms"]) for r in se.event_gaps(events, bucket_seconds=1, heavy=["u"]).collect())
    assert [g for _, g in gaps] == [None, 10_000 - 4_000_000, 2_000_000 - 11_000]


def test_first_event_tied_with_a_start_keeps_its_gap(spark):
    # A very negative duration makes the tied event after it a session start.
    rows = [
        ("neg", at(0), "view", 400),
        ("neg", at(1), "view", -2_000_000),
        ("neg", at(1), "view", 500),
        ("neg", at(1), "edit", 700),
    ]
    events = spark.createDataFrame(rows, SCHEMA)
    for bucket in (1, 3600):
        table = se.session_table(events, bucket_seconds=bucket, heavy=["neg"])
        got = {(r["user_id"], r["session_id"]): (r["session_ms"], r["events"], r["actions"]) for r in table.collect()}
        assert got == brute_force_sessions(rows)


def brute_force_rows(rows):
    """Per event: (user, time, action, duration, gap_ms, session_id) by the definition."""
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, evs in by_user.items():
        evs = sorted(
            evs,
            key=lambda r: (r[1] is not None, r[1] or T0, r[3] is None, r[3] or 0, r[2] is None, r[2] or ""),
        )
        info, prev_end = [], None
        for i, (_, ts, _, dur) in enumerate(evs):
            start = None if ts is None else math.floor(ts.timestamp()) * 1000
            gap = None if i == 0 or start is None or prev_end is None else start - prev_end
            info.append((gap, gap is None or gap > 1_800_000))
            prev_end = None if start is None or dur is None else start + dur
        for i, (u, ts, action, dur) in enumerate(evs):
            sid = sum(1 for j, o in enumerate(evs) if info[j][1] and (o[1] is None or (ts is not None and o[1] <= ts)))
            out.append((u, ts, action, dur, info[i][0], sid))
    return Counter(out)


@settings(max_examples=10, deadline=None)
@given(seed=st.integers(0, 10_000), bucket=st.sampled_from([1, 60, 3600]), heavy=st.booleans())
def test_sessionize_rows_match_brute_force(spark, seed, bucket, heavy):
    rows = _random_rows(seed, 50)
    events = spark.createDataFrame(rows, SCHEMA)
    out = se.sessionize(events, bucket_seconds=bucket, heavy=["a", None] if heavy else [])
    got = Counter(
        (r["user_id"], r["timestamp"] and r["timestamp"].replace(tzinfo=dt.timezone.utc), r["action_type"], r["duration_ms"], r["gap_ms"], r["session_id"])
        for r in out.collect()
    )
    assert got == brute_force_rows(rows)


def test_heavy_user_detection_feeds_fine_buckets(spark):
    rows = _random_rows(7, 80) + [(None, at(100 + i), "view", 1000) for i in range(40)]
    events = spark.createDataFrame(rows, SCHEMA)
    heavy = se.heavy_users(events, k=2, min_rows=2)
    assert len(heavy) == 2 and None in heavy
    table = se.session_table(events, bucket_seconds=60, heavy=heavy)
    got = {(r["user_id"], r["session_id"]): (r["session_ms"], r["events"], r["actions"]) for r in table.collect()}
    assert got == brute_force_sessions(rows)
