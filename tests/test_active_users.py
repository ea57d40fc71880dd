"""Active-user reports on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from activity_engine.operators import active_users as au

UTC = dt.timezone.utc
SCHEMA = "user_id string, timestamp timestamp"
ROWS = [
    ("a", dt.datetime(2023, 12, 30, 23, 59, 59, tzinfo=UTC)),
    ("a", dt.datetime(2023, 12, 31, 0, 0, 0, tzinfo=UTC)),
    ("a", dt.datetime(2024, 1, 1, 8, tzinfo=UTC)),
    ("a", dt.datetime(2024, 1, 1, 9, tzinfo=UTC)),
    ("b", dt.datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC)),
    ("a", dt.datetime(2024, 1, 2, 0, 0, 0, tzinfo=UTC)),
    (None, dt.datetime(2024, 1, 3, 12, tzinfo=UTC)),
    ("c", None),
    ("c", dt.datetime(2025, 1, 5, 12, tzinfo=UTC)),
]
AS_OF = dt.date(2024, 12, 30)


def test_daily_and_monthly(spark):
    recent = au.recent_events(spark.createDataFrame(ROWS, SCHEMA), AS_OF)
    daily = {r["date"].isoformat(): r["daily_active_users"] for r in au.daily_active_users(recent).collect()}
    assert daily == {"2023-12-31": 1, "2024-01-01": 2, "2024-01-02": 1, "2024-01-03": 0, "2025-01-05": 1}
    monthly = {(r["year"], r["month"]): r["monthly_active_users"] for r in au.monthly_active_users(recent).collect()}
    assert monthly == {(2023, 12): 1, (2024, 1): 2, (2025, 1): 1}


def test_buckets_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 23, 30, tzinfo=UTC))], SCHEMA)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = au.with_calendar(df).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row["date"], row["year"], row["month"]) == (dt.date(2024, 1, 1), 2024, 1)


def test_grain_table_and_month_law(spark):
    recent = au.recent_events(spark.createDataFrame(ROWS, SCHEMA), AS_OF)
    out = {(r["grain"], r["period_start"].isoformat()): r["active_users"] for r in au.active_users_by_grain(recent).collect()}
    assert out[("day", "2024-01-03")] == 0
    assert out[("month", "2024-01-01")] == 2
    for (grain, start), n in out.items():
        if grain == "month":
            days = [v for (g, s), v in out.items() if g == "day" and s[:7] == start[:7]]
            assert max(days) <= n <= sum(days)


def test_approximate_counts_are_close(spark):
    rows = [(f"u{i % 5000}", dt.datetime(2024, 3, 1 + i % 3, tzinfo=UTC)) for i in range(30000)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = {r["date"]: r["daily_active_users"] for r in au.daily_active_users(df).collect()}
    approx = {r["date"]: r["approx_active_users"] for r in au.approx_daily_active_users(df).collect()}
    assert exact.keys() == approx.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.1 * n
