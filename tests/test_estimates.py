"""Reports without an exact answer, checked against exact results on the tables."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from activity_engine.plans import modeling, reports
from activity_engine.sources import tables
from tests.conftest import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return data_dir(FOLDER)


def test_approx_daily_and_monthly_within_ten_percent(spark, root):
    exact = {r[0]: r[1] for r in reports.daily_active_users(spark, root).collect()}
    approx = {r[0]: r[1] for r in reports.approx_daily_active_users(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.1 * n
    exact_m = {(r[0], r[1]): r[2] for r in reports.monthly_active_users(spark, root).collect()}
    approx_m = {(r[0], r[1]): r[2] for r in reports.approx_monthly_active_users(spark, root).collect()}
    assert exact_m.keys() == approx_m.keys()
    for k, n in exact_m.items():
        assert abs(approx_m[k] - n) <= 0.1 * n


def test_approx_percentiles_within_rank_error(spark, root):
    values = sorted(r[0] for r in reports.session_metrics(spark, root).where("session_ms IS NOT NULL").select("session_ms").collect())
    n = len(values)
    row = reports.approx_session_duration_percentiles(spark, root).collect()[0]
    assert row["sessions"] == n
    for p, name in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
        v = row[name]
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert row["p50_ms"] <= row["p90_ms"] <= row["p99_ms"]


def test_approx_top_users_bounds(spark, root):
    freq = {r[0]: r[1] for r in reports.key_frequencies(spark, root).collect()}
    total = sum(freq.values())
    got = {r[0]: r[1] for r in reports.approx_top_users(spark, root).collect()}
    assert len(got) <= 10
    for key, n in freq.items():
        if n > 0.05 * total:
            assert key in got
    for key, est in got.items():
        assert abs(est - freq[key]) <= 0.001 * total
        assert freq[key] >= 0.01 * total


def test_sampled_users_keep_whole_timelines(spark, root):
    full = {r[0]: (r[1], r[2]) for r in reports.user_session_metrics(spark, root).collect()}
    sample = {r[0]: (r[1], r[2]) for r in reports.sampled_user_session_metrics(spark, root).collect()}
    for user, metrics in sample.items():
        assert full[user] == metrics
    users = len(full)
    sd = math.sqrt(users * 0.1 * 0.9)
    assert abs(len(sample) - 0.1 * users) <= 3 * sd
    again = {r[0] for r in reports.sampled_user_session_metrics(spark, root).collect()}
    assert again == set(sample)


def test_salt_buckets_on_the_table(spark, root):
    salted = reports.salt_keys(spark, root)
    hot = {r[0]: r[1] for r in reports.hot_keys(spark, root).collect()}
    assert salted.count() == tables.interactions(spark, root).count()
    counts = salted.groupBy("user_id", "salt").count().collect()
    for key, rows in hot.items():
        if rows >= 1000:
            per = [r["count"] for r in counts if r["user_id"] == key]
            assert len(per) == 10
            assert all(0.05 * rows <= c <= 0.15 * rows for c in per)
    cold = salted.where(~F.col("user_id").isin([k for k in hot if k is not None]) & F.col("user_id").isNotNull())
    assert cold.where("salt != 0").count() == 0


def test_churn_model_beats_chance_on_held_out_users(spark, root):
    scored = modeling.churn_risk_model(spark, root)
    rows = scored.where("held_out").select("churned_next_30d", "churn_risk").collect()
    pos = [r[1] for r in rows if r[0] == 1]
    neg = [r[1] for r in rows if r[0] == 0]
    assert pos and neg
    # Probability that a churned user scores above an active one (AUC).
    rnd = random.Random(0)
    pairs = [(rnd.choice(pos), rnd.choice(neg)) for _ in range(4000)]
    auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / len(pairs)
    assert auc > 0.6


def test_segments_cover_every_user_once(spark, root):
    seg = modeling.user_engagement_segments(spark, root)
    assert seg.count() == seg.select("user_id").distinct().count()
    means = {r[0]: r[1] for r in seg.groupBy("segment").agg(F.avg("events")).collect()}
    assert sorted(means) == list(range(len(means)))
    assert means[0] == min(means.values())

