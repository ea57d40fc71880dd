"""Hot keys, salting and salted joins against the plain join."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from activity_engine.operators import skew

EVENTS = "user_id string, n int"
USERS = "user_id string, country string"


def _events(spark):
    rows = [("hot", i) for i in range(80)] + [("edge", i) for i in range(5)] + [("hot_3", 0)]
    rows += [("dup", 0), ("dup", 1), ("orphan", 0), ("orphan", 1)]
    rows += [(None, i) for i in range(10)]
    return spark.createDataFrame(rows, EVENTS)


def _users(spark):
    rows = [("hot", "US"), ("edge", "DE"), ("hot_3", "FR"), ("dup", "JP"), ("dup", "BR"), ("idle", "IN"), (None, "XX")]
    return spark.createDataFrame(rows, USERS)


def _plain(events, users):
    return Counter(tuple(r) for r in events.join(users, "user_id", "inner").select("user_id", "n", "country").collect())


def test_hot_keys_boundary(spark):
    events = _events(spark)  # 100 rows: hot 80, null 10, edge 5 (exactly 5%)
    assert events.count() == 100
    hot = {r["user_id"]: r["rows"] for r in skew.hot_keys(events, "user_id", k=10, min_share=0.05).collect()}
    assert hot == {"hot": 80, None: 10}
    assert skew.hot_keys(events.where("user_id = 'orphan'"), "user_id", min_share=1.0).count() == 0


def test_top_keys_ranked_with_ties_by_key(spark):
    ranked = [(r["rank"], r["user_id"]) for r in skew.top_keys(_events(spark), "user_id", k=4).collect()]
    assert ranked == [(1, "hot"), (2, None), (3, "edge"), (4, "dup")]


@pytest.mark.parametrize("strategy", ["merge", "broadcast", "auto"])
@pytest.mark.parametrize("partitions", [None, 7])
def test_salted_join_equals_plain_join(spark, strategy, partitions):
    events, users = _events(spark), _users(spark)
    hot = skew.plan_hot_keys(events, "user_id", k=10, min_share=0.0, buckets=10)
    joined = skew.salted_join(events, users, "user_id", hot, strategy=strategy, partitions=partitions)
    got = Counter(tuple(r) for r in joined.select("user_id", "n", "country").collect())
    assert got == _plain(events, users)
    assert sum(got.values()) == 80 + 5 + 1 + 4


def test_left_salted_join_keeps_every_event(spark):
    events, users = _events(spark), _users(spark)
    hot = skew.plan_hot_keys(events, "user_id", k=3, min_share=0.0)
    joined = skew.salted_join(events, users.dropDuplicates(["user_id"]), "user_id", hot, how="left")
    assert joined.count() == events.count()


def test_salt_spreads_a_hot_key_evenly(spark):
    rows = [("bot", i) for i in range(5000)] + [("x", i) for i in range(100)]
    df = spark.createDataFrame(rows, EVENTS)
    hot = skew.plan_hot_keys(df, "user_id", k=10, min_share=0.05, buckets=10)
    salted = skew.salt_keys(df, "user_id", hot)
    per_bucket = {r["salt"]: r["count"] for r in salted.where("user_id = 'bot'").groupBy("salt").count().collect()}
    assert set(per_bucket) == set(range(10))
    assert all(0.05 * 5000 <= n <= 0.15 * 5000 for n in per_bucket.values())
    assert salted.where("user_id = 'x'").where("salt != 0").count() == 0


def test_bucket_count_is_a_parameter_whatever_the_key_size(spark):
    rows = [("bot", i) for i in range(3000)]
    df = spark.createDataFrame(rows, EVENTS)
    (h,) = skew.plan_hot_keys(df, "user_id", k=1, min_share=0.0, buckets=4)
    assert h.buckets == 4


@settings(max_examples=6, deadline=None)
@given(
    keys=st.lists(st.sampled_from(["a", "b", "c", None, "a_1"]), min_size=1, max_size=40),
    buckets=st.integers(1, 6),
    hot_count=st.integers(0, 3),
)
def test_salted_join_property(spark, keys, buckets, hot_count):
    events = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], EVENTS)
    users = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3"), ("a_1", "4"), (None, "5")], USERS)
    hot = skew.plan_hot_keys(events, "user_id", k=hot_count or 1, min_share=0.0, buckets=buckets)[:hot_count]
    joined = skew.salted_join(events, users, "user_id", hot)
    got = Counter(tuple(r) for r in joined.select("user_id", "n", "country").collect())
    assert got == _plain(events, users)


def test_broadcast_falls_back_to_merge_when_too_large(spark):
    events, users = _events(spark), _users(spark)
    hot = skew.plan_hot_keys(events, "user_id", k=2, min_share=0.0)
    joined = skew.salted_join(events, users, "user_id", hot, strategy="broadcast", broadcast_limit_bytes=1)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    assert Counter(tuple(r) for r in joined.select("user_id", "n", "country").collect()) == _plain(events, users)


def test_unknown_strategy_is_rejected(spark):
    with pytest.raises(ValueError):
        skew.salted_join(_events(spark), _users(spark), "user_id", [], strategy="hash")


def test_broadcast_size_counts_real_text_lengths(spark):
    long_texts = spark.range(1000).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    assert not skew.fits_broadcast(long_texts)
    assert skew.fits_broadcast(long_texts.limit(10))
    assert skew.fits_broadcast(long_texts.limit(0))
