"""Exact quantiles by radix selection and bounded heavy-hitter summaries."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from activity_engine.operators import sketches as sk


def _exact(values, p):
    s = sorted(values)
    rank = max(1, math.ceil(Fraction(str(p)) * len(s)))
    return s[rank - 1]


def test_exact_quantiles_match_sorting(spark):
    rnd = random.Random(3)
    values = [rnd.choice([-(2**62), -5, 0, 7, 2**40]) + rnd.randint(-1000, 1000) for _ in range(2000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v long")
    probs = [0.5, 0.9, 0.99, 0.0001]
    n, got = sk.exact_quantiles(df, "v", probs)
    clean = [v for v in values if v is not None]
    assert n == len(clean)
    assert got == [_exact(clean, p) for p in probs]


def test_heavy_hitters_within_bound(spark):
    rnd = random.Random(5)
    rows = [("bot",)] * 3000 + [("second",)] * 900 + [(None,)] * 200
    rows += [(f"u{rnd.randint(0, 4000)}",) for _ in range(6000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "user_id string").repartition(7)
    total = len(rows)
    exact = {}
    for (k,) in rows:
        exact[k] = exact.get(k, 0) + 1
    got = {r["user_id"]: r["approx_rows"] for r in sk.approx_top_keys(df, "user_id", k=10, capacity=200).collect()}
    for key, n in exact.items():
        if n > 0.05 * total:
            assert key in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= total / 201 + 1
        assert exact[key] >= 0.01 * total
