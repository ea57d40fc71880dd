"""Bounded-memory summaries: heavy hitters and quantiles.

``approx_top_keys`` uses Spark's frequent-items sketch, whose memory is fixed
however many keys and rows there are.  ``exact_quantiles`` finds exact
order statistics by radix selection: a few aggregate passes, each returning
at most 65,536 (prefix, count) rows, narrow each target rank to one value.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_engine.runtime import materialized

HEAVY_HITTER_CAPACITY = 2000
_RADIX_BITS = 16


def approx_top_keys(
    df: DataFrame,
    key: str = "user_id",
    *,
    k: int = 10,
    capacity: int = HEAVY_HITTER_CAPACITY,
    min_share: float = 0.01,
) -> DataFrame:
    """Up to ``k`` heaviest keys with estimated row counts, in one pass.

    An estimate is off by at most ``rows / capacity``.  Null is a key of its
    own.  Keys that may hold less than ``min_share`` of all rows are not reported.
    """
    # The sketch's error is 3.5 rows in each (tracked items / 0.75), so four times the capacity keeps the bound.
    found = df.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(`{key}`, {k}, {4 * capacity})").alias("top"))
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= F.col("total") * F.lit(min_share + 1 / capacity))
        .select(F.col("item").alias(key), F.col("count").alias("approx_rows"))
    )


def approx_quantiles(
    df: DataFrame, column: str, probabilities: list[float], *, accuracy: int = 10_000
) -> DataFrame:
    """Count of non-null values and approximate quantiles (rank error 1/accuracy)."""
    values = df.where(F.col(column).isNotNull())
    qs = F.percentile_approx(column, probabilities, accuracy)
    return values.agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))


def _ordered_bits(col: str):
    """The value with its sign bit flipped, so unsigned order equals signed order."""
    return F.col(col).bitwiseXOR(F.lit(-9223372036854775808))


def exact_quantiles(df: DataFrame, column: str, probabilities: list[float]) -> tuple[int, list[int | None]]:
    """Exact quantiles: the smallest value with at least ``p`` of values at or below it.

    The values are written once as a table in the shared folder; then each of four passes groups the
    candidates of every target by their next 16 bits.  Only per-prefix
    counts (at most 65,536 rows per target and pass) reach the driver.
    """
    values = materialized(df.where(F.col(column).isNotNull()).select(F.col(column).cast("long").alias("v")), "quantile-values")
    n = values.count()
    if n == 0:
        return 0, [None for _ in probabilities]
    # Exact rational arithmetic: p * n must round up without float error.
    ranks = [max(1, math.ceil(Fraction(str(p)) * n)) for p in probabilities]
    prefixes = [0 for _ in ranks]
    below = [0 for _ in ranks]
    bits = _ordered_bits("v")
    mask = F.lit((1 << _RADIX_BITS) - 1)
    for known in range(0, 64, _RADIX_BITS):
        digit = F.shiftrightunsigned(bits, 64 - known - _RADIX_BITS).bitwiseAND(mask)
        if known == 0:
            head = F.lit(0).cast("long")
            cand = values
        else:
            head = F.shiftrightunsigned(bits, 64 - known)
            cand = values.where(head.isin(sorted(set(prefixes))))
        rows = cand.groupBy(head.alias("h"), digit.alias("d")).agg(F.count(F.lit(1)).alias("c")).collect()
        hist: dict[int, list[tuple[int, int]]] = {}
        for r in rows:
            hist.setdefault(r["h"], []).append((r["d"], r["c"]))
        for i, rank in enumerate(ranks):
            for d, c in sorted(hist.get(prefixes[i], [])):
                if below[i] + c >= rank:
                    prefixes[i] = (prefixes[i] << _RADIX_BITS) | d
                    break
                below[i] += c
    return n, [_unflip(p) for p in prefixes]


def _unflip(prefix: int) -> int:
    """Undo the sign-bit flip of :func:`_ordered_bits` for a 64-bit pattern."""
    raw = prefix ^ (1 << 63)
    return raw - (1 << 64) if raw >= (1 << 63) else raw
