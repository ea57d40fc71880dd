"""Reproducible user sampling that keeps whole timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 40


def user_in_sample(user: Column, fraction: float, seed: int) -> Column:
    """True for users chosen with probability ``fraction``.

    The choice is a hash of (seed, user id), so it is the same on any
    partitioning and for every row of a user; a null id is one user.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(user, F.lit("\u0000null")), user.isNull()), F.lit(_SCALE))
    return h < F.lit(int(fraction * _SCALE))


def sample_users(df: DataFrame, fraction: float, seed: int, *, user: str = "user_id") -> DataFrame:
    """All rows of a random, reproducible subset of users."""
    return df.where(user_in_sample(F.col(user), fraction, seed))
