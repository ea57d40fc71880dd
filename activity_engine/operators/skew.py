"""Key frequencies, hot-key detection, salting and skew-safe joins.

A join shuffles both sides by key, so one key holding a large share of the
events lands in a single task.  ``salted_join`` spreads each hot key's events
over several salt buckets and copies that key's (few) dimension rows into
every bucket, so the join result is exactly the plain join while no task
receives more than one bucket of the hot key.  Hot keys are found with an
aggregate whose output is bounded by ``k`` rows before anything reaches the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOT_BUCKETS = 10
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def key_frequencies(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows per key value; null is a key of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def top_keys(df: DataFrame, key: str = "user_id", k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys, ranked 1..k (ties by key, null last).

    Spark plans the ordered limit as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, not as a full sort.
    """
    ranked = key_frequencies(df, key).orderBy(F.desc("rows"), F.col(key).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.desc("rows"), F.col(key).asc_nulls_last())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), key, "rows")


def hot_keys(
    df: DataFrame, key: str = "user_id", *, k: int = 10, min_share: float = 0.05
) -> DataFrame:
    """Among the top ``k`` keys, those with strictly more than ``min_share`` of all rows.

    ``min_share=0`` keeps the whole top ``k``.  The total row count enters as
    a scalar subquery over the frequency table, so the raw rows are counted
    in the same aggregation that finds the top keys.
    """
    freq = key_frequencies(df, key)
    total = freq.agg(F.sum("rows").cast("double").alias("_t")).scalar()
    top = freq.orderBy(F.desc("rows"), F.col(key).asc_nulls_last()).limit(k)
    hot = top.where(F.col("rows") > F.lit(min_share) * total) if min_share > 0 else top
    return hot.select(key, "rows", (F.col("rows") / total).alias("share"))


@dataclass(frozen=True)
class HotKey:
    """A hot key, its row count and the salt buckets it is spread over."""

    value: object
    rows: int
    buckets: int


def plan_hot_keys(
    df: DataFrame,
    key: str = "user_id",
    *,
    k: int = 10,
    min_share: float = 0.05,
    buckets: int = HOT_BUCKETS,
) -> list[HotKey]:
    """Collect the hot keys (at most ``k`` rows) each to be spread over ``buckets`` buckets."""
    rows = hot_keys(df, key, k=k, min_share=min_share).collect()
    return [HotKey(r[key], int(r["rows"]), buckets) for r in rows]


def _matches(col: Column, value: object) -> Column:
    return col.isNull() if value is None else col == F.lit(value)


def salt_column(
    df: DataFrame, key: str, hot: list[HotKey], by: Column | None = None
) -> Column:
    """Salt bucket of each row: a hash of the row for hot keys, else 0.

    The hash covers every column (or ``by``), so identical rows share a
    bucket and results are reproducible on any layout.
    """
    if not hot:
        return F.lit(0)
    digest = by if by is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salt = None
    for h in hot:
        cond = _matches(F.col(key), h.value)
        value = F.pmod(digest, F.lit(h.buckets))
        salt = F.when(cond, value) if salt is None else salt.when(cond, value)
    return salt.otherwise(F.lit(0)).cast("int")


def salt_keys(df: DataFrame, key: str, hot: list[HotKey], *, by: Column | None = None) -> DataFrame:
    """Add ``salt``: 0..n-1 for rows of hot keys, 0 for all other rows."""
    return df.withColumn("salt", salt_column(df, key, hot, by))


def _replicate(dim: DataFrame, key: str, hot: list[HotKey]) -> DataFrame:
    """Copy each hot key's dimension rows into every salt bucket of that key."""
    if not hot:
        return dim.withColumn("_salt", F.lit(0))
    count = None
    for h in hot:
        cond = _matches(F.col(key), h.value)
        count = F.when(cond, F.lit(h.buckets)) if count is None else count.when(cond, F.lit(h.buckets))
    count = count.otherwise(F.lit(1))
    return dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), count - F.lit(1))))


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Whether ``df`` is small enough to broadcast, by the measured size of its rows.

    Strings and binaries count with their real length, nested values with
    that of their JSON form, and every field with 8 bytes more.
    """
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            continue
        size = size + F.coalesce(F.octet_length(value), F.lit(0))
    return (df.agg(F.sum(size)).first()[0] or 0) <= limit_bytes


def salted_join(
    events: DataFrame,
    dim: DataFrame,
    key: str,
    hot: list[HotKey],
    *,
    how: str = "inner",
    strategy: str = "merge",
    partitions: int | None = None,
    condition: Column | None = None,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``events`` to ``dim`` on ``key`` with hot keys spread over salt buckets.

    Equal to the plain join on ``key`` (``how`` is ``inner`` or ``left``)
    for any hot list.  ``strategy``: ``merge`` shuffles both sides on
    (key, salt); ``broadcast`` ships ``dim`` to every task when it passes the
    size check (``broadcast_limit_bytes``) and falls back to ``merge``
    otherwise; ``auto`` leaves the choice to Spark.  ``partitions``
    hash-partitions both sides that many ways first.  ``condition`` is an
    extra predicate over the ``_e``/``_d`` aliased sides (used by the as-of
    join).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    left = events.withColumn("_salt", salt_column(events, key, hot)).alias("_e")
    right = _replicate(dim, key, hot)
    dim_cols = [c for c in dim.columns if c != key]
    right = right.select(F.col(key).alias("_k"), "_salt", *dim_cols).alias("_d")
    if partitions:
        left = left.repartition(partitions, key, "_salt").alias("_e")
        right = right.repartition(partitions, "_k", "_salt").alias("_d")
    if strategy not in ("broadcast", "merge", "auto"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "broadcast" and fits_broadcast(right, broadcast_limit_bytes):
        right = F.broadcast(right).alias("_d")
    elif strategy in ("broadcast", "merge"):
        # A dimension too large to broadcast is shuffled and merge-joined.
        right = right.hint("merge").alias("_d")
    cond = (F.col(f"_e.{key}") == F.col("_d._k")) & (F.col("_e._salt") == F.col("_d._salt"))
    if condition is not None:
        cond = cond & condition
    joined = left.join(right, cond, how)
    return joined.select(*[F.col(f"_e.{c}") for c in events.columns], *[F.col(f"_d.{c}") for c in dim_cols])


def enrich_events(
    events: DataFrame,
    dim: DataFrame,
    key: str = "user_id",
    *,
    how: str = "inner",
    strategy: str = "merge",
    k: int = 10,
    min_share: float = 0.05,
    buckets: int = HOT_BUCKETS,
    partitions: int | None = None,
) -> DataFrame:
    """Find hot keys on the event side, then join with them salted.

    ``min_share=0`` salts the whole top ``k``; with no hot key this is the
    plain join.
    """
    hot = plan_hot_keys(events, key, k=k, min_share=min_share, buckets=buckets)
    return salted_join(events, dim, key, hot, how=how, strategy=strategy, partitions=partitions)
