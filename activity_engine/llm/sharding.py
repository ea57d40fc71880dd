"""Shards of bounded size by extendible hashing.

Rows are dealt by the leading bits of a hash.  A bucket over the byte limit is
split on its next bit, and only such a bucket, so small shards stay whole and
adding data splits single shards instead of dealing everything anew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_engine.runtime import materialized

HASH_BITS = 64


def _prefix(bits: Column | int) -> Column:
    """The leading ``bits`` bits of the hash as a string of 0 and 1."""
    padded = F.lpad(F.bin("__hash"), HASH_BITS, "0")
    return F.substring(padded, F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def assign_shards(df: DataFrame, keys: list[str], size: Column, max_bytes: int) -> DataFrame:
    """Give each row its shard: ``keys``, ``n_bytes``, ``shard``, ``shard_bytes`` and ``fits``.

    ``shard`` is the hash prefix of the shard, empty if one shard holds all;
    ``n_bytes`` is the row's ``size``, null counting as 0.  Rows equal in all
    ``keys`` share a hash, so only a shard of such rows alone, or of one row
    over the limit, can stay above ``max_bytes``; its rows have ``fits``
    false.  An empty table gives no rows.
    """
    rows = materialized(
        df.select(
            *keys, F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64(*keys).alias("__hash")
        ),
        "shard-sizes",
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + 4)
    while True:
        cells = materialized(
            rows.groupBy(_prefix(bits).alias("__cell")).agg(
                F.sum("n_bytes").alias("__bytes"), (F.min("__hash") < F.max("__hash")).alias("__mixed")
            ),
            "shard-cells",
        )
        if bits == HASH_BITS or cells.where((F.col("__bytes") > max_bytes) & F.col("__mixed")).isEmpty():
            break
        bits = min(HASH_BITS, bits + 4)

    # Every bucket of the directory is a prefix of some cell.  Those over the
    # limit are split, so a cell's shard is one bit longer than the longest of them.
    buckets = cells.select(
        "__cell", "__bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("__depth")
    ).withColumn("__bucket", F.substring(F.col("__cell"), F.lit(1), F.col("__depth")))
    sizes = buckets.groupBy(F.col("__bucket").alias("shard")).agg(F.sum("__bytes").alias("shard_bytes"))
    split = sizes.where(F.col("shard_bytes") > max_bytes).select(F.col("shard").alias("__bucket"))
    depths = (
        buckets.join(split, "__bucket", "left_semi").groupBy("__cell").agg(F.max("__depth").alias("__split"))
    )
    directory = (
        cells.select("__cell")
        .join(depths, "__cell", "left")
        .withColumn(
            "shard",
            F.substring(
                F.col("__cell"), F.lit(1), F.least(F.coalesce(F.col("__split") + 1, F.lit(0)), F.lit(bits))
            ),
        )
        .join(sizes, "shard")
        .select("__cell", "shard", "shard_bytes")
    )
    return (
        rows.withColumn("__cell", _prefix(bits))
        .join(directory, "__cell")
        .select(*keys, "n_bytes", "shard", "shard_bytes", (F.col("shard_bytes") <= max_bytes).alias("fits"))
    )
