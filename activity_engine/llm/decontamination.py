"""Finds passages of benchmark items in documents.

A window as long as an item is laid wherever a document shares a five-word
shingle with it.  A window without such a shingle has similarity 0 to every
item, so none is lost.  Each window is compared with all items of its length
that share a shingle with it, by their weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_engine.runtime import materialized

SHINGLE_WORDS = 5
#: Smallest similarity of a leak: common over joint weight of the shingles.
MIN_SIMILARITY = 0.75


def _words(text: Column) -> Column:
    space = " \t\n\x0b\f\r"
    return F.split(F.lower(F.btrim(text, F.lit(space))), f"[{space}]+")


def _shingles(df: DataFrame, words: str) -> DataFrame:
    """One row per shingle: its place and hash, instead of the column ``words``."""
    count = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
    columns = [F.slice(words, i + 1, count).alias(f"w{i}") for i in range(SHINGLE_WORDS)]
    kept = [c for c in df.columns if c != words]
    return df.select(*kept, F.posexplode(F.arrays_zip(*columns)).alias("place", "shingle")).select(
        *kept, "place", F.xxhash64(*(F.col(f"shingle.w{i}") for i in range(SHINGLE_WORDS))).alias("shingle")
    )


def _weighted(shingles: DataFrame, *owner: str) -> DataFrame:
    """Shingles of each owner with their weight, the number of times they occur."""
    return shingles.groupBy(*owner, "shingle").agg(F.count("*").alias("weight"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Per document and item that it holds: both ids, ``first_word`` and ``similarity``.

    ``first_word`` is where the most similar window begins, from 0.  Words are
    compared in lower case.  Items of fewer than five words are not searched
    for; null and empty texts hold nothing, and repeated rows count once.
    """
    items = benchmark.select(F.col(item_id).alias("item"), _words(F.col(item_text)).alias("words")).withColumn(
        "length", F.size("words")
    )
    item_shingles = materialized(_shingles(items.distinct(), "words"), "item-shingles")

    # One row for each place in a document where a shingle of an item stands.  The
    # texts themselves are not needed again: other shingles have nothing in common.
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("doc")
    words = docs.select(doc, _words(F.col(text)).alias("words")).withColumn("n_words", F.size("words"))
    known = item_shingles.select("shingle").distinct()
    shared = materialized(_shingles(words, "words").join(known, "shingle", "left_semi").distinct(), "shared")

    begin = F.greatest(F.col("place") - F.col("item_place"), F.lit(0))
    item_places = item_shingles.select("shingle", "length", F.col("place").alias("item_place")).distinct()
    windows = (
        shared.join(item_places, "shingle")
        .select("doc", "length", begin.alias("begin"), F.least("length", F.col("n_words") - begin).alias("n_words"))
        .distinct()
    )
    # Windows meet the shared shingles of the one or two stretches, as long as
    # themselves, that they reach into; so a long document is spread over tasks.
    last = F.col("begin") + F.col("n_words") - SHINGLE_WORDS
    stretches = F.sequence(F.floor(F.col("begin") / F.col("length")), F.floor(last / F.col("length")))
    lengths = item_shingles.select("shingle", "length").distinct()
    standing = shared.join(lengths, "shingle").select(
        "doc", "length", F.floor(F.col("place") / F.col("length")).alias("stretch"), "place", "shingle"
    )
    owner = ("doc", "length", "begin", "n_words")
    in_windows = _weighted(
        windows.withColumn("stretch", F.explode(stretches))
        .join(standing, ["doc", "length", "stretch"])
        .where(F.col("place").between(F.col("begin"), last)),
        *owner,
    )
    in_items = _weighted(item_shingles, "item", "length").withColumnRenamed("weight", "item_weight")
    common = F.sum(F.least("weight", "item_weight"))
    both = F.col("n_words") + F.col("length") - 2 * (SHINGLE_WORDS - 1)
    similar = (
        in_windows.join(in_items, ["length", "shingle"])
        .groupBy(*owner, "item")
        .agg(common.alias("common"))
        .withColumn("similarity", F.col("common") / (both - F.col("common")))
        .where(F.col("similarity") >= min_similarity)
    )
    return (
        similar.groupBy(F.col("doc.id").alias("doc"), "item")
        .agg(F.max(F.struct("similarity", -F.col("begin"))).alias("best"))
        .select(
            F.col("doc").alias(doc_id),
            F.col("item").alias(item_id),
            (-F.col("best")["col2"]).alias("first_word"),
            F.col("best.similarity").alias("similarity"),
        )
    )
