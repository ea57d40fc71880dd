"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_engine.runtime import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) for links with columns ``a`` and ``b``.

    Only linked vertices appear; links to oneself or with a null end are
    ignored.  Each round hangs a vertex's neighbours on the smallest vertex
    near it, first the larger neighbours, then the smaller ones, so that every
    component becomes a star after a number of rounds that grows with the
    logarithm of its size.  Each round's links are written to the shared folder.
    """
    forest = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    forest, before = materialized(forest, "links"), None
    while True:
        state = forest.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.distinct()
        roots = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(roots, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        forest = materialized(
            smaller.unionByName(roots.select("a", F.col("root").alias("b"))).distinct(), "links"
        )
    return forest.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        forest.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    )
