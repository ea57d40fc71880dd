"""Cleans a corpus of documents in stages, each an operator over all that the last one kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.llm import decontamination, near_duplicates, queries, repeated_lines, toxicity
from activity_engine.runtime import materialized

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    model = queries.toxicity_model(docs, _table(spark, folder, "labels"))
    scored = toxicity.score(docs, model, output="__toxicity")
    return scored.where(scored["__toxicity"] < queries.TOXIC_SCORE).drop("__toxicity")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; ``n_chars`` follows the text."""
    cut = repeated_lines.remove_repeated_lines(docs)
    return cut.drop("lines_removed").withColumn("n_chars", queries.text_length(cut))


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``__row``, unique and in the order of the ids, which may be null or repeat."""
    # Written, so that every later pass sees the same keys.
    return materialized(docs.withColumn("__row", F.struct("doc_id", F.monotonically_increasing_id().alias("n"))), "keyed")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    keyed = _with_row_key(docs)
    copies = near_duplicates.near_duplicates(keyed, "__row").where("not kept").select("__row")
    return keyed.join(copies, "__row", "left_anti").drop("__row")


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    keyed = _with_row_key(docs)
    leaks = decontamination.find_leaks(keyed, _table(spark, folder, "benchmark"), "__row")
    return keyed.join(leaks.select("__row").distinct(), "__row", "left_anti").drop("__row")


def with_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text and whether they decode to it again."""
    return queries.with_token_ids(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("MinHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("BPE encoding and decoding", with_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    docs = _table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), "corpus-stage")
    return docs
