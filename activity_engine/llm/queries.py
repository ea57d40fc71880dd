"""The corpus operators applied to whole tables, each as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.llm import (
    bpe,
    chat,
    collocations,
    decontamination,
    fingerprints,
    near_duplicates,
    neighbours,
    repeated_lines,
    search,
    sharding,
    token_counts,
    toxicity,
)

#: The tokenizer file within the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Longest training sample, in tokens.
MAX_TOKENS = 1024
#: Text bytes per shard, as much as a data loader reads at once.
SHARD_BYTES = 16 << 20
#: Documents with at least this toxicity are rejected.
TOXIC_SCORE = 0.7
#: Neighbours reported per query vector.
NEIGHBOURS = 20


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds one training sample."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"),
    )


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, _tokenizer()).select("doc_id", "token_ids")
    return bpe.decode(encoded, _tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read."""
    chats = chat.read_chats(chat.format_chats(turns))
    turn_text = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_text, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, no shard holding more text than a loader reads at once."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, ["doc_id"], F.octet_length("text"), SHARD_BYTES)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, searched among all."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), NEIGHBOURS)


def with_token_ids(docs: DataFrame) -> DataFrame:
    """Documents with ``token_ids``, ``n_tokens`` and whether they decode to the text again."""
    encoded = bpe.encode_checked(docs, _tokenizer())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def held_out() -> Column:
    """Whether a document's label is kept for testing and never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model learned from the labels that aren't held out."""
    return toxicity.fit(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it would be rejected."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    return toxicity.score(docs, model, output="score").select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, all documents searched."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fingerprint_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of close fingerprints it belongs to."""
    return fingerprints.fingerprint_duplicates(_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations.collocations(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, all documents ranked."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_length(docs: DataFrame) -> Column:
    """Characters of each text in the type of ``n_chars``; null for a null text."""
    return F.char_length("text").cast(docs.schema["n_chars"].dataType)
