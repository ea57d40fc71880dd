"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

A fingerprint's bit is the majority of that bit over the hashes of all
three-word shingles, so similar texts have close fingerprints.  The close ones
are found by joining the binary trie of all distinct fingerprints with itself:
two nodes are visited together, the bits in which their paths differ add up,
and a pair of nodes is dropped as soon as they exceed the limit.

Spark walks the upper levels, several bits at a time, with one row per pair of
nodes.  Once two nodes hold few enough fingerprints, one task walks the rest of
both.  A crowded node just branches further, however its fingerprints cluster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_engine.llm.components import connected_components
from activity_engine.operators.skew import enrich_events
from activity_engine.runtime import materialized

BITS = 64
#: Bytes of a long text that are cut into words at a time.
PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")
SEED = 42


@dataclass(frozen=True)
class TrieJoin:
    """distance: most bits in which linked fingerprints differ.

    step: bits that the distributed walk goes down at once.
    small: fingerprints, of both nodes together, that one task compares.
    """

    distance: int = 2
    step: int = 4
    small: int = 1 << 14


def _pieces(data: bytes) -> Iterator[bytes]:
    """The text in pieces of about ``PIECE_BYTES`` that end between words."""
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + PIECE_BYTES)
        end = space.start() if space else len(data)
        yield data[start:end]
        start = end


def fingerprint(text: bytes) -> int:
    """The majority of each bit over the hashes of all three-word shingles.

    A-Z count as small letters.  A shorter text is one shingle; one without
    words has fingerprint 0.
    """
    ones, total, words = np.zeros(BITS, "i8"), 0, []
    for piece in _pieces(text.lower()):
        words = words[-2:] + piece.split()
        shingles = map(b" ".join, zip(words, words[1:], words[2:]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view("u1"), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype="i4")
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_buffer() for t in batch.column(1))
            found = np.array([fingerprint(t.to_pybytes()) if t else 0 for t in texts], "u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("i8"))], names=["id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"id {kind}, fingerprint long")


def close_pairs(left: np.ndarray, right: np.ndarray, depth: int, differing: int, limit: int) -> np.ndarray:
    """Positions (i, j) of fingerprints that differ in 1 to ``limit`` bits.

    Both arrays are sorted and distinct, and each holds one trie node: its first
    ``depth`` bits are common, and those of both nodes differ in ``differing``
    places.  If both are the same node, each pair is found once.
    """
    same = left is right
    found = []
    # One column per pair of nodes: where each begins and ends, and the bits in which they differ.
    pairs = np.array([[0], [len(left)], [0], [len(right)], [differing]])
    for bit in range(BITS - 1 - depth, -2, -1):
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        i, _, j, _, _ = pairs[:, single]
        apart = np.bitwise_count(left[i] ^ right[j])
        close = (apart > 0) & (apart <= limit)
        found.append(np.stack([i[close], j[close]], axis=1))
        pairs = pairs[:, ~single]
        if not pairs.size:
            break
        halves = []
        for side, (begin, end) in ((left, pairs[:2]), (right, pairs[2:4])):
            ones = np.r_[0, np.cumsum((side >> np.uint64(bit)) & np.uint64(1), dtype="i8")]
            middle = end - ones[end] + ones[begin]
            halves.append(((begin, middle), (middle, end)))
        children = np.concatenate(
            [
                np.stack([*halves[0][a], *halves[1][b], pairs[4] + (a != b)])
                for a in (0, 1)
                for b in (0, 1)
            ],
            axis=1,
        )
        kept = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= limit)
        if same:
            kept &= children[0] <= children[2]
        pairs = children[:, kept]
    return np.concatenate(found)


def spanning_links(pairs: np.ndarray) -> list[tuple[int, int]]:
    """As few of the pairs as connect everything that all of them connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in pairs.tolist():
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            kept.append((a, b))
    return kept


def _node(depth: int) -> Column:
    """The trie node at ``depth`` (1 or more) that a fingerprint lies under."""
    return F.shiftrightunsigned("fingerprint", BITS - depth)


def _compared(pairs: DataFrame, fingerprints: DataFrame, depth: int, limit: int) -> DataFrame:
    """Links (a, b) between the fingerprints under each pair of small nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, left, other, right in zip(*batch.columns, strict=True):
                x = np.sort(left.values.to_numpy().view("u8"))
                y = x if other.as_py() else np.sort(right.values.to_numpy().view("u8"))
                at = close_pairs(x, y, depth, start.as_py(), limit)
                values = np.stack([x[at[:, 0]], y[at[:, 1]]], axis=1).view("i8")
                links = np.array(spanning_links(values), "i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    # Only nodes in such pairs are gathered, none with more than the stated number of fingerprints.
    named = pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()
    members = (
        fingerprints.withColumn("node", _node(depth)).join(named, "node")
        .groupBy("node").agg(F.collect_list("fingerprint").alias("members"))
    )
    left = members.select(F.col("node").alias("left"), F.col("members").alias("of_left"))
    right = members.select(F.col("node").alias("right"), F.col("members").alias("of_right"))
    both = pairs.join(left, "left").join(right, "right")
    return both.select("differing", "of_left", F.expr("left = right").alias("same"), "of_right").mapInArrow(
        run, "a long, b long"
    )


def close_fingerprints(fingerprints: DataFrame, how: TrieJoin = TrieJoin()) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in few bits.

    Of the links among the fingerprints that a task compares, only as many
    are returned as connect them.
    """
    spark = fingerprints.sparkSession
    branch = F.explode(F.sequence(F.lit(0), F.lit((1 << how.step) - 1)))
    pairs = spark.range(1).select(*(F.lit(0).cast("long").alias(c) for c in ("left", "right", "differing")))
    links = spark.createDataFrame([], "a long, b long")
    for depth in range(how.step, BITS + 1, how.step):
        sizes = fingerprints.groupBy(_node(depth).alias("node")).agg(F.count("*").alias("members"))
        left = sizes.select(F.col("node").alias("left"), F.col("members").alias("n_left"))
        right = sizes.select(F.col("node").alias("right"), F.col("members").alias("n_right"))
        children = (
            pairs.withColumn("i", branch).withColumn("j", branch)
            .select(
                (F.shiftleft("left", how.step) + F.col("i")).alias("left"),
                (F.shiftleft("right", how.step) + F.col("j")).alias("right"),
                (F.col("differing") + F.bit_count(F.col("i").bitwiseXOR(F.col("j")))).alias("differing"),
            )
            .where((F.col("left") <= F.col("right")) & (F.col("differing") <= how.distance))
        )
        children = materialized(children.join(left, "left").join(right, "right"), "node-pairs")
        is_small = F.col("n_left") + F.col("n_right") <= how.small
        small = children.where(is_small).select("left", "right", "differing")
        links = links.unionByName(materialized(_compared(small, fingerprints, depth, how.distance), "close"))
        pairs = children.where(~is_small).select("left", "right", "differing")
        if pairs.isEmpty():
            break
    return links


def fingerprint_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", how: TrieJoin = TrieJoin()
) -> DataFrame:
    """Per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in few bits are linked, and
    ``component_id`` is the smallest id reachable over links.  Null and empty
    texts, and those of white space, have fingerprint 0 and are linked like any
    other.  Repeated rows stay; a null id is the smallest only where there is
    no other.  An empty table gives no rows.
    """
    signed = materialized(with_fingerprints(docs, doc_id, text), "fingerprints")
    smallest = materialized(signed.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    components = connected_components(close_fingerprints(smallest.select("fingerprint"), how))
    grouped = smallest.join(components.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    heads = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    heads = grouped.join(heads, "component").select("fingerprint", "component_id")
    # A text with very many copies is one hot fingerprint, which this join splits.
    return enrich_events(signed, heads, "fingerprint").select(
        F.col("id").alias(doc_id),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
