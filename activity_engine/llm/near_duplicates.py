"""Near-duplicate documents by a chosen-path similarity join.

Each document's shingle set is summed up by minwise tokens, one for each of
several random orders of all shingles.  A tree deals the documents by one such
token into nodes; crowded nodes branch on further tokens, chosen by the node's
path, until few documents are left, which are compared with each other.
Independent trees repeat this, so that a similar pair is missed by all of them
only rarely.  Every link is confirmed on the full sets.

Groups of copies stay cheap: equal sets are one class from the start, a node
first compares its members with one of them, and a node whose members are all
connected already is done.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_engine.llm.batches import small_batches
from activity_engine.llm.components import connected_components
from activity_engine.llm.shingles import random_odd, shingle_sets
from activity_engine.runtime import materialized


@dataclass(frozen=True)
class ChosenPaths:
    """A pair at the limit of similarity 0.75 is missed about once in 10,000 times.

    percent: smallest similarity (intersection over union) of a link.
    trees: independent trees, each starting from a minwise token of its own.
    tokens: minwise tokens per document, of which nodes choose.
    small: members up to which the promising pairs of a node are compared one by one.
    medium: members up to which one task compares all full sets of a node at once.
    branches: tokens that a crowded node branches on.
    depth: levels after which nodes are compared whatever their size.
    """

    percent: int = 75
    trees: int = 10
    tokens: int = 32
    small: int = 32
    medium: int = 3000
    branches: int = 2
    depth: int = 16


def _class_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(docs: DataFrame, doc_id: str, text: str, tokens: int) -> DataFrame:
    """Per document: size and class of its shingle set, and its minwise tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = random_odd(tokens, seed=3)
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column(1)))
            sizes = np.array([len(s) for s in sets], "i8")
            filled = np.flatnonzero(sizes)
            mins = np.zeros((len(sets), tokens), "i4")
            for group in np.array_split(filled, max(1, sizes.sum() >> 17)):
                if len(group):
                    values = np.concatenate([sets[i] for i in group])
                    starts = np.cumsum(sizes[group]) - sizes[group]
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(values * factor, starts)
                        mins[group, k] = (least >> np.uint64(20)).astype("u4").view("i4")
            offsets = pa.array(np.arange(0, mins.size + 1, tokens, "i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    pa.array([_class_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(mins.ravel())),
                ],
                names=["id", "n_shingles", "class", "mins"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"id {kind}, n_shingles long, class long, mins array<int>"
    )


def _full_sets(docs: DataFrame, doc_id: str, text: str, wanted: DataFrame) -> DataFrame:
    """The shingle sets (sorted 64-bit hashes) of the ``wanted`` classes, from one document each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            classes = batch.column(0).to_pylist()
            pairs = zip(classes, shingle_sets(batch.column(1)), strict=True)
            kept = [(c, s.tobytes()) for c, s in pairs if len(s) and _class_id(s) == c]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c for c, _ in kept], pa.int64()), pa.array([s for _, s in kept], pa.binary())],
                names=["class", "shingles"],
            )

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    chosen = wanted.select("class", F.col("smallest").alias("wanted_id"))
    found = texts.join(chosen, texts["id"].eqNullSafe(chosen["wanted_id"]))
    return found.select("class", "text").mapInArrow(run, "class long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of classes whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(side.as_buffer(), "u8") for side in (left, right))
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int(np.count_nonzero(y[at] == x))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("right"))
    return (
        pairs.distinct().join(left, "a").join(right, "b").select("a", "b", "left", "right")
        .mapInArrow(run, "a long, b long")
    )


def links_among(
    sets: list[np.ndarray], components: np.ndarray, percent: int, columns: int = 2048
) -> list[tuple[int, int]]:
    """Positions of similar sets that connect different components, as few as connect them all.

    A matrix marks which set has which shared shingle; its product with itself
    counts what every two sets have in common.
    """
    sizes = np.array([len(s) for s in sets], "f4")
    owner = np.repeat(np.arange(len(sets)), sizes.astype("i8"))
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, place = owner[shared[place]], (np.cumsum(shared) - 1)[place[shared[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sets), len(sets)), "f4")
    for start in range(0, int(shared.sum()), columns):
        low, high = np.searchsorted(place, (start, start + columns))
        marks = np.zeros((len(sets), columns), "f4")
        marks[owner[low:high], place[low:high] - start] = 1
        common += marks @ marks.T
    names, links = components.copy(), []
    for i, (size, row) in enumerate(zip(sizes, common, strict=True)):
        similar = np.flatnonzero(100 * row >= percent * (size + sizes - row))
        others, first = np.unique(names[similar], return_index=True)
        for other, j in zip(others, similar[first], strict=True):
            if other != names[i]:
                links.append((i, j))
                names[names == other] = names[i]
    return links


def _compared(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components of each node, from all its full sets."""

    def run(node: pa.Table) -> pa.Table:
        classes = node.column("class").to_numpy()
        full = [np.frombuffer(s.as_buffer(), "u8") for s in node.column("shingles")]
        found = np.array(links_among(full, node.column("component").to_numpy(), percent), "i8").reshape(-1, 2)
        return pa.table({"a": classes[found[:, 0]], "b": classes[found[:, 1]]})

    rows = members.select("node", "class", "component").join(sets, "class")
    return rows.groupBy("node").applyInArrow(run, "a long, b long")


def _promising(a: str, b: str, how: ChosenPaths) -> Column:
    """Whether sizes and minwise tokens leave a pair a chance (four standard deviations) to be similar."""
    limit = how.percent / 100
    equal = F.aggregate(
        F.zip_with(f"{a}.mins", f"{b}.mins", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x
    )
    least = how.tokens * limit - 4 * (how.tokens * limit * (1 - limit)) ** 0.5
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= how.percent * F.greatest(
        f"{a}.n_shingles", f"{b}.n_shingles"
    )
    return sizes & (equal >= least)


def _members(nodes: DataFrame, classes: DataFrame, components: DataFrame | None) -> DataFrame:
    """Members of the nodes that hold more than one component, with what is known of them.

    Adds the node's member count and its first member.
    """
    rows = nodes
    if components is None:
        rows = rows.withColumn("component", F.col("class"))
    else:
        rows = rows.join(components.withColumnRenamed("vertex", "class"), "class", "left").withColumn(
            "component", F.coalesce("component", "class")
        )
    open_nodes = (
        rows.groupBy("node")
        .agg(
            F.count("*").alias("members"),
            F.min("class").alias("first"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        .where("low < high")
        .select("node", "members", "first")
    )
    return rows.join(open_nodes, "node").join(classes, "class")


def _with_first(members: DataFrame, classes: DataFrame, how: ChosenPaths) -> DataFrame:
    """Pairs of each member and its node's first member."""
    pairs = members.where("class <> first").dropDuplicates(["class", "first"]).alias("a")
    return (
        pairs.join(classes.alias("b"), F.col("a.first") == F.col("b.class"))
        .where(_promising("a", "b", how))
        .select(F.col("a.class").alias("a"), F.col("b.class").alias("b"))
    )


def _with_each_other(members: DataFrame, how: ChosenPaths) -> DataFrame:
    """All pairs within the nodes that aren't connected yet."""
    a, b = members.alias("a"), members.alias("b")
    apart = (F.col("a.class") < F.col("b.class")) & (F.col("a.component") != F.col("b.component"))
    return (
        a.join(b, (F.col("a.node") == F.col("b.node")) & apart & _promising("a", "b", how))
        .select(F.col("a.class").alias("a"), F.col("b.class").alias("b"))
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", how: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Per document: its id, n_shingles, component_id and kept.

    Two documents are linked if their sets of distinct five-word shingles
    (capital A-Z as small letters) are similar enough; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the documents whose
    own id that is.  Documents without words, or null, are linked with
    nothing.  Rows may repeat; an empty table gives no rows.
    """
    signed = materialized(_signatures(docs, doc_id, text, how.tokens), "signatures")
    with_words = signed.where("class is not null")
    smallest = with_words.groupBy("class").agg(F.min("id").alias("smallest"))
    all_classes = with_words.select("class", "n_shingles", "mins").dropDuplicates(["class"])
    roots = F.explode(
        F.array(*(F.xxhash64(F.lit(t), F.col("mins")[t]) for t in range(how.trees)))
    ).alias("node")
    nodes = all_classes.select("class", roots)
    crowded = nodes.groupBy("node").agg(F.count("*").alias("members")).where("members > 1").select("node")
    nodes = materialized(nodes.join(crowded, "node"), "tree-nodes")

    # A similar pair shares most roots, so a document alone in all but one has no partner.
    sociable = nodes.groupBy("class").agg(F.count("*").alias("shared")).where("shared > 1").select("class")
    classes = materialized(all_classes.join(sociable, "class"), "classes")
    sets = materialized(
        _full_sets(docs, doc_id, text, smallest.join(classes.select("class"), "class")), "shingle-sets"
    )

    members = materialized(_members(nodes, classes, None), "members")
    links = materialized(_confirmed(_with_first(members, classes, how), sets, how.percent), "confirmed")
    components = connected_components(links)
    nodes = members.select("node", "class")
    for level in range(how.depth + 1):
        members = materialized(_members(nodes, classes, components), "members")
        last = F.lit(level == how.depth)
        large = F.col("members") > how.medium
        pairs = _with_each_other(members.where((F.col("members") <= how.small) | (large & last)), how)
        compared = _compared(members.where(~large & (F.col("members") > how.small)), sets, how.percent)
        chosen = [
            F.xxhash64("node", F.lit(i), F.get("mins", F.pmod(F.xxhash64("node", F.lit(i)), F.lit(how.tokens)).cast("int")))
            for i in range(how.branches)
        ]
        children = members.where(large & ~last).select("class", F.explode(F.array(*chosen)).alias("node"))
        done = children.isEmpty()
        if not done:
            nodes = materialized(children.distinct(), "tree-nodes")
            grown = _members(nodes, classes, components)
            pairs = pairs.unionByName(_with_first(grown.where(large), classes, how))
        found = materialized(_confirmed(pairs, sets, how.percent).unionByName(compared), "confirmed")
        if not found.isEmpty():
            known = components.select(F.col("vertex").alias("a"), F.col("component").alias("b"))
            components = connected_components(known.unionByName(found))
        if done:
            break

    joined = smallest.join(components.withColumnRenamed("vertex", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    heads = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    heads = joined.join(heads, "component").select("class", "component_id")
    component_id = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (
        signed.select("id", "n_shingles", "class")
        .join(heads, "class", "left")
        .select(F.col("id").alias(doc_id), "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id")))
    )
