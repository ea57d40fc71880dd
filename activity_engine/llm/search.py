"""Ranked search of many queries over all documents.

Documents are reduced to how often they hold the queries' terms, which is
written once.  Each task then turns a batch of them into postings lists and
searches it for every query, in two steps.  The short lists (rare terms) are
summed up term by term.  Their sums then act as one more list, bounded by its
largest sum, beside the long ones: documents are gone through in order, and
one is looked up in a long list only while it can still be among the best.
The best of each batch are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.runtime import materialized

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z as small letters.
_TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Score of one occurrence in the shortest document, before the term's weight.
UNIT = 1_000_000_000


@dataclass(frozen=True)
class HybridSearch:
    """best: results per query.

    short: a list holding at most this share of a batch's documents is summed up at once.
    chunk: documents looked up in the long lists before the bar is raised.
    query_terms: terms, repeats included, of the queries searched for in one pass over the documents.
    """

    best: int = 10
    short: float = 0.02
    chunk: int = 256
    query_terms: int = 1_000_000


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _term_counts(docs: DataFrame, doc_id: str, text: str, known: dict[bytes, int]) -> DataFrame:
    """Per document with terms: ``id``, number of ``terms``, and which ``known`` ones it holds how often."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, held = [], []
            for value in batch.column(1):
                found = terms_of(value.as_py())
                sizes.append(len(found))
                counts = Counter(map(numbers.get, found))
                counts.pop(None, None)
                held.append(counts)
            offsets = pa.array(np.cumsum([0, *map(len, held)], dtype="i4"))
            numbers_held = pa.array([n for counts in held for n in counts], pa.int32())
            times = pa.array([t for counts in held for t in counts.values()], pa.int64())
            lists = (pa.ListArray.from_arrays(offsets, values) for values in (numbers_held, times))
            found = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["id", "terms", "held", "times"]
            )
            yield found.filter(pc.greater(found.column("terms"), 0))

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"id {kind}, terms long, held array<int>, times array<long>")


class Postings:
    """The postings lists of a batch of documents, which are in order of their ids."""

    def __init__(self, held: np.ndarray, times: np.ndarray, owner: np.ndarray, damping: np.ndarray, terms: int):
        order = np.argsort(held, kind="stable")
        self.docs, times = owner[order], times[order]
        self.scores = UNIT * times // (1000 * times + 8 * damping[self.docs])
        self.begin = np.searchsorted(held[order], np.arange(terms + 1))
        self.size = len(damping)

    def search(self, weights: dict[int, int], how: HybridSearch) -> tuple[np.ndarray, np.ndarray]:
        """The best documents (as positions) and their scores; ``weights`` holds the query's terms.

        Of equal scores the first document comes first.
        """
        sums, longer = np.zeros(self.size, "i8"), []
        for term, weight in weights.items():
            at = slice(self.begin[term], self.begin[term + 1])
            docs, scores = self.docs[at], self.scores[at]
            if len(docs) > how.short * self.size:
                longer.append((weight * int(scores.max()), weight, docs, scores))
            elif len(docs):
                sums[docs] += weight * scores
        longer.sort(key=lambda entry: -entry[0])
        # What the long lists from the i-th on can add at most.
        rest = [sum(bound for bound, *_ in longer[i:]) for i in range(len(longer) + 1)]
        best, best_sums = np.empty(0, "i8"), np.empty(0, "i8")
        bar = _bar(sums, how.best)
        # A document in none of the short lists must be in one of the first long ones to reach the bar.
        needed = next(i for i, left in enumerate(rest) if left < bar or not left)
        listed = [np.flatnonzero(sums), *(docs for _, _, docs, _ in longer[:needed])]
        candidates = np.unique(np.concatenate(listed))
        for start in range(0, len(candidates), how.chunk):
            docs = candidates[start : start + how.chunk]
            total = sums[docs]
            for i, (_, weight, list_docs, scores) in enumerate(longer):
                hopeful = total + rest[i] >= bar
                docs, total = docs[hopeful], total[hopeful]
                if not len(docs):
                    break
                at = np.minimum(np.searchsorted(list_docs, docs), len(list_docs) - 1)
                total = total + np.where(list_docs[at] == docs, weight * scores[at], 0)
            best, best_sums = np.r_[best, docs], np.r_[best_sums, total]
            first = np.lexsort((best, -best_sums))[: how.best]
            best, best_sums = best[first], best_sums[first]
            bar = max(bar, _bar(best_sums, how.best))
        return best[best_sums > 0], best_sums[best_sums > 0]


def _bar(sums: np.ndarray, count: int) -> int:
    """The ``count``-th largest sum, which a document must reach; 1 if there are fewer."""
    return max(1, int(np.partition(sums, -count)[-count])) if len(sums) >= count else 1


def _search_block(
    docs: DataFrame, queries: dict[object, Counter], doc_id: str, text: str, query_id: str, id_type: str, how: HybridSearch
) -> DataFrame:
    """The best documents for a block of queries, given by the counts of their terms."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    counted = materialized(_term_counts(docs, doc_id, text, numbers), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("terms")).first()
    holding = dict(counted.select(F.explode("held").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))]
    weighted = [
        {numbers[t]: count * weight[numbers[t]] for t, count in terms.items() if weight[numbers[t]]}
        for terms in queries.values()
    ]
    shared = spark.sparkContext.broadcast(weighted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))
            held, times = batch.column(2), batch.column(3)
            owner = np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy())
            lists = Postings(
                held.flatten().to_numpy(), times.flatten().to_numpy(), owner, batch.column(1).to_numpy(), len(numbers)
            )
            found = [lists.search(weights, how) for weights in shared.value]
            query = np.repeat(np.arange(len(found), dtype="i4"), [len(docs) for docs, _ in found])
            positions = np.concatenate([docs for docs, _ in found]).astype("i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), batch.column(0).take(pa.array(positions)), pa.array(np.concatenate([s for _, s in found]))],
                names=["query", "id", "score"],
            )

    # Wider than 64 bits on the way: lengths times documents can get there.
    length = F.expr(f"(75BD * terms * {n_docs}) div {n_terms or 1}")
    found = counted.select("id", (25 + length).alias("damping"), "held", "times").mapInArrow(
        run, f"query int, id {docs.schema[doc_id].dataType.simpleString()}, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= how.best)
    names = spark.createDataFrame(list(enumerate(queries)), f"query int, name {id_type}")
    return best.join(F.broadcast(names), "query").select(
        F.col("name").alias(query_id), "rank", F.col("id").alias(doc_id), "score"
    )


def search(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    how: HybridSearch = HybridSearch(),
) -> DataFrame:
    """Per query its best documents: both ids, ``rank`` from 1 and ``score``.

    A document's score sums, over the query's terms, a term's weight (higher
    for rare terms) times a share that grows with its occurrences and falls
    with the document's length.  Only scores above 0 count, ties go to the
    smaller id, and repeated documents are ranked each.  Null and empty
    texts, and queries without terms, find nothing and are not found.  Of
    queries that share an id, the texts are searched for together.

    The queries pass through the driver in blocks of limited size, each with a
    pass of its own over the documents.
    """
    blocks: list[DataFrame] = []
    block: dict[object, Counter] = {}
    size = 0
    rows = queries.select(query_id, query_text).where(F.col(query_text).isNotNull())
    id_type = queries.schema[query_id].dataType.simpleString()

    def searched() -> DataFrame:
        return _search_block(docs, block, doc_id, text, query_id, id_type, how)

    # Sorted, so that all texts of an id come together and land in one block.
    for name, value in rows.orderBy(query_id).toLocalIterator():
        found = terms_of(value)
        if size and size + len(found) > how.query_terms and name not in block:
            blocks.append(searched())
            block, size = {}, 0
        if found:
            block.setdefault(name, Counter()).update(found)
            size += len(found)
    if block:
        blocks.append(searched())
    columns = f"`{query_id}` {id_type}, rank int, `{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, score long"
    return reduce(DataFrame.unionByName, blocks, docs.sparkSession.createDataFrame([], columns))
