"""Toxicity scores from a learned lexicon, matched with misspellings and in context.

Terms that set toxic documents apart are learned from labelled ones, as whole
words or as stems.  A trie of the terms is intersected with the automaton of
words within one edit, so one pass over a word finds both exact and misspelled
terms; the first letter of a stem must be right.  A term in quotation marks or after a reporting verb counts as quoted,
apart from abuse.  A logistic model weighs what was found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the end of a term that must match a whole word.
WORD_END = "$"
#: Words on each side of a term that tell quotation from abuse.
CONTEXT_WORDS = 6
OPENING, CLOSING = "\"'“„«‘", "\"'”“»’"
#: Words that announce what somebody else said.
REPORTING = {
    "said", "says", "called", "wrote", "quoted", "quote",
    "sagte", "nannte", "schrieb", "dit", "appelé", "écrit", "dijo", "llamó", "escribió",
}
FEATURES = ["exact", "misspelled", "quoted", "density"]
#: Words, and steps between states, that a worker remembers before it starts afresh.
#: Workers live on beside later stages, so what they hold must stay small.
REMEMBERED = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, and the weights of the features; without terms every score is 0."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


class TermMatcher(dict):
    """Maps a word to 0 (no term), 1 (a term) or 2 (a misspelled term)."""

    def __init__(self, terms: tuple[str, ...]):
        super().__init__()
        # Node 0 is the root of stems, node 1 that of whole words.  Only a whole word
        # may be misspelled in its first letter: too many words end like a stem.
        self.children: list[dict[str, int]] = [{}, {}]
        self.edits_allowed: dict[int, int] = {}
        for term in terms:
            node = int(term.endswith(WORD_END))
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            self.edits_allowed[node] = int(len(term) > 5)
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def _move(self, state: frozenset, char: str) -> frozenset:
        """Where a character leads from a set of (trie node, edits so far)."""
        reached: dict[int, int] = {}

        def reach(node: int | None, edits: int) -> None:
            if node is not None and edits <= 1 and edits < reached.get(node, 2):
                reached[node] = edits

        for node, edits in state:
            reach(self.children[node].get(char), edits)
            if node and char != WORD_END:
                reach(node, edits + 1)
            if node:
                for expected, child in self.children[node].items():
                    if expected != WORD_END:
                        reach(child if char != WORD_END else None, edits + 1)
                        reach(self.children[child].get(char), edits + 1)
        return frozenset(reached.items())

    def __missing__(self, word: str) -> int:
        state, best = frozenset({(0, 0), (1, 0)}), 2
        for char in word.strip(".,;:!?()[]*#%&$\"'“”„«»‘’") + WORD_END:
            if (state, char) not in self.moves:
                self.moves[state, char] = self._move(state, char)
            state = self.moves[state, char]
            if not state:
                break
            best = min([best, *(e for n, e in state if e <= self.edits_allowed.get(n, -1))])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.moves) >= REMEMBERED:
            self.moves.clear()
        self[word] = (best + 1) % 3
        return self[word]


def is_quoted(words: list[str], at: int) -> bool:
    """Whether the word at ``at`` stands in quotation marks or follows a reporting verb."""
    before, after = words[max(0, at - CONTEXT_WORDS) : at + 1], words[at : at + CONTEXT_WORDS + 1]
    opened = max((i for i, w in enumerate(before) if w[0] in OPENING), default=-1)
    closed = max((i for i, w in enumerate(before[:-1]) if w.rstrip(".,;:!?")[-1:] in CLOSING), default=-1)
    quoted = opened > closed and any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in after)
    return quoted or any(w.strip(".,;:") in REPORTING for w in before[:-1])


def with_features(docs: DataFrame, terms: tuple[str, ...], text: str = "text") -> DataFrame:
    """Add the model's features, each a double: what a text holds of the terms."""

    def counted(matcher: TermMatcher, value: str | None) -> tuple[float, ...]:
        words = (value or "").lower().split()
        kinds = list(map(matcher.__getitem__, words))
        if not any(kinds):
            return 0.0, 0.0, 0.0, 0.0
        hits = [(kind, is_quoted(words, i)) for i, kind in enumerate(kinds) if kind]
        own = [kind for kind, quoted in hits if not quoted]
        counts = (own.count(1), own.count(2), len(hits) - len(own), 100 * len(own) / len(words))
        return tuple(map(float, np.log1p(counts)))

    # Only texts go to Python, and only numbers come back.
    @F.arrow_udf(", ".join(f"{name} double" for name in FEATURES))
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms)
        for texts in batches:
            rows = np.array([counted(matcher, t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
            yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=FEATURES)

    # So marked, the function runs once a text, however often its result is used.
    once = docs.withColumn("__found", found.asNondeterministic()(F.col(text)))
    return once.withColumns({name: F.col("__found")[name] for name in FEATURES}).drop("__found")


def learn_terms(
    labelled: DataFrame, min_share: float = 0.01, min_log_odds: float = 3.0, max_terms: int = 300
) -> tuple[str, ...]:
    """Words and stems (``text``, ``toxic`` 0 or 1) that are far more frequent in toxic documents.

    A stem has 4 letters at least.  One that nearly always goes on in the same
    way is taken with that continuation, up to the whole word.  The ``max_terms``
    found in most toxic documents are kept, out of 20 times as many candidates: a
    text that holds only rarer terms is not found.  Without a limit, the words of
    often copied toxic texts all become terms, and matching takes far longer.
    """
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,30}"), F.lit(0)))
    stems = F.transform(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(4), F.char_length(w) + 1),
            lambda n: F.substring(F.concat(w, F.lit(WORD_END)), F.lit(1), n),
        ),
    )
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    found = (
        labelled.select("toxic", F.explode(F.array_distinct(F.flatten(stems))).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where((F.col("bad") >= max(3, min_share * toxic)) & (odds >= min_log_odds))
        .orderBy(F.desc("bad"), "term")
        .limit(20 * max_terms)
        .collect()
    )
    counts = {r["term"]: r["bad"] for r in found}
    goes_on = {t[:-1] for t, n in counts.items() if n >= 0.9 * counts.get(t[:-1], n + n)}
    terms: list[str] = []
    for term in sorted(counts, key=lambda t: (len(t), t)):
        if term not in goes_on and not any(term.startswith(t) for t in terms):
            terms.append(term)
    return tuple(sorted(terms, key=lambda t: (-counts[t], t))[:max_terms])


def fit(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; null is left out), ``docs``
    doc_id and text.  A text with different labels is toxic.  If either kind is
    missing there are no terms.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    labelled = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    )
    terms = learn_terms(labelled)
    if not terms:
        labelled.unpersist()
        return ToxicityModel((), (0.0,) * len(FEATURES), 0.0)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="found").transform(with_features(labelled, terms))
    fitted = LogisticRegression(
        featuresCol="found", labelCol="toxic", regParam=1e-3, standardization=False
    ).fit(rows.select("found", "toxic"))
    labelled.unpersist()
    return ToxicityModel(terms, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic; a null or empty text scores like one without terms.

    A column already named ``output``, or like one of the features, is replaced.
    """
    if not model.terms:
        return docs.withColumn(output, F.lit(0.0))
    total = F.lit(model.bias)
    for name, weight in zip(FEATURES, model.weights, strict=True):
        total = total + F.col(name) * weight
    return with_features(docs, model.terms, text).withColumn(output, 1 / (1 + F.exp(-total))).drop(*FEATURES)
