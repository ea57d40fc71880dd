"""Word groups that occur together far more often than their parts suggest.

Most phrases are rare, and a phrase is frequent only if all shorter ones within
it are.  So the texts are read three times.  First, words and pairs of words are
counted by a short hash each, and then longer phrases whose pairs are all
frequent.  Phrases that share a hash are added up, so a rare one may pass for
frequent, but none is lost.  What passed is marked in a table of fixed size, and
only phrases that the table knows are counted in full, by their words.

Nothing but hashes with their counts and, in the end, the frequent phrases is
shuffled or stored, whatever the number of rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.runtime import materialized

#: Marks the end of a piece, over which no phrase goes.
_END = b"."
#: A-Z become small letters, every character that ends a piece a full stop, and a tab a space.
_BYTES = bytes(
    0x2E if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b for b in range(256)
).lower()
COUNTS = "lang string, phrase string, words int, times long"
#: Phrases are counted by hashes of so many bits.
HASH_BITS = 32
#: Rows that a task hands on at a time.
BATCH_ROWS = 1 << 16
#: Text that a task hashes at a time, since the hashes are added up only later.
HASHED_BYTES = 1 << 20
#: Words that a task looks up in the table at a time.
LOOKED_UP_WORDS = 1 << 17


@dataclass(frozen=True)
class PhraseCounting:
    """longest: words in the longest phrases.

    least: occurrences that make a phrase frequent.
    table_bits: the table of what is frequent has two to this power bits, 6 to 32.
    piece_bytes: text that a task counts at a time.
    held: hashes that a task adds up at a time.
    """

    longest: int = 4
    least: int = 30
    table_bits: int = 27
    piece_bytes: int = 8 << 20
    held: int = 1 << 23


def _same_language(batch: pa.RecordBatch, limit: int) -> Iterator[tuple[str, bytes]]:
    """Texts of the batch, joined by language up to about ``limit`` bytes."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        data = text.as_buffer().to_pybytes()
        held.setdefault(lang, []).append(data)
        sizes[lang] = sizes.get(lang, 0) + len(data)
        if sizes[lang] > limit:
            yield lang, _END.join(held.pop(lang))
            sizes[lang] = 0
    for lang, texts in held.items():
        yield lang, _END.join(texts)


def _words(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and the text as numbers of words, -1 where a piece ends."""
    spaced = data.translate(_BYTES).replace(_END, b" . ")
    found = pc.split_pattern(pa.array([spaced], pa.binary()), b" ").values.dictionary_encode()
    numbers = found.indices.to_numpy()
    for token, number in ((b"", None), (_END, -1)):
        at = found.dictionary.index(token).as_py()
        if at >= 0:
            numbers = numbers[numbers != at] if number is None else np.where(numbers == at, number, numbers)
    return found.dictionary, numbers


def word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    """A hash of each word, another one in each language."""
    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), "u8", len(words))


def longer(phrases: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of the phrases with one more word each."""
    return (phrases ^ (phrases >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word


def short_hashes(phrases: np.ndarray) -> np.ndarray:
    """The hashes of phrases, shortened to ``HASH_BITS``."""
    mixed = (phrases ^ (phrases >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - HASH_BITS)).astype("u4")


def _is_marked(table: np.ndarray, hashes: np.ndarray, how: PhraseCounting) -> np.ndarray:
    """Whether the table has the bits of these short hashes."""
    at = hashes.astype("u8") >> np.uint64(HASH_BITS - how.table_bits)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(
    hashes: np.ndarray, inside: np.ndarray, table: np.ndarray, known: int, longest: int, how: PhraseCounting
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where phrases begin that may be frequent, and their short hashes.

    ``hashes`` has one for each word.  Phrases of up to ``known`` words must be in
    the table, longer ones only have parts that are.
    """
    phrases = hashes
    for length in range(1, longest + 1):
        if length > 1:
            phrases = longer(phrases[:-1], hashes[length - 1 :])
            inside = inside[:-1] & inside[1:]
        at = np.flatnonzero(inside)
        short = short_hashes(phrases[at])
        if length <= known:
            marked = _is_marked(table, short, how)
            at, short = at[marked], short[marked]
            inside = np.zeros(len(inside), bool)
            inside[at] = True
        yield length, at, short


def _marked_places(hashes: np.ndarray, numbers: np.ndarray, table: np.ndarray, how: PhraseCounting) -> list[np.ndarray]:
    """For each length, where the phrases in the table begin.

    ``hashes`` has one for each distinct word, ``numbers`` the text.
    """
    places: list[list[np.ndarray]] = [[] for _ in range(how.longest)]
    for start in range(0, len(numbers), LOOKED_UP_WORDS):
        # With the words that phrases from here reach into.
        part = numbers[start : start + LOOKED_UP_WORDS + how.longest - 1]
        for length, at, _ in _phrases(hashes[part], part >= 0, table, how.longest, how.longest, how):
            places[length - 1].append((at[at < LOOKED_UP_WORDS] + start).astype("i4"))
    return [np.concatenate(found) if found else np.empty(0, "i4") for found in places]


def added_up(held: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each distinct hash once, in order, with how often it occurs; empties ``held``.

    Sorts in place and counts a part at a time, which takes little memory
    besides the hashes.
    """
    hashes = np.concatenate(held)
    held.clear()
    hashes.sort()
    at = 0
    while at < len(hashes):
        last = hashes[min(at + BATCH_ROWS, len(hashes)) - 1]
        end = np.searchsorted(hashes, last, "right")
        yield np.unique(hashes[at:end], return_counts=True)
        at = end


def _mark_frequent(texts: DataFrame, table: np.ndarray, known: int, longest: int, how: PhraseCounting) -> np.ndarray:
    """The table with the frequent phrases of more than ``known``, up to ``longest`` words added."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def rows(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for hashes, times in added_up(held):
            yield pa.RecordBatch.from_arrays([pa.array(hashes.astype("i8")), pa.array(times)], names=["hash", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for lang, data in _same_language(batch, min(how.piece_bytes, HASHED_BYTES)):
                words, numbers = _words(data)
                found = _phrases(word_hashes(lang, words)[numbers], numbers >= 0, shared.value, known, longest, how)
                held += [short for length, _, short in found if length > known]
                if sum(map(len, held)) >= how.held:
                    yield from rows(held)
        if held:
            yield from rows(held)

    counted = texts.mapInArrow(run, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
    places = counted.where(F.col("times") >= how.least).select(
        F.shiftright("hash", HASH_BITS - how.table_bits).alias("place")
    )
    # A row has 64 bits of the table, so the driver gets no more than the table.
    marks = places.groupBy(F.shiftright("place", 6).alias("row")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
    )
    found = marks.toArrow()
    shared.destroy()
    marked = table.copy()
    marked[found["row"].to_numpy()] |= found["bits"].to_numpy().view("u8")
    return marked


def _count_marked(texts: DataFrame, table: np.ndarray, how: PhraseCounting) -> DataFrame:
    """Exact counts of all phrases in the table, and per language one of all words, with a null phrase."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def count(lang: str, data: bytes) -> Iterator[tuple[pa.Array, int, pa.Array]]:
        """Phrases, their length in words, and how often each occurs."""
        words, numbers = _words(data)
        yield pa.nulls(1, pa.binary()), 0, pa.array([np.count_nonzero(numbers >= 0)])
        for length, at in enumerate(_marked_places(word_hashes(lang, words), numbers, shared.value, how), 1):
            if not len(at):
                return
            # Numbers the phrases exactly, one more word at a time.
            names = pa.array(numbers[at]).dictionary_encode().indices.to_numpy().astype("i8")
            for i in range(1, length):
                pairs = pa.array((names << 32) | numbers[at + i]).dictionary_encode()
                names = pairs.indices.to_numpy().astype("i8")
            times = np.bincount(names)
            first = np.empty(len(times), "i8")
            first[names[::-1]] = at[::-1]
            parts = [words.take(pa.array(numbers[first + i])) for i in range(length)]
            yield pc.binary_join_element_wise(*parts, b" "), length, pa.array(times)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in _same_language(batch, how.piece_bytes):
                for phrases, length, times in count(lang, data):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.repeat(pa.scalar(lang), len(phrases)), phrases.cast(pa.string()),
                            pa.repeat(pa.scalar(length, pa.int32()), len(phrases)), times.cast(pa.int64()),
                        ],
                        names=["lang", "phrase", "words", "times"],
                    )

    counts = texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))
    counted = materialized(counts.where((F.col("times") >= how.least) | F.col("phrase").isNull()), "frequent-phrases")
    shared.destroy()
    return counted


def frequent_phrases(
    docs: DataFrame, lang: str = "lang", text: str = "text", how: PhraseCounting = PhraseCounting()
) -> tuple[DataFrame, DataFrame]:
    """Exact counts of the frequent phrases, and the number of words per language.

    The first has ``lang``, ``phrase``, ``words`` (its length) and ``times``,
    the second ``lang`` and ``n``.  A null language is ``und``.  A null or
    empty text has no words; repeated rows count each.
    """
    texts = docs.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")
    )
    table = np.zeros(1 << (how.table_bits - 6), "u8")
    pairs = min(2, how.longest)
    table = _mark_frequent(texts, table, 0, pairs, how)
    if how.longest > pairs:
        table = _mark_frequent(texts, table, pairs, how.longest, how)
    counted = _count_marked(texts, table, how)
    n = counted.where(F.col("phrase").isNull()).select("lang", F.col("times").alias("n"))
    return counted.where(F.col("phrase").isNotNull()), n


def _parts(phrase: str, first: int) -> tuple[Column, Column]:
    """The phrase up to its first ``first`` words, and the rest."""
    head = F.substring_index(phrase, " ", first)
    return head, F.substr(F.col(phrase), F.char_length(head) + 2)


def _inner(phrase: str, n_words: int) -> Column:
    """All phrases of ``n_words`` words within a phrase."""
    words = F.split(phrase, " ")
    starts = F.sequence(F.lit(1), F.size(words) - n_words + 1)
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n_words), " "))


def collocations(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    best: int = 2000,
    covered_percent: int = 80,
    how: PhraseCounting = PhraseCounting(),
) -> DataFrame:
    """The strongest phrases of each language, ranked.

    A phrase of ``a`` occurrences, cut in two parts with ``l`` and ``r``
    occurrences, scores 2,000,000 * a / (l + r), rounded down; the lowest
    score of all cuts counts, ties to the shortest first part.  A phrase is left
    out if a longer frequent one contains it and has at least
    ``covered_percent`` of its occurrences.  Ties in rank go to the more
    frequent, then to the first phrase in byte order.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.  Null and empty texts have no words, and
    a null language is ``und``.
    """
    frequent, n = frequent_phrases(docs, lang, text, how)
    phrases = frequent.where("words > 1").withColumnRenamed("times", "a")

    inside = reduce(
        DataFrame.unionByName,
        [
            phrases.where(F.col("words") > n_words).select("lang", "a", F.explode(_inner("phrase", n_words)).alias("phrase"))
            for n_words in range(2, how.longest)
        ],
    )
    longest = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(longest, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )

    cuts = reduce(
        DataFrame.unionByName,
        [
            own.where(F.col("words") > first).select("lang", "phrase", "a", F.lit(first).alias("first"), head.alias("head"), tail.alias("tail"))
            for first in range(1, how.longest)
            for head, tail in [_parts("phrase", first)]
        ],
    )
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r"))
    # The product may need more than 64 bits.
    score = F.expr("(2000000BD * a) div (l + r)").alias("score")
    scored = (
        cuts.join(heads, ["lang", "head"])
        .join(tails, ["lang", "tail"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score, "first", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each part of a language, so that no task ranks a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    within = scored.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    )
    ranked = within.where(F.col("rank") <= best).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    )
    return (
        ranked.where(F.col("rank") <= best)
        .join(n, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
