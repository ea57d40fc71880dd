"""Removes runs of lines that an earlier document already holds.

Texts are sequences of lines (sentences, where a line has several).  Runs are
compared as a whole, by a hash of all their lines.  It is enough to compare the
shortest runs with enough words, onwards and back from each line: a longer run
consists of such runs, and where it is repeated, so are they.  Runs are matched
by one 64-bit hash and confirmed by a second, independent one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from activity_engine.runtime import materialized

#: A line goes up to a line break, or to the space after a sentence of 20
#: characters or more: shorter sentences stay with the next one.
LINE = r"(?!\z)(?: ?+[^.!?\n]{0,19}+[.!?]|[^.!?\n]*+[.!?](?! ))*+(?:[^.!?\n]++[.!?] |[^.!?\n]*+(?:\n|\z))"
#: Shortest repeated run that is removed.
MIN_WORDS = 25


def _lines(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def _row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text)


def _hashes(value: str) -> list[Column]:
    """Two hashes that don't collide together: what goes in first seeds the rest."""
    return [F.xxhash64(F.lit(seed), value).alias(name) for seed, name in enumerate(("name", "proof"))]


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` or more that begin, or end, with each line."""
    document = Window.partitionBy("doc", "key")
    in_order = document.orderBy("pos")
    # Rows that agree in id and text are one document.
    once = lines.withColumn("previous", F.lag("pos").over(in_order)).where("previous is null or previous < pos")
    counted = once.withColumn("until", F.sum("words").over(in_order)).withColumn("since", F.col("until") - F.col("words"))
    onwards = document.orderBy("since").rangeBetween(0, min_words - 1)
    back = document.orderBy("until").rangeBetween(1 - min_words, 0)

    def run(frame: WindowSpec, counted_words: Column) -> Column:
        return F.struct(
            F.xxhash64(F.collect_list("name").over(frame)).alias("name"),
            F.xxhash64(F.collect_list("proof").over(frame)).alias("proof"),
            F.min("pos").over(frame).alias("pos"),
            (F.max("pos").over(frame) + 1).alias("end"),
            F.count("*").over(frame).alias("lines"),
            counted_words.alias("words"),
        )

    # A run back that has enough words without its last line is none of those onwards.
    runs = F.array(
        run(onwards, F.sum("words").over(onwards)), run(back, F.sum("words").over(back) - F.col("words"))
    )
    return (
        counted.select("doc", "key", runs.alias("runs"))
        .select("doc", "key", F.inline("runs"))
        .where((F.col("words") >= min_words) & (F.col("end") - F.col("pos") == F.col("lines")))
        .drop("lines", "words")
    )


def repeated_runs(docs: DataFrame, doc_id: str, text: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of runs: ``key`` of the document, first line and the line after the last.

    Of equal runs the one with the smallest document id, then position, is the
    first copy.  Runs may overlap.
    """
    lines = docs.select(
        F.col(doc_id).alias("doc"), _row_key(doc_id, text).alias("key"), F.posexplode(_lines(F.col(text))).alias("pos", "line")
    ).withColumn("line", F.btrim("line", F.lit(" \n\r\t")))
    # Words are counted without the space around a line, so that all copies have as many.
    words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = materialized(
        lines.select("doc", "key", "pos", *_hashes("line"), words.alias("words")), "lines"
    )
    often = lines.groupBy("name").agg(F.count("*").alias("times")).where("times > 1").select("name")
    runs = materialized(_shortest_runs(lines.join(often, "name"), min_words), "runs")
    place = F.struct("doc", "key", "pos")
    firsts = runs.groupBy("name", "proof").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    return (
        runs.join(firsts.where("times > 1"), ["name", "proof"])
        .where(place > F.col("first"))
        .select("key", "pos", "end")
    )


def remove_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """The documents without the later copies of runs of ``min_words`` words or more.

    Adds ``lines_removed``.  All else in a text stays as it is, and every
    document stays, with an empty text if all of it is a copy.  Null and empty
    texts are kept.  Rows that agree in id and text are one document: their
    copies don't count against each other.
    """
    runs = repeated_runs(docs, doc_id, text, min_words).distinct()
    spans = runs.groupBy("key").agg(F.collect_list(F.sequence(F.col("pos"), F.col("end") - 1)).alias("__spans"))
    removed = materialized(
        spans.select(F.col("key").alias("__key"), F.array_distinct(F.flatten("__spans")).alias("__removed")), "removed"
    )

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__removed"))
        # The outer function binds the lines, which would else be split again for each one kept.
        picked = F.transform(F.array(lines), lambda own: F.transform(kept, lambda i: F.get(own, i)))
        return F.array_join(picked[0], "")

    return (
        docs.withColumn("__key", _row_key(doc_id, text))
        .join(removed, "__key", "left")
        .withColumn(text, F.when(F.col("__removed").isNull(), F.col(text)).otherwise(rest(_lines(F.col(text)))))
        .withColumn("lines_removed", F.coalesce(F.array_size("__removed"), F.lit(0)))
        .drop("__key", "__removed")
    )
