"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a word's prefix ends in exactly one token, and a row of tokens
is the word's encoding if each neighbouring pair is one that the merge rules
leave apart.  So one pass over a word suffices: an automaton over the whole
vocabulary reports every token that ends at each position, a pair test picks
the one that can follow the encoding of what precedes it, and the tokens are
read off backwards from the end.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from activity_engine.llm.batches import small_batches
from activity_engine.llm.byte_level import WORD_PATTERN, read_vocabulary

#: Entries after which a worker's memory of words, or of token pairs, starts afresh.
CACHE_ENTRIES = 500_000


class PrefixEncoder(dict):
    """Maps each word to its token ids (little-endian int32 bytes), computing missing ones."""

    def __init__(self, path: str):
        super().__init__()
        vocabulary = read_vocabulary(path)
        self.special = vocabulary.special
        self.token_bytes = {i: t for t, i in vocabulary.tokens.items()}
        self.token_bytes |= {i: s.encode() for s, i in vocabulary.special.items()}
        ids = vocabulary.tokens
        self._merge_rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(vocabulary.merges)}
        self._parts = {ids[a + b]: (ids[a], ids[b]) for a, b in reversed(vocabulary.merges)}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._right_edge = lru_cache(None)(lambda token: self._edge(token, 1))
        self._left_edge = lru_cache(None)(lambda token: self._edge(token, 0))
        self._automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self._parts:
                self._automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self._automaton.make_automaton()
        self._words = regex.compile(WORD_PATTERN)
        self._specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged together,
        each with the rank of the merge that used it up."""
        edge, used_up = [(token, math.inf)], math.inf
        while token in self._parts:
            used_up = self._merge_rank[self._parts[token]]
            token = self._parts[token][side]
            edge.append((token, used_up))
        return edge

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging ``left + right`` from single bytes ends in just these two tokens.

        It does unless a merge across the border comes before the merges that
        use up its two parts.  Of equal merges the leftmost is made first.
        """
        rank = self._merge_rank
        apart = not any(
            (r := rank.get((a, b))) is not None and r < a_used and r <= b_used
            for a, a_used in self._right_edge(left)
            for b, b_used in self._left_edge(right)
        )
        if len(self._pairs) >= CACHE_ENTRIES:
            self._pairs.clear()
        self._pairs[left, right] = apart
        return apart

    def __missing__(self, word: str) -> bytes:
        data = word.encode().decode("latin-1")
        pairs, stay_apart = self._pairs, self.stay_apart
        last, lengths = [-1] * (len(data) + 1), [0] * (len(data) + 1)
        for end, (token, length) in self._automaton.iter(data):
            end += 1
            if last[end] < 0:
                if length < end:
                    left = last[end - length]
                    if left < 0 or not (
                        pairs[left, token] if (left, token) in pairs else stay_apart(left, token)
                    ):
                        continue
                last[end], lengths[end] = token, length
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at -= lengths[at]
        found = struct.pack(f"<{len(ids)}i", *reversed(ids))
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The token ids of a whole text; special strings in it become their own tokens."""
        if self._specials is None or not self._specials.search(text):
            return b"".join(map(self.__getitem__, self._words.findall(text)))
        out, at = [], 0
        for m in self._specials.finditer(text):
            out += map(self.__getitem__, self._words.findall(text[at : m.start()]))
            out.append(np.array([self.special[m[0]]], "<i4").tobytes())
            at = m.end()
        out += map(self.__getitem__, self._words.findall(text[at:]))
        return b"".join(out)


@lru_cache(2)
def _encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(path)


@lru_cache(2)
def _token_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, with each id's start and length."""
    vocabulary = read_vocabulary(path)
    by_id = {i: t for t, i in vocabulary.tokens.items()}
    by_id |= {i: s.encode() for s, i in vocabulary.special.items()}
    tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    lengths = np.array([len(t) for t in tokens], "i8")
    return np.frombuffer(b"".join(tokens), "u1"), np.cumsum(lengths) - lengths, lengths


def _replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """The batch without any column called ``name`` (in any letter case), then ``column``."""
    kept = [i for i, n in enumerate(batch.schema.names) if n.lower() != name.lower()]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in kept] + [column],
        names=[batch.schema.names[i] for i in kept] + [name],
    )


def _with_field(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType(
        [f for f in df.schema.fields if f.name.lower() != name.lower()] + [T.StructField(name, kind)]
    )


Batches = Iterator[pa.RecordBatch]


def _encoded(tokenizer: str, text: str, output: str) -> Callable[[Batches], Batches]:
    """Adds each text's token ids to batches."""

    def run(batches: Batches) -> Batches:
        encoder = _encoder(tokenizer)
        for batch in small_batches(batches):
            texts = batch.column(batch.schema.names.index(text))
            ids = [encoder.encode(t.as_py() or "") for t in texts]
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype="i4")
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield _replaced(batch, output, pa.ListArray.from_arrays(pa.array(offsets), values))

    return run


def _decoded(tokenizer: str, ids: str, output: str) -> Callable[[Batches], Batches]:
    """Adds the text of each list of token ids to batches."""

    def run(batches: Batches) -> Batches:
        data, starts, lengths = _token_table(tokenizer)
        for batch in small_batches(batches):
            texts = []
            for row in batch.column(batch.schema.names.index(ids)):
                row_ids = row.values.to_numpy() if row.is_valid else np.empty(0, "i4")
                size = lengths[row_ids]
                ends = np.cumsum(size)
                skipped = np.repeat(starts[row_ids] - ends + size, size)
                texts.append(data[np.arange(len(skipped)) + skipped].tobytes().decode("utf-8", "replace"))
            yield _replaced(batch, output, pa.array(texts, pa.string()))

    return run


def encode(df: DataFrame, tokenizer: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add each text's token ids, exactly as the merge rules in ``tokenizer`` give them.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` on the
    workers.  No begin or end tokens are added and nothing is cut off.  A null
    or empty text gives an empty list; a column already named ``output`` is
    replaced, others are kept.
    """
    return df.mapInArrow(_encoded(tokenizer, text, output), _with_field(df, output, T.ArrayType(T.IntegerType())))


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text that each list of token ids stands for, special tokens included.

    Bytes that are no valid UTF-8 (a list cut inside a character) become
    U+FFFD.  A null or empty list gives an empty text; a column already named
    ``output`` is replaced, others are kept.
    """
    return df.mapInArrow(_decoded(tokenizer, ids, output), _with_field(df, output, T.StringType()))


def encode_checked(
    df: DataFrame, tokenizer: str, text: str = "text", output: str = "token_ids", check: str = "decodes"
) -> DataFrame:
    """Like :func:`encode`, and add whether the ids decode to the text again.

    One worker does both, so the decoded texts never leave it.
    """
    encoded, decoded = _encoded(tokenizer, text, output), _decoded(tokenizer, output, check)

    def run(batches: Batches) -> Batches:
        for batch in decoded(encoded(batches)):
            texts = pc.fill_null(batch.column(batch.schema.names.index(text)).cast(pa.string()), "")
            yield _replaced(batch, check, pc.equal(batch.column(batch.num_columns - 1), texts))

    with_ids = _with_field(df, output, T.ArrayType(T.IntegerType()))
    fields = [f for f in with_ids.fields if f.name.lower() != check.lower()]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField(check, T.BooleanType())]))
