"""Hashes of words and five-word shingles for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes hashed at a time; a longer text is hashed alone.
BATCH_BYTES = 1 << 18


def random_odd(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit factors, the same in every process."""
    return np.random.default_rng(seed).integers(0, 1 << 63, count, "u8") * np.uint64(2) + np.uint64(1)


#: A random number for each byte; capital A-Z count as small letters.
_BYTE = random_odd(256, seed=1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = random_odd(WORDS, seed=2)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C13
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count, base, "u8")])


_TABLES = {"up": _powers(_BASE, BATCH_BYTES), "down": _powers(_UNBASE, BATCH_BYTES)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xA3B195354A39B70D)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of texts that lie one after another in ``data``, and words per text.

    A word's hash is a polynomial in its bytes, taken as a difference of
    running sums, so no word is looked at on its own.
    """
    tables = _TABLES
    if len(data) > BATCH_BYTES:  # a very long text has tables of its own, which go with it
        tables = {"up": _powers(_BASE, len(data)), "down": _powers(_UNBASE, len(data))}
    inside = np.r_[False, ~_SPACE[data], False]
    first = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    last = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    borders = ends[:-1]
    cut = borders[inside[borders] & inside[borders + 1]] if len(borders) else borders
    if len(cut):  # a word that ends one text and a word that begins the next touch
        cut = np.unique(cut)
        first, last = np.sort(np.r_[first, cut]), np.sort(np.r_[last, cut])
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * tables["up"][: len(data)], dtype="u8")]
    hashes = mixed((sums[last] - sums[first]) * tables["down"][first])
    counts = np.diff(np.r_[0, np.searchsorted(first, ends, "left")])
    return hashes, counts


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles.

    A text of fewer words has one shingle of all its words; one without words,
    or null, has none.
    """
    texts = texts.cast(pa.large_string())
    held, size = [], 0
    for text in texts:
        value = text.as_buffer() if text.is_valid else None
        length = value.size if value is not None else 0
        if held and size + length > BATCH_BYTES:
            yield from _sets(held)
            held, size = [], 0
        held.append(value)
        size += length
    if held:
        yield from _sets(held)


def _sets(texts: list[pa.Buffer | None]) -> Iterator[np.ndarray]:
    parts = [np.frombuffer(t, "u1") if t is not None else np.empty(0, "u1") for t in texts]
    hashes, counts = word_hashes(np.concatenate(parts), np.cumsum([len(p) for p in parts]))
    padded = np.r_[hashes, np.zeros(WORDS - 1, "u8")]
    joined = padded[: len(hashes)] * _PLACE[0]
    for i in range(1, WORDS):
        joined += padded[i : len(hashes) + i] * _PLACE[i]
    joined = mixed(joined)
    start = 0
    for count in counts.tolist():
        if count >= WORDS:
            found = np.sort(joined[start : start + count - WORDS + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        elif count:
            yield mixed(np.sum(hashes[start : start + count] * _PLACE[:count], keepdims=True, dtype="u8"))
        else:
            yield np.empty(0, "u8")
        start += count
