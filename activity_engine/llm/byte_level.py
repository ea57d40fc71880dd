"""What byte-level BPE tokenizers share: the byte alphabet and the word pattern."""

from __future__ import annotations

import json
from dataclasses import dataclass

#: How byte-level BPE cuts a text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """Tokens as bytes, merge rules in order, and special strings with their ids."""

    tokens: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]


def read_vocabulary(path: str) -> ByteLevelVocabulary:
    """Read a byte-level BPE ``tokenizer.json``; other kinds raise ``ValueError``."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    alphabet = byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}

    def raw(token: str) -> bytes:
        return bytes(alphabet[c] for c in token)

    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return ByteLevelVocabulary(
        tokens={raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special},
        merges=[(raw(left), raw(right)) for left, right in pairs],
        special=special,
    )
