"""Token counts of whole texts, without keeping the tokens."""

from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_engine.llm.byte_level import WORD_PATTERN, read_vocabulary

#: Characters that a worker encodes at a time; longer texts are cut where no token can span.
BATCH_CHARS = 1 << 20

#: A single space between two visible characters always starts a new word.
_SAFE_CUT = regex.compile(r"(?<=\S)(?= \S)")


def pieces(text: str, size: int = BATCH_CHARS) -> Iterator[str]:
    """Cut a text into pieces of about ``size`` characters whose tokens add up to the whole's.

    A stretch without a safe place to cut stays whole.
    """
    at = 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(2)
def _byte_level_counter(path: str) -> Callable[[list[str]], list[int]]:
    import tiktoken

    vocabulary = read_vocabulary(path)
    encoding = tiktoken.Encoding(
        path, pat_str=WORD_PATTERN, mergeable_ranks=vocabulary.tokens, special_tokens=vocabulary.special
    )
    special = set(vocabulary.special)
    return lambda texts: [
        sum(len(encoding.encode(p, allowed_special=special)) for p in pieces(t)) for t in texts
    ]


@lru_cache(2)
def _whole_text_counter(path: str) -> Callable[[list[str]], list[int]]:
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts for a ``.json`` or ``.model`` tokenizer file.

    Byte-level BPE runs on the faster of two libraries that agree on it, and
    can cut long texts; other kinds encode each text whole.
    """
    if path.endswith(".json"):
        try:
            return _byte_level_counter(path)
        except ValueError:
            pass
    return _whole_text_counter(path)


def _balanced(texts: Iterator[str]) -> Iterator[list[str]]:
    """Lists of texts of about ``BATCH_CHARS`` characters together."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text under the tokenizer file at ``tokenizer``.

    No begin or end tokens count, nothing is cut off or padded, and special
    strings inside a text count as the library treats them by default.  A null
    or empty text has 0 tokens.  A column already named ``output`` is replaced.
    """

    @F.pandas_udf(T.LongType())
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(tokenizer)
        for series in batches:
            groups = _balanced(iter(series.fillna("")))
            yield pd.Series([n for group in groups for n in count(group)], dtype="int64")

    return df.withColumn(output, lengths(F.col(text)))
