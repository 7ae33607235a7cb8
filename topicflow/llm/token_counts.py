"""Token counts without encoding: words that are one whole token are counted directly.

Before any text is read, every string of the vocabulary is encoded once; those that come
back as a single id are proven whole tokens. In the texts, a word found among them counts
one, and only the other words go through the merges.

Defined cases: a null text is an empty one (0 bytes, 0 tokens); special strings inside a
text count as the library's default has it; other columns and repeated rows do no harm.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.chunks import BYTE_ALPHABET, WORD, BpeEncoder, ChunkMemory, byte_characters
from topicflow.llm.tables import read_table, read_text, tokenizer_path

TOKEN_LIMIT = 512


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer encodes, alone, as exactly their own token."""
    tokenizer = BpeEncoder(definition).tokenizer
    byte_of = {c: b for b, c in enumerate(BYTE_ALPHABET)}
    strings = {}
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        try:
            strings[bytes(byte_of[c] for c in token).decode()] = i
        except (KeyError, UnicodeDecodeError):  # a part of a character, never a whole word
            continue
    encoded = tokenizer.encode_batch_fast(list(strings), add_special_tokens=False)
    return frozenset(s for (s, i), e in zip(strings.items(), encoded) if e.ids == [i])


class TokenCounter:
    """Counts the tokens of texts; ``whole`` are the proven whole tokens."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.encoder, self.whole = BpeEncoder(definition), whole
        self.memory = ChunkMemory(self._count_chunks)

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        parts = [chunk for chunk in chunks if chunk not in self.whole]
        others = [chunk for chunk in parts if not WORD.fullmatch(chunk)]
        merged = dict(zip(others, [len(ids) // 4 for ids in self.encoder.encode_pieces(others)]))
        return [1 if chunk in self.whole else merged[chunk] if chunk in merged else len(self.encoder.merge(byte_characters(chunk)))
                for chunk in chunks]

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        return [sum(v) for v in self.memory.values([t or "" for t in texts])]


@functools.cache
def token_counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    """The counter of this Python worker, kept from task to task."""
    return TokenCounter(definition, whole)


def count_tokens(definition: str) -> Callable[[Column], Column]:
    """Column function: the number of tokens of a text, without added special tokens."""
    whole = whole_tokens(definition)

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(definition, whole).count(texts.to_pylist()), pa.int64())

    return count


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    count = count_tokens(read_text(tokenizer_path("byte_bpe_50k.json")))
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
