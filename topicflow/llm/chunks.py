"""Encoding texts by their distinct words: what every byte-level BPE operator here shares.

A byte-level BPE tokenizer splits a text by a pattern before it merges, and no match of
that pattern runs from a visible character into the white space after it, nor from a plain
word into the signs behind it. A text can therefore be cut there into chunks (white space and
the word it leads to, or the signs behind a word) that encode independently of each other.
Natural text repeats its chunks, so each worker encodes a chunk once and remembers its ids;
a text's ids are then one join of remembered bytes.
"""

from __future__ import annotations

import functools
import gc
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Characters with the Unicode property White_Space, which the split patterns call \s.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A plain word. The split patterns always end a match between it and a sign or digit behind it.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]++")
CHUNK = re.compile(f"{WORD.pattern}(?=[!-@[-`{{-~{WHITE_SPACE}]|\\Z)|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

REMEMBERED_CHUNKS = 300_000
REMEMBERED_CHARS = 48
CHARS_AT_ONCE = 1_000_000
PIECES_AT_ONCE = 10_000
ROWS_AT_ONCE = 1000


class ChunkMemory:
    """Value of each chunk of a text, computed once per distinct chunk.

    ``compute`` takes a list of chunks and returns one value for each. At most
    ``REMEMBERED_CHUNKS`` chunks of at most ``REMEMBERED_CHARS`` characters stay in
    memory; the others are computed again in each batch that holds them.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self.compute = compute
        self.known: dict = {}

    def values(self, texts: list[str]) -> Iterable[Iterable]:
        """For each text, the values of its chunks in order; to be used up one by one."""
        start, chars = 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text)
            if chars > CHARS_AT_ONCE or end == len(texts):
                yield from self._values_at_once(texts[start:end])
                start, chars = end, 0

    def _values_at_once(self, texts: list[str]) -> Iterable[Iterable]:
        chunks = [CHUNK.findall(text) for text in texts]
        # asking for each chunk is faster than a set difference, which walks over all that is known
        new = [chunk for chunk in set().union(*chunks) if chunk not in self.known]
        room = REMEMBERED_CHUNKS - len(self.known)
        self.known.update(zip(new, self.compute(new)))
        for own in chunks:
            yield map(self.known.__getitem__, own)
        for chunk in new:
            if room <= 0 or len(chunk) > REMEMBERED_CHARS:
                del self.known[chunk]
            else:
                room -= 1


class LazyMemory(dict):
    """Value of each chunk, computed when it is first asked for: for functions that gain nothing
    from many chunks at a time. It is bounded like ``ChunkMemory`` whenever ``trim`` is called."""

    def __init__(self, compute: Callable[[list[str]], list[bytes]]):
        super().__init__()
        self.compute = compute
        self.passing: list[str] = []

    def __missing__(self, chunk: str) -> bytes:
        [value] = self.compute([chunk])
        self[chunk] = value
        if len(self) > REMEMBERED_CHUNKS or len(chunk) > REMEMBERED_CHARS:
            self.passing.append(chunk)
        return value

    def trim(self) -> None:
        """Forget the chunks that came too late or are too long to stay."""
        for chunk in self.passing:
            del self[chunk]
        self.passing.clear()


def _byte_alphabet() -> str:
    """The character that stands for each byte in the tokens of byte-level vocabularies:
    itself if it is visible in Latin-1, else the next free one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


BYTE_ALPHABET = _byte_alphabet()


def byte_characters(text: str) -> str:
    """A text's UTF-8 bytes, each as its character of the byte-level alphabet."""
    if text.isascii() and text.isprintable():
        return text.replace(" ", BYTE_ALPHABET[32])
    return text.encode().decode("latin-1").translate(BYTE_ALPHABET)


def pack_ids(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    ids = array("I", ids)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Without Python's search for reference cycles: encoding makes millions of small tuples
    and no cycles, and each search would walk over all of them."""
    searched = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if searched:
            gc.enable()


class BpeEncoder:
    """Ids of whole texts by a byte-level BPE of the tokenizers library, as little-endian
    unsigned 32-bit integers, without added special tokens.

    ``definition`` is the content of the tokenizer's JSON file, so that executors need no
    path of their own. Special strings inside a text become their own ids, as the library
    does by default; they must start with a sign and hold no white space.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread keeps memory
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        for added in self.tokenizer.get_added_tokens_decoder().values():
            if added.lstrip or added.rstrip or not re.fullmatch(r"[!-/:-@\[-`{-~]\S*", added.content):
                raise ValueError(f"cannot encode by words: special token {added.content!r}")
        self.merge = self.tokenizer.model.tokenize
        self.memory = LazyMemory(self._encode_chunks)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of independent pieces of text by the whole tokenizer. The library's results
        are large, so few pieces are encoded at a time."""
        parts = (pieces[i:i + PIECES_AT_ONCE] for i in range(0, len(pieces), PIECES_AT_ONCE))
        return [pack_ids(e.ids) for part in parts
                for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """A plain word goes straight to the merges, any other chunk to the whole tokenizer."""
        return [pack_ids([t.id for t in self.merge(byte_characters(chunk))] if WORD.fullmatch(chunk)
                         else self.tokenizer.encode(chunk, add_special_tokens=False).ids) for chunk in chunks]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        found, chars = [], 0
        with no_cycle_search():
            for text in texts:
                found.append(b"".join(map(self.memory.__getitem__, CHUNK.findall(text or ""))))
                chars += len(text or "")
                if chars > CHARS_AT_ONCE:
                    self.memory.trim()
                    chars = 0
            self.memory.trim()
        return found


@functools.cache
def bpe_encoder(definition: str) -> BpeEncoder:
    """The encoder of this Python worker, kept from task to task with what it remembers."""
    return BpeEncoder(definition)


def forget_encoder() -> None:
    """Free this worker's encoder. It and its memory refer to each other, so that only a
    search for cycles frees them."""
    if bpe_encoder.cache_info().currsize:
        bpe_encoder.cache_clear()
        gc.collect()


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hand texts to Python in batches of at most ``ROWS_AT_ONCE`` rows,
    so that neither side holds many long texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(ROWS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``, so that a worker holds the
    tokens of few documents at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode_documents(docs: DataFrame, encode: Callable[[list[str | None]], list[bytes]]) -> DataFrame:
    """(doc_id, ids) of ``docs`` (doc_id, text); ``encode`` gives each text's packed ids."""

    def encoded(batches):
        for batch in small_batches(batches):
            ids = pa.array(encode(batch.column("text").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary")
