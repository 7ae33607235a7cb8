"""Byte-level BPE by sentencepiece: encoding and decoding with a vocabulary of ranks.

The vocabulary's byte strings become a sentencepiece BPE model as they are: each byte is
written as one character, a piece's score is its negative rank, and the normaliser changes
nothing. Sentencepiece then merges in order of rank, as byte-level BPE asks. Texts are cut
by the split pattern first and each match is encoded on its own; a match that is itself in
the vocabulary is that one token. Decoding maps ids back to their bytes.

Defined cases: a null text is an empty one and has no ids; ids outside the vocabulary
raise an error when decoded. Other columns and repeated rows pass through unchanged.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from topicflow.llm.chunks import BYTE_ALPHABET, WORD, ChunkMemory, byte_characters, pack_ids, small_batches
from topicflow.llm.tables import read_table, read_text, tokenizer_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(text: str) -> list[bytes]:
    """Byte strings by rank, from lines of base64 text and rank without gaps."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(str.split, text.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message: bytes, a small integer or a 32-bit float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    size = value if isinstance(value, int) else len(value)
    varint = bytearray()
    while size > 127:
        varint.append(size & 127 | 128)
        size >>= 7
    varint.append(size)
    return bytes([number << 3 | (0 if isinstance(value, int) else 2)]) + bytes(varint) + (b"" if isinstance(value, int) else value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model of ``tokens`` by rank. Piece 0 is the unknown
    piece that the library demands, so a token's piece id is its rank plus one."""
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    pieces = [_field(1, _field(1, token.decode("latin-1").translate(BYTE_ALPHABET).encode()) + _field(2, float(-rank)))
              for rank, token in enumerate(tokens)]
    trainer = _field(2, _field(3, 2))  # model type: BPE
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join([unknown, *pieces, trainer, normalizer])


class ByteBpe:
    """Encoder and decoder of one vocabulary, given as the text of its rank file."""

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN):
        self.tokens = read_ranks(ranks)
        self.whole = {token.decode("latin-1").translate(BYTE_ALPHABET): pack_ids([i]) for i, token in enumerate(self.tokens)}
        self.pattern = regex.compile(pattern)
        self.pieces = SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.memory = ChunkMemory(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        matches = [[byte_characters(m) for m in ([chunk] if WORD.fullmatch(chunk) else self.pattern.findall(chunk))]
                   for chunk in chunks]
        merged = [m for own in matches for m in own if m not in self.whole]
        found = {match: pack_ids([piece - 1 for piece in pieces])
                 for match, pieces in zip(merged, self.pieces.encode(merged, num_threads=1))}
        return [b"".join([self.whole.get(m) or found[m] for m in own]) for own in matches]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(v) for v in self.memory.values([t or "" for t in texts])]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def byte_bpe(ranks: str) -> ByteBpe:
    """The tokenizer of this Python worker, kept from task to task."""
    return ByteBpe(ranks)


def decode_with(ranks: str) -> Callable[[Column], Column]:
    """Column function from packed ids back to the encoded text's bytes."""

    @F.arrow_udf(T.BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([byte_bpe(ranks).decode(i or b"") for i in ids.to_pylist()], pa.binary())

    return decode


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids, decoded) of ``docs`` (doc_id, text): packed ids, and the bytes that
    they decode to."""

    def round_trip(batches):
        tokenizer = byte_bpe(ranks)
        for batch in small_batches(batches):
            ids = tokenizer.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(round_trip, "doc_id long, ids binary, decoded binary")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both."""
    ranks = read_text(tokenizer_path("byte_bpe_50k.tiktoken"))
    return encode_and_decode(read_table(spark, tables_dir, "documents"), ranks).select(
        "doc_id", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
