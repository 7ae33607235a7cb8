"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint is a bitwise majority over the hashes of a text's word shingles. To find
close fingerprints without comparing all of them, the code words of a covering code serve
as anchors. The code is the perfect binary Golay code, taken twice over 46 of the 64 bits:
every 23-bit block lies within 3 bits (the covering radius) of exactly one code word, its
home. If two fingerprints differ in at most t bits, the one lies within radius plus t of
the other's home, and more closely, the bits by which its blocks exceed the radius sum to
at most t. So each fingerprint is sent to its home and, as a visitor, to every anchor
within that distance (about 300 of 16.8 million for t = 3, whatever the corpus size), and
is compared per anchor with those at home there. Every close pair meets exactly once each
way, so no link is lost.

Documents of equal fingerprints are one node, and copies add no comparisons. Linked
fingerprints are joined to components with ``components``.

Defined cases: a null text is an empty one; texts without words have fingerprint zero and
link like any other; rows that repeat an id or have none each get their row back.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.checkpoints import materialize
from topicflow.llm.components import connected_components
from topicflow.llm.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 200_000
FINGERPRINTS_AT_ONCE = 1000

BLOCK = 23
RADIUS = 3
GOLAY_POLYNOMIAL = 0b101011100011  # generates the perfect binary code of 23 bits and 4,096 words


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: ASCII letters lower-cased, words split at ASCII white
    space, shingles with repeats, a bit set where over half of the shingle hashes set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(ends)))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints, as the signed long with the same 64 bits."""

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text)


@functools.cache
def _cosets(max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Error patterns that lead from a block to the code words near it.

    Returns the remainder of each single bit, the patterns of at most radius + ``max_bits``
    bits ordered by remainder and excess over the radius, and for each remainder and
    excess where its patterns end.
    """
    bits = []
    for i in range(BLOCK):
        value = 1 << i
        for shift in reversed(range(BLOCK - 11)):
            if value >> (shift + 11) & 1:
                value ^= GOLAY_POLYNOMIAL << shift
        bits.append(value)
    patterns = np.array([sum(1 << i for i in chosen) for weight in range(RADIUS + max_bits + 1)
                         for chosen in combinations(range(BLOCK), weight)], np.int64)
    bits = np.array(bits, np.int64)
    key = _remainders(patterns, bits) * (max_bits + 1) + np.maximum(np.bitwise_count(patterns), RADIUS) - RADIUS
    order = np.argsort(key, kind="stable")
    ends = np.searchsorted(key[order], np.arange(2048 * (max_bits + 1)), "right").reshape(2048, max_bits + 1)
    return bits, patterns[order], ends


def _remainders(blocks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit blocks modulo the code's polynomial; zero for code words."""
    found = np.zeros_like(blocks)
    for i, remainder in enumerate(bits):
        found ^= np.where(blocks >> i & 1, remainder, 0)
    return found


def anchors(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors that fingerprints are sent to, as pairs of a fingerprint's index and an
    anchor: for zero ``max_bits`` its home alone, else all within the covering radius and
    ``max_bits`` more bits."""
    bits, patterns, ends = _cosets(max_bits)
    low, high = fingerprints & ((1 << BLOCK) - 1), fingerprints >> BLOCK & ((1 << BLOCK) - 1)
    low_rest, high_rest = _remainders(low, bits).tolist(), _remainders(high, bits).tolist()
    found = []
    for a, b, low_coset, high_coset in zip(low.tolist(), high.tolist(), low_rest, high_rest):
        first = ends[low_coset - 1, -1] if low_coset else 0
        low_ends = ends[low_coset].tolist()
        first_high = ends[high_coset - 1, -1] if high_coset else 0
        begin = first
        for excess, end in enumerate(low_ends):
            near_low = patterns[begin:end] ^ a
            near_high = patterns[first_high:ends[high_coset, max_bits - excess]] ^ b
            found.append((near_low[:, None] | near_high << BLOCK).ravel())
            begin = end
    sizes = np.array([len(f) for f in found], np.int64).reshape(-1, max_bits + 1).sum(1)
    return np.repeat(np.arange(len(fingerprints)), sizes), np.concatenate(found or [low])


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different values in the column ``fingerprint`` that differ in at most
    ``max_bits`` bits; the values must be distinct."""

    def send(distance: int) -> DataFrame:
        def replicate(batches):
            for batch in batches:
                values = batch.column(0).to_numpy()
                for i in range(0, len(values), FINGERPRINTS_AT_ONCE):
                    own = values[i:i + FINGERPRINTS_AT_ONCE]
                    index, anchor = anchors(own, distance)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own[index])], ["anchor", "fingerprint"])

        return fingerprints.select("fingerprint").mapInArrow(replicate, "anchor long, fingerprint long")

    at_home = send(0).withColumnRenamed("fingerprint", "a").hint("shuffle_hash")
    visitors = send(max_bits).withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return visitors.join(at_home, "anchor").filter(close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (long) and
    component_id, the smallest doc_id that links of at most ``max_bits`` bits lead to."""
    own = materialize(docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")))
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = close_fingerprints(distinct, max_bits)
    members = (connected_components(links, "a", "b")
               .join(distinct, F.col("node") == F.col("fingerprint")).select("fingerprint", "root", "first_id"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "root").select("fingerprint", "component_id")
    classes = (distinct.join(linked, "fingerprint", "left")
               .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return own.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
