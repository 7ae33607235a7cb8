"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph is hashed to a wide vector and a document's state is the sum of its
paragraphs' vectors modulo powers of two. So the order of paragraphs does not matter, and
a paragraph is inserted or deleted by adding or subtracting its vector, without reading
the rest again. The vector has two parts:

* 1,024 lanes modulo 2**16 of hash output, for equality: finding other paragraphs with the
  same sum is a hard lattice problem;
* 1,024 lanes modulo 2**32 in which each word pair counts +1 or -1 in one lane, for
  likeness: the inner product of two such sums estimates how many word pairs they share.

Defined cases: a null text is an empty one, which is one empty paragraph; a document that
is alone is its own next document; rows that repeat an id stand in any order next to each
other, and rows without id come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.tables import read_table

LANES = 1024
SHINGLE_WORDS = 2
SHINGLES_AT_ONCE = 1_000_000


class MultisetHash:
    """The state of a document: a sum of paragraph vectors that supports ``+`` and ``-``."""

    def __init__(self, equality: np.ndarray, likeness: np.ndarray):
        self.equality, self.likeness = equality, likeness

    @classmethod
    def of(cls, paragraphs: Iterable[str]) -> MultisetHash:
        """The sum of the paragraphs' vectors."""
        equality, likeness = np.zeros(LANES, np.uint16), np.zeros(LANES, np.int32)
        shingles: list[int] = []
        for paragraph in paragraphs:
            data = paragraph.encode()
            equality += np.frombuffer(hashlib.shake_128(data).digest(2 * LANES), "<u2")
            shingles += _shingle_hashes(data)
            if len(shingles) > SHINGLES_AT_ONCE:
                likeness += _signed_counts(shingles)
                shingles = []
        return cls(equality, likeness + _signed_counts(shingles))

    def __add__(self, other: MultisetHash) -> MultisetHash:
        return MultisetHash(self.equality + other.equality, self.likeness + other.likeness)

    def __sub__(self, other: MultisetHash) -> MultisetHash:
        return MultisetHash(self.equality - other.equality, self.likeness - other.likeness)

    def hexdigest(self) -> str:
        """A short name of the state: equal multisets of paragraphs have equal digests."""
        return hashlib.sha256(self.equality.astype("<u2").tobytes()).hexdigest()

    def likeness_to(self, other: MultisetHash) -> float:
        """Share of word pairs that two documents have in common, from 0 to 1, with a
        standard error of about 0.03; exactly 1 for equal multisets."""
        if np.array_equal(self.equality, other.equality):
            return 1.0
        a, b = self.likeness.astype(np.float64), other.likeness.astype(np.float64)
        norms = a @ a + b @ b
        return float(min(1.0, max(0.0, 2 * (a @ b) / norms))) if norms else 0.0


def _shingle_hashes(data: bytes) -> list[int]:
    words = data.split()
    if len(words) < SHINGLE_WORDS:
        return [xxhash.xxh64_intdigest(data)] if words else []
    digest = xxhash.xxh64_intdigest
    return [digest(a + b" " + b) for a, b in zip(words, words[1:])]


def _signed_counts(hashes: list[int]) -> np.ndarray:
    values = np.array(hashes, np.uint64)
    signs = (values >> np.uint64(63)).astype(np.int64) * 2 - 1
    return np.bincount((values % np.uint64(LANES)).astype(np.int64), signs, LANES).astype(np.int32)


def replace_end(text: str, state: MultisetHash, following: str) -> tuple[str, MultisetHash]:
    """Replace the last third of ``text`` by as much of the start of ``following``; the new
    state comes from the paragraphs that changed, not from the whole text."""
    third = len(text) // 3
    kept = len(text) - third
    edited = text[:kept] + following[:third]
    changed = text.rfind("\n", 0, kept) + 1
    return edited, state - MultisetHash.of(text[changed:].split("\n")) + MultisetHash.of(edited[changed:].split("\n"))


def with_next_in_order(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows (part, visitor, doc_id, text), partitioned by ranges of descending doc_id and
    sorted, so that each document's successor stands behind it.

    The successor of a range's last document heads the next range; it is sent along as a
    visitor. The range bounds, one number per partition, are all that the driver sees.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("place", place)
    steps = [i / parts for i in range(1, parts)]
    bounds = np.array(sorted(set(placed.agg(F.percentile_approx("place", steps or [0.5]).alias("b")).first()["b"] or [])), np.int64)

    @F.arrow_udf(T.IntegerType())
    def part_of(places: pa.Array) -> pa.Array:
        return pa.array((len(bounds) - np.searchsorted(bounds, places.to_numpy())).astype(np.int32))

    placed = placed.withColumn("part", part_of("place"))
    heads = placed.groupBy("part").agg(F.max("place").alias("head")).orderBy("part").collect()
    before = {row["head"]: heads[i - 1]["part"] for i, row in enumerate(heads)}
    own = placed.withColumn("visitor", F.lit(False))
    visitors = placed.filter(F.col("place").isin(list(before)))
    if before:
        previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        visitors = visitors.withColumn("part", previous[F.col("place")])
    return (own.unionByName(visitors.withColumn("visitor", F.lit(True)))
            .repartitionByRange(max(1, len(heads)), "part")
            .sortWithinPartitions("part", "visitor", F.desc("place")).select("part", "visitor", "doc_id", "text"))


def _edited_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For sorted (part, visitor, doc_id, text), each own document with its edit."""
    previous = None
    for part, visitor, doc_id, text in rows:
        text = text or ""
        if visitor and (previous is None or previous[0] != part):
            continue
        state = MultisetHash.of(text.split("\n"))
        if previous and previous[0] == part:
            _, own_id, own_text, own_state = previous
            edited, edited_state = replace_end(own_text, own_state, text)
            yield (own_id, len(own_text), hashlib.sha256(edited.encode()).hexdigest(), own_state.hexdigest(),
                   edited_state.hexdigest(), own_state.likeness_to(edited_state), own_state.likeness_to(state))
        previous = None if visitor else (part, doc_id, text, state)


EDIT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edit, whose last third comes from the next
    document in descending doc_id, and how alike both and the next document are."""

    def edit(batches):
        names = [field.split()[0] for field in EDIT_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for row in _edited_rows(rows):
            found.append(row)
            if len(found) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return with_next_in_order(docs).mapInArrow(edit, EDIT_SCHEMA)


def document_fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents before and after an edit."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))
