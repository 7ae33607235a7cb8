"""Exact duplicates by an exchange of compressed fingerprints.

Texts themselves are too large to shuffle just to find that most are unique. Instead, each
partition sorts the short fingerprints of its texts, splits them by owner (a range of
fingerprint values) and sends each owner one Golomb-coded list. An owner decodes what it
got, finds the fingerprints that more than one text has, and answers each sender with a
bitmap over its list. Only the texts so marked are then shuffled and compared byte by byte.

A text that very many rows share costs one code per partition, and partial aggregation
sends it once per partition when bytes are compared.

Defined cases: a null text equals an empty one; of rows that repeat an id and its text only
one is kept, as of equal texts without id; a row without id is dropped if its text has a row
with one.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize
from topicflow.llm.tables import read_table

FINGERPRINT_BITS = 48

SENT_SCHEMA = "doc_id long, text_sha256 string, row long, sender int, owner int, slot int, repeated boolean, codes binary"


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending non-negative integers as Golomb codes of their differences, with a power of
    two as divisor: first all quotients in unary, then all remainders in equal width."""
    gaps = np.diff(values, prepend=0)
    width = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
    quotients = gaps >> width
    unary = np.ones(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    remainders = gaps[:, None] >> np.arange(width) & 1
    return (struct.pack("<IBI", len(values), width, len(unary))
            + np.packbits(unary).tobytes() + np.packbits(remainders.astype(np.uint8)).tobytes())


def golomb_decode(codes: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    count, width, unary_bits = struct.unpack_from("<IBI", codes)
    data = np.frombuffer(codes, np.uint8, offset=9)
    unary = np.unpackbits(data[:-(-unary_bits // 8)], count=unary_bits)
    quotients = np.diff(np.flatnonzero(unary == 0), prepend=-1) - 1
    remainders = np.unpackbits(data[-(-unary_bits // 8):], count=count * width).reshape(count, width)
    return np.cumsum((quotients << width) + remainders.astype(np.int64) @ (1 << np.arange(width, dtype=np.int64)))


def _send_fingerprints(owners: int):
    """Partition function: rows (doc_id, text_sha256, row, fingerprint) with their place in the
    sorted list of their owner, followed by the coded lists themselves."""
    owned = -(-(1 << FINGERPRINT_BITS) // owners)

    def send(batches):
        from pyspark import TaskContext

        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        sender = TaskContext.get().partitionId()
        values, row_value, copies = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True, return_counts=True)
        value_owner = values // owned
        begins = np.searchsorted(value_owner, np.arange(owners + 1))
        slots = np.arange(len(values)) - begins[value_owner]
        ids = rows.select(["doc_id", "text_sha256", "row"]).combine_chunks()
        sent = pa.table({
            "doc_id": ids["doc_id"], "text_sha256": ids["text_sha256"], "row": ids["row"],
            "sender": pa.array(np.full(len(rows), sender, np.int32)),
            "owner": pa.array(value_owner[row_value].astype(np.int32)),
            "slot": pa.array(slots[row_value].astype(np.int32)),
            "repeated": pa.array(copies[row_value] > 1),
            "codes": pa.nulls(len(rows), pa.binary())})
        yield from sent.to_batches()
        used = np.unique(value_owner)
        codes = [golomb_encode(values[begins[o]:begins[o + 1]] - o * owned) for o in used]
        nothing = [pa.nulls(len(used), sent.schema.field(name).type) for name in ("doc_id", "text_sha256", "row")]
        yield pa.RecordBatch.from_arrays(
            [*nothing, pa.array(np.full(len(used), sender, np.int32)), pa.array(used.astype(np.int32)),
             pa.nulls(len(used), pa.int32()), pa.nulls(len(used), pa.bool_()), pa.array(codes, pa.binary())],
            sent.schema.names)

    return send


def _mark_duplicates(lists: pa.Table) -> pa.Table:
    """Owner function: for each sender's coded list, a bitmap of the fingerprints that
    other senders have too."""
    values = [golomb_decode(codes) for codes in lists["codes"].to_pylist()]
    _, value_of, senders = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = np.split(senders[value_of] > 1, np.cumsum([len(v) for v in values])[:-1])
    return pa.table({"sender": lists["sender"], "owner": lists["owner"],
                     "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})


def exact_duplicates(docs: DataFrame, owners: int | None = None, row_key: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and
    text_sha256. Texts are equal if they are once each run of ASCII white space is one
    space; of equal texts, one row with the smallest doc_id is kept.

    ``row_key`` names a column of integers that differ from row to row. It decides between
    rows of equal doc_id and is returned too, since an id alone may not tell which row stays.

    ``owners`` is the number of fingerprint ranges, by default the number of shuffle
    partitions; an owner holds its share of all fingerprints, eight bytes each, in memory.
    """
    owners = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").alias("text"),
                        (F.col(row_key).cast("long") if row_key else F.monotonically_increasing_id()).alias("row"))
    digests = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), "row",
                           F.shiftrightunsigned(F.xxhash64("text"), 64 - FINGERPRINT_BITS).alias("fingerprint"))
    sent = materialize(digests.mapInArrow(_send_fingerprints(owners), SENT_SCHEMA))

    rows = sent.filter("codes is null").drop("codes")
    bitmaps = (sent.filter("codes is not null").select("sender", "owner", "codes")
               .groupBy("owner").applyInArrow(_mark_duplicates, "sender int, owner int, shared binary"))
    bit = "cast(conv(hex(substring(shared, slot div 8 + 1, 1)), 16, 10) as int) >> (7 - slot % 8) & 1 = 1"
    suspects = rows.join(bitmaps, ["sender", "owner"]).filter(F.col("repeated") | F.expr(bit)).select("doc_id").distinct()

    suspected = texts.join(suspects.hint("shuffle_hash"), texts["doc_id"].eqNullSafe(suspects["doc_id"]), "left_semi")
    equal = (suspected.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
             .filter("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    first = rows.groupBy("text_sha256").agg(F.min(place)["row"].alias("keep_row"))
    alone = F.col("group_size").isNull()
    return (rows.select("doc_id", "text_sha256", "row").join(equal.join(first, "text_sha256"), "text_sha256", "left")
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256",
                    *([F.col("row").alias(row_key)] if row_key else [])))


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which equal document stays and how many there are."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
