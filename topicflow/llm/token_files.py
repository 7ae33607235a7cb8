"""Token ids as Parquet files that allow selective reads.

Documents are ordered by id over all files, encoded, and written with one list column of
token ids. The ids are dictionary encoded (a page holds them in as many bits as the file's
vocabulary needs), the ascending metadata columns delta encoded; row groups and pages have
fixed sizes, and the page indexes that Parquet keeps let a reader that filters on document
ids, or that wants metadata only, skip all other pages.

Defined cases: a null text is an empty one, so its only token is the end token; rows with
a null id come first; rows that repeat an id are written one after another; an empty table
gives files without rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.checkpoints import scratch_path
from topicflow.llm.chunks import bpe_encoder, pack_ids, small_batches
from topicflow.llm.tables import read_table, read_text, tokenizer_path

ROW_GROUP_BYTES = 64 << 20
PAGE_ROWS = 2000

TOKEN_SCHEMA = "doc_id long, file_no int, start_in_file long, n_tokens int, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0,
                      row_group_bytes: int = ROW_GROUP_BYTES, page_rows: int = PAGE_ROWS) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    ``definition`` is the JSON of a byte-level BPE tokenizer; ``end_id`` ends each document.
    Each row also says in which file it is (``file_no``, ascending with doc_id) and how many
    tokens stand before it there, so that a document's global position needs no scan.
    """

    def encode(batches):
        from pyspark import TaskContext

        file_no, start, end = TaskContext.get().partitionId(), 0, pack_ids([end_id])
        for batch in small_batches(batches):
            ids = [i + end for i in bpe_encoder(definition).encode(batch.column("text").to_pylist())]
            counts = np.array([len(i) // 4 for i in ids], np.int64)
            ends = np.cumsum(counts)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), file_no, np.int32)),
                 pa.array(start + ends - counts), pa.array(counts.astype(np.int32)), tokens],
                ["doc_id", "file_no", "start_in_file", "n_tokens", "tokens"])
            start += int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(encode, TOKEN_SCHEMA).write
     .option("compression", "zstd")
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: doc_id, file_no, start_in_file, n_tokens, tokens. Filters on
    doc_id and unused columns stay unread."""
    return spark.read.schema(TOKEN_SCHEMA).parquet(path)


def file_starts(files: DataFrame) -> DataFrame:
    """For each file, the tokens of all files before it: one row per file."""
    totals = files.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens_in_file"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("file_no", F.coalesce(F.sum("tokens_in_file").over(before), F.lit(0)).alias("file_start"))


@F.arrow_udf(T.LongType())
def tokens_crc32(tokens: pa.Array) -> pa.Array:
    """CRC-32 of each list of token ids as little-endian unsigned 32-bit integers."""
    data = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
    ends = (tokens.offsets.to_numpy().astype(np.int64) * 4).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files of ``documents``."""
    path = scratch_path(spark)
    definition = read_text(tokenizer_path("byte_bpe_50k.json"))
    write_token_files(read_table(spark, tables_dir, "documents"), path, definition)
    files = read_token_files(spark, path)
    digests = files.select("doc_id", "file_no", "start_in_file", "n_tokens", tokens_crc32("tokens").alias("ids_crc32"))
    return (digests.join(file_starts(files), "file_no")
            .select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32"))
