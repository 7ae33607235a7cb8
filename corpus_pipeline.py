"""Preparing a training corpus from raw documents, stage by stage.

Each stage takes the documents that its predecessor kept and returns a DataFrame, which is
written as Parquet before the next stage reads it. ``run`` applies all stages to the table
``documents`` of a folder; the result is the packed training sequences.

Ids may be missing or repeated, so the stages tell documents apart by a key of their own,
``row_key``, which each row gets once, when the first stage is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize
from topicflow.llm.exact_dedup import exact_duplicates
from topicflow.llm.packing import pack_documents
from topicflow.llm.quality import documents_with_quality
from topicflow.llm.simhash import near_duplicates
from topicflow.llm.surrogates import replace_entities, surrogate_key
from topicflow.llm.tables import read_table, read_text, tokenizer_path

ROW_KEY = "row_key"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    good = documents_with_quality(docs, read_table(spark, sf_dir, "labels")).filter("keep").select("doc.*")
    return good.withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id."""
    docs = _with_row_keys(docs)
    return _without(docs, exact_duplicates(docs, row_key=ROW_KEY).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    docs = _with_row_keys(docs)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW_KEY)
    found = near_duplicates(docs.select(place.alias("doc_id"), "text"))
    own, first = F.col(f"doc_id.{ROW_KEY}"), F.col(f"component_id.{ROW_KEY}")
    return _without(docs, found.filter(own != first).select(own.alias(ROW_KEY)))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    replaced = replace_entities(docs, surrogate_key(spark)).withColumn("n_chars", F.length("text").cast("long"))
    return replaced.select(*[F.col(c) if c in ("text", "n_chars") else F.col(f"doc.{c}") for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in their training sequences, with their token ids and a
    checksum of these."""
    pieces = pack_documents(docs, read_text(tokenizer_path("byte_bpe_50k.json")))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with row keys; new ones are written at once, so that every reader sees the same."""
    return docs if ROW_KEY in docs.columns else materialize(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are in ``dropped``."""
    return docs.join(dropped.select(ROW_KEY).hint("shuffle_hash"), ROW_KEY, "left_anti").select(docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each to what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
