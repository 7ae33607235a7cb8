"""Repeated text: of equal lines or sentences anywhere in the corpus, only the earliest stays.

Lines, and the sentences of lines that have several, are normalised (case and white space)
and stand for themselves as 128-bit digests. Digests are grouped over all documents; the
occurrence that comes first by document id, row and place in the text is kept, every other
one is cut out of its text. So a passage copied into another line, or with a word changed
here and there, goes but for the changed sentences. What stays, and what was cut, keeps its
place in the original text. Lines and sentences of fewer than ``min_words`` words always
stay, because such short ones repeat by chance; those of at least ``min_letters`` letters do
not count as short, since many scripts put no spaces between words.

Only digests are shuffled to find repeats, and places in texts only for those that repeat; a
line that very many documents share is reduced to one row per task first. Documents without
repeats are never rebuilt.

Defined cases: a null text stays null with nothing cut; rows that repeat an id or have none
are documents of their own, and rows without id come after all others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.checkpoints import materialize
from topicflow.llm.tables import read_table

MIN_WORDS = 5
MIN_LETTERS = 20

SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*[ \t]+|[。！？][”’」』）]*""")

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())]))
CUT = T.StructType([T.StructField("text", T.StringType()), T.StructField("kept", SPANS), T.StructField("removed", SPANS)])

ROW = ["doc_id", "file", "row"]
UNIT_SCHEMA = "doc_id long, file long, row long, unit int, digest long, digest2 long"


@F.arrow_udf(CUT)
def cut_units(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    """Cut the units numbered in ``repeated`` out of each text; spans are offsets and
    lengths in the original text, in code points. A line's own line break goes with it only
    if nothing else of the line stays."""
    rows = []
    for text, numbers in zip(texts.to_pylist(), repeated.to_pylist()):
        if text is None or not numbers:
            kept = [{"start": 0, "length": len(text)}] if text else []
            rows.append({"text": text, "kept": kept, "removed": []})
            continue
        numbers, parts, spans, start = set(numbers), [], {True: [], False: []}, 0
        for number, line, sentences in _units(text):
            stays = [number not in numbers and number + i not in numbers for i in range(1, len(sentences) + 1)]
            pieces = [(number not in numbers, line)]
            if stays and not all(stays):
                pieces = list(zip(stays, sentences)) if any(stays) else [(False, line)]
                if any(stays) and line.endswith("\n"):
                    pieces.append((True, "\n"))
            for kept, run in groupby(pieces, lambda piece: piece[0]):
                piece = "".join(part for _, part in run)
                if kept:
                    parts.append(piece)
                spans[kept].append({"start": start, "length": len(piece)})
                start += len(piece)
        rows.append({"text": "".join(parts), "kept": spans[True], "removed": spans[False]})
    span = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
    return pa.array(rows, pa.struct([("text", pa.string()), ("kept", span), ("removed", span)]))


def _lines(text: str) -> list[str]:
    """Lines with the line feed that ends each."""
    lines = text.split("\n")
    return [line + "\n" for line in lines[:-1]] + lines[-1:]


def _sentences(line: str) -> list[str]:
    """The sentences of a line, without its line feed; none if it is a single one."""
    line = line.removesuffix("\n")
    ends = [match.end() for match in SENTENCE_END.finditer(line)]
    if not ends or ends == [len(line)]:
        return []
    return [line[a:b] for a, b in zip([0, *ends], [*ends, len(line)]) if a < b]


def _units(text: str) -> Iterator[tuple[int, str, list[str]]]:
    """Each line with its number and its sentences, whose numbers follow that of the line."""
    number = 0
    for line in _lines(text):
        sentences = _sentences(line)
        yield number, line, sentences
        number += 1 + len(sentences)


def _find_units(min_words: int, min_letters: int):
    """Partition function: rows (doc_id, file, row, text) to the digests of their units."""

    def find(batches):
        for batch in batches:
            rows, numbers, digests = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for number, line, sentences in _units(text or ""):
                    for i, unit in enumerate([line, *sentences]):
                        words = unit.lower().split()
                        if len(words) >= min_words or sum(map(str.isalnum, unit)) >= min_letters:
                            rows.append(row)
                            numbers.append(number + i)
                            digests.append(xxhash.xxh3_128_digest(" ".join(words).encode()))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            own = [batch.column(name).take(pa.array(rows, pa.int64())) for name in ROW]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(numbers, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                [*ROW, "unit", "digest", "digest2"])

    return find


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, text without repeated lines and sentences, kept and
    removed (start and length in the original text; one span if nothing was cut)."""
    return _remove_from_files(materialize(docs.select("doc_id", "text")), min_words, min_letters)


def _remove_from_files(docs: DataFrame, min_words: int = MIN_WORDS, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``remove_repeated_lines`` for a table as read from its files, where file and position
    tell rows apart however often they are read."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row"), "text")
    units = materialize(docs.mapInArrow(_find_units(min_words, min_letters), UNIT_SCHEMA))
    digest = ["digest", "digest2"]
    several = units.groupBy(digest).count().filter("count > 1").select(digest)
    repeats = materialize(units.join(several, digest))
    place = F.struct(F.col("doc_id").isNull().alias("last"), *ROW, "unit")
    first = repeats.groupBy(digest).agg(F.min(place).alias("first"))
    cut = (repeats.join(first, digest).filter(place != F.col("first"))
           .groupBy("file", "row").agg(F.collect_set("unit").alias("repeated")))
    marked = docs.join(cut.hint("shuffle_hash"), ["file", "row"], "left")
    nothing = F.array().cast("array<int>")
    return (marked.withColumn("result", cut_units("text", F.coalesce("repeated", nothing)))
            .select("doc_id", "result.text", "result.kept", "result.removed"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines and sentences that an earlier place already has."""
    return _remove_from_files(read_table(spark, tables_dir, "documents"))
