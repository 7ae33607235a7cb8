"""Packing documents into training sequences of a fixed window with hardly any padding.

A document is cut into full windows and one remainder. Which remainders go together is
solved once for the whole corpus: every way to fill a window with two or three remainders
is enumerated, and non-negative least squares finds how often to use each so that the
histogram of remainder lengths is used up. The tasks then pack their own documents by
those repeat counts, scaled to their share and rounded; what is left over is laid end to
end and cut where a window is full. The last, part-filled window of a block is cut into
sequences whose lengths are powers of two, which need no padding.

No token is shuffled: the histogram (one row per remainder length) is all that leaves the
tasks. Packing needs the token counts alone, so the ids stay in Spark's rows, which cut them.

Defined cases: a null text is an empty one, so its document is the end token alone; rows
that repeat an id are packed like any other; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.checkpoints import materialize
from topicflow.llm.chunks import bpe_encoder, encode_documents, few_rows_at_once, forget_encoder, pack_ids
from topicflow.llm.tables import read_table, read_text, tokenizer_path

WINDOW = 1024
SOLVER_STEPS = 300

PLACE_FIELDS = ["start", "length", "sequence_id", "offset"]
PLACES = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in PLACE_FIELDS]))


def window_fillings(window: int) -> np.ndarray:
    """All ways to fill a window with two or three remainders, as rows of ascending
    lengths; a 0 stands for no third one."""
    pairs = [(0, a, window - a) for a in range(1, window // 2 + 1)]
    triples = [(a, b, window - a - b) for a in range(1, window // 3 + 1) for b in range(a, (window - a) // 2 + 1)]
    return np.array(pairs + triples, np.int64).reshape(-1, 3)


def solve_repeats(histogram: np.ndarray, fillings: np.ndarray, steps: int = SOLVER_STEPS) -> np.ndarray:
    """How often to use each filling: the non-negative ``x`` for which the lengths it uses
    come closest, in least squares, to ``histogram`` (documents by remainder length).

    Accelerated projected gradient; each filling touches three lengths, so that a step
    costs a few passes over the fillings.
    """
    size = len(histogram)
    total = histogram.sum()
    if not len(fillings) or not total:
        return np.zeros(len(fillings))
    used = lambda x: np.bincount(fillings.ravel(), np.repeat(x, 3), size) * (np.arange(size) > 0)
    rows = np.bincount(fillings.ravel(), minlength=size)[1:].max()
    target, x = histogram / total, np.zeros(len(fillings))
    ahead, momentum = x, 1.0
    for _ in range(steps):
        slope = (used(ahead) - target)[fillings].sum(1)
        new = np.maximum(0, ahead - slope / (3 * rows))
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / after * (new - x), new, after
    return x * total


class PackingPlan:
    """The corpus-wide solution: fillings in use, most frequent first, and how often each
    is used per packed remainder."""

    def __init__(self, histogram: dict[int, int], window: int = WINDOW):
        counts = np.zeros(window, np.float64)
        for length, n in histogram.items():
            counts[length] = n
        counts[0] = 0
        fillings = window_fillings(window)
        repeats = solve_repeats(counts, fillings)
        order = np.argsort(-repeats, kind="stable")
        order = order[repeats[order] > 0]
        self.window, self.fillings = window, fillings[order]
        self.share = repeats[order] / max(counts.sum(), 1)


def pack_block(lengths: np.ndarray, plan: PackingPlan) -> np.ndarray:
    """Pack documents of the given token counts; returns one row per piece with the
    document's index, the piece's start and length there, its sequence and offset."""
    window = plan.window
    full, rest = lengths // window, lengths % window
    docs = np.repeat(np.arange(len(lengths)), full)
    starts = (np.arange(len(docs)) - np.repeat(np.cumsum(full) - full, full)) * window
    pieces = [np.stack([docs, starts, np.full_like(docs, window), np.arange(len(docs)), np.zeros_like(docs)], 1)]
    sequence = len(docs)

    order = np.argsort(rest, kind="stable")
    ends = np.searchsorted(rest[order], np.arange(window), "right")
    left = np.diff(ends, prepend=0)
    left[0] = 0
    n_rest = left.sum()
    wanted = np.ceil(plan.share * n_rest).astype(np.int64)
    possible = (left[plan.fillings] + (plan.fillings == 0)).min(1) > 0
    for filling, most in zip(plan.fillings[possible].tolist(), wanted[possible].tolist()):
        used = [length for length in filling if length]
        times = min(most, *(int(left[length]) // used.count(length) for length in used))
        if times <= 0:
            continue
        offset, own = 0, np.arange(sequence, sequence + times)
        for length in used:
            chosen = order[ends[length] - left[length]:][:times]
            left[length] -= times
            pieces.append(np.stack([chosen, lengths[chosen] - length, np.full(times, length), own, np.full(times, offset)], 1))
            offset += length
        sequence += times

    remaining = np.concatenate([order[ends[n] - left[n]:ends[n]] for n in np.flatnonzero(left)[::-1]] or [order[:0]])
    pieces.append(_lay_end_to_end(remaining, lengths, rest[remaining], window, sequence))
    return np.concatenate(pieces)


def _lay_end_to_end(docs: np.ndarray, lengths: np.ndarray, rest: np.ndarray, window: int, sequence: int) -> np.ndarray:
    """Remainders one after another, cut at each full window, the last of them at powers of two."""
    ends = np.cumsum(rest)
    total = int(ends[-1]) if len(ends) else 0
    bounds = list(range(window, total + 1, window))
    last = total % window
    for power in (1 << i for i in reversed(range(window.bit_length()))):
        if last & power:
            bounds.append((bounds[-1] if bounds else 0) + power)
    cuts = np.union1d(ends, np.array(bounds, np.int64)).astype(np.int64)
    begins = np.concatenate([[0], cuts])[:-1].astype(np.int64)
    doc = np.searchsorted(ends, begins, "right")
    own = np.searchsorted(bounds, begins, "right")
    sequence_start = np.concatenate([[0], bounds]).astype(np.int64)[own]
    start = lengths[docs[doc]] - ends[doc] + begins
    return np.stack([docs[doc], start, cuts - begins, sequence + own, begins - sequence_start], 1)


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, window: int = WINDOW) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (tokens of the document before it), length,
    doc_tokens, sequence_id, offset (tokens of the sequence before it) and ids (packed
    little-endian unsigned 32-bit integers). A sequence's pieces share one partition.
    """
    end = pack_ids([end_id])
    encoded = encode_documents(docs, lambda texts: [ids + end for ids in bpe_encoder(definition).encode(texts)])
    with few_rows_at_once(docs.sparkSession):
        encoded = materialize(encoded.withColumn("n_tokens", F.expr("cast(length(ids) div 4 as long)")), compression="zstd")
    histogram = encoded.groupBy((F.col("n_tokens") % window).cast("int").alias("rest")).count().collect()
    plan = PackingPlan({row["rest"]: row["count"] for row in histogram}, window)

    @F.arrow_udf(PLACES)
    def places(counts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from pyspark import TaskContext

        forget_encoder()  # all texts are encoded, so what this worker remembers of them can go
        sequences = TaskContext.get().partitionId() << 40
        for lengths in counts:
            pieces = pack_block(lengths.to_numpy(), plan)
            doc, start, length, sequence, offset = pieces[np.argsort(pieces[:, 0], kind="stable")].T
            own = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, sequences + sequence, offset)], PLACE_FIELDS)
            yield pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(lengths) + 1)).astype(np.int32)), own)
            sequences += int(sequence.max(initial=-1)) + 1

    # a filter on the result must not change which documents are packed together
    placed = encoded.withColumn("places", places.asNondeterministic()("n_tokens"))
    return placed.select("doc_id", "n_tokens", "ids", F.explode("places").alias("p")).select(
        "doc_id", "p.start", "p.length", F.col("n_tokens").alias("doc_tokens"), "p.sequence_id", "p.offset",
        F.expr("substring(ids, cast(4 * p.start + 1 as int), cast(4 * p.length as int))").alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum."""
    definition = read_text(tokenizer_path("byte_bpe_50k.json"))
    return piece_index(pack_documents(read_table(spark, tables_dir, "documents"), definition))


def piece_index(pieces: DataFrame) -> DataFrame:
    """Packed pieces without their ids, which a CRC-32 stands for."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
