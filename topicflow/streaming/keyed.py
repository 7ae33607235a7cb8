"""State per key that Spark keeps for a stream, across micro-batches and restarts.

Each processor here sees the records of one key in a micro-batch together with what it stored for that key
before. Spark holds the state in its state store and writes it with the checkpoint, so a
stopped or failed run goes on where it was, and ``read_state`` looks it up from outside.

A task works on one key at a time and holds that key's new records, to put them in order: bound a
micro-batch by its sources. Scores are reduced to the best of each list before they get here.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import pickle
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from topicflow import schemas
from topicflow.operators.keyed import Step

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_state(records: DataFrame, key: str, processor: StatefulProcessor, schema: T.StructType | str,
               timers: bool = False) -> DataFrame:
    """Rows that ``processor`` gives for the streamed ``records`` of each ``key``."""
    records.sparkSession.conf.set(STATE_STORE_CONF, ROCKSDB)  # the only store with keyed state of this kind
    return records.groupBy(key).transformWithState(processor, schema, "append", "processingTime" if timers else "none")


def read_state(spark: SparkSession, checkpoint: str, variable: str, per_element: bool = False) -> DataFrame:
    """What a stream has stored under ``variable`` as of its last finished batch: key and value.

    Reads the state store alone. ``per_element`` gives one row for each element of a list.
    """
    operators = spark.read.format("state-metadata").load(checkpoint).select("operatorId", "operatorProperties").distinct().collect()
    ids = {r["operatorId"] for r in operators
           if r["operatorProperties"] and variable in json.dumps(json.loads(r["operatorProperties"]))}
    reader = spark.read.format("statestore").option("operatorId", ids.pop()).option("stateVarName", variable)
    stored = reader.option("flattenCollectionTypes", str(per_element).lower()).load(checkpoint)
    value = next(c for c in stored.columns if c not in ("key", "partition_id"))
    return stored.select(F.col("key")[stored.schema["key"].dataType.fieldNames()[0]].alias("key"), F.col(value).alias("value"))


# ----------------------------------------------------------------------------- a caller's own function

def _in_utc(value):
    return value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value


class KeyedStep(StatefulProcessor):
    """Runs a function of a key's state and next record, as ``process_keyed`` does for a table."""

    def __init__(self, step: Step, order: Sequence[str], fields: Sequence[str]):
        self._step, self._order, self._fields = step, order, fields

    def init(self, handle) -> None:
        self._state = handle.getValueState("state", "pickled binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        state = pickle.loads(bytes(self._state.get()[0])) if self._state.exists() else None
        for row in sorted(rows, key=lambda r: [r[c] for c in self._order]):
            state, found = self._step(state, {name: _in_utc(value) for name, value in row.asDict(recursive=True).items()})
            for new in found:
                yield Row(**{name: new.get(name) for name in self._fields})
        self._state.update((bytearray(pickle.dumps(state)),))


def process_keyed_stream(records: DataFrame, key: str, order: Sequence[str], step: Step, schema: T.StructType | str) -> DataFrame:
    """``process_keyed`` for a stream read in arrival order: the state of each key lasts from
    batch to batch, so the rows are those that the whole table would give.

    The state may be any value that can be pickled. Records of one batch are put in ``order``.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return with_state(records, key, KeyedStep(step, order, schema.fieldNames()), schema)


# ----------------------------------------------------------------------------- scores and players

SCORE_FIELDS = "at long, seq long, score double, product_id long, game_name string"
ENRICHED_SCORE = T.StructType([T.StructField("score_seq", T.LongType()), T.StructField("at", T.LongType()), *schemas.ENRICHED.fields,
                               T.StructField("matched", T.BooleanType())])


def _version(record: Row) -> tuple:
    return (record["at"], record["seq"], *(record["version"][c] for c in ("tombstone", "id", "name")))


class EnrichScores(StatefulProcessor):
    """Joins a player's scores with the player version current when each arrived.

    Records have ``at`` (arrival in microseconds), ``seq``, and either ``version`` (tombstone, id,
    name) or ``score`` with its game. Keeps the player's versions and scores, and gives those
    scores again that a version changes which arrived late, so that topics may come in any order.
    """

    def init(self, handle) -> None:
        self._versions = handle.getListState("versions", "at long, seq long, tombstone boolean, id long, name string")
        self._scores = handle.getListState("scores", SCORE_FIELDS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new_versions, new_scores = [], []
        for r in rows:
            if r["version"] is not None:
                new_versions.append(_version(r))
            else:
                new_scores.append((r["at"], r["seq"], r["score"], r["product_id"], r["game_name"]))
        versions = sorted([*map(tuple, self._versions.get()), *new_versions], key=lambda v: v[:2])
        times = [v[0] for v in versions]
        scores = new_scores
        if new_versions:
            self._versions.appendList(new_versions)
            changed_from = min(v[0] for v in new_versions)
            scores = new_scores + [s for s in map(tuple, self._scores.get()) if s[0] >= changed_from]
        if new_scores:
            self._scores.appendList(new_scores)
        for at, seq, score, product_id, game_name in scores:
            before = bisect_right(times, at)
            tombstone, player_id, name = versions[before - 1][2:] if before else (True, None, None)
            yield Row(score_seq=seq, at=at, player_id=player_id, product_id=product_id, player_name=name,
                      game_name=game_name, score=score, matched=not tombstone)


class LatestVersion(StatefulProcessor):
    """Keeps the latest record of each key of a changelog, deletions included."""

    def init(self, handle) -> None:
        self._latest = handle.getValueState("latest", "at long, seq long, tombstone boolean, id long, name string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        latest = max(map(_version, rows), key=lambda v: v[:2])
        if not self._latest.exists() or tuple(self._latest.get())[:2] < latest[:2]:
            self._latest.update(latest)
            yield Row(key=key[0], version=Row(tombstone=latest[2], id=latest[3], name=latest[4]))


def _best(entries: Iterable[tuple], k: int) -> list[tuple]:
    """The ``k`` best distinct scores, best first, each as it arrived first.

    Entries are (at, score_seq, player_id, product_id, player_name, game_name, score). The
    zeros of both signs are different scores.
    """
    found = {}
    for entry in sorted(entries, key=lambda e: e[:2]):
        found.setdefault((entry[-1], math.copysign(1, entry[-1])), entry)
    return [found[score] for score in sorted(found, reverse=True)[:k]]


ENTRY = ["at", "score_seq", *schemas.ENRICHED.fieldNames()]
BOARD_ENTRY = T.StructType([ENRICHED_SCORE[c] for c in ENTRY])


class BestScores(StatefulProcessor):
    """Keeps the ``k`` best distinct scores of a key, and gives the list when it changes."""

    def __init__(self, k: int):
        self._k = k

    def init(self, handle) -> None:
        self._board = handle.getListState("board", BOARD_ENTRY)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = [tuple(e) for e in self._board.get()]
        after = _best([*before, *(tuple(r[c] for c in ENTRY) for r in rows)], self._k)
        if after != before:
            self._board.put(after)
            yield Row(key=key[0], high_scores=[Row(**dict(zip(ENTRY[2:], entry[2:]))) for entry in after])


# ----------------------------------------------------------------------------- device twins

STATE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TURBINE_STATE.fields)
EVENT_ORDER = ["at", "source_rank", "seq", "sub_seq"]
NO_TIME = -1


def _state_of(stored) -> dict | None:
    """A stored state as a dict: the state store takes nested values in no other form that it also gives back."""
    return stored if stored is None or isinstance(stored, dict) else dict(zip(schemas.TURBINE_STATE.fieldNames(), stored))


class DeviceTwins(StatefulProcessor):
    """Keeps a device's latest desired and reported state, and gives both after every event.

    Events follow ``EVENT_ORDER``, not batches: one that should have come before others that were
    applied is inserted, and the rows from there on are given again. With ``expire``, a
    twin is deleted once ``due`` (milliseconds) of its reported state has passed, on a timer, whether or not
    its device still sends anything; a row of source ``expiry`` without states says so.
    """

    def __init__(self, expire: bool):
        self._expire = expire

    def init(self, handle) -> None:
        self._handle = handle
        self._twin = handle.getValueState(
            "twin", f"at long, source_rank int, seq long, sub_seq int, desired struct<{STATE}>, reported struct<{STATE}>, due long")
        self._events = handle.getListState(
            "events", f"at long, source_rank int, seq long, sub_seq int, source string, state struct<{STATE}>, due long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = sorted(((*(r[c] for c in EVENT_ORDER), r["source"], r["state"], r["due"]) for r in rows), key=lambda e: e[:4])
        desired = reported = None
        due, old_due = NO_TIME, NO_TIME
        events = new
        if self._twin.exists():
            *last, desired, reported, due = self._twin.get()
            desired, reported = _state_of(desired), _state_of(reported)
            old_due = due
            if new[0][:4] < tuple(last):
                desired = reported = None
                due = NO_TIME
                events = sorted([*map(tuple, self._events.get()), *new], key=lambda e: e[:4])
        for event in events:
            state = _state_of(event[5])
            if state["type"] == "DESIRED":
                desired = state
            else:
                reported, due = state, NO_TIME if event[6] is None else event[6]
            if event[:4] >= new[0][:4]:
                yield Row(source=event[4], seq=event[2], sub_seq=event[3], key=key[0], desired=desired, reported=reported)
        self._events.appendList(new)
        self._twin.update((*events[-1][:4], desired, reported, due))
        if self._expire and due != old_due:
            if old_due != NO_TIME:
                self._handle.deleteTimer(old_due)
            if due != NO_TIME:
                self._handle.registerTimer(due)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self._twin.exists() and self._twin.get()[-1] == expiredTimerInfo.getExpiryTimeInMs():
            self._twin.clear()
            self._events.clear()
            yield Row(source="expiry", seq=None, sub_seq=None, key=key[0], desired=None, reported=None)
