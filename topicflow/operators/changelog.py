"""Changelog tables: latest value per key, and version history.

A changelog is a stream of ``(key, value)`` records in arrival order where a null
value (tombstone) deletes the key.  The snapshot keeps each key's last record and
drops keys whose last record is a tombstone; tombstones are removed *after*
choosing the last record, so a delete hides every earlier value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.time import time_bucket
from topicflow.operators.scan import ScanAgg, running_scan


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], value: Column,
                   name: str = "latest") -> DataFrame:
    """``key`` and the ``value`` of the key's last row in ``order``.

    A partial aggregation (``max_by``): each task combines its rows first, so a hot
    key costs one small state per task instead of one task for the whole key.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    return df.groupBy(key).agg(F.max_by(value, order_key).alias(name))


def changelog_snapshot(records: DataFrame, key: str, order: Sequence[str],
                       value_cols: Sequence[str], tombstone: Column) -> DataFrame:
    """Latest live value per key of a changelog.

    ``tombstone`` marks delete records. Returns ``key`` and ``value_cols`` for every
    key whose last record is not a tombstone.
    """
    value = F.struct(tombstone.alias("__deleted"), *[F.col(c) for c in value_cols])
    last = latest_per_key(records, key, order, value, name="__last")
    return (last.filter(~F.col("__last.__deleted"))
            .select(key, *[F.col(f"__last.{c}").alias(c) for c in value_cols]))


def version_history(records: DataFrame, key: str, ts: str, seq: str, tombstone: Column,
                    bucket_seconds: int = 3600) -> DataFrame:
    """One row per version: every non-tombstone record starts a version that ends at the
    next record of its key (``valid_to`` is that record's ``ts``, null for the last).

    ``records`` must hold each record once. The "next record" is found with a
    backward arrival-order scan, which stays parallel on hot keys.
    """
    scanned = running_scan(
        records.withColumn("__tomb", tombstone), group=[key], order=[ts, seq],
        bucket=time_bucket(F.col(ts), bucket_seconds),
        aggs=[ScanAgg("valid_to", "min", F.col(ts))], backward=True)
    return (scanned.filter(~F.col("__tomb"))
            .drop("__tomb")
            .withColumnRenamed(ts, "valid_from"))
