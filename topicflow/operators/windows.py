"""Event-time tumbling windows with a grace period, computed in batch.

Stream time is the highest event time seen so far in a topic partition, in arrival
order.  A record is *late* when stream time had already reached its window's end
plus the grace period before the record arrived; late records are not counted.  A
window is *closed* once its partition's stream time reaches end + grace.

The running stream time comes from ``running_scan`` (partitioned by topic partition
and an arrival-time bucket), so a topic with few partitions still spreads over all
cores; the counts are a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.time import time_bucket
from topicflow.operators.scan import ScanAgg, running_scan


def window_start(ts: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned ``size_seconds`` window holding ``ts``."""
    size_us = size_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size_us)).cast("bigint") * F.lit(size_us))


def mark_late(records: DataFrame, partition: str, ts: str, size_seconds: int, grace_seconds: int,
              order: tuple[str, ...] = ("rec_ts", "seq"), bucket_seconds: int = 60) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``stream_ts`` (highest earlier event time in
    the partition), ``partition_end_ts`` (highest event time of the whole partition)
    and ``late`` to records with a non-null event time ``ts``."""
    with_windows = (records
                    .withColumn("window_start", window_start(F.col(ts), size_seconds))
                    .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size_seconds} SECONDS")))
    scanned = running_scan(
        with_windows, group=[partition], order=list(order),
        bucket=time_bucket(F.col(order[0]), bucket_seconds),
        aggs=[ScanAgg("stream_ts", "max", F.col(ts), total="partition_end_ts")])
    close_at = F.col("window_end") + F.expr(f"INTERVAL {grace_seconds} SECONDS")
    return scanned.withColumn("late", F.coalesce(F.col("stream_ts") >= close_at, F.lit(False)))


def window_counts(marked: DataFrame, key: str, ts: str, grace_seconds: int) -> DataFrame:
    """Counts of non-late records per ``(key, window)`` with ``last_ts`` and ``closed``.

    ``closed`` holds when the highest event time of a partition holding the window's
    records reaches the window end plus grace (``partition_end_ts`` from ``mark_late``).
    One partial aggregation; no second pass over the records.
    """
    close_at = F.col("window_end") + F.expr(f"INTERVAL {grace_seconds} SECONDS")
    counted = marked.filter(~F.col("late"))
    return (counted.groupBy(key, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("pulses"), F.max(ts).alias("last_ts"),
                 F.max(F.coalesce(F.col("partition_end_ts") >= close_at, F.lit(False))).alias("closed")))
