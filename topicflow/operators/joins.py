"""Joins of the keyed-stream model.

* ``checked_broadcast`` – broadcast a dimension only after checking its row count.
* ``asof_latest`` – stream-table join that sees the table version current at each
  event (the last table record at or before the event in arrival order).
* ``interval_join`` – equi-join plus a symmetric time range, bucketed so that a hot
  key is not compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.time import time_bucket
from topicflow.operators.scan import ScanAgg, running_scan

DEFAULT_BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs one small job on the dimension. Above the bound the join falls
    back to a shuffle join, and adaptive execution may still broadcast at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def asof_latest(events: DataFrame, table: DataFrame, key: str, ts: str, seq: str,
                value: str, *, bucket_seconds: int = 3600, out: str = "asof",
                materialize_input: bool = True) -> DataFrame:
    """Attach to each event the latest ``table`` row with the same key and ``ts`` at or
    before the event's ``ts``.

    ``events`` and ``table`` both carry ``key``, ``ts`` and ``seq``; ``table`` carries a
    struct column ``value`` (a tombstone should be a non-null struct that says so, so
    that it hides earlier versions).  Table rows at the same ``ts`` as an event count
    as earlier. Events keep all their columns and gain ``out`` (null if none).

    Both inputs are unioned and scanned in ``(key, ts)`` order with ``running_scan``:
    no join is evaluated pair by pair, and a hot key is split by time bucket.
    """
    value_type = table.schema[value].dataType
    ev_cols = [c for c in events.columns]
    ev = events.select(
        *[F.col(c) for c in ev_cols],
        F.lit(1).alias("__side"), F.lit(None).cast(value_type).alias("__tv"))
    tb = table.select(
        *[(F.col(c) if c in (key, ts, seq) else F.lit(None).cast(events.schema[c].dataType)).alias(c)
          for c in ev_cols],
        F.lit(0).alias("__side"), F.col(value).alias("__tv"))
    both = ev.unionByName(tb)
    scanned = running_scan(
        both, group=[key], order=[ts, "__side", seq],
        bucket=time_bucket(F.col(ts), bucket_seconds),
        aggs=[ScanAgg(out, "last", F.col("__tv"))], include_current=False,
        materialize_input=materialize_input)
    return scanned.filter(F.col("__side") == 1).drop("__side", "__tv")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, within_ms: int,
                  how: str = "inner") -> DataFrame:
    """Pairs with equal keys and ``|right_ts - left_ts| <= within_ms`` (milliseconds,
    both bounds inclusive).

    The range becomes an equi-join on ``(key, bucket)``: the right side is bucketed
    by ``within_ms`` and every left row is copied into the three buckets its range can
    touch. Each pair is found once, and the sort-merge join only compares rows of the
    same key and neighbouring buckets.
    """
    width = max(int(within_ms), 1)
    lb = F.floor(F.unix_millis(F.col(left_ts)) / F.lit(width)).cast("bigint")
    left_b = left.withColumn("__b", F.explode(F.array(lb - 1, lb, lb + 1)))
    right_b = right.withColumn("__rb", F.floor(F.unix_millis(F.col(right_ts)) / F.lit(width)).cast("bigint"))
    diff = F.unix_millis(right_b[right_ts]) - F.unix_millis(left_b[left_ts])
    cond = ((left_b[left_key] == right_b[right_key]) & (left_b["__b"] == right_b["__rb"])
            & (F.abs(diff) <= F.lit(within_ms)))
    return left_b.join(right_b, cond, how).drop("__b", "__rb")
