"""The top-k list after every event, without a sequential pass over the events.

``top_k_distinct`` gives the final list. A *change stream* needs the list after each
event. The list is held in ``k`` places, best first, and each place is a running maximum:

* the first place holds the highest value so far; an event that beats it pushes its
  entry out, and one that does not beat it passes by;
* what was pushed out or passed by is the input of the second place, and so on;
* an event with the value of a held entry ends there, so the first arrival stays.

Running maxima are plain window functions, all over one partitioning and sort order.
To spread a hot group over many tasks, its events are cut into arrival-time buckets:

1. each ``(group, bucket)`` is reduced to its own top-k;
2. the same places are run over these short lists (at most ``k`` rows per bucket), which
   gives the list held before each bucket;
3. the events of each ``(group, bucket)`` start from that list.

Steps 1 and 3 read the same shuffled rows, so the events are computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topicflow.operators.topk import top_k_distinct, zero_sign


def _item(df: DataFrame, value: str, order: Sequence[str], entry_cols: Sequence[str]) -> Column:
    """An entry that compares by value, then earliest arrival; null for a null value."""
    def falling(name: str) -> Column:
        return -(F.unix_micros(name) if df.schema[name].dataType.typeName() == "timestamp" else F.col(name))
    return F.when(F.col(value).isNotNull(), F.struct(
        F.struct(F.col(value).alias("value"), zero_sign(F.col(value)).alias("zero_sign")).alias("rank"),
        F.struct(*[falling(c).alias(c) for c in order]).alias("arrival"),
        F.struct(*entry_cols).alias("entry")))


def _run_places(rows: DataFrame, over: WindowSpec, k: int, start: str | None = None) -> DataFrame:
    """Pass ``__item0`` through ``k`` places: ``__held<i>`` is what place ``i`` held before the
    row, and ``__item<i>`` what reached it. ``start`` names an array with the first contents."""
    earlier = over.rowsBetween(Window.unboundedPreceding, -1)
    for i in range(k):
        held = F.max(f"__item{i}").over(earlier)
        rows = rows.withColumn(f"__held{i}", F.greatest(held, F.get(start, F.lit(i))) if start else held)
        old, new = F.col(f"__held{i}"), F.col(f"__item{i}")
        rows = rows.withColumn(f"__item{i + 1}", F.when(new["rank"] > old["rank"], old)
                               .when(new["rank"] < old["rank"], new))
    return rows


def top_k_updates(events: DataFrame, group: str, value: str, order: Sequence[str],
                  entry_cols: Sequence[str], k: int = 3, bucket_seconds: int = 86_400,
                  event_id: str = "seq", out: str = "high_scores") -> DataFrame:
    """The held top-k list after every event: ``event_id, group, out`` (best first).

    ``events`` carry ``group``, ``order`` columns (the first a TIMESTAMP, the others numbers,
    together unique), ``event_id`` and ``entry_cols`` (``value`` among them); ``out`` is
    ``array<struct<entry_cols>>``. An event with a null value leaves the list as it is.
    Events without a group or time are left out.
    """
    bucket = F.floor(F.unix_micros(order[0]) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    rows = (events.select(*dict.fromkeys([event_id, group, *order, *entry_cols]), bucket.alias("__bucket"))
            .filter(F.col(group).isNotNull() & F.col("__bucket").isNotNull())
            .repartition(group, "__bucket"))
    item = _item(events, value, order, entry_cols)

    best = top_k_distinct(rows, [group, "__bucket"], value, order, item, k)
    best = best.select(group, "__bucket", F.posexplode("top").alias("__pos", "__item0"))
    before = (_run_places(best, Window.partitionBy(group).orderBy("__bucket", "__pos"), k)
              .filter(F.col("__pos") == 0)
              .select(group, "__bucket", F.array(*[f"__held{i}" for i in range(k)]).alias("__start")))

    started = rows.withColumn("__item0", item).join(before, [group, "__bucket"])
    run = _run_places(started, Window.partitionBy(group, "__bucket").orderBy(*order), k, "__start")
    places = F.array(*[F.greatest(f"__held{i}", f"__item{i}") for i in range(k)])
    held = F.transform(F.filter(places, lambda x: x.isNotNull()), lambda x: x["entry"])
    return run.select(event_id, group, held.alias(out))
