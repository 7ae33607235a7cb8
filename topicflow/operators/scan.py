"""Arrival-order scans that stay parallel on hot groups.

Many keyed-stream rules look at *all earlier records* of a group: the highest event
time seen so far in a topic partition, the latest table version before a score,
the last desired state of a device.  A plain ``Window.partitionBy(group)`` puts a
whole group into one task, and a hot key (or a topic with three partitions) then
lands on a single core.

``running_scan`` computes the same values as a two-level prefix scan:

1. every row gets a *bucket* that is monotone in the arrival order (for example the
   minute of ``rec_ts``);
2. each ``(group, bucket)`` is reduced to a summary with a partial aggregation;
3. summaries are scanned per group over buckets (a table whose size depends on
   the time span, not on the row count);
4. rows are scanned inside their ``(group, bucket)`` and combined with the
   summary of all earlier buckets.

The row data is shuffled once, on ``(group, bucket)``; the summaries are partially
aggregated before their own (small) shuffle, and joining them back shares the rows'
partitioning, so it adds no second exchange of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize

_KINDS = ("max", "min", "last")


@dataclass(frozen=True)
class ScanAgg:
    """One scanned value.

    ``kind`` is ``max``, ``min`` or ``last``. ``last`` is the nearest non-null value in
    scan direction: the last one before (forward) or the first one after (backward).
    ``total`` names an extra column with the value over the whole group (all rows).
    """

    name: str
    kind: str
    value: Column
    total: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def running_scan(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                 bucket: Column, aggs: Sequence[ScanAgg], *, include_current: bool = False,
                 backward: bool = False, drop_copies_of: str | None = None,
                 materialize_input: bool = False) -> DataFrame:
    """Add one column per ``ScanAgg`` holding its value over the other rows of the group.

    Forward scans look at rows before the current one in ``order`` (and the current
    one when ``include_current``); backward scans at rows after it. ``bucket`` must be
    non-decreasing along ``order`` within a group.  Rows tied in ``order`` are scanned
    in an unspecified order among themselves.

    ``drop_copies_of`` names a record id whose repeated rows are re-delivered copies
    (equal in every column, so adjacent in ``order``); all but one are dropped in the
    same pass, saving a separate de-duplication shuffle. Use it only with values that
    a copy cannot change (``max``/``min``/``last`` over the rows' own values, forward).

    ``materialize_input`` writes the input once to the shared checkpoint folder before
    the summary and row branches read it; use it when the input is costly to compute
    twice (parsed and de-duplicated topics).
    """
    order_cols = _cols(order)
    b = "__scan_bucket"
    # Null group values form their own group: scan on non-null stand-ins.
    group_keys = [f"__scan_g{i}" for i in range(len(group))]
    work = df.select(
        "*", bucket.alias(b),
        *[_non_null(df, g).alias(k) for g, k in zip(group, group_keys)],
        *[agg.value.alias(f"__scan_v{i}") for i, agg in enumerate(aggs)])
    group = group_keys
    if materialize_input:
        work = materialize(work)
    order_key = F.struct(*order_cols)

    # 2. one summary per (group, bucket): a partial aggregation, so only one small row
    # per group, bucket and task crosses the network
    summary_aggs = []
    for i, agg in enumerate(aggs):
        v = F.col(f"__scan_v{i}")
        if agg.kind == "max":
            summary_aggs.append(F.max(v).alias(f"__scan_s{i}"))
        elif agg.kind == "min":
            summary_aggs.append(F.min(v).alias(f"__scan_s{i}"))
        elif backward:
            summary_aggs.append(F.min_by(v, F.when(v.isNotNull(), order_key)).alias(f"__scan_s{i}"))
        else:
            summary_aggs.append(F.max_by(v, F.when(v.isNotNull(), order_key)).alias(f"__scan_s{i}"))
    summary = work.groupBy(*group, b).agg(*summary_aggs)

    # 3. exclusive scan of the summaries over buckets (one row per group and bucket)
    # A backward scan goes forward over the reversed order: Spark keeps a running value for rows up
    # to the current one, but computes a frame that ends with the last row anew for each row.
    in_scan_order = [c.desc() if backward else c for c in (F.col(b), *order_cols)]
    over_buckets = (Window.partitionBy(*group).orderBy(in_scan_order[0])
                    .rowsBetween(Window.unboundedPreceding, -1))
    prefix_cols = []
    for i, agg in enumerate(aggs):
        s_col = F.col(f"__scan_s{i}")
        if agg.kind == "max":
            p = F.max(s_col)
        elif agg.kind == "min":
            p = F.min(s_col)
        else:
            p = F.last(s_col, ignorenulls=True)
        prefix_cols.append(p.over(over_buckets).alias(f"__scan_p{i}"))
        if agg.total:
            whole = Window.partitionBy(*group).orderBy(F.col(b)).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)
            t = {"max": F.max(s_col), "min": F.min(s_col)}.get(
                agg.kind, F.first(s_col, ignorenulls=True) if backward else F.last(s_col, ignorenulls=True))
            prefix_cols.append(t.over(whole).alias(agg.total))
    prefix = summary.select(*group, b, *prefix_cols)

    # 4. scan inside the bucket and combine with the earlier buckets
    part = Window.partitionBy(*group, b).orderBy(*order_cols)
    in_bucket = (Window.partitionBy(*group, b).orderBy(*in_scan_order[1:])
                 .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    # The rows move once, hash-partitioned on (group, bucket); the join with the small
    # prefix table and the in-bucket window both keep that partitioning.
    rows = work.repartition(*[F.col(c) for c in [*group, b]])
    out = rows.join(prefix, on=[*group, b], how="left")
    results = []
    for i, agg in enumerate(aggs):
        v = F.col(f"__scan_v{i}")
        p = F.col(f"__scan_p{i}")
        if agg.kind == "max":
            result = F.greatest(F.max(v).over(in_bucket), p)
        elif agg.kind == "min":
            result = F.least(F.min(v).over(in_bucket), p)
        else:
            result = F.coalesce(F.last(v, ignorenulls=True).over(in_bucket), p)
        results.append(result.alias(agg.name))
    if drop_copies_of is not None:
        results.append(F.lag(drop_copies_of).over(part).alias("__scan_prev"))
    out = out.select("*", *results)
    if drop_copies_of is not None:
        out = (out.filter(F.col("__scan_prev").isNull() | (F.col("__scan_prev") != F.col(drop_copies_of)))
               .drop("__scan_prev"))
    drop = [b, *group] + [f"__scan_{k}{i}" for i in range(len(aggs)) for k in ("v", "p")]
    return out.drop(*drop)


def _non_null(df: DataFrame, name: str) -> Column:
    """The group column with nulls replaced by a value no real group uses."""
    dtype = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if dtype == "string":
        # Every real value gets a '=' prefix, so the empty string stands for null.
        return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), c))
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return F.struct(c.isNull().alias("n"), F.coalesce(c, F.lit(0).cast(dtype)).alias("v"))
    return F.struct(c.isNull().alias("n"), F.coalesce(c.cast("string"), F.lit("")).alias("v"))
