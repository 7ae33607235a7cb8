"""Property tests of the core operators against brute-force versions.

Inputs are small random tables built here (made up for the tests), with a hot key,
null groups, ties in time, negative zero and NaN scores.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.operators.fold import top_k_updates
from topicflow.operators.scan import ScanAgg, running_scan
from topicflow.sources.topics import distinct_records

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),      # group, one key hot
        st.integers(min_value=0, max_value=400),                      # arrival second
        st.one_of(st.none(), st.integers(min_value=-50, max_value=50)),  # value
    ),
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(g, BASE + dt.timedelta(seconds=s), i, v) for i, (g, s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "g string, ts timestamp, seq long, v long")


def _brute(rows, kind, backward, include_current):
    out = {}
    for i, (g, s, _) in enumerate(rows):
        if backward:
            others = [(s2, j, v2) for j, (g2, s2, v2) in enumerate(rows)
                      if g2 == g and ((s2, j) > (s, i) or (include_current and j == i))]
        else:
            others = [(s2, j, v2) for j, (g2, s2, v2) in enumerate(rows)
                      if g2 == g and ((s2, j) < (s, i) or (include_current and j == i))]
        values = [v for _, _, v in sorted(others) if v is not None]
        if not values:
            out[i] = None
        elif kind == "max":
            out[i] = max(values)
        elif kind == "min":
            out[i] = min(values)
        else:
            out[i] = values[0] if backward else values[-1]
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, kind=st.sampled_from(["max", "min", "last"]), backward=st.booleans(),
       include_current=st.booleans())
def test_running_scan_matches_brute_force(spark, rows, kind, backward, include_current):
    df = _frame(spark, rows)
    scanned = running_scan(df, group=["g"], order=["ts", "seq"],
                           bucket=F.floor(F.unix_seconds("ts") / 60), backward=backward,
                           aggs=[ScanAgg("out", kind, F.col("v"), total="all")], include_current=include_current)
    got = {r["seq"]: r["out"] for r in scanned.collect()}
    assert got == _brute(rows, kind, backward, include_current)


def test_backward_scans_keep_a_running_value(spark):
    """A frame up to the last row would be computed anew for each row."""
    scanned = running_scan(_frame(spark, [("x", 1, 1), ("x", 90, 2)]), group=["g"], order=["ts", "seq"],
                           bucket=F.floor(F.unix_seconds("ts") / 60), backward=True, aggs=[ScanAgg("out", "min", F.col("v"))])
    plan = scanned._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


scores_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "x", "y"]),
              st.sampled_from([0.0, -0.0, 10.0, 20.0, 30.0, 40.0, 5.5, float("nan")]),
              st.integers(min_value=0, max_value=30)),
    min_size=1, max_size=50)


def _ident(v):
    return "nan" if math.isnan(v) else (v, math.copysign(1.0, v))


def _rank(v):
    return (1, 0.0, 1.0) if math.isnan(v) else (0, v, math.copysign(1.0, v))


def _lists_after_events(rows, k):
    """``(key, list)`` after each event in arrival order: a held value is discarded, any
    other is added, and the lowest leaves beyond ``k``."""
    held = {}
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][2], i)):
        key, score, _ = rows[i]
        entries = held.setdefault(key, [])
        if score is not None and _ident(score) not in [_ident(v) for v, _ in entries]:
            held[key] = sorted([*entries, (score, i)], key=lambda e: _rank(e[0]), reverse=True)[:k]
        yield i, key, [(_ident(v), seq) for v, seq in held[key]]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=scores_strategy, k=st.integers(min_value=1, max_value=4))
def test_top_k_updates_equal_lists_after_each_event(spark, rows, k):
    rows = [*rows, ("hot", None, 7), ("unscored", None, 8)]
    data = [(key, score, BASE + dt.timedelta(seconds=s), i) for i, (key, score, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, score double, ts timestamp, seq long")
    updates = top_k_updates(df, "key", "score", ["ts", "seq"], ["score", "seq"], k, bucket_seconds=5, out="top")
    got = {r["seq"]: (r["key"], [(_ident(e["score"]), e["seq"]) for e in r["top"]]) for r in updates.collect()}
    assert got == {i: (key, held) for i, key, held in _lists_after_events(rows, k)}


def test_top_k_updates_compute_events_once(spark):
    df = spark.range(1000).selectExpr("id % 3 AS key", "double(id % 97) AS score", "timestamp_seconds(id) AS ts", "id AS seq")
    updates = top_k_updates(df, "key", "score", ["ts", "seq"], ["score", "seq"], bucket_seconds=60)
    updates.collect()
    plan = updates._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
    assert "Python" not in plan and "Pandas" not in plan


def test_copies_are_dropped_after_the_shuffle_only(spark, capsys):
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(seq % 3, 0, now, "key", "made-up payload") for seq in range(9)]
    records = distinct_records(spark.createDataFrame(rows, schemas.TOPIC))
    assert sorted(r["seq"] for r in records.collect()) == [0, 1, 2]
    records.explain()
    before_shuffle = capsys.readouterr().out.rsplit("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle
