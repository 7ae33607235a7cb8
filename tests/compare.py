"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

UTC = dt.timezone.utc


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def model_rows(rows, cols):
    return [tuple(norm(r[c]) for c in cols) for r in rows]


def assert_same(df, rows, cols):
    got = Counter(spark_rows(df, cols))
    want = Counter(model_rows(rows, cols))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
