"""Writing job outputs: typed rows with a quarantine table, keyed topic values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_with_quarantine(decoded: DataFrame, reason: str | Column, good_path: str,
                          quarantine_path: str, good_cols: list[str] | None = None,
                          raw_cols: tuple[str, ...] = ("seq", "rec_ts", "payload"),
                          mode: str = "append") -> None:
    """Write usable rows to ``good_path`` and rejected ones, with their reason and raw
    payload, to ``quarantine_path``. ``reason`` is null for usable rows.

    The decoded rows are cached for the two writes, so the topic is read once.
    """
    reason_col = F.col(reason) if isinstance(reason, str) else reason
    tagged = decoded.withColumn("__reason", reason_col).persist()
    try:
        good = tagged.filter(F.col("__reason").isNull()).drop("__reason")
        if good_cols:
            good = good.select(*good_cols)
        good.write.mode(mode).parquet(good_path)
        (tagged.filter(F.col("__reason").isNotNull())
         .select(*raw_cols, F.col("__reason").alias("reason"))
         .write.mode(mode).parquet(quarantine_path))
    finally:
        tagged.unpersist()


def write_keyed_values(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``key, value`` rows (a keyed topic in file form)."""
    rows.select("key", "value").write.mode(mode).parquet(path)
