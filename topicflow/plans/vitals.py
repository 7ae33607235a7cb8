"""Vital-sign job: heart rate per minute and SIRS alerts.

* Pulses get event time from the payload (with the partition-time fallback), are
  counted per patient in one-minute event-time windows, and a window is emitted once
  it closes (stream time past end + 5 s grace); late pulses are not counted.
* Closed windows with at least 100 pulses are joined to fever readings (> 100.4) of
  the same patient within ±60 s of the window's last pulse.

Stream time is a running maximum per topic partition, computed with the bucketed
arrival-order scan, so a topic with three partitions still uses every core.  The
alert join is a bucketed interval join; both of its inputs are small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize
from topicflow.functions.json import to_json_omit_nulls
from topicflow.functions.text import shortest_double_text
from topicflow.functions.time import utc_date
from topicflow.operators.joins import interval_join
from topicflow.operators.windows import mark_late, window_counts
from topicflow.plans.decode import decode_body_temps, decode_pulses
from topicflow.sources.topics import read_topic

WINDOW_SECONDS = 60
GRACE_SECONDS = 5
HIGH_BPM = 100
FEVER_ABOVE = 100.4
JOIN_WITHIN_MS = 60_000

# DuckDB statement of fever_readings: decoded temperatures (partition-time fallback for
# a missing timestamp) strictly above 100.4, unit ignored.
FEVER_READINGS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, topic_part, rec_ts, rec_key, payload FROM body_temp_records),
p AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj FROM r),
t AS (
  SELECT seq, topic_part, rec_ts, rec_key, obj,
         CASE WHEN obj THEN json_extract_string(payload, '$.timestamp') END AS ts_text,
         CASE WHEN obj AND regexp_full_match(json_extract_string(payload, '$.temperature'),
                                             '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
              THEN TRY_CAST(json_extract_string(payload, '$.temperature') AS DOUBLE) END AS temperature,
         CASE WHEN obj AND json_type(payload, '$.unit') = 'VARCHAR' THEN json_extract_string(payload, '$.unit') END AS unit
  FROM p),
o AS (
  SELECT *,
         CASE WHEN obj AND regexp_full_match(ts_text,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN make_timestamp(epoch_us(TRY_CAST(replace(replace(substr(ts_text, 1, 26), 'T', ' '), 'Z', '')
                                                    AS TIMESTAMP)) // 1000 * 1000) END AS own
  FROM t),
w AS (
  SELECT *, max(own) OVER (PARTITION BY topic_part ORDER BY rec_ts, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM o),
e AS (SELECT *, CASE WHEN NOT obj THEN NULL WHEN ts_text IS NOT NULL THEN own ELSE before END AS event_ts FROM w)
SELECT seq, rec_key AS key, event_ts, temperature, unit
FROM e
WHERE event_ts IS NOT NULL AND rec_key IS NOT NULL AND temperature IS NOT NULL AND temperature > 100.4
"""


def eligible_pulses(pulses_topic: DataFrame) -> DataFrame:
    """Decoded pulses that reach the window count: not rejected, with a key.

    The narrow decoded rows are materialized once, so the stream-time scan reads them
    for its bucket summaries and its rows without parsing the topic again.
    """
    decoded = materialize(decode_pulses(pulses_topic).select("seq", "topic_part", "rec_ts", "key", "event_ts",
                                                             "rejected"))
    return decoded.filter(~F.col("rejected") & F.col("key").isNotNull())


def marked_pulses(pulses_topic: DataFrame) -> DataFrame:
    """Eligible pulses with their window, stream time and late flag."""
    return mark_late(eligible_pulses(pulses_topic), partition="topic_part", ts="event_ts",
                     size_seconds=WINDOW_SECONDS, grace_seconds=GRACE_SECONDS)


def windows_of(pulses_topic: DataFrame) -> DataFrame:
    """``key, window_start, window_end, pulses, last_ts, closed`` per counted window."""
    return window_counts(marked_pulses(pulses_topic), key="key", ts="event_ts", grace_seconds=GRACE_SECONDS)


def fevers_of(temps_topic: DataFrame) -> DataFrame:
    """Usable temperature readings strictly above 100.4 (unit ignored)."""
    temps = decode_body_temps(temps_topic)
    return temps.filter(~F.col("rejected") & (F.col("temperature") > F.lit(FEVER_ABOVE)))


def alerts_of(windows: DataFrame, fevers: DataFrame) -> DataFrame:
    """Closed high-rate windows paired with fevers within ±60 s of the last pulse."""
    high = windows.filter(F.col("closed") & (F.col("pulses") >= HIGH_BPM))
    paired = interval_join(
        high.select("key", "window_start", "pulses", "last_ts"),
        fevers.select(F.col("key").alias("t_key"), F.col("seq").alias("temp_seq"), "event_ts",
                      "timestamp", "temperature", "unit"),
        left_key="key", right_key="t_key", left_ts="last_ts", right_ts="event_ts",
        within_ms=JOIN_WITHIN_MS)
    return paired.select(
        "key", "window_start", "temp_seq", F.col("pulses").alias("heart_rate"),
        F.struct("timestamp", "temperature", "unit").alias("body_temp"))


def _pulses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, "pulse_records")


def _temps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, "body_temp_records")


# ----------------------------------------------------------------------------- queries

def pulse_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted window with its last pulse time and whether it has closed."""
    return windows_of(_pulses(spark, tables_dir))


def pulse_bpm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows as heart-rate text, as the heart-rate job emits them."""
    w = windows_of(_pulses(spark, tables_dir)).filter(F.col("closed"))
    return w.select("key", "window_start", "window_end", F.col("pulses").cast("string").alias("value"))


def open_pulse_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows still open at the end of the input."""
    w = windows_of(_pulses(spark, tables_dir)).filter(~F.col("closed"))
    return w.select("key", "window_start", "window_end", "pulses")


def late_pulses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulses excluded as late, with how far stream time had passed their window."""
    late = marked_pulses(_pulses(spark, tables_dir)).filter(F.col("late"))
    close_at = F.col("window_end") + F.expr(f"INTERVAL {GRACE_SECONDS} SECONDS")
    return late.select("seq", "key", "event_ts", "window_start", "stream_ts",
                       (F.unix_millis(F.col("stream_ts")) - F.unix_millis(close_at)).alias("lateness_ms"))


def high_pulse_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows with at least 100 pulses: the first input of the alert join."""
    w = windows_of(_pulses(spark, tables_dir))
    return (w.filter(F.col("closed") & (F.col("pulses") >= HIGH_BPM))
            .select("key", "window_start", F.col("pulses").alias("heart_rate"), "last_ts"))


def fever_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures strictly above 100.4: the second input of the alert join."""
    return fevers_of(_temps(spark, tables_dir)).select("seq", "key", "event_ts", "temperature", "unit")


def sirs_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job: high-rate windows paired with nearby fevers."""
    return alerts_of(windows_of(_pulses(spark, tables_dir)), fevers_of(_temps(spark, tables_dir)))


def current_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest emitted heart rate per patient."""
    closed = windows_of(_pulses(spark, tables_dir)).filter(F.col("closed"))
    latest = closed.groupBy("key").agg(F.max_by(F.struct("window_start", "pulses"), "window_start").alias("w"))
    return latest.select("key", F.col("w.window_start").alias("window_start"),
                         F.col("w.pulses").alias("bpm"))


def bpm_monitor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor line for every emitted heart rate."""
    rates = pulse_bpm(spark, tables_dir)
    line = F.concat(F.lit("BPM MONITOR -> patient: "), F.col("key"), F.lit(", bpm: "), F.col("value"))
    return rates.select("key", "window_start", line.alias("line"))


def sirs_monitor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor line for every alert."""
    alerts = sirs_alerts(spark, tables_dir)
    line = F.concat(F.lit("SIRS MONITOR -> patient: "), F.col("key"),
                    F.lit(", bpm: "), F.col("heart_rate").cast("string"),
                    F.lit(", temp: "), shortest_double_text(F.col("body_temp.temperature")))
    return alerts.select("key", "window_start", "temp_seq", line.alias("line"))


def daily_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per patient and day with the highest rate and temperature."""
    alerts = sirs_alerts(spark, tables_dir)
    return (alerts.groupBy("key", utc_date(F.col("window_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("window_start").alias("windows"),
                 F.max("heart_rate").alias("max_heart_rate"),
                 F.max("body_temp.temperature").alias("max_temperature")))


def alert_json(alerts: DataFrame) -> DataFrame:
    value = to_json_omit_nulls(F.struct("heart_rate", "body_temp"))
    return alerts.select("key", "window_start", "temp_seq", value.alias("value"))


def sirs_alert_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts as keyed JSON values in the alert topic's shape."""
    return alert_json(sirs_alerts(spark, tables_dir))
