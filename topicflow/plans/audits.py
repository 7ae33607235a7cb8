"""Audits: what the jobs did, held against what the complete data says.

* alerts that were missed or would not have been sent had all pulses come in time, and how
  many alerts other settings would have given;
* readings that came too late for the alert join;
* power commands and whether devices carried them out, and the twin of a device as it stood
  at an earlier time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.checkpoints import materialize
from topicflow.functions.time import time_bucket
from topicflow.operators.joins import interval_join
from topicflow.operators.scan import ScanAgg, running_scan
from topicflow.plans import twin, vitals
from topicflow.plans.decode import decode_body_temps, decode_turbine_states
from topicflow.sources.topics import read_topic


# ----------------------------------------------------------------------------- alerts

def _close_at() -> Column:
    """When a window closes: its end plus the grace period."""
    return F.col("window_end") + F.expr(f"INTERVAL {vitals.GRACE_SECONDS} SECONDS")


def counted_twice(marked: DataFrame) -> DataFrame:
    """Per patient and window, the rate and last pulse as the job counted them (``sent_*``,
    ``closed``) and over all pulses, late ones included (``full_*``)."""
    on_time = ~F.col("late")
    reached_end = F.coalesce(F.col("partition_end_ts") >= _close_at(), F.lit(False))
    return marked.groupBy("key", "window_start", "window_end").agg(
        F.max("topic_part").alias("topic_part"), F.max(on_time & reached_end).alias("closed"),
        F.count_if(on_time).alias("sent_rate"), F.max(F.when(on_time, F.col("event_ts"))).alias("sent_last"),
        F.count(F.lit(1)).alias("full_rate"), F.max("event_ts").alias("full_last"))


def _readings(temps: DataFrame) -> DataFrame:
    return temps.select(F.col("key").alias("t_key"), F.col("seq").alias("temp_seq"), "event_ts", "temperature")


def alert_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert that was sent or was due: 'sent' if both, 'missed' if late pulses kept it
    from being sent, 'withdrawn' if they would have."""
    windows = counted_twice(vitals.marked_pulses(read_topic(spark, tables_dir, "pulse_records")))
    side = lambda name, last: F.struct(F.lit(name).alias("side"), F.col(last).alias("last_ts"))
    sides = F.array_compact(F.array(
        F.when(F.col("closed") & (F.col("sent_rate") >= vitals.HIGH_BPM), side("sent", "sent_last")),
        F.when(F.col("full_rate") >= vitals.HIGH_BPM, side("due", "full_last"))))
    high = windows.withColumn("by", F.explode(sides)).select(
        "key", "window_start", "sent_rate", "full_rate", "by.side", "by.last_ts")
    pairs = interval_join(high, _readings(vitals.fevers_of(read_topic(spark, tables_dir, "body_temp_records"))),
                          left_key="key", right_key="t_key", left_ts="last_ts", right_ts="event_ts",
                          within_ms=vitals.JOIN_WITHIN_MS)
    alerts = pairs.groupBy("key", "window_start", "temp_seq").agg(
        F.bool_or(F.col("side") == "sent").alias("sent"), F.bool_or(F.col("side") == "due").alias("due"),
        F.max("sent_rate").alias("sent_rate"), F.max("full_rate").alias("full_rate"))
    status = F.when(~F.col("sent"), F.lit("missed")).when(~F.col("due"), F.lit("withdrawn")).otherwise(F.lit("sent"))
    return alerts.select("key", "window_start", "temp_seq", status.alias("status"),
                         F.when(F.col("sent"), F.col("sent_rate")).alias("sent_rate"), "full_rate")


def alert_settings_report(spark: SparkSession, tables_dir: str, pulse_limits: Sequence[int] = (90, 100, 110),
                          fever_limits: Sequence[float] = (99.5, 100.4, 101.5),
                          ranges_s: Sequence[int] = (30, 60, 120)) -> DataFrame:
    """Alerts and patients that each combination of settings would have given.

    Windows and readings are paired once, under the widest settings; each pair then counts
    for the combinations that it meets. No list may be empty.
    """
    windows = vitals.windows_of(read_topic(spark, tables_dir, "pulse_records"))
    temps = decode_body_temps(read_topic(spark, tables_dir, "body_temp_records"))
    pairs = interval_join(
        windows.filter(F.col("closed") & (F.col("pulses") >= min(pulse_limits))).select("key", "pulses", "last_ts"),
        _readings(temps.filter(~F.col("rejected") & (F.col("temperature") > float(min(fever_limits))))),
        left_key="key", right_key="t_key", left_ts="last_ts", right_ts="event_ts", within_ms=1000 * max(ranges_s))

    names = ["pulse_limit", "fever_limit", "range_s"]
    chosen = [(int(p), float(f), int(r)) for p, f, r in product(*map(dict.fromkeys, (pulse_limits, fever_limits, ranges_s)))]
    settings = spark.createDataFrame(chosen, "pulse_limit long, fever_limit double, range_s long")
    apart = F.abs(F.unix_millis("event_ts") - F.unix_millis("last_ts"))
    combinations = F.array(*[F.struct(F.lit(p).cast("long").alias(names[0]), F.lit(f).alias(names[1]),
                                      F.lit(r).cast("long").alias(names[2])) for p, f, r in chosen])
    met = F.filter(combinations, lambda s: (F.col("pulses") >= s["pulse_limit"]) & (F.col("temperature") > s["fever_limit"])
                   & (apart <= s["range_s"] * 1000))
    per_patient = (pairs.select("key", F.explode(met).alias("s")).groupBy("key", *[f"s.{n}" for n in names])
                   .agg(F.count(F.lit(1)).alias("alerts")))
    totals = per_patient.groupBy(*names).agg(F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("patients"))
    return settings.join(totals, names, "left").select(
        *names, F.coalesce("alerts", F.lit(0)).alias("alerts"), F.coalesce("patients", F.lit(0)).alias("patients"))


def late_body_temps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after the alert join had passed their time, and by how much.

    The join's time is the highest one that fevers and released high-rate windows of the
    topic partition have brought it so far. A window is released by the first pulse that
    reaches its end plus grace: the earliest arrival among all pulses from that time on.
    """
    marked = materialize(vitals.marked_pulses(read_topic(spark, tables_dir, "pulse_records")).select(
        "key", "topic_part", "rec_ts", "event_ts", "window_start", "window_end", "partition_end_ts", "late"))
    high = counted_twice(marked).filter(F.col("closed") & (F.col("sent_rate") >= vitals.HIGH_BPM))
    ends = high.select("topic_part", _close_at().alias("at"), F.lit(0).alias("side"),
                       F.lit(None).cast("timestamp").alias("rec_ts"), F.col("sent_last").alias("join_time"))
    pulses = marked.select("topic_part", F.col("event_ts").alias("at"), F.lit(1).alias("side"), "rec_ts",
                           F.lit(None).cast("timestamp").alias("join_time"))
    released = running_scan(ends.unionByName(pulses), group=["topic_part"], order=["at", "side"],
                            bucket=time_bucket(F.col("at"), vitals.WINDOW_SECONDS),
                            aggs=[ScanAgg("released", "min", F.col("rec_ts"))], backward=True).filter("side = 0")

    temps = decode_body_temps(read_topic(spark, tables_dir, "body_temp_records")).filter(~F.col("rejected"))
    fever = F.col("temperature") > F.lit(vitals.FEVER_ABOVE)
    readings = temps.select("topic_part", "rec_ts", F.lit(1).alias("side"), "seq", "key", "event_ts", fever.alias("fever"),
                            F.when(fever, F.col("event_ts")).alias("join_time"))
    moves = released.select("topic_part", F.col("released").alias("rec_ts"), F.lit(0).alias("side"), "join_time")
    timed = running_scan(readings.unionByName(moves, allowMissingColumns=True), group=["topic_part"],
                         order=["rec_ts", "side", "seq"], bucket=time_bucket(F.col("rec_ts"), 3600),
                         aggs=[ScanAgg("join_ts", "max", F.col("join_time"))])
    allowed = vitals.JOIN_WITHIN_MS + 1000 * vitals.GRACE_SECONDS
    lateness = F.unix_millis("join_ts") - F.unix_millis("event_ts") - allowed
    return (timed.filter("side = 1").withColumn("lateness_ms", lateness).filter("lateness_ms > 0")
            .select("seq", "key", "event_ts", "join_ts", "lateness_ms", "fever"))


# ----------------------------------------------------------------------------- twins

def _applied_events(*topics: DataFrame) -> DataFrame:
    """The events that change twins, from the topics of reported and desired states."""
    events = twin.twin_events(*map(decode_turbine_states, topics, ("reported", "desired")))
    return events.filter(twin.typed(events))


def command_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every power command with its outcome: 'done' if the device reported the commanded
    power before the next command came, else 'replaced' or 'open'."""
    events = _applied_events(*(read_topic(spark, tables_dir, n) for n in ("turbine_reported", "turbine_desired")))
    order = F.struct(*twin.ORDER)
    command, power = F.col("type") == "DESIRED", F.col("power")
    followed = running_scan(
        events, group=["key"], order=twin.ORDER, bucket=time_bucket(F.col("rec_ts"), twin.SCAN_BUCKET_SECONDS),
        aggs=[ScanAgg("next_command", "last", F.when(command, order)),
              ScanAgg("next_on", "last", F.when(~command & (power == "ON"), order)),
              ScanAgg("next_off", "last", F.when(~command & (power == "OFF"), order))],
        backward=True, materialize_input=True)
    report = F.when(power == "ON", F.col("next_on")).otherwise(F.col("next_off"))
    done = report.isNotNull() & (F.col("next_command").isNull() | (report < F.col("next_command")))
    outcome = F.when(done, F.lit("done")).when(F.col("next_command").isNotNull(), F.lit("replaced")).otherwise(F.lit("open"))
    return followed.filter(command & power.isNotNull()).select(
        "source", "seq", "sub_seq", "key", "power", F.col("rec_ts").alias("sent_ts"), outcome.alias("outcome"),
        F.when(done, report["rec_ts"]).alias("done_ts"))


def twin_state_at(spark: SparkSession, tables_dir: str, keys: Sequence[str] | None = None,
                  at: str | dt.datetime = "2026-03-08T00:00:00Z") -> DataFrame:
    """The twins of the given devices (default: all) after all events that had arrived by
    ``at``, with the last of these events."""
    arrived = F.col("rec_ts") <= F.lit(at).cast("timestamp")
    if keys is not None:
        arrived = arrived & F.col("rec_key").isin(list(keys))
    events = _applied_events(*(read_topic(spark, tables_dir, n).filter(arrived) for n in ("turbine_reported", "turbine_desired")))
    last = F.max_by(F.struct("source", "seq", "sub_seq", F.col("rec_ts").alias("changed_ts")), F.struct(*twin.ORDER))
    return twin.current_twins(events, last.alias("last")).select("key", "last.*", "desired", "reported")
