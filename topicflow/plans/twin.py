"""Digital-twin job for wind turbines.

Reported states pass through a high-wind check that derives a shutdown command
(wind > 65 mph while power is ON → a DESIRED/OFF copy).  Reported states, the derived
commands and operator-desired states then update a per-device twin: a ``DESIRED``
event replaces the desired slot, a ``REPORTED`` event the reported slot, strictly in
arrival order (payload timestamps are never compared).

The twin after every event is a forward *last non-null* scan per device and slot
(``running_scan``, split by arrival hour so a hot device is not one task).  The
current twin is a partial aggregation (``max_by`` per slot).  Expiry compares the
reported timestamp with an explicit instant, so batch results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.functions.json import to_json_omit_nulls
from topicflow.functions.time import parse_instant, time_bucket, utc_date, whole_days_between
from topicflow.operators.keyed import Step, process_keyed
from topicflow.operators.scan import ScanAgg, running_scan
from topicflow.plans.decode import decode_turbine_states
from topicflow.sources.topics import read_topic

HIGH_WIND_MPH = 65.0
EXPIRY_DAYS = 7
DEFAULT_AS_OF = "2026-03-15T00:00:00Z"
SCAN_BUCKET_SECONDS = 3600
STATE_FIELDS = [f.name for f in schemas.TURBINE_STATE.fields]
# DuckDB statement of shutdowns_per_device_day over the raw topic, for tests.
SHUTDOWNS_PER_DEVICE_DAY_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, rec_key, payload FROM turbine_reported),
o AS (SELECT * FROM r WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)),
f AS (
  SELECT rec_key AS key,
         CASE WHEN json_type(payload, '$.timestamp') = 'VARCHAR' THEN json_extract_string(payload, '$.timestamp') END AS ts,
         json_extract_string(payload, '$.wind_speed_mph') AS wind_t,
         CASE WHEN json_type(payload, '$.power') = 'VARCHAR' THEN json_extract_string(payload, '$.power') END AS power
  FROM o),
w AS (
  SELECT key, ts, power,
         CASE WHEN regexp_full_match(wind_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
              THEN TRY_CAST(wind_t AS DOUBLE) END AS wind
  FROM f),
cmd AS (
  SELECT key, wind,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN TRY_CAST(substr(ts, 1, 10) AS DATE) END AS day,
         TRY_CAST(replace(replace(ts, 'T', ' '), 'Z', '') AS TIMESTAMP) AS t
  FROM w WHERE wind IS NOT NULL AND wind > 65 AND power = 'ON')
SELECT key, day, count(*) AS shutdowns, max(wind) AS max_wind
FROM cmd WHERE key IS NOT NULL AND day IS NOT NULL AND t IS NOT NULL
GROUP BY key, day
"""

# DuckDB statement of turbine_twin_updates: both slots as last non-null states per device.
TURBINE_TWIN_UPDATES_SQL = r"""
WITH raw AS (
  SELECT DISTINCT ON (seq) 'reported' AS source, 0 AS rank, seq, rec_ts, rec_key, payload FROM turbine_reported
  UNION ALL
  SELECT DISTINCT ON (seq) 'desired', 1, seq, rec_ts, rec_key, payload FROM turbine_desired),
p AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj FROM raw),
d AS (
  SELECT source, rank, seq, rec_ts, rec_key AS key,
         json_extract_string(payload, '$.timestamp') AS ts,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.wind_speed_mph'),
                                     '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
              THEN TRY_CAST(json_extract_string(payload, '$.wind_speed_mph') AS DOUBLE) END AS wind,
         CASE WHEN json_type(payload, '$.power') = 'VARCHAR' AND json_extract_string(payload, '$.power') IN ('ON', 'OFF')
              THEN json_extract_string(payload, '$.power') END AS power,
         CASE WHEN json_type(payload, '$.type') = 'VARCHAR'
                   AND json_extract_string(payload, '$.type') IN ('DESIRED', 'REPORTED')
              THEN json_extract_string(payload, '$.type') END AS type
  FROM p WHERE obj),
accepted AS (SELECT * FROM d WHERE source = 'desired' OR wind IS NOT NULL),
events AS (
  SELECT source, rank, seq, 0 AS sub_seq, rec_ts, key, ts, wind, power, type FROM accepted
  UNION ALL
  SELECT source, rank, seq, 1, rec_ts, key, ts, wind, 'OFF', 'DESIRED' FROM accepted
  WHERE source = 'reported' AND wind > 65 AND power = 'ON'),
s AS (
  SELECT *, struct_pack("timestamp" := ts, wind_speed_mph := wind, power := power, "type" := type) AS st
  FROM events WHERE type IS NOT NULL AND key IS NOT NULL)
SELECT source, seq, sub_seq, key,
       last_value(CASE WHEN type = 'DESIRED' THEN st END IGNORE NULLS) OVER w AS desired,
       last_value(CASE WHEN type = 'REPORTED' THEN st END IGNORE NULLS) OVER w AS reported
FROM s
WINDOW w AS (PARTITION BY key ORDER BY rec_ts, rank, seq, sub_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# DuckDB statement of high_wind_shutdowns: a DESIRED/OFF copy of each qualifying report.
HIGH_WIND_SHUTDOWNS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, rec_key, payload FROM turbine_reported),
o AS (SELECT * FROM r WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)),
f AS (
  SELECT seq, rec_key AS key, json_extract_string(payload, '$.timestamp') AS "timestamp",
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.wind_speed_mph'),
                                     '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
              THEN TRY_CAST(json_extract_string(payload, '$.wind_speed_mph') AS DOUBLE) END AS wind_speed_mph,
         CASE WHEN json_type(payload, '$.power') = 'VARCHAR' THEN json_extract_string(payload, '$.power') END AS power
  FROM o)
SELECT seq, key, "timestamp", wind_speed_mph, 'OFF' AS power, 'DESIRED' AS "type"
FROM f WHERE wind_speed_mph IS NOT NULL AND wind_speed_mph > 65 AND power = 'ON'
"""

# Reports sort before desired states that arrive at the same instant.
SOURCE_RANK = {"reported": 0, "desired": 1}


def _state(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in STATE_FIELDS])


def shutdown_condition() -> Column:
    return (F.col("wind_speed_mph") > F.lit(HIGH_WIND_MPH)) & (F.col("power") == F.lit("ON"))


def shutdown_commands(reported: DataFrame) -> DataFrame:
    """One DESIRED/OFF command per accepted report with high wind and power ON."""
    return (reported.filter(~F.col("rejected") & shutdown_condition())
            .withColumn("power", F.lit("OFF")).withColumn("type", F.lit("DESIRED")))


def twin_events(reported: DataFrame, desired: DataFrame) -> DataFrame:
    """Every accepted state event with its arrival-order columns.

    ``source, seq, sub_seq, source_rank, rec_ts, key, <state fields>, raw_type``; a
    report is followed by its shutdown copy (``sub_seq`` 1).
    """
    accepted = reported.unionByName(desired).filter(~F.col("rejected"))
    own = F.struct(F.lit(0).alias("sub_seq"), "power", "type", "raw_type")
    command = F.struct(F.lit(1).alias("sub_seq"), F.lit("OFF").alias("power"), F.lit("DESIRED").alias("type"),
                       F.lit("DESIRED").alias("raw_type"))
    with_command = (F.col("source") == "reported") & shutdown_condition()
    # one pass over the reports: each gives itself and, in high wind, its command
    exploded = accepted.withColumn("__event", F.explode(
        F.when(with_command, F.array(own, command)).otherwise(F.array(own))))
    events = exploded.select("source", "seq", "rec_ts", "key",
                             *[F.col(f"__event.{c}" if c in ("power", "type") else c) for c in STATE_FIELDS],
                             "__event.raw_type", "__event.sub_seq")
    rank = F.when(F.col("source") == "reported", F.lit(SOURCE_RANK["reported"])).otherwise(
        F.lit(SOURCE_RANK["desired"]))
    return events.withColumn("source_rank", rank)


def typed(events: DataFrame) -> Column:
    return F.col("type").isNotNull() & F.col("key").isNotNull()


ORDER = ["rec_ts", "source_rank", "seq", "sub_seq"]


def twin_updates(events: DataFrame) -> DataFrame:
    """The twin after every typed event, with the slot it replaced.

    Adds ``desired``, ``reported`` (slots after the event) and ``prev_reported``.
    """
    applied = events.filter(typed(events)).withColumn("__state", _state())
    scanned = running_scan(
        applied, group=["key"], order=ORDER,
        bucket=time_bucket(F.col("rec_ts"), SCAN_BUCKET_SECONDS),
        aggs=[ScanAgg("prev_desired", "last", F.when(F.col("type") == "DESIRED", F.col("__state"))),
              ScanAgg("prev_reported", "last", F.when(F.col("type") == "REPORTED", F.col("__state")))],
        include_current=False, materialize_input=True)
    return (scanned
            .withColumn("desired", F.when(F.col("type") == "DESIRED", F.col("__state"))
                        .otherwise(F.col("prev_desired")))
            .withColumn("reported", F.when(F.col("type") == "REPORTED", F.col("__state"))
                        .otherwise(F.col("prev_reported")))
            .drop("__state", "prev_desired"))


def current_twins(events: DataFrame, *more: Column) -> DataFrame:
    """Twin per device after all events: the last state of each slot (``max_by``), and
    ``more`` aggregates of the device's events."""
    applied = events.filter(typed(events))
    order_key = F.struct(*[F.col(c) for c in ORDER])
    state = _state()
    return applied.groupBy("key").agg(
        F.max_by(state, F.when(F.col("type") == "DESIRED", order_key)).alias("desired"),
        F.max_by(state, F.when(F.col("type") == "REPORTED", order_key)).alias("reported"), *more)


def with_age(twins: DataFrame, as_of: str) -> DataFrame:
    """``age_days``: whole days from the reported timestamp to ``as_of`` (null if unparseable)."""
    t = parse_instant(F.col("reported.timestamp"))
    return twins.withColumn("age_days", whole_days_between(t, parse_instant(F.lit(as_of))))


def expired(twins: DataFrame) -> Column:
    return F.coalesce(F.col("age_days") >= EXPIRY_DAYS, F.lit(False))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    reported = decode_turbine_states(read_topic(spark, tables_dir, "turbine_reported"), "reported")
    desired = decode_turbine_states(read_topic(spark, tables_dir, "turbine_desired"), "desired")
    return twin_events(reported, desired)


def _as_of_text(as_of: str | dt.datetime) -> str:
    if isinstance(as_of, dt.datetime):
        return as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    return as_of


# ----------------------------------------------------------------------------- queries

def high_wind_shutdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shutdown commands derived from high-wind reports with power ON."""
    reported = decode_turbine_states(read_topic(spark, tables_dir, "turbine_reported"), "reported")
    return shutdown_commands(reported).select("seq", "key", *STATE_FIELDS)


def turbine_twin_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full twin after every typed state event."""
    return twin_updates(_events(spark, tables_dir)).select(
        "source", "seq", "sub_seq", "key", "desired", "reported")


def turbine_twin_current(spark: SparkSession, tables_dir: str,
                         as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current twin per device, without those expired at ``as_of``."""
    twins = with_age(current_twins(_events(spark, tables_dir)), _as_of_text(as_of))
    return twins.filter(~expired(twins)).select("key", "desired", "reported")


def twin_expiry(spark: SparkSession, tables_dir: str,
                as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Devices whose twin is deleted at ``as_of``: reported state a week old or more."""
    twins = with_age(current_twins(_events(spark, tables_dir)), _as_of_text(as_of))
    return twins.filter(expired(twins)).select(
        "key", F.col("reported.timestamp").alias("reported_timestamp"), "age_days")


def pending_power_commands(spark: SparkSession, tables_dir: str,
                           as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Devices whose desired power differs from the last reported power."""
    twins = turbine_twin_current(spark, tables_dir, as_of)
    differs = (F.col("desired.power").isNotNull() & F.col("reported.power").isNotNull()
               & (F.col("desired.power") != F.col("reported.power")))
    return twins.filter(differs).select(
        "key", F.col("desired.power").alias("desired_power"), F.col("reported.power").alias("reported_power"),
        F.col("desired.timestamp").alias("desired_timestamp"),
        F.col("reported.timestamp").alias("reported_timestamp"))


def out_of_order_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported states that replaced a newer one."""
    updates = twin_updates(_events(spark, tables_dir)).filter(F.col("type") == "REPORTED")
    new_t = parse_instant(F.col("timestamp"))
    old_t = parse_instant(F.col("prev_reported.timestamp"))
    return (updates.filter(new_t.isNotNull() & old_t.isNotNull() & (new_t < old_t))
            .select("source", "seq", "sub_seq", "key", F.col("timestamp").alias("new_timestamp"),
                    F.col("prev_reported.timestamp").alias("replaced_timestamp")))


def shutdowns_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived shutdown commands per device and UTC day."""
    cmds = high_wind_shutdowns(spark, tables_dir)
    t = parse_instant(F.col("timestamp"))
    return (cmds.filter(F.col("key").isNotNull() & t.isNotNull())
            .groupBy("key", utc_date(t).alias("day"))
            .agg(F.count(F.lit(1)).alias("shutdowns"), F.max("wind_speed_mph").alias("max_wind")))


# Rank accuracy of the quantile sketch: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10_000


def wind_speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of reported wind per device and day."""
    reported = decode_turbine_states(read_topic(spark, tables_dir, "turbine_reported"), "reported")
    t = parse_instant(F.col("timestamp"))
    usable = reported.filter(~F.col("rejected") & F.col("key").isNotNull() & t.isNotNull())
    q = F.percentile_approx("wind_speed_mph", [0.5, 0.95], QUANTILE_ACCURACY)
    return (usable.groupBy("key", utc_date(t).alias("day"))
            .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
            .select("key", "day", "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def twin_json(updates: DataFrame) -> DataFrame:
    value = to_json_omit_nulls(F.struct("desired", "reported"))
    return updates.select("source", "seq", "sub_seq", "key", value.alias("value"))


def twin_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every twin update as a keyed JSON value."""
    return twin_json(turbine_twin_updates(spark, tables_dir))


def untyped_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State events the twin skips: no allowed type, or no key."""
    events = _events(spark, tables_dir)
    return events.filter(~typed(events)).select("source", "seq", "sub_seq", "key", "raw_type")


RUN_SCHEMA = "key string, start_seq long, end_seq long, reports long, max_wind double"


def follow_run(run: dict | None, report: dict) -> tuple[dict | None, list[dict]]:
    """Step of a device's run: from its first 'ON' to the next 'OFF'."""
    if report["power"] == "ON":
        run = run or {"key": report["key"], "start_seq": report["seq"], "reports": 0, "max_wind": report["wind_speed_mph"]}
        return run | {"reports": run["reports"] + 1, "max_wind": max(run["max_wind"], report["wind_speed_mph"])}, []
    if report["power"] == "OFF" and run:
        return None, [run | {"end_seq": report["seq"]}]
    return run, []


def turbine_runs(spark: SparkSession, tables_dir: str, step: Step = follow_run, schema: str = RUN_SCHEMA) -> DataFrame:
    """What a stateful function makes of each device's reports in arrival order; by default
    its runs, with their number of reports and highest wind."""
    reported = decode_turbine_states(read_topic(spark, tables_dir, "turbine_reported"), "reported")
    usable = reported.filter(~F.col("rejected") & F.col("key").isNotNull())
    return process_keyed(usable, "key", ["rec_ts", "seq"], step, schema)
