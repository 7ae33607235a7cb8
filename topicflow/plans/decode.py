"""Decoding jobs: typed rows plus a reject reason for every topic.

Every decoder keeps one row per record (re-delivered copies removed), reads the
payload against a declared schema and says why a record cannot be used, so that
the jobs downstream can quarantine instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.functions.json import (
    PARSED_COL,
    decode_parsed,
    is_object,
    parsed_text,
    with_parsed_payload,
)
from topicflow.functions.time import parse_instant, time_bucket
from topicflow.operators.changelog import changelog_snapshot, version_history
from topicflow.operators.scan import ScanAgg, running_scan
from topicflow.sources.topics import distinct_records, read_keyed_lines, read_topic

# Arrival-time bucket of the event-time scans; a hot topic partition is split into
# one task per bucket.
SCAN_BUCKET_SECONDS = 60


# DuckDB statement of score_decode over the raw topic, for tests.
SCORE_DECODE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, rec_ts, payload FROM score_records),
p AS (
  SELECT seq, rec_ts, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj, payload
  FROM r),
t AS (
  SELECT seq, rec_ts, obj,
         CASE WHEN obj THEN json_extract_string(payload, '$.score') END AS score_t,
         CASE WHEN obj THEN json_extract_string(payload, '$.product_id') END AS product_t,
         CASE WHEN obj THEN json_extract_string(payload, '$.player_id') END AS player_t
  FROM p),
v AS (
  SELECT seq, rec_ts, obj,
         CASE WHEN regexp_full_match(score_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
              THEN TRY_CAST(score_t AS DOUBLE) END AS score,
         CASE WHEN regexp_full_match(product_t, '-?[0-9]+') THEN TRY_CAST(product_t AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(player_t, '-?[0-9]+') THEN TRY_CAST(player_t AS BIGINT) END AS player_id
  FROM t)
SELECT seq, rec_ts, score, product_id, player_id,
       CASE WHEN NOT obj THEN 'malformed'
            WHEN score IS NULL OR product_id IS NULL OR player_id IS NULL THEN 'missing_field' END AS reject_reason
FROM v
"""

# DuckDB statement of player_table: last usable record per key, tombstones removed.
PLAYER_TABLE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, rec_ts, rec_key, payload FROM player_records),
u AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj FROM r
  WHERE rec_key IS NOT NULL),
k AS (SELECT * FROM u WHERE payload IS NULL OR obj),
last AS (SELECT DISTINCT ON (rec_key) * FROM k ORDER BY rec_key, rec_ts DESC, seq DESC)
SELECT rec_key AS key,
       CASE WHEN regexp_full_match(json_extract_string(payload, '$.id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(payload, '$.name') = 'VARCHAR' THEN json_extract_string(payload, '$.name') END AS name
FROM last WHERE payload IS NOT NULL
"""

# DuckDB statement of product_catalog: split at the first '|', latest line per key.
PRODUCT_CATALOG_SQL = r"""
WITH s AS (
  SELECT seq, line, strpos(line, '|') AS pos FROM product_lines),
kv AS (
  SELECT seq, substr(line, 1, pos - 1) AS key, substr(line, pos + 1) AS value FROM s WHERE pos > 0),
ok AS (SELECT * FROM kv WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)),
last AS (SELECT DISTINCT ON (key) * FROM ok ORDER BY key, seq DESC)
SELECT key,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name
FROM last
"""


# DuckDB statement of pulse_decode: running maximum of earlier event times per partition.
PULSE_DECODE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, topic_part, rec_ts, rec_key, payload FROM pulse_records),
p AS (
  SELECT seq, topic_part, rec_ts, rec_key,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj, payload
  FROM r),
t AS (
  SELECT *, CASE WHEN obj THEN json_extract_string(payload, '$.timestamp') END AS ts_text FROM p),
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
  FROM o)
SELECT seq, topic_part, rec_key AS key,
       CASE WHEN NOT obj THEN NULL WHEN ts_text IS NOT NULL THEN own ELSE before END AS event_ts,
       coalesce(obj AND ts_text IS NULL AND before IS NOT NULL, false) AS fallback,
       (CASE WHEN NOT obj THEN NULL WHEN ts_text IS NOT NULL THEN own ELSE before END) IS NULL AS rejected
FROM w
"""

# DuckDB statement of the usable player changelog records (key, order, version).
PLAYER_CHANGELOG_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, rec_ts, rec_key, payload FROM player_records),
u AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj
  FROM r WHERE rec_key IS NOT NULL)
SELECT seq, rec_ts, rec_key AS key, payload IS NULL AS tombstone,
       CASE WHEN obj AND regexp_full_match(json_extract_string(payload, '$.id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) END AS id,
       CASE WHEN obj AND json_type(payload, '$.name') = 'VARCHAR'
            THEN json_extract_string(payload, '$.name') END AS name
FROM u WHERE payload IS NULL OR obj
"""


# DuckDB statement of player_history: each version ends at the key's next record.
PLAYER_HISTORY_SQL = f"""
WITH c AS ({PLAYER_CHANGELOG_SQL}),
l AS (SELECT *, lead(rec_ts) OVER (PARTITION BY key ORDER BY rec_ts, seq) AS valid_to FROM c)
SELECT key, seq AS version_seq, id, name, rec_ts AS valid_from, valid_to
FROM l WHERE NOT tombstone
"""


# --------------------------------------------------------------------------- tweets

def decode_tweets(topic: DataFrame, drop_copies: bool = True) -> DataFrame:
    """``seq, rec_ts``, the five tweet fields and ``reject_reason``.

    ``malformed``: the payload is not a JSON object; ``bad_type``: a field holds a value
    of the wrong JSON type (numbers as strings of digits are fine). Rejected rows keep
    null fields. ``Source``, ``User`` and unknown fields are dropped; text is exact.
    With ``drop_copies`` off, re-delivered copies stay (for callers that remove them
    from their smaller output instead of shuffling every tweet).
    """
    recs = with_parsed_payload(topic, schemas.TWEET_WIRE)
    if drop_copies:
        recs = distinct_records(recs)
    d = decode_parsed(schemas.TWEET)
    reason = (F.when(~d.is_object, F.lit("malformed"))
              .when(d.any_bad_type, F.lit("bad_type")))
    out = recs.select("seq", "rec_ts", "payload", PARSED_COL, reason.alias("reject_reason"),
                      *[v.alias(k) for k, v in d.fields.items()])
    return out.select("seq", "rec_ts",
                      *[F.when(F.col("reject_reason").isNull(), F.col(f.name)).alias(f.name)
                        for f in schemas.TWEET.fields],
                      "reject_reason", "payload", PARSED_COL)


def tweet_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tweets with reject reasons (rejected rows included)."""
    return decode_tweets(read_topic(spark, tables_dir, "tweet_records")).drop("payload", PARSED_COL)


# --------------------------------------------------------------------------- scores

def decode_scores(topic: DataFrame) -> DataFrame:
    """``seq, rec_ts, score, product_id, player_id, reject_reason`` (and ``payload``).

    ``malformed``: not a JSON object; ``missing_field``: any of the three is null or
    unreadable. Negative scores are kept.
    """
    recs = distinct_records(with_parsed_payload(topic, schemas.SCORE_EVENT))
    d = decode_parsed(schemas.SCORE_EVENT)
    f = d.fields
    reason = (F.when(~d.is_object, F.lit("malformed"))
              .when(f["score"].isNull() | f["product_id"].isNull() | f["player_id"].isNull(),
                    F.lit("missing_field")))
    return recs.select("seq", "rec_ts", f["score"].alias("score"), f["product_id"].alias("product_id"),
                       f["player_id"].alias("player_id"), reason.alias("reject_reason"), "payload")


def score_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed score events with reject reasons (rejected rows included)."""
    return decode_scores(read_topic(spark, tables_dir, "score_records")).drop("payload")


# --------------------------------------------------------------------------- players

def player_changelog(topic: DataFrame) -> DataFrame:
    """Usable player changelog records: ``seq, rec_ts, key, tombstone, id, name``.

    Records without a key, or whose non-null payload is not a JSON object, neither set
    nor delete a key and are left out.
    """
    recs = distinct_records(with_parsed_payload(topic, schemas.NAMED_ENTITY))
    d = decode_parsed(schemas.NAMED_ENTITY)
    usable = F.col("rec_key").isNotNull() & (F.col("payload").isNull() | d.is_object)
    return (recs.filter(usable)
            .select("seq", "rec_ts", F.col("rec_key").alias("key"),
                    F.col("payload").isNull().alias("tombstone"),
                    d.fields["id"].alias("id"), d.fields["name"].alias("name")))


def player_snapshot(topic: DataFrame) -> DataFrame:
    """Latest live player per key: ``key, id, name``."""
    return changelog_snapshot(player_changelog(topic), "key", ["rec_ts", "seq"],
                              ["id", "name"], F.col("tombstone"))


def player_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of the player changelog; deleted keys are absent."""
    return player_snapshot(read_topic(spark, tables_dir, "player_records"))


def player_versions(topic: DataFrame) -> DataFrame:
    """``key, version_seq, id, name, valid_from, valid_to`` for every player version."""
    hist = version_history(player_changelog(topic), key="key", ts="rec_ts", seq="seq",
                           tombstone=F.col("tombstone"))
    return hist.select("key", F.col("seq").alias("version_seq"), "id", "name", "valid_from", "valid_to")


def player_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned player history with validity intervals."""
    return player_versions(read_topic(spark, tables_dir, "player_records"))


# --------------------------------------------------------------------------- games

def catalog_lines(lines: DataFrame) -> DataFrame:
    """Split keyed lines with ``ignored`` (no separator, or value not a JSON object)."""
    lines = with_parsed_payload(lines, schemas.NAMED_ENTITY)
    d = decode_parsed(schemas.NAMED_ENTITY)
    ignored = F.col("rec_key").isNull() | ~d.is_object
    return lines.select("seq", "rec_ts", "line", F.col("rec_key").alias("key"),
                        ignored.alias("ignored"), d.fields["id"].alias("id"),
                        d.fields["name"].alias("name"))


def catalog_snapshot(lines: DataFrame) -> DataFrame:
    """Latest game per key (largest line number): ``key, id, name``."""
    usable = catalog_lines(lines).filter(~F.col("ignored"))
    return (usable.groupBy("key")
            .agg(F.max_by(F.struct("id", "name"), F.col("seq")).alias("g"))
            .select("key", "g.id", "g.name"))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game catalog, one row per key."""
    return catalog_snapshot(read_keyed_lines(spark, tables_dir, "product_lines"))


def catalog_ignored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the game file that the catalog ignores (no separator, or a value that is
    not a JSON object), so that operators see what was skipped."""
    return (catalog_lines(read_keyed_lines(spark, tables_dir, "product_lines"))
            .filter(F.col("ignored")).select("seq", "line"))


# --------------------------------------------------------------------------- event time

def with_event_time(recs: DataFrame, ts_text: str, parsed_ok: str,
                    drop_copies: bool = False, seed: DataFrame | None = None) -> DataFrame:
    """Event time from the payload with the partition-time fallback.

    ``ts_text`` holds the payload timestamp text (null when absent) and ``parsed_ok``
    says whether the payload was usable. A present timestamp must be an ISO-8601 UTC
    instant; a missing one takes the highest event time of earlier records of the same
    topic partition in arrival order (``fallback``).

    ``seed`` (``topic_part, event_ts``) gives each partition's highest event time from
    before these records, as a stream carries it from one micro-batch to the next.
    """
    parsed = parse_instant(F.col(ts_text))
    own = F.when(F.col(parsed_ok), parsed)
    rows = recs.withColumn("__own_ts", own).withColumn("__seed", F.lit(False))
    if seed is not None:
        seeds = seed.select(
            F.lit(-1).cast("bigint").alias("seq"), F.col("topic_part").cast("int").alias("topic_part"),
            F.timestamp_micros(F.lit(-62135596800000000)).alias("rec_ts"),
            F.col("event_ts").alias("__own_ts"), F.lit(True).alias("__seed"))
        rows = rows.unionByName(seeds, allowMissingColumns=True)
    scanned = running_scan(
        rows, group=["topic_part"], order=["rec_ts", "seq"],
        bucket=time_bucket(F.col("rec_ts"), SCAN_BUCKET_SECONDS),
        aggs=[ScanAgg("__partition_ts", "max", F.col("__own_ts"))],
        drop_copies_of="seq" if drop_copies else None)
    missing = F.col(parsed_ok) & F.col(ts_text).isNull()
    fallback = missing & F.col("__partition_ts").isNotNull()
    event_ts = F.when(fallback, F.col("__partition_ts")).otherwise(F.col("__own_ts"))
    return (scanned.filter(~F.col("__seed"))
            .withColumn("fallback", F.coalesce(fallback, F.lit(False)))
            .withColumn("event_ts", event_ts)
            .drop("__own_ts", "__partition_ts", "__seed"))


def _payload_timestamp_text(schema) -> F.Column:
    """Timestamp text of a parsed payload (null when absent, JSON null or not an object)."""
    return F.when(is_object(F.col("payload"), F.col(PARSED_COL)), parsed_text("timestamp"))


def decode_pulses(topic: DataFrame, seed: DataFrame | None = None, drop_copies: bool = True) -> DataFrame:
    """``seq, topic_part, rec_ts, key, event_ts, fallback, rejected`` per pulse record.

    Copies are dropped inside the event-time scan, so the topic is shuffled once; without
    ``drop_copies`` they stay, decoded alike.
    ``seed`` carries partition time in from earlier records (see ``with_event_time``).
    """
    obj = is_object(F.col("payload"), F.col(PARSED_COL))
    base = with_parsed_payload(topic, schemas.PULSE).select(
        "seq", "topic_part", "rec_ts", F.col("rec_key").alias("key"),
        obj.alias("__ok"), _payload_timestamp_text(schemas.PULSE).alias("__ts_text"))
    timed = with_event_time(base, "__ts_text", "__ok", drop_copies=drop_copies, seed=seed)
    return timed.select("seq", "topic_part", "rec_ts", "key", "event_ts", "fallback",
                        F.col("event_ts").isNull().alias("rejected"))


def decode_pulses_strict(topic: DataFrame) -> DataFrame:
    """Pulse decoding for streams: a record without a payload timestamp is rejected
    instead of taking an earlier record's time (no cross-record state).

    Same columns as ``decode_pulses``; ``fallback`` is always false. Copies are not
    removed here.
    """
    event_ts = parse_instant(_payload_timestamp_text(schemas.PULSE))
    return with_parsed_payload(topic, schemas.PULSE).select(
        "seq", "topic_part", "rec_ts", F.col("rec_key").alias("key"),
        event_ts.alias("event_ts"), F.lit(False).alias("fallback"),
        event_ts.isNull().alias("rejected"))


def decode_body_temps_strict(topic: DataFrame) -> DataFrame:
    """Temperature decoding for streams: no timestamp means rejected (no fallback)."""
    d = decode_parsed(schemas.BODY_TEMP)
    event_ts = parse_instant(_payload_timestamp_text(schemas.BODY_TEMP))
    rejected = event_ts.isNull() | F.col("rec_key").isNull() | d.fields["temperature"].isNull()
    return with_parsed_payload(topic, schemas.BODY_TEMP).select(
        "seq", "topic_part", "rec_ts", F.col("rec_key").alias("key"),
        d.fields["timestamp"].alias("timestamp"), F.when(~rejected, event_ts).alias("event_ts"),
        d.fields["temperature"].alias("temperature"), d.fields["unit"].alias("unit"),
        rejected.alias("rejected"))


def pulse_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded pulses with event time and the partition-time fallback."""
    return decode_pulses(read_topic(spark, tables_dir, "pulse_records")).drop("rec_ts")


def decode_body_temps(topic: DataFrame, seed: DataFrame | None = None, drop_copies: bool = True) -> DataFrame:
    """``seq, topic_part, rec_ts, key, timestamp, event_ts, temperature, unit, rejected``.

    Rejected: not a JSON object, an unparseable timestamp (or none and no earlier event
    time), a null key or a null temperature. The unit is kept as sent, never converted.
    """
    d = decode_parsed(schemas.BODY_TEMP)
    ts_text = _payload_timestamp_text(schemas.BODY_TEMP)
    base = with_parsed_payload(topic, schemas.BODY_TEMP).select(
        "seq", "topic_part", "rec_ts", F.col("rec_key").alias("key"),
        d.is_object.alias("__ok"), ts_text.alias("__ts_text"),
        d.fields["timestamp"].alias("timestamp"), d.fields["temperature"].alias("temperature"),
        d.fields["unit"].alias("unit"))
    timed = with_event_time(base, "__ts_text", "__ok", drop_copies=drop_copies, seed=seed)
    rejected = (F.col("event_ts").isNull() | F.col("key").isNull() | F.col("temperature").isNull())
    return timed.select("seq", "topic_part", "rec_ts", "key", "timestamp",
                        F.when(~rejected, F.col("event_ts")).alias("event_ts"),
                        "temperature", "unit", rejected.alias("rejected"))


def body_temp_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded temperature readings with event time and the reject flag."""
    return (decode_body_temps(read_topic(spark, tables_dir, "body_temp_records"))
            .select("seq", "key", "timestamp", "event_ts", "temperature", "unit", "rejected"))


# --------------------------------------------------------------------------- turbines

def decode_turbine_states(topic: DataFrame, source: str) -> DataFrame:
    """``source, seq, rec_ts, key, timestamp, wind_speed_mph, power, type, rejected, raw_type``.

    ``power`` keeps exactly ``ON``/``OFF`` and ``type`` exactly ``DESIRED``/``REPORTED``;
    other text becomes null. Rejected: not a JSON object, or a report without a wind
    speed. Rejected rows keep null fields.
    """
    recs = distinct_records(with_parsed_payload(topic, schemas.TURBINE_STATE))
    d = decode_parsed(schemas.TURBINE_STATE)
    f = d.fields
    power = F.when(f["power"].isin(*schemas.POWER_VALUES), f["power"])
    typ = F.when(f["type"].isin(*schemas.STATE_TYPES), f["type"])
    rejected = ~d.is_object
    if source == "reported":
        rejected = rejected | f["wind_speed_mph"].isNull()
    cols = {"timestamp": f["timestamp"], "wind_speed_mph": f["wind_speed_mph"], "power": power, "type": typ,
            "raw_type": f["type"]}
    return recs.select(
        F.lit(source).alias("source"), "seq", "rec_ts", F.col("rec_key").alias("key"),
        *[F.when(~rejected, c).alias(n) for n, c in cols.items()],
        rejected.alias("rejected"))


def turbine_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    reported = decode_turbine_states(read_topic(spark, tables_dir, "turbine_reported"), "reported")
    desired = decode_turbine_states(read_topic(spark, tables_dir, "turbine_desired"), "desired")
    return reported.unionByName(desired)


def turbine_state_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded reported and desired turbine states."""
    return turbine_states(spark, tables_dir).select(
        "source", "seq", "key", "timestamp", "wind_speed_mph", "power", "type", "rejected")


# --------------------------------------------------------------------------- quality

def topic_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pulse topic with re-delivered copies removed (retries stay)."""
    return distinct_records(read_topic(spark, tables_dir, "pulse_records")).select(
        "seq", "topic_part", "rec_ts", "rec_key", "payload")


def quality_counts(flagged: DataFrame, name: str) -> DataFrame:
    """Rows, records, copies, rejects and null keys of one topic in a single pass.

    ``flagged`` holds every delivered row with ``seq``, ``rec_key`` and a per-record
    ``rejected`` flag (copies share it). Rows are first combined per ``seq`` (a partial
    aggregation), then summed.
    """
    per_record = flagged.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("rec_key").isNull().cast("int")).alias("null_key"),
        F.max(F.col("rejected").cast("int")).alias("rejected"))
    return per_record.agg(
        F.lit(name).alias("table_name"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce(F.sum("null_key"), F.lit(0)).cast("bigint").alias("null_keys"))


def _flag_rows(topic: DataFrame, schema, rejected) -> DataFrame:
    parsed = with_parsed_payload(topic, schema)
    return parsed.select("seq", "rec_key", rejected.alias("rejected"))


def decode_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, records, copies, rejects and null keys per topic."""
    def topic(name):
        return read_topic(spark, tables_dir, name)

    obj = is_object(F.col("payload"), F.col(PARSED_COL))
    tweets = decode_parsed(schemas.TWEET)
    scores = decode_parsed(schemas.SCORE_EVENT)
    turbines = decode_parsed(schemas.TURBINE_STATE)
    score_missing = (scores.fields["score"].isNull() | scores.fields["product_id"].isNull()
                     | scores.fields["player_id"].isNull())
    parts = [
        quality_counts(_flag_rows(topic("tweet_records"), schemas.TWEET_WIRE,
                                  ~tweets.is_object | tweets.any_bad_type), "tweet_records"),
        quality_counts(_flag_rows(topic("score_records"), schemas.SCORE_EVENT,
                                  ~scores.is_object | score_missing), "score_records"),
        quality_counts(_flag_rows(topic("player_records"), schemas.NAMED_ENTITY,
                                  F.col("payload").isNotNull() & ~obj), "player_records"),
        quality_counts(_flag_rows(topic("turbine_reported"), schemas.TURBINE_STATE,
                                  ~turbines.is_object | turbines.fields["wind_speed_mph"].isNull()),
                       "turbine_reported"),
        quality_counts(_flag_rows(topic("turbine_desired"), schemas.TURBINE_STATE, ~turbines.is_object),
                       "turbine_desired"),
    ]
    for name, decoder in (("pulse_records", decode_pulses), ("body_temp_records", decode_body_temps)):
        decoded = decoder(topic(name), drop_copies=False).withColumnRenamed("key", "rec_key")
        parts.append(quality_counts(decoded, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
