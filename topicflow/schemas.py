"""Declared record schemas.

Payloads are never schema-inferred: every decoder walks one of these declared
``StructType``s.  Field names are the JSON wire names.
"""

from pyspark.sql import types as T

# Raw topic as stored: one row per delivered record.
TOPIC = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("rec_ts", T.TimestampType()),
    T.StructField("rec_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Keyed-line file: ``KEY|JSON`` per line.
KEYED_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("rec_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TWEET = T.StructType([
    T.StructField("CreatedAt", T.LongType()),
    T.StructField("Id", T.LongType()),
    T.StructField("Text", T.StringType()),
    T.StructField("Lang", T.StringType()),
    T.StructField("Retweet", T.BooleanType()),
])

# The tweet as sent: the five fields plus the author, kept as JSON text of any shape.
TWEET_WIRE = T.StructType([
    *TWEET.fields,
    T.StructField("User", T.StringType()),
])

SCORE_EVENT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
])

# Player and product (game) records share one shape.
NAMED_ENTITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

ENRICHED = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

HIGH_SCORES = T.ArrayType(ENRICHED)

PULSE = T.StructType([
    T.StructField("timestamp", T.StringType()),
])

BODY_TEMP = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

TURBINE_STATE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("wind_speed_mph", T.DoubleType()),
    T.StructField("power", T.StringType()),
    T.StructField("type", T.StringType()),
])

# Allowed enum texts of a turbine state.
POWER_VALUES = ("ON", "OFF")
STATE_TYPES = ("DESIRED", "REPORTED")
