"""Sentiment learned from tweets that people have rated.

A logistic regression over the words of a text that stand nearer to the rated coin than to
another one, so that a tweet about two coins can be good news for one of them only. The model is a
``PipelineModel``: ``save`` it to a shared folder, and pass ``scorer(model)`` to
``streaming.jobs.sentiment_stages`` to score new tweets with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import DEFAULT_ENTITIES
from topicflow.plans.sentiment import crypto_sentiment
from topicflow.sources.topics import read_table

WORD_FEATURES = 1 << 18
REGULARIZATION = 1e-3
ITERATIONS = 60
#: Tweets whose id is divisible by this are not learned from, to measure the model on them.
HELD_OUT = 5


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row: an expression that a function of each
    word refers to would be computed again for every word."""
    return F.transform(F.array(value), use)[0]


def words_about(text: Column, entity: Column) -> Column:
    """The words of a text that stand at least as near to ``entity`` as to any other listed
    one, without signs around them; all words if it names no other."""
    named = lambda word: F.greatest(*[F.contains(word, F.lit(e)) for e in DEFAULT_ENTITIES])
    distance = lambda found, i: F.coalesce(F.array_min(F.transform(found, lambda place: F.abs(place - i))), F.lit(1 << 30))

    def near(words: Column, coin: Column) -> Column:
        places = lambda wanted: F.filter(F.transform(words, lambda word, i: F.when(wanted(word), i)), lambda i: i.isNotNull())
        own = places(lambda word: F.contains(word, coin))
        other = places(lambda word: named(word) & ~F.contains(word, coin))
        return _once(F.struct(own.alias("own"), other.alias("other")), lambda found: F.filter(
            words, lambda word, i: ~named(word) & (distance(found["own"], i) <= distance(found["other"], i))))

    found = _once(F.struct(F.split(F.lower(text), r"\s+").alias("words"), F.lower(entity).alias("coin")),
                  lambda row: near(row["words"], row["coin"]))
    return F.transform(found, lambda word: F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn("words", F.coalesce(words_about(F.col("text"), F.col("entity")), F.array().cast("array<string>")))


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings that count: with text and verdict, each once."""
    return ratings.filter("text is not null and positive is not null").dropDuplicates(["rating_id"])


def train_sentiment(ratings: DataFrame) -> PipelineModel:
    """Model of how positive a text is about a coin, from ``ratings`` (entity, text, positive).

    Ratings must hold both verdicts.
    """
    rows = _with_words(ratings).select("words", F.col("positive").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True),
        LogisticRegression(regParam=REGULARIZATION, maxIter=ITERATIONS),
    ]).fit(rows)


def scorer(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    """Function that sets ``score``, from 0 to 1, on rows with ``text`` and ``entity``."""

    def score(rows: DataFrame) -> DataFrame:
        found = model.transform(_with_words(rows))
        return found.withColumn("score", vector_to_array("probability")[1]).select(
            *dict.fromkeys([*rows.columns, "score"]))

    return score


def learned_tweet_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned scores of every coin mention (source ``tweet``) and of the ratings held out (source ``rating``)."""
    ratings = usable_ratings(read_table(spark, tables_dir, "rated_tweets"))
    held_out = F.col("tweet_id") % HELD_OUT == 0
    model = train_sentiment(ratings.filter(~held_out))
    tweets = crypto_sentiment(spark, tables_dir).select(F.lit("tweet").alias("source"), F.col("seq").alias("id"), "entity", "text")
    tested = ratings.filter(held_out).select(F.lit("rating").alias("source"), F.col("rating_id").alias("id"), "entity", "text")
    return scorer(model)(tweets.union(tested)).select("source", "id", "entity", "score")
