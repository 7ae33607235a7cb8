"""Translation into English learned from texts that have an English version.

Which English word a foreign one stands for is found by expectation maximisation: at first each
word of a text may stand for each word of its English version; then every English word is shared
out among the words of the text by how likely they stand for it over all texts, and the
likelihoods are computed anew from these shares. Texts are gathered by the English words that their
words may stand for, so that sharing out needs no shuffle of single links. What remains is a dictionary, a table
(lang, word, english) that can be written anywhere and read again.

Texts are translated word by word and keep their own word order. Signs and coin names stay as they
are, and so do words that the dictionary lacks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.checkpoints import materialize
from topicflow.functions.text import mentioned_entities
from topicflow.operators.joins import checked_broadcast
from topicflow.plans.sentiment import foreign_tweets
from topicflow.sources.topics import read_table

ROUNDS = 5
#: Texts in a block at most, which bounds what a task holds of a frequent English word.
BLOCK_ROWS = 10_000
BLOCK_SCHEMA = "lang string, english string, words array<string>, places array<int>, sizes array<int>"
BLOCK_TYPES = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int32())]
LIKELY = "array<struct<word: string, p: double>>"
#: Pairs whose id is divisible by this are not learned from, to measure the dictionary on them.
HELD_OUT = 5


def bare(word: Column) -> Column:
    """A word without the signs around it; empty if it has only signs."""
    return F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def _distinct_words(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.transform(F.split(F.lower(text), r"\s+"), bare)), "")


def usable_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that count: with language and both texts, each once."""
    return pairs.filter("lang is not null and text is not null and text_en is not null").dropDuplicates(["pair_id"])


def _claim_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one English word as blocks: the different ``words`` of their texts, where
    each text's words stand among these (``places``, one text after another), and how many it has."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            keys = list(zip(rows["lang"].to_pylist(), rows["english"].to_pylist()))
            firsts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
            blocks = []
            for first, end in zip(firsts, [*firsts[1:], len(keys)]):
                texts = rows["words"].slice(first, end - first)
                words = texts.flatten().dictionary_encode()
                blocks.append((*keys[first], words.dictionary.to_pylist(), words.indices.to_numpy(), texts.value_lengths().to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*blocks), BLOCK_TYPES)], ["lang", "english", "words", "places", "sizes"])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _shares(words: pa.Array, places: pa.Array, sizes: pa.Array, likely: pa.Array) -> pa.Array:
    """For each of a block's words, its shares of the English word, summed over the block's texts."""
    found = []
    for own, place, size, known in zip(words, places, sizes, likely):
        p = np.ones(len(own))
        if known.is_valid:
            p = known.values.field("p").to_numpy()[pc.index_in(own.values, known.values.field("word")).to_numpy()]
        place, size = place.values.to_numpy(), size.values.to_numpy()
        size = size[size > 0]
        claims = p[place]
        all_claims = np.add.reduceat(claims, np.cumsum(size) - size) if len(size) else size
        found.append(np.bincount(place, claims / np.repeat(all_claims, size), len(own)))
    return pa.array(found, pa.list_(pa.float64()))


def learn_dictionary(pairs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(lang, word, english): the likeliest English word for each lower-case word of ``pairs``
    (pair_id, lang, text, text_en), the first in the alphabet if several are equally likely.

    The work grows with the product of the lengths of a text and its English version, so pairs
    should be sentences, not books. No pairs give an empty dictionary.
    """
    claims = pairs.select("lang", _distinct_words(F.col("text")).alias("words"),
                          F.explode(_distinct_words(F.col("text_en"))).alias("english"))
    # a frequent English word is split over several tasks
    claims = claims.hint("rebalance", "lang", "english").sortWithinPartitions("lang", "english")
    blocks = materialize(claims.mapInArrow(_claim_blocks, BLOCK_SCHEMA))
    likely = None
    for _ in range(rounds):
        known = blocks.withColumn("likely", F.lit(None).cast(LIKELY)) if likely is None else blocks.join(
            likely.groupBy("lang", "english").agg(F.collect_list(F.struct("word", "p")).alias("likely")), ["lang", "english"])
        shares = known.select("lang", "english", "words", _shares("words", "places", "sizes", "likely").alias("shares"))
        shares = shares.select("lang", "english", F.explode(F.arrays_zip("words", "shares")).alias("s"))
        counts = materialize(shares.groupBy("lang", F.col("s.words").alias("word"), "english").agg(F.sum("s.shares").alias("n")))
        totals = counts.groupBy("lang", "word").agg(F.sum("n").alias("total"))
        likely = counts.join(totals, ["lang", "word"]).select("lang", "word", "english", (F.col("n") / F.col("total")).alias("p"))
    best = F.min_by("english", F.struct(-F.round("p", 9), "english"))
    return materialize(likely.groupBy("lang", "word").agg(best.alias("english")))


def _in_english(word: Column, english: Column) -> Column:
    """``word`` with its letters replaced by ``english``, which gets a capital if it had one."""
    own = bare(word)
    first = F.substring(own, 1, 1)
    capital = F.concat(F.upper(F.substring(english, 1, 1)), F.expr("substring(english, 2)"))
    return F.when(english.isNull() | (F.size(mentioned_entities(word)) > 0), word).otherwise(
        F.replace(word, own, F.when(first != F.lower(first), capital).otherwise(english)))


def translator(dictionary: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Function that adds ``translation`` to rows with ``lang`` and ``text``.

    Each different text is translated once. A null text gives null; a text whose language the
    dictionary lacks stays as it is, white space included.
    """
    languages = F.broadcast(dictionary.select("lang").distinct())  # as many rows as languages

    def translate(rows: DataFrame) -> DataFrame:
        texts = rows.select(F.col("lang").alias("lang"), F.col("text").alias("text")).distinct()
        words = texts.join(languages, "lang").select("lang", "text", F.posexplode(F.split("text", r"\s+")).alias("place", "sent"))
        known = words.withColumn("word", F.lower(bare(F.col("sent")))).join(checked_broadcast(dictionary), ["lang", "word"], "left")
        done = known.groupBy("lang", "text").agg(F.array_sort(F.collect_list(
            F.struct("place", _in_english(F.col("sent"), F.col("english")).alias("out")))).alias("words"))
        found = done.select(F.col("lang").alias("_lang"), F.col("text").alias("_text"),
                            F.array_join("words.out", " ").alias("translation"))
        joined = rows.join(found, (F.col("lang") == F.col("_lang")) & (F.col("text") == F.col("_text")), "left")
        return joined.withColumn("translation", F.coalesce("translation", "text")).drop("_lang", "_text")

    return translate


def learned_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned translations of every non-English original tweet (source ``tweet``) and of the
    pairs held out (source ``pair``)."""
    pairs = usable_pairs(read_table(spark, tables_dir, "text_pairs"))
    held_out = F.col("pair_id") % HELD_OUT == 0
    dictionary = learn_dictionary(pairs.filter(~held_out))
    tweets = foreign_tweets(spark, tables_dir).select(F.lit("tweet").alias("source"), F.col("seq").alias("id"),
                                                      F.col("Lang").alias("lang"), F.col("Text").alias("text"))
    tested = pairs.filter(held_out).select(F.lit("pair").alias("source"), F.col("pair_id").alias("id"), "lang", "text")
    return translator(dictionary)(tweets.union(tested)).select("source", "id", "lang", F.col("translation").alias("text"))
