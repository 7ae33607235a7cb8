"""Learned sentiment: its quality on ratings it has not seen, and its use in a stream."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.plans import learned
from topicflow.sources.topics import read_table


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_words_belong_to_the_nearest_coin(spark):
    rows = spark.createDataFrame([("Good BITCOIN news! but, poor old #ethereum.", "Bitcoin"), ("fine day", "bitcoin"), (None, "bitcoin")],
                                 "text string, entity string")
    found = [r[0] for r in rows.select(learned.words_about(F.col("text"), F.col("entity"))).collect()]
    assert found == [["good", "news", "but"], ["fine", "day"], None]


def test_a_text_is_split_once_and_not_for_each_word(spark, capsys):
    rows = spark.createDataFrame([("good bitcoin news", "bitcoin")], "text string, entity string")
    rows.select(learned.words_about(F.col("text"), F.col("entity")).alias("found")).explain()
    assert capsys.readouterr().out.count("split(") == 1
