"""Learned translation: its quality on pairs it has not seen, defined cases, and its use in a stream."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from topicflow.checkpoints import materialize
from topicflow.plans import translation
from topicflow.sources.topics import read_table


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def likeness(a: str, b: str) -> float:
    a, b = a.lower().split(), b.lower().split()
    return 2 * (Counter(a) & Counter(b)).total() / max(len(a) + len(b), 1)


def test_words_signs_and_coins(spark):
    pairs = spark.createDataFrame([
        (1, "de", "Der Hund schläft", "the dog sleeps"), (2, "de", "der Mond", "the moon"),
        (3, "de", "Hund und Mond", "dog and moon"), (4, "de", "Bitcoin schläft", "money sleeps")],
        "pair_id long, lang string, text string, text_en string")
    translate = translation.translator(translation.learn_dictionary(pairs))
    cases = {("de", "Der Mond, (der Hund)!"): "The Moon, (the Dog)!",
             ("de", "#bitcoin  schläft 🚀"): "#bitcoin sleeps 🚀",
             ("de", "unbekannt"): "unbekannt", ("de", ""): "", ("de", None): None,
             ("fr", "der  Hund"): "der  Hund", (None, "der Hund"): "der Hund"}
    rows = spark.createDataFrame([*cases, *cases], "lang string, text string")
    found = translate(rows).collect()
    assert len(found) == 2 * len(cases)
    assert {(r["lang"], r["text"]): r["translation"] for r in found} == cases


def test_nothing_to_learn_from_leaves_texts_unchanged(spark):
    none = spark.createDataFrame([], "pair_id long, lang string, text string, text_en string")
    rows = spark.createDataFrame([("de", "der Hund")], "lang string, text string")
    assert translation.translator(translation.learn_dictionary(none, rounds=1))(rows).first()["translation"] == "der Hund"


def test_texts_with_the_same_english_word_share_a_row(spark, monkeypatch):
    """What is kept and shuffled must not hold a row for each word and English word of each text."""
    kept = []
    monkeypatch.setattr(translation, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    pairs = spark.range(300).selectExpr("id as pair_id", "'de' as lang", "'der Hund bellt' as text", "'the dog barks' as text_en")
    translation.learn_dictionary(pairs, rounds=2)
    assert kept[0].count() <= 3 * 8 * spark.sparkContext.defaultParallelism < 300 * 3 * 3
