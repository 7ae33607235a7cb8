"""Document quality by hierarchical empirical Bayes.

A classifier looks at each text alone and says how much more likely it would be from a good
document than from a bad one. What a site is like adds to that: the share of good documents
is estimated for the whole corpus, for every host within it and for every path within its
host, each from the evidence of all its documents and drawn towards the level above. How
strongly follows from how much sites differ: a site with few documents stays close to its
host, and a host with few close to the corpus. The site's share is the prior of its
documents, the classifier's evidence turns it into each document's own probability.

The classifier is a logistic regression on measures of form (capitals, signs, repeated
words and the like), fitted on at most ``max_labels`` labelled documents, chosen by a hash
of their id; site statistics cover every document.

Defined cases: a null or empty text gives no evidence, so its site decides; null hosts and
paths are sites of their own; rows that repeat an id are scored alike; without usable
labels every document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.checkpoints import materialize
from topicflow.llm.tables import read_table

MAX_LABELS = 20_000
MAX_EVIDENCE = 12.0
KEEP_FROM = 0.5

UPPER, LOWER, DIGIT, SPACE, SIGN, PUNCTUATION, OTHER = range(7)


def _byte_kinds() -> np.ndarray:
    """The kind of character each byte of a UTF-8 text belongs to."""
    kinds = np.full(256, OTHER)
    for characters, kind in (("ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER), ("abcdefghijklmnopqrstuvwxyz", LOWER),
                             ("0123456789", DIGIT), (" \t\n\r\x0b\x0c", SPACE), (".,;:'\"()-?", PUNCTUATION),
                             ("!#$%&*+/<=>@[\\]^_`{|}~", SIGN)):
        kinds[list(characters.encode())] = kind
    return kinds


BYTE_KINDS = _byte_kinds()
BYTES_AT_ONCE = 1 << 22


def form_measures(text: str | None) -> list[float] | None:
    """Measures of a text's form, each from 0 to 1; none for a text without words."""
    words = (text or "").split()
    if not words:
        return None
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = sum(np.bincount(BYTE_KINDS[data[i:i + BYTES_AT_ONCE]], minlength=7) for i in range(0, len(data), BYTES_AT_ONCE))
    visible = max(1, len(data) - int(kinds[SPACE]))
    letters = max(1, int(kinds[UPPER] + kinds[LOWER]))
    repeated = sum(map(eq, words, words[1:])) / len(words)
    ends_in_sign = sum(not w[-1].isalnum() and w[-1] not in ".,;:'\")?" for w in words) / len(words)
    return [kinds[UPPER] / letters, kinds[SIGN] / visible, kinds[DIGIT] / visible, repeated, ends_in_sign,
            min(1.0, len(data) / len(words) / 20)]


N_MEASURES = 6


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def measures(texts: pa.Array) -> pa.Array:
    """Column of form measures."""
    return pa.array([form_measures(t) for t in texts.to_pylist()], pa.list_(pa.float64()))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; the first weight is the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


@dataclass
class QualityModel:
    """``weights`` give a text's evidence for quality as log odds; ``sites`` holds the
    prior of each (host, path)."""

    weights: list[float]
    sites: DataFrame


def evidence(found: Column, weights: list[float]) -> Column:
    """Log of how much likelier the measures are in a good document than in a bad one."""
    total = F.lit(weights[0])
    for i, weight in enumerate(weights[1:]):
        total = total + F.lit(weight) * found[i]
    return F.coalesce(F.greatest(F.lit(-MAX_EVIDENCE), F.least(F.lit(MAX_EVIDENCE), total)), F.lit(0.0))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _shrinkage(groups: DataFrame, centre: float | Column) -> float:
    """How many documents the level above is worth to a group: from the spread of the
    groups' shares beyond what chance explains (method of moments)."""
    share = F.col("good") / F.col("n")
    found = groups.agg(F.sum("n").alias("n"), F.count("*").alias("groups"),
                       F.sum(F.col("n") * (share - centre) ** 2).alias("spread"), F.sum("good").alias("good")).first()
    if not found["n"]:
        return 1.0
    mean = found["good"] / found["n"]
    chance = max(1e-6, mean * (1 - mean))
    between = max(1e-6, (found["spread"] - found["groups"] * chance) / found["n"])
    return float(min(1e4, max(1.0, chance / between)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> QualityModel:
    """Fit on ``docs`` (doc_id, text, host, path) and ``labels`` (doc_id, quality 0 or 1)."""
    measured = materialize(docs.select("doc_id", "host", "path", measures("text").alias("found")))
    rated = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = (measured.filter("found is not null").join(rated, "doc_id").select("doc_id", "found", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels).collect())
    y = np.array([row["quality"] for row in sample], float)
    if len(set(y.tolist())) < 2:
        weights, base = np.zeros(N_MEASURES + 1), 1 - 1e-3
    else:
        weights, base = fit_logistic(np.array([row["found"] for row in sample]), y), float(y.mean())
        weights[0] -= np.log(base / (1 - base))
    weights = weights.tolist()

    good = _probability(evidence(F.col("found"), weights) + float(np.log(base / (1 - base))))
    paths = materialize(measured.groupBy("host", "path").agg(F.sum(good).alias("good"), F.count("*").cast("double").alias("n")))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    whole = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    corpus = (whole["good"] + 1) / (whole["n"] + 2) if whole["n"] else base
    host_weight = _shrinkage(hosts, corpus)
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("good") + host_weight * corpus) / (F.col("n") + host_weight)).alias("host_quality"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    path_weight = _shrinkage(paths, F.col("host_quality"))
    path_quality = (F.col("good") + path_weight * F.col("host_quality")) / (F.col("n") + path_weight)
    return QualityModel(weights, materialize(paths.select("host", "path", "host_quality", path_quality.alias("path_quality"))))


def score_quality(docs: DataFrame, model: QualityModel, text: str, host: str, path: str) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with host_quality, path_quality, evidence,
    quality (the probability that the document is good) and keep."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(host).alias("own_host"), F.col(path).alias("own_path"),
                       evidence(measures(text), model.weights).alias("evidence"))
    of_site = F.col("own_host").eqNullSafe(F.col("host")) & F.col("own_path").eqNullSafe(F.col("path"))
    quality = _probability(F.col("evidence") + _log_odds(F.col("path_quality")))
    return (rows.join(model.sites, of_site, "left")
            .select("doc", "host_quality", "path_quality", "evidence", quality.alias("quality"))
            .withColumn("keep", F.col("quality") >= KEEP_FROM))


def documents_with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of ``docs`` from the documents table; a source is a host, a language in it a path."""
    model = fit_quality(docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path")), labels)
    return score_quality(docs, model, "text", "source", "lang")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with the evidence and the priors it comes from."""
    docs = read_table(spark, tables_dir, "documents")
    scored = documents_with_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc.doc_id", "doc.source", "doc.lang", *scored.columns[1:])
