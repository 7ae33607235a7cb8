"""Embedding operators against comparisons of all pairs and a dense eigendecomposition."""

import numpy as np
import pytest

from topicflow.llm.embedding_forest import embedding_duplicates
from topicflow.llm.whitening import bidiagonalise, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, node string"
NAN = float("nan")


def near(rng, vector, cosine):
    """A vector with the given cosine to a unit vector."""
    other = rng.standard_normal(len(vector))
    other -= other @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine * cosine) * other / np.linalg.norm(other)


def all_pairs(rows, cosine):
    """Number of links and smallest id reached, by comparing every pair."""
    unit = {}
    for i, v, label, *_ in rows:
        v = np.array([NAN if x is None else x for x in v or [0]], np.float32).astype(float)
        if label is not None and np.isfinite(v).all() and v.any():
            unit[i] = (label, v / np.linalg.norm(v))
    linked = {i: {j for j, (other, w) in unit.items() if i != j and i in unit and unit[i][0] == other
                  and len(w) == len(unit[i][1]) and unit[i][1] @ w >= cosine} for i, *_ in rows}
    found = {}
    for i in linked:
        reached, edge = {i}, [i]
        while edge:
            new = linked[edge.pop()] - reached
            reached |= new
            edge += new
        found[i] = (len(linked[i]), min(reached), min(reached) == i)
    return found


@pytest.mark.parametrize("leaf_rows", [1024, 8])
def test_embedding_duplicates(spark, leaf_rows):
    rng = np.random.default_rng(4)
    base = [v / np.linalg.norm(v) for v in rng.standard_normal((60, 16))]
    vectors = [*base, *(near(rng, v, c) for v in base[:30] for c in (0.94, 0.99, 0.9)), *base[:3], *base[:3]]
    crowd = [near(rng, base[0], 0.99) for _ in range(70)]  # no direction separates these
    rows = [(i, v.tolist(), i % 2 if i < 60 else 1, "a", None) for i, v in enumerate([*vectors, *crowd])]
    odd = [None, [], [0.0] * 16, [NAN] * 16, [None] * 16, [1.0], [2.0], [float("inf")] * 16, [1e-30] * 16, [1e30] * 16]
    rows += [(1000 + i, v, 1, None, "b") for i, v in enumerate(odd)] + [(2000, base[0].tolist(), None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_duplicates(frame, leaf_rows=leaf_rows).collect()}
    assert got == all_pairs(rows, 0.93)


def test_embedding_duplicates_without_ids_and_without_rows(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (5, [1.0, 0.1], 1), (None, [0.0, 1.0], 1)],
                                 "vec_id long, embedding array<double>, label int")
    got = sorted(embedding_duplicates(rows).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([(None, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (None, 0, None, True)], key=repr)
    assert embedding_duplicates(rows.filter("false")).count() == 0


def dense_whitening(vectors):
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(0)
    values, turned = np.linalg.eigh(centred.T @ centred / len(distinct))
    return distinct, values[::-1], turned[:, ::-1]


def test_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (300, 6)) * [5, 4, 3, 2, 1, 1] + 1_000_000
    vectors[200:] = vectors[0]
    rows = [(i, v.tolist(), "c") for i, v in enumerate(vectors)]
    rows += [(900, None, "c"), (901, [None] * 6, "c"), (902, [1], "c"), (903, [], "c"), (904, [1 << 60] * 6, "c")]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>, n string").repartition(3), components=4)
    found = found.orderBy("vec_id", "component").toPandas()
    distinct, values, turned = dense_whitening(vectors)
    assert len(found) == 4 * len(vectors) and (found["n"] == len(distinct)).all()
    assert found["deviation"][::4].tolist() == ((len(distinct) * vectors - distinct.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(found["explained"][:4], values[:4] / values.sum(), rtol=1e-12)
    assert found["identity_error"].max() < 1e-12
    want = (vectors - distinct.mean(0)) @ turned[:, :4] / np.sqrt(values[:4])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)


def test_whitening_of_few_or_equal_vectors(spark):
    schema = "vec_id long, embedding array<long>"
    line = whiten(spark.createDataFrame([(1, [0, 0, 7]), (1, [0, 0, 9]), (None, [0, 0, 9])], schema)).collect()
    assert sorted((abs(round(r["whitened"], 12)), r["component"], r["deviation"]) for r in line) == [(1.0, 1, 4)] * 3
    assert whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("deviations", [[5, 5, 5, 1], [3, 2, 1, 0], [1, 1, 1, 1], [0, 0, 0, 0]])
def test_bidiagonalisation_finds_equal_and_missing_deviations(deviations):
    rng = np.random.default_rng(0)
    sides = [np.linalg.qr(rng.standard_normal((n, 4)))[0] for n in (9, 4)]
    matrix = sides[0] * deviations @ sides[1].T
    right, small = bidiagonalise(lambda y: (matrix.T @ (matrix @ y), float((matrix @ y) @ (matrix @ y))), 4)
    assert np.allclose(right.T @ right, np.eye(4), atol=1e-12)
    assert np.allclose(np.linalg.svd(small)[1], deviations, atol=1e-9)
