"""Duplicate operators against comparisons of all pairs."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from prose import PROSE
from topicflow.llm.components import connected_components
from topicflow.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from topicflow.llm.line_dedup import remove_repeated_lines
from topicflow.llm.simhash import anchors, close_fingerprints, fingerprint, near_duplicates


@pytest.mark.parametrize("values", [[], [0], [0, 1, 2], [5, 1 << 40, (1 << 48) - 1], sorted(random.Random(3).sample(range(1 << 47), 500))])
def test_golomb_codes_round_trip(values):
    codes = golomb_encode(np.array(values, np.int64))
    assert golomb_decode(codes).tolist() == values
    if len(values) > 100:
        assert len(codes) < 8 * len(values) * 0.7


@pytest.mark.parametrize("owners", [1, 5])
def test_exact_duplicates(spark, documents, odd_texts, owners):
    texts = odd_texts + odd_texts[::-1] + [PROSE] * 50
    rows = {r["doc_id"]: r for r in exact_duplicates(documents(texts), owners).collect()}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    assert len(rows) == len(texts)
    for i, text in enumerate(normal):
        same = [j for j, other in enumerate(normal) if other == text]
        r = rows[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (same[0], len(same), i == same[0])
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_of_rows_without_id_and_of_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b"), (3, "a  b"), (None, "c"), (3, "a b"), (None, "c")], "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["kept"], r["group_size"]) for r in exact_duplicates(rows).collect())
    assert found == [("3", False, 3), ("3", True, 3), ("None", False, 2), ("None", False, 3), ("None", True, 2)]
    assert exact_duplicates(rows.filter("false")).count() == 0


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints(odd_texts):
    assert [fingerprint(t) for t in odd_texts] == [simple_fingerprint(t) for t in odd_texts]


def test_every_close_pair_meets_at_a_home():
    rng = np.random.default_rng(5)
    for value in rng.integers(-1 << 63, (1 << 63) - 1, 60):
        flips = rng.choice(64, rng.integers(0, 4), replace=False)
        other = value ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0)).astype(np.int64)
        home = anchors(np.array([value]), 0)[1]
        assert len(home) == 1 and home[0] in anchors(np.array([other]), 3)[1]


def test_close_fingerprints_equal_all_pairs(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) - (1 << 63) for _ in range(40)}
    values |= {v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for v in list(values) for _ in range(3)}
    found = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    close = {(a, b) for a in values for b in values if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
    assert sorted(map(tuple, found)) == sorted(close)


def test_near_duplicates(spark, documents, odd_texts):
    texts = [f"{PROSE} and then number {i % 4} goes home {PROSE.upper()}" for i in range(12)] + odd_texts
    rows = {r["doc_id"]: r for r in near_duplicates(documents(texts, 100)).collect()}
    marks = [simple_fingerprint(t) for t in texts]
    for i in range(len(texts)):
        reached, edge = {i}, [i]
        while edge:
            j = edge.pop()
            new = {k for k in range(len(texts)) if (marks[j] ^ marks[k]).bit_count() <= 3} - reached
            reached |= new
            edge += new
        assert rows[100 + i]["component_id"] == 100 + min(reached)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1001 + i) for i in range(40)] + [(7, 3), (5000, 5000), (None, 4)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    roots = {r["node"]: r["root"] for r in found}
    assert len(found) == len(roots) == 61 + 41 + 1
    assert [len({roots[n] for n in nodes}) for nodes in (range(61), range(1000, 1041), [5000])] == [1, 1, 1]
    assert len(set(roots.values())) == 3


def test_repeated_lines(spark, documents, odd_texts):
    shared = "this line of text stands in several documents"
    texts = [f"one\n{shared}\nthe end of the first document", f"  {shared.upper()} \nthe end of another one", None, "",
             f"{shared}\n{shared}", "one\nshort line", "one\nshort line"]
    rows = remove_repeated_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], "the end of another one", None, "", "", texts[5], texts[6]]
    for row, text in zip(rows, texts):
        spans = sorted([*row["kept"], *row["removed"]])
        assert "".join((text or "")[s["start"]:s["start"] + s["length"]] for s in spans) == (text or "")
        assert "".join((text or "")[s["start"]:s["start"] + s["length"]] for s in row["kept"]) == (row["text"] or "")
    assert remove_repeated_lines(documents(odd_texts)).count() == len(odd_texts)
    assert remove_repeated_lines(documents(["a"]).filter("false")).count() == 0


def without_repeats(spark, rows):
    """Texts left of (doc_id, text) rows, in sorted order."""
    return sorted(r["text"] for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())


@pytest.mark.parametrize("doc_id", [None, 7])
def test_repeated_lines_are_cut_by_row(spark, doc_id):
    shared = "this line of text stands in several documents"
    rows = [(1, shared), (doc_id, f"{shared}\nonly the second text has this line"), (doc_id, f"{PROSE}\nonly the third text has this line"),
            (doc_id, "a text that was delivered twice"), (doc_id, "a text that was delivered twice")]
    assert without_repeats(spark, rows) == sorted([shared, "only the second text has this line", rows[2][1], rows[3][1], ""])


def test_repeated_sentences_are_cut_out_of_edited_lines(spark):
    first = f"{PROSE}. Then all of them went home again. Yes."
    second = f"Here is something new to read. {PROSE}. Then all of us went home again.\nThe last line is new too."
    left = "Here is something new to read. Then all of us went home again.\nThe last line is new too."
    assert without_repeats(spark, [(1, first), (2, second)]) == sorted([first, left])


def test_repeated_lines_without_spaces_are_cut(spark):
    shared = "春天来了河边的柳树都长出了新的叶子孩子们在草地上放风筝"
    assert without_repeats(spark, [(1, f"{shared}\n一"), (2, f"{shared}\n二"), (3, "二")]) == sorted([f"{shared}\n一", "二", "二"])
