"""Token operators against the tokenizer libraries themselves."""

import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicflow.checkpoints import scratch_path
from topicflow.llm import chunks
from topicflow.llm.byte_bpe import SPLIT_PATTERN, decode_with, encode_and_decode, read_ranks
from topicflow.llm.chunks import BpeEncoder
from topicflow.llm.packing import PackingPlan, pack_block, pack_documents
from topicflow.llm.tables import read_text, tokenizer_path
from topicflow.llm.token_counts import count_tokens, whole_tokens
from topicflow.llm.token_files import file_starts, read_token_files, tokens_crc32, write_token_files


@pytest.fixture(scope="module")
def definition():
    return read_text(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_chunks_encode_like_whole_texts_around_every_kind_of_character(definition, library_ids):
    characters = [chr(c) for c in [*range(0x600), *range(0x1680, 0x1682), *range(0x2000, 0x2070), 0x3000, 0xFEFF, 0x1F600]]
    texts = [t for c in characters for t in (f"a{c}b", f"a {c} b{c}{c}!", f"!{c}", f"{c} a{c}  ")]
    assert BpeEncoder(definition).encode(texts) == [packed(library_ids(t)) for t in texts]


def test_a_word_is_encoded_once_whatever_signs_follow_it(definition):
    encoder, asked = BpeEncoder(definition), []
    compute = encoder.memory.compute
    encoder.memory.compute = lambda chunks: asked.extend(chunks) or compute(chunks)
    encoder.encode(["the dog, the dog. the dog!", "the dog-house? 7 dog"])
    assert sorted(asked) == sorted(["the", " dog", " the", ",", ".", "!", "-house?", " 7"])


def test_an_encoder_remembers_no_more_than_it_may(definition, library_ids, monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_CHUNKS", 3)
    encoder, texts = BpeEncoder(definition), ["one two three four five", "five four three two one", "x" * 60]
    assert encoder.encode(texts) == [packed(library_ids(t)) for t in texts]
    assert list(encoder.memory) == ["one", " two", " three"]


def test_token_files_hold_all_ids_in_order(spark, documents, odd_texts, definition, library_ids):
    path = scratch_path(spark)
    write_token_files(documents(odd_texts), path, definition, page_rows=4)
    files = read_token_files(spark, path)
    rows = (files.join(file_starts(files), "file_no").orderBy("doc_id")
            .select("doc_id", "tokens", (F.col("file_start") + F.col("start_in_file")).alias("start"),
                    tokens_crc32("tokens").alias("crc")).collect())
    expected = [[*library_ids(t), 0] for t in odd_texts]
    assert [r["tokens"] for r in rows] == expected
    assert [r["start"] for r in rows] == [0, *accumulate(len(e) for e in expected)][:-1]
    assert [r["crc"] for r in rows] == [zlib.crc32(packed(e)) for e in expected]


def test_token_files_are_dictionary_and_delta_encoded(spark, documents, definition, tmp_path):
    write_token_files(documents(["some words here"] * 50), f"file://{tmp_path}/out", definition)
    part = pq.ParquetFile(next((tmp_path / "out").glob("*.parquet"))).metadata.row_group(0)
    encodings = {part.column(i).path_in_schema.split(".")[0]: part.column(i) for i in range(part.num_columns)}
    assert "RLE_DICTIONARY" in encodings["tokens"].encodings
    assert "DELTA_BINARY_PACKED" in encodings["doc_id"].encodings
    assert encodings["doc_id"].has_column_index and encodings["doc_id"].has_offset_index


def test_sentencepiece_model_encodes_like_tiktoken_and_decodes_back(spark, documents, odd_texts):
    ranks = read_text(tokenizer_path("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(read_ranks(ranks))})
    rows = (encode_and_decode(documents(odd_texts), ranks)
            .withColumn("again", decode_with(ranks)("ids")).orderBy("doc_id").collect())
    for row, text in zip(rows, odd_texts, strict=True):
        assert row["ids"] == packed(library.encode_ordinary(text or ""))
        assert row["decoded"] == row["again"] == (text or "").encode()


def test_token_counts_equal_the_library(spark, documents, odd_texts, definition, library_ids):
    whole = whole_tokens(definition)
    assert " the" in whole and "<|endoftext|>" not in whole
    rows = documents(odd_texts).select("doc_id", count_tokens(definition)("text").alias("n")).orderBy("doc_id").collect()
    assert [r["n"] for r in rows] == [len(library_ids(t)) for t in odd_texts]


def check_sequences(pieces, lengths, window):
    """Pieces (document, start, length, sequence, offset) cover all documents and fill sequences without gaps."""
    by_doc, by_sequence = {}, {}
    for doc, start, length, sequence, offset in pieces:
        by_doc.setdefault(doc, []).append((start, length))
        by_sequence.setdefault(sequence, []).append((offset, length))
    for spans in [*by_doc.values(), *by_sequence.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0
            end += length
    assert {d: sum(n for _, n in s) for d, s in by_doc.items()} == lengths
    totals = [sum(n for _, n in s) for s in by_sequence.values()]
    assert max(totals, default=0) <= window
    return totals


@pytest.mark.parametrize("sizes", [[1], [16, 32], [5, 11, 5, 11, 40], list(range(1, 200)), [7] * 300])
def test_blocks_are_packed_without_padding(sizes):
    window = 16
    counts = np.bincount(np.array(sizes) % window)
    plan = PackingPlan(dict(enumerate(counts.tolist())), window)
    totals = check_sequences(pack_block(np.array(sizes), plan).tolist(), dict(enumerate(sizes)), window)
    assert all(t == window or t & (t - 1) == 0 for t in totals)


def test_remainders_that_fit_stay_whole():
    plan = PackingPlan({5: 100, 11: 100}, 16)
    assert len(pack_block(np.array([5, 11] * 50), plan)) == 100


def test_packed_ids_are_those_of_the_documents(spark, documents, odd_texts, definition, library_ids):
    rows = pack_documents(documents(odd_texts), definition, window=64).collect()
    ids = {i: packed([*library_ids(t), 0]) for i, t in enumerate(odd_texts)}
    check_sequences([(r["doc_id"], r["start"], r["length"], r["sequence_id"], r["offset"]) for r in rows],
                    {i: len(v) // 4 for i, v in ids.items()}, 64)
    for r in rows:
        assert bytes(r["ids"]) == ids[r["doc_id"]][4 * r["start"]:4 * (r["start"] + r["length"])]


def test_packing_hands_python_the_token_counts_only(spark, documents, definition):
    plan = pack_documents(documents(["a b c"]), definition)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ArrowEvalPython \[places\(n_tokens#\d+L?\)", plan) and "InArrow" not in plan


def test_no_documents(spark, documents, definition):
    empty = documents(["a"]).filter("false")
    path = scratch_path(spark)
    write_token_files(empty, path, definition)
    assert read_token_files(spark, path).count() == 0
    assert pack_documents(empty, definition).count() == 0
