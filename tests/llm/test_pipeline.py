"""The corpus pipeline on documents with missing and repeated ids, made up for the tests."""

import random
import zlib

import numpy as np
from prose import PROSE
from tokenizers import Tokenizer

import corpus_pipeline
from topicflow.llm.tables import tokenizer_path


def prose_like(seed):
    return " ".join(random.Random(seed).choices(PROSE.split(), k=60))


def test_copies_are_dropped_by_row(spark):
    a, b, c, d = map(prose_like, range(4))
    rows = [(None, a), (None, b), (None, c), (None, c), (5, c), (7, d), (7, d), (8, a), (7, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        left = [(r["doc_id"], r["text"]) for r in stage(spark, docs, "").collect()]
        assert sorted(left) == sorted([(5, c), (7, d), (8, a), (7, b)])
        alone = stage(spark, docs.filter("doc_id is null"), "").collect()
        assert sorted(r["text"] for r in alone) == sorted([a, b, c])


def test_result_holds_the_token_ids_of_all_texts(spark, documents, tmp_path):
    texts = [prose_like(seed) for seed in range(6)]
    docs = documents(texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(null as long) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r["ids"] for r in rows if r["doc_id"] == i), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
