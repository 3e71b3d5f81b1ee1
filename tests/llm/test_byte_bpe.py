"""Byte-level BPE by recursive SQL equals the tiktoken library, and decoding gives the bytes back."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from axlerate.llm import byte_bpe

#: Made up for the tests: long runs, overlapping pairs, rare scripts and control characters.
LONG_TEXTS = ["x" * 5000, "ab" * 600, " " * 3000, "abab aba" * 50 + "=-" * 200, "ACGT" * 400, "日本語" * 80, "\x1c\x1d a\x85b　 ​"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe._ranks(path), special_tokens={})


def test_ids_and_bytes(spark, odd_docs, path, library):
    rng = random.Random(5)
    made_up = ["".join(rng.choices(letters, k=150)) for letters in ("aaab", "abcx ", "ètion ", "0123 .") for _ in range(20)]
    more = spark.createDataFrame([(100 + k, t) for k, t in enumerate(LONG_TEXTS + made_up)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more).withColumn("ids", byte_bpe.encode(F.col("text"), path))
    rows = docs.withColumn("back", byte_bpe.decode(F.col("ids"), path)).collect()
    assert len(rows) == odd_docs.count() + len(LONG_TEXTS) + len(made_up)
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_a_task_that_forgets_its_words_gives_the_same_ids(path, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "WORDS", 3)
    encoder = byte_bpe._Encoder(path)
    for text in ("one unusualword two", "another unusualword", "", "one unusualword two"):
        assert encoder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_results_come_in_parts_of_bounded_size(spark, path, library):
    # Made-up texts, together more than a worker handles at a time.
    texts = [f"{k} " + "one two three " * 7000 for k in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    ids = docs.select("doc_id", byte_bpe.encode(F.col("text"), path).alias("ids"))
    parts = ids.mapInArrow(lambda batches: batches, ids.schema)
    assert sum(map(len, texts)) > 2 * byte_bpe.CHARS
    rows = parts.withColumn("back", byte_bpe.decode(F.col("ids"), path)).collect()
    assert {r.doc_id: (r.ids, bytes(r.back)) for r in rows} == {k: (library.encode_ordinary(t), t.encode()) for k, t in enumerate(texts)}


def test_unknown_ids_and_missing_arrays(spark, path):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64, 99_999_999, 65])], "k int, ids array<int>")
    assert {r.k: bytes(r.b) for r in rows.select("k", byte_bpe.decode(F.col("ids"), path).alias("b")).collect()} == {1: b"", 2: b"", 3: b"ab"}


def test_no_documents(spark, path):
    none = spark.createDataFrame([], "text string")
    assert none.select(byte_bpe.decode(byte_bpe.encode(F.col("text"), path), path)).collect() == []
