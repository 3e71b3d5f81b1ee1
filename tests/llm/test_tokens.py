"""Token ids, counts, packing and files against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from axlerate.llm.packing import cut_into_pieces, place, plan_slots
from axlerate.llm.token_counts import PieceCounter, sentencepiece_vocabulary
from axlerate.llm.token_files import read_token_files, write_token_files
from axlerate.llm.word_encoder import WordEncoder
from axlerate.session import job_dir
from tests.llm.conftest import ODD_TEXTS


def ids(data: bytes) -> list[int]:
    return [int.from_bytes(data[k : k + 4], "little") for k in range(0, len(data), 4)]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices("ab Zé.,'!3 \n\t s\x1cİĲſ\u0301_-Σ", k=rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize(("name", "spaces"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_cached_words_give_the_tokenizers_ids(tokenizers_dir, name, spaces):
    path = os.path.join(tokenizers_dir, name)
    tokenizer = Tokenizer.from_file(path)
    encoder = WordEncoder(path, spaces, keep_bytes=2000)
    for text in [t or "" for t in ODD_TEXTS] + ["a <|endoftext|> b", "a<|startoftext|>b"] + random_texts(3000):
        assert ids(encoder.encode(text)) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_even_texts_are_split_without_a_pattern(tokenizers_dir):
    encoder = WordEncoder(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    runs, encoder._runs = encoder._runs, lambda text: ["by pattern"]
    assert encoder._words("\nab c\nd, é 3 ") == ["\nab", " c", "\nd,", " é", " 3", " "]
    for text in ["", "a  b", "a \nb", "a\0 b", "a\tb", "a\u3000b"]:
        assert encoder._words(text) == ["by pattern"]
    encoder._runs = runs
    for text in random_texts(3000):
        assert encoder._words(text) == runs(text), repr(text)


def test_counts_follow_the_librarys_ties_and_unknowns():
    vocabulary = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("▁a", -3.0), ("aba", -3.0), ("s", -1.5)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = PieceCounter(vocabulary)
    for text in ["", "abab", "a  b", " a", "xyz ab", "▁a▁", *random_texts(2000)]:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_counts_with_a_published_vocabulary(tokenizers_dir):
    vocabulary = sentencepiece_vocabulary(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    tokenizer.encode_special_tokens = True
    counter = PieceCounter(vocabulary)
    for text in filter(None, ODD_TEXTS):
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_plan_gives_every_piece_one_place():
    rng = random.Random(2)
    for _ in range(50):
        capacity = rng.randrange(1, 40)
        counts = {n: rng.randrange(1, 30) for n in rng.sample(range(1, capacity + 1), min(capacity, 8))}
        taken = set()
        for slot in plan_slots(counts, capacity):
            ranks = [s.first_rank for s in plan_slots(counts, capacity) if s.length == slot.length and s.first_rank > slot.first_rank]
            for nth in range(min([*ranks, counts[slot.length]]) - slot.first_rank):
                at = slot.offset + nth % slot.each * slot.length
                cells = {(slot.first_sequence + nth // slot.each, at + k) for k in range(slot.length)}
                assert at + slot.length <= capacity and not cells & taken
                taken |= cells
        assert len(taken) == sum(n * c for n, c in counts.items())


def test_packing_is_gapless_and_keeps_every_token(spark, odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = place(cut_into_pieces(odd_docs, path, capacity=64), capacity=64).collect()
    encoder = WordEncoder(path, spaces=False)
    for doc in odd_docs.collect():
        pieces = sorted((r.piece, bytes(r.ids)) for r in rows if r.doc_id == doc.doc_id)
        texts = {b"".join(data for _, data in pieces[k :: 2 if doc.doc_id == 4 else 1]) for k in range(2 if doc.doc_id == 4 else 1)}
        assert texts == {encoder.encode(doc.text or "") + bytes(4)}
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_nothing(spark):
    assert place(spark.createDataFrame([], "doc_id long, length long")).count() == 0


def test_token_files_round_trip(spark, odd_docs, tokenizers_dir):
    path, folder = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), job_dir(spark, "token-files")
    rows = sorted(read_token_files(spark, folder, write_token_files(odd_docs, folder, path)).collect(), key=lambda r: r.start)
    docs = sorted(odd_docs.collect(), key=lambda d: d.doc_id)
    encoder, start = WordEncoder(path), 0
    assert [r.doc_id for r in rows] == [d.doc_id for d in docs]
    for row, doc in zip(rows, docs):
        assert (row.start, bytes(row.ids)) == (start, encoder.encode(doc.text or "") + bytes(4))
        start += row.n_tokens


def test_documents_without_an_id_come_first(spark, tokenizers_dir):
    path, folder = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), job_dir(spark, "token-files")
    docs = spark.createDataFrame([(-5, "a"), (None, "b c")], "doc_id long, text string")
    rows = read_token_files(spark, folder, write_token_files(docs, folder, path)).collect()
    assert sorted((r.start, r.doc_id) for r in rows) == [(0, None), (3, -5)]


def test_no_documents_make_no_token_files(spark, tokenizers_dir):
    path, folder = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), job_dir(spark, "token-files")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(spark, folder, write_token_files(empty, folder, path)).count() == 0
