"""Encoding, decoding and counting against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockroom.llm.bpe import Encoder, Vocabulary, decoder, encoder
from stockroom.llm.token_counts import document_token_counts

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LETTERS = "aaabbcdeeéßñ中文字1234567890     \n\n\t\r'’!!..--<|endoftext|>sст́ \x00\x1c\x85 ▁　﻿😀"
PARTS = ["aa", "a", "aaa", "ab", "hello", "World", "lo", "ing", "'s", " ", "  ", "<|endoftext|>", "==", "<s>", "\n"]


def made_up_texts(n: int) -> list[str | None]:
    """Random strings that put letters, spaces and special strings side by side, made for the test."""
    r = random.Random(5)
    texts = ["".join(r.choice(kind) for _ in range(r.randint(0, 50))) for kind in (LETTERS, PARTS) for _ in range(n)]
    return texts + [None, "", " ", "a" * 30_000, "word " * 30_000, "abcé" * 9_000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", [1]) for i, t in enumerate(made_up_texts(1500))]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids array<int>").repartition(4)


def test_encodes_like_the_library(docs):
    lib = Tokenizer.from_file(BPE)
    rows = docs.select("text", encoder(BPE)("text").alias("got")).collect()
    want = lib.encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    assert all(r.got == w.ids for r, w in zip(rows, want))


def test_decoding_restores_the_text(docs):
    rows = docs.select("text", decoder(BPE)(encoder(BPE)("text")).alias("got")).collect()
    assert all(r.got == (r.text or "") for r in rows)


def test_decodes_odd_ids(spark):
    ids = [None, [], [50256, 64], [-1, 99_999_999, 64, None], [162, 64]]
    got = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "i int, ids array<int>").coalesce(1)
    texts = [r.t for r in got.select("i", decoder(BPE)("ids").alias("t")).orderBy("i").collect()]
    assert texts == ["", "", "<|endoftext|>a", "a", Tokenizer.from_file(BPE).decode([162, 64])]


def test_forgetting_known_chunks_changes_nothing(monkeypatch):
    texts = [t or "" for t in made_up_texts(200)]
    with open(BPE, "rb") as f:
        vocab = Vocabulary(f.read())
    at_once = Encoder(vocab).encode(texts)
    monkeypatch.setattr("stockroom.llm.bpe.REMEMBERED", 10)
    own = Encoder(vocab)
    assert all((a == own.encode([t])[0]).all() for a, t in zip(at_once, texts))


def test_counts_like_the_library(docs, monkeypatch):
    lib = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = document_token_counts(docs, PIECES, limit=20)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got.collect():
        n = len(lib.encode(texts[r.doc_id]))
        assert tuple(r)[1:] == (len(texts[r.doc_id].encode()), n, n > 20), texts[r.doc_id][:80]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert document_token_counts(none, PIECES).count() == 0
    assert none.select(decoder(BPE)(encoder(BPE)("text"))).count() == 0
