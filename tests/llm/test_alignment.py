"""Alignments against the tokenizers' own libraries and a plain comparison of byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockroom.llm import alignment
from stockroom.llm.alignment import Aligner, aligned_tokens, with_link_counts
from stockroom.llm.bpe import _byte_letters, vocabulary

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["hello", "World", "tion", "'s", " ", " ", "  ", "\n", "\t", "\t ", " \n", "a", "é", "中文", "1234", "!!", "<|endoftext|>",
         "<s>", "x", "naïve", "\x00", "\x85", "　", "ing", "re", "😀", "\r\n"]


def plain(texts: list[str | None]) -> list[tuple]:
    """Tokens by the libraries, links by comparing every pair of byte ranges."""
    a_lib, b_lib = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_lib.encode_special_tokens = True
    letters = _byte_letters()
    a_bytes = {i: bytes(letters[c] for c in t) for t, i in a_lib.get_vocab().items() if i != 50256}
    b_piece = lambda i: (bytes([int(b_lib.id_to_piece(i)[3:5], 16)]) if b_lib.is_byte(i)
                         else b_lib.id_to_piece(i).replace("▁", " ").encode())
    docs = []
    for text in texts:
        a, b = a_lib.encode(" " + text, add_special_tokens=False).ids if text else [], b_lib.encode(text) if text else []
        a_parts, b_parts = [a_bytes[i] for i in a], [b_piece(i) for i in b]
        if text and not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            a = b = a_parts = b_parts = []
        a_ends, b_ends = np.cumsum([0, *map(len, a_parts)]), np.cumsum([0, *map(len, b_parts)])
        links = [(a[i], b[j]) for i in range(len(a)) for j in np.flatnonzero(
            (b_ends[:-1] < a_ends[i + 1]) & (b_ends[1:] > a_ends[i]))]
        shared = sorted(set(a_ends[1:].tolist()) & set(b_ends[1:].tolist()))
        groups, before = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, ends[1:]) if before < e <= end)
                                   for ids, ends in ((a, a_ends), (b, b_ends))))
            before = end
        docs.append((len(a), len(b), groups, links))
    count = Counter(p for *_, links in docs for p in set(links))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    return [(a, b, len(groups), ";".join(groups), len(links), sum(count[p] == best[p[0]] for p in links),
             sum(count[p] for p in links)) for a, b, groups, links in docs]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts that put letters, spaces and special strings side by side, made for the test."""
    r = random.Random(8)
    found = ["".join(r.choices(PARTS, k=r.randint(0, 60))) for _ in range(400)]
    return found + [None, "", " ", "\n", "▁ a word", "same words", "same words", "long " * 300, "a" * 3_000, "ok ▁ " * 200]


@pytest.mark.parametrize("piece, pairs", [(alignment.PIECE_CHARS, alignment.BROADCAST_PAIRS), (40, 1)])
def test_same_as_the_libraries(spark, texts, monkeypatch, piece, pairs):
    monkeypatch.setattr(alignment, "PIECE_CHARS", piece)
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", pairs)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, pairs string")
    got = with_link_counts(aligned_tokens(docs.repartition(3), BPE, PIECES))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    found = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    for i, want in enumerate(plain(texts)):
        assert found[i] == want, texts[i]


def test_joins_of_any_byte_ranges_agree(texts):
    """Fragments cut inside tokens give the same groups, in whatever order they are joined."""
    with open(BPE, "rb") as f:
        own = Aligner(vocabulary(f.read()), sentencepiece.SentencePieceProcessor(model_file=PIECES))
    r = random.Random(1)
    for text in filter(None, texts[:150]):
        tokens, _ = own.tokens([" " + text])
        if not len(tokens.a):
            continue
        end = int(tokens.a_ends[-1])
        cuts = [0, *sorted(r.choices(range(end + 1), k=5)), end]
        parts = [own.fragment(tokens.between(a, b)) for a, b in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            at = r.randrange(len(parts) - 1)
            parts[at:at + 2] = [own.join(parts[at:at + 2])]
        got, want = own.whole(parts[0]), own.align([" " + text])[0]
        assert all(np.array_equal(got[k], want[k]) for k in want)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert with_link_counts(aligned_tokens(none, BPE, PIECES)).count() == 0
