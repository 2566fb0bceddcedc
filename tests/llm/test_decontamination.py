"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import random
import re

import pytest

from stockroom.llm import decontamination
from stockroom.llm.decontamination import benchmark_passages


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text: str | None, items: list[tuple]) -> tuple:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add("" if item is None else str(item))
    return len(own), len(hit), sorted(found)


def made_up(r: random.Random, n: int) -> str:
    """Words from a tiny vocabulary, so that windows repeat, made for the test."""
    return "".join(r.choice(["a", "B", "é", "7", "the", "x̧", "Of"]) + r.choice([" ", " ", ", ", "\n", "-"]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(3)
    items = [(i, made_up(r, r.choice([3, 7, 12, 30]))) for i in range(25)]
    items += [(3, "one two three four five six seven eight nine ten eleven"), (None, "no id but twelve words that stand here for all to see now"),
              (90, None), (91, ""), (92, "?!"), (93, "single"), (94, " ".join(f"w{i}" for i in range(2_500)))]
    texts = [made_up(r, r.randint(0, 400)) for _ in range(60)]
    texts += [None, "", "...", "a SINGLE word", "x " * 3_000 + items[0][1] + " y" * 3_000,
              "zero one TWO three, four five six seven eight nine ten", "no id but twelve words that stand here for all to see now",
              " ".join(f"w{i}" for i in range(985, 1_020)), items[5][1], items[5][1]]
    docs = spark.createDataFrame([(i if i % 9 else None, t, ["x"], 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, items array<string>, digest int").repartition(3)
    return docs, spark.createDataFrame(items, "item_id long, text string"), texts, items


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 3_000])
def test_finds_what_a_plain_search_finds(tables, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    docs, benchmark, texts, items = tables
    got = benchmark_passages(docs, benchmark)
    assert got.columns == ["doc_id", "n_words", "n_hit", "items"]
    want = [(i if i % 9 else None, *plain(t, items)) for i, t in enumerate(texts)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_empty_tables(tables, spark):
    docs, benchmark, texts, _ = tables
    assert benchmark_passages(docs.limit(0), benchmark).count() == 0
    rows = benchmark_passages(docs, benchmark.limit(0)).collect()
    assert len(rows) == len(texts) and not any(r.n_hit or r["items"] for r in rows)
