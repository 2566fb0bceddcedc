"""Passage removal against a plain search for every 50-byte string."""

from __future__ import annotations

import os
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stockroom.llm import repeat_dedup
from stockroom.llm.repeat_dedup import suffix_array, without_repeats


def expected(rows):
    """Bytes left and runs removed, by looking up every string."""
    first, out = {}, {}
    data = {i: (t or "").encode() for i, t in rows}
    for i, b in sorted(data.items()):
        for p in range(len(b) - 49):
            first.setdefault(b[p:p + 50], i)
    for i, b in data.items():
        gone = [False] * len(b)
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = [True] * 50
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(b), runs, bytes(x for x, g in zip(b, gone) if not g))
    return out


def made_up_rows(n=150):
    """Random texts that share passages, copies and long runs of one letter, made for the test."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefé") for _ in range(r.randint(1, 7)))
    passages = [" ".join(word() for _ in range(k)) for k in (8, 12, 13, 14, 20, 60)]
    rows = [(i * 3, " ".join(r.choice(passages) if r.random() < 0.1 else word() for _ in range(r.randint(0, 60))))
            for i in range(n)]
    return rows + [(1, None), (2, ""), (4, "z" * 49), (5, "z" * 50), (7, "z" * 300), (8, "zy" * 90), (10, "yz" * 200),
                   (11, rows[9][1]), (13, rows[9][1]), (14, rows[9][1][5:])]


def test_removes_what_earlier_documents_hold(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, start int, key string")
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in without_repeats(docs.repartition(5)).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {}


def test_common_phrase_in_many_surroundings(spark, monkeypatch):
    """Made-up texts around one phrase; no task may get all of them."""
    whole = repeat_dedup._earlier_passages

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        assert sum(b.num_rows for b in held) <= 150
        yield from whole(iter(held))

    monkeypatch.setattr(repeat_dedup, "_earlier_passages", bounded)
    monkeypatch.setattr(repeat_dedup, "SHARD_ROWS", 40)
    r = random.Random(9)
    letters = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    phrase, ends = letters(42), [letters(12) for _ in range(30)]
    rows = [(i, letters(60) + phrase + r.choice(ends) + letters(60)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: (x.n_bytes, len(x.removed), bytes(x.kept)) for x in without_repeats(docs).collect()}
    assert got == expected(rows)


def test_stores_places_and_not_passages(spark):
    """What is kept between the steps is smaller than the made-up texts, though all of them share passages."""
    r = random.Random(5)
    passages = ["".join(r.choice("abcdefgh ") for _ in range(200)) for _ in range(300)]
    rows = [(i, "".join(r.choice(passages)[r.randint(0, 60):] for _ in range(20))) for i in range(400)]
    work = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(work) for f in files)
    before = size()
    assert without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).count() == 400
    assert 0 < size() - before < sum(len(t) for _, t in rows)


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_array_and_common_lengths():
    parts = [b"xabcdyabcdzabc", b"abcd" * 9, b"", b"a", b"abcdy"]
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.repeat(np.cumsum([len(p) for p in parts]), [len(p) for p in parts])
    order, common = suffix_array(data, ends, depth=64)
    suffixes = [data[i:ends[i]].tobytes() for i in order]
    assert suffixes == sorted(suffixes)
    assert common[1:].tolist() == [len(os.path.commonprefix(p)) for p in zip(suffixes, suffixes[1:])]


def test_suffix_array_without_short_suffixes():
    r = random.Random(5)
    parts = [bytes(r.choices(b"\x00ab", k=r.randint(0, 90))) for _ in range(60)] + [b"ab" * 40, b"\x00" * 70]
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.repeat(np.cumsum([len(p) for p in parts]), [len(p) for p in parts])
    order, common = suffix_array(data, ends, shortest=50)
    suffixes = [data[i:ends[i]].tobytes() for i in order]
    assert sorted(order) == [i for i in range(len(data)) if ends[i] - i >= 50]
    assert [s[:50] for s in suffixes] == sorted(s[:50] for s in suffixes)
    shared = [len(os.path.commonprefix(p)) for p in zip(suffixes, suffixes[1:])]
    assert np.minimum(common[1:], 50).tolist() == [min(n, 50) for n in shared]
