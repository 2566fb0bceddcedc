"""Near-duplicate classes against comparing every pair."""

from __future__ import annotations

import random
from collections import Counter

from stockroom.llm import near_dedup
from stockroom.llm.near_dedup import near_duplicates


def similarity(a: list[str], b: list[str]) -> float:
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a, b))
    return (x & y).total() / (x | y).total()


def made_up_rows():
    """Random texts, some with a few words changed from copy to copy, made for the test."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    rows = []
    for family in range(12):
        base = [word() for _ in range(r.randint(3, 250))]
        for _ in range(1 + family * 2):
            rows.append(" ".join(word() if r.random() < 0.012 * (family % 4) else w for w in base))
    return [*enumerate(rows, 10), (1, None), (2, ""), (3, " \n"), (4, "one"), (5, "one"), (6, "a b  c"), (7, "a b\tc "),
            (8, "long text " * 20_000), (9, "long text " * 20_001)]


def test_classes_connect_similar_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, a int").repartition(4)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    parent = {i: i for i, _ in rows}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    words = {i: (t or "").split() for i, t in rows}
    for i in words:
        for j in words:
            if i < j and words[i] and words[j] and similarity(words[i], words[j]) >= 0.8 and top(i) != top(j):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    want = {i: top(i) for i in parent}
    assert {i: r.class_id for i, r in got.items()} == want
    sizes = Counter(want.values())
    assert all(r.class_size == sizes[r.class_id] and r.kept == (i == want[i]) for i, r in got.items())


def test_links_that_avoid_the_centre(spark):
    """Each outer text, made up like the others, resembles one text only, and that one resembles
    the centre of most buckets that the two share."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    changed = lambda words, start, count: [*words[:start], *(word() for _ in range(count)), *words[start + count:]]
    base = [word() for _ in range(404)]
    texts = {i: changed(base, 5 + 9 * i, 1) for i in range(10)}
    for i in range(40):
        texts[100 + i] = changed(base, 200 + 4 * i, 2)
        texts[200 + i] = changed(texts[100 + i], 4 + 3 * i, 39)
        assert similarity(texts[100 + i], texts[200 + i]) >= 0.8 > similarity(texts[0], texts[200 + i])
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.class_id for x in got} == {0}


def test_two_similar_texts_among_many_of_one_template(spark, monkeypatch):
    """Made-up texts that share a template, none similar to another but the last two.

    Small blocks spread the comparisons of a bucket over many of them.
    """
    monkeypatch.setattr(near_dedup, "SIGNATURE_BLOCK", 10 * 168)
    monkeypatch.setattr(near_dedup, "TEXT_BLOCK", 20_000)
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    template = [word() for _ in range(300)]
    texts = [template + [word() for _ in range(55)] for _ in range(120)]
    texts.append(texts[-1][:-30] + [word() for _ in range(30)])
    assert similarity(texts[0], texts[1]) < 0.8 <= similarity(texts[-1], texts[-2])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.class_id for x in got} == {i: min(i, 119) for i in range(121)}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
