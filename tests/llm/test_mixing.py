"""Source mixing against step-by-step clamping and resharing."""

from __future__ import annotations

import pytest

from stockroom.llm.mixing import fill_targets, mix


def clamp_and_reshare(sizes, weights, budget, epochs):
    """Share by weight, clamp what is above its limit, reshare the excess, and repeat."""
    target = dict.fromkeys(sizes, 0.0)
    free, left = set(sizes), budget
    while free:
        total = sum(weights[s] for s in free)
        above = {s for s in free if left * weights[s] / total > epochs * sizes[s]}
        if not above:
            return target | {s: left * weights[s] / total for s in free}
        for s in above:
            target[s] = epochs * sizes[s]
        left -= sum(target[s] for s in above)
        free -= above
    return target


@pytest.mark.parametrize("share", [0.3, 1.0, 1.5, 1.9, 2.0])
def test_targets_equal_repeated_resharing(spark, share):
    sizes = {"a": 10, "b": 400, "c": 1, "d": 0, "e": 9000, "f": 700, "g": 55}
    weights = dict(zip(sizes, [5.0, 2.0, 1.0] * 3))
    df = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()],
                               "source string, source_size long, weight double")
    got = {r.source: r.target for r in fill_targets(df, share, 2).collect()}
    assert got == pytest.approx(clamp_and_reshare(sizes, weights, share * sum(sizes.values()), 2))


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i * 7919 % 97), f"s{i % 4 * (i % 3)}", "x") for i in range(900)]
    rows += [(1000, None, "s0", "x"), (1001, "", None, "x"), (1002, "one two", None, "x"), (1003, "x\u00a0y z", "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix(docs.repartition(7)).collect()))
    assert len(got) == len(rows) and {r.doc_id: r.size for r in got}[1003] == 2
    assert all(0 <= r.repeats <= 2 for r in got)
    source = {i: s for i, _, s, _ in rows}
    for s in set(source.values()):
        own = [r for r in got if source[r.doc_id] == s]
        taken = sum(r.size * r.repeats for r in own)
        assert abs(taken - own[0].target) <= max(1, 0.5 * min(r.size for r in own if r.size))
        assert own[0].source_size == sum(r.size for r in own)


def test_no_documents(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
