"""Exact deduplication against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import re

import pytest

from stockroom.llm.exact_dedup import exact_duplicates

TEXTS = ["a  b", "a b", "a\tb\r\n", "a b ", None, "", " ", " ", "a b", "é" * 50_000, "é" * 50_000,
         "a b", "x", "A b", "a b"] + ["same text"] * 40


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        norm = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(hashlib.sha256(norm.encode()).hexdigest(), []).append(doc_id)
    return sorted((i, min(g), len(g), i == min(g), h) for h, g in groups.items() for i in g)


@pytest.mark.parametrize("filter_bits", [1 << 20, 64])
def test_groups_equal_texts(spark, filter_bits):
    """A full filter only sends more rows through the shuffle."""
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                 "doc_id long, text string, keep_id string, bit0 int").repartition(5)
    got = exact_duplicates(docs, filter_bits)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a"), (None, "b")], "doc_id long, text string")
    got = {tuple(r)[:4] for r in exact_duplicates(docs).collect()}
    assert got == {(None, 2, 3, False), (2, 2, 3, True), (None, None, 1, True)}
