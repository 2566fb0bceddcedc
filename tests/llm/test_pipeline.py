"""Stages of the corpus pipeline on small tables with odd ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_with_shared_or_no_ids_are_taken_as_often_as_others(spark):
    # Made-up rows of one source, which is to be taken one and a half times.
    rows = [(1, "one two three", "en", "web", 13)] * 2 + [(None, "four five six", "en", "web", 13)] + [
        (i, f"text number {i}", "en", "web", 13) for i in range(2, 30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = corpus_pipeline.mixed_sources(spark, docs, "")
    assert got.columns == docs.columns
    copies = Counter(r.text for r in got.collect())
    assert copies["one two three"] in (2, 4) and copies["four five six"] in (1, 2)
    assert corpus_pipeline.mixed_sources(spark, docs.limit(0), "").count() == 0


def test_one_of_each_group_keeps_rows_without_id(spark):
    # Made-up rows: two copies of a text, another text, and one without an id.
    text = " ".join(f"word{i}" for i in range(40))
    other = " ".join(f"other{i}" for i in range(40))
    rows = [(1, text, "en", "a", 9), (2, text, "en", "a", 9), (3, other, "en", "b", 9), (None, other + " and more than that", "en", None, 9)]
    got = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    ids = [r.doc_id for r in got.collect()]
    assert 1 in ids and 2 not in ids and len(ids) == len(set(ids)) and got.columns == SCHEMA.replace(",", "").split()[::2]


def test_token_ids_are_decoded_after_all_are_encoded(spark):
    # Made-up rows, one of them without a text.
    docs = spark.createDataFrame([(1, "one two", "en", "a", 7), (1, "one two", "en", "a", 7), (None, None, None, None, None)], SCHEMA)
    got = corpus_pipeline.token_ids(spark, docs, "")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1  # each one is a Python worker in every task
    rows = sorted((r.doc_id or 0, r.n_tokens, r.restored) for r in got.collect())
    assert rows == [(0, 0, True), (1, 2, True), (1, 2, True)]


def test_decoding_reads_no_texts(spark):
    # Made-up rows; a text must come back with its spaces, letters and line ends.
    docs = spark.createDataFrame([(1, " two  spaces\r\n", "en", "a", 14), (2, "åäö 漢字 🙂", None, "b", 8), (3, "", "en", "b", 0)], SCHEMA)
    got = corpus_pipeline.token_ids(spark, docs, "")
    assert "text:string" not in got._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.restored for r in got.collect()} == {1: True, 2: True, 3: True}
