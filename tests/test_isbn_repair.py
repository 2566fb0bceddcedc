"""Repair of broken ISBNs: reference SQL and hand-made texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators import isbn_repair
from tests.conftest import assert_same_rows, duck_over


def test_matches_reference_sql(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        assert_same_rows(jobs.match_broken_isbns(spark, folder), duck_over(folder), isbn_repair.MATCH_BROKEN_ISBNS_SQL)


@pytest.mark.parametrize("text, plain", [
    ("978-0-306-40615-7", "9780306406157"), ("978030640615", "9780306406157"), ("978 0306406157 ", "9780306406157"),
    ("9780306406150", "9780306406150"), ("978-030640615", "9780306406157"), ("97803064061", None), ("97803064061X7", None),
    ("", None), ("97803064061577", None), ("978000000000", "9780000000002")])
def test_plain_form(spark, text, plain):
    assert spark.createDataFrame([(text,)], "t string").select(isbn_repair.plain_isbn(F.col("t"))).first()[0] == plain


def test_two_books_with_one_plain_form_match_neither(spark):
    # Made-up keys: the first two books have the same plain form.
    books = spark.createDataFrame([("978-0306406157",), ("978030640615",), ("9780000000002",)], "isbn13 string")
    used = [("9780306406157",), ("978000000000",), ("978000000000",), ("unknown",), ("9780000000002",), (None,)]
    tables = {t: spark.createDataFrame(used if t == "move_requests" else [], "isbn string") for t in isbn_repair.USERS}
    got = {tuple(r) for r in isbn_repair.match_broken_isbns({"books": books, **tables}).collect()}
    assert got == {("9780306406157", None, 2, 1), ("978000000000", "9780000000002", 1, 2), ("unknown", None, 0, 1)}
