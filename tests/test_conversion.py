"""Typed loads of exported text: reference SQL and hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators import conversion
from stockroom.sources import schema as S
from tests.conftest import assert_same_rows, duck_over


def test_export_matches_reference_sql(spark, data_dir, odd_dir, tmp_path):
    for folder in (data_dir, odd_dir):
        assert_same_rows(jobs.load_books_export(spark, folder, str(tmp_path)), duck_over(folder), conversion.LOAD_BOOKS_EXPORT_SQL)


@pytest.mark.parametrize("text, value", [
    ("149.99", 149.99), (" 149.99  ", 149.99), ("-0.5", -0.5), ("007", 7.0), ("149,99", None), ("149.99 kr", None),
    ("", None), ("  ", None), ("1e3", None), (".5", None), ("5.", None), ("+5", None), ("NaN", None), ("Infinity", None),
    ("٣", None), ("5\n", None), ("\t5", None), ("1" + "0" * 400, None), (None, None)])
def test_decimals(spark, text, value):
    assert _one(spark, conversion.text_to_double, text, "string") == value


@pytest.mark.parametrize("text, value", [
    ("1564-04-26", dt.date(1564, 4, 26)), ("2024-02-29", dt.date(2024, 2, 29)), ("1500-02-29", None), ("1500-02-28", dt.date(1500, 2, 28)),
    ("2023-02-29", None), (" 2024-05-01 ", dt.date(2024, 5, 1)), ("0001-01-01", dt.date(1, 1, 1)), ("0000-01-01", None),
    ("2024-5-1", None), ("20240501", None), ("01/05/2024", None), ("2024-05-01 10:00", None), ("2024-05", None), ("", None)])
def test_dates(spark, text, value):
    assert _one(spark, conversion.text_to_date, text, "string") == value


@pytest.mark.parametrize("number, value", [
    (312.75, 312), (-0.9, 0), (-3.5, -3), (2147483647.5, 2147483647), (2147483648.0, None), (-2147483648.9, -2147483648),
    (-2147483649.0, None), (float("nan"), None), (float("inf"), None), (1e300, None)])
def test_whole_numbers(spark, number, value):
    assert _one(spark, conversion.double_to_int, number, "double") == value


def _one(spark, convert, value, kind):
    return spark.createDataFrame([(value,)], f"v {kind}").select(convert(F.col("v"))).first()[0]


def test_typed_and_quarantined_tables(spark, tmp_path):
    # Made-up lines: one good, one with three bad values, one with NULLs only.
    rows = [(1, "9780000000001", "A", None, "10.50", "2001-02-03", 12.0, 1.5, None, None, " 300 "),
            (2, "9780000000002", "B", None, "10,50", "3 maj", float("nan"), 2.0, None, None, "300 g"),
            (3, None, None, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, S.BOOKS_EXPORT.schema).write.parquet(f"{tmp_path}/books_export.parquet")
    got = conversion.load_books_export(spark, str(tmp_path), f"{tmp_path}/out")
    assert got.columns == ["line", *S.BOOKS.columns, "bad_columns"]
    assert {r.line: r.bad_columns for r in got.collect()} == {1: None, 2: "price,release_date,pages,weight", 3: None}
    books = spark.read.parquet(f"{tmp_path}/out/books")
    assert books.dtypes == [(f.name, f.dataType.simpleString()) for f in S.BOOKS.schema] and books.count() == 2
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert [(r.line, r.price, r.release_date, r.weight, r.bad_columns) for r in bad] == [
        (2, "10,50", "3 maj", "300 g", "price,release_date,pages,weight")]
