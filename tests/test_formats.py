"""Display formats and small column helpers, on hand-computed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.functions import format as fmt


def one(spark, expr, schema, *values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_full_name_treats_null_as_empty(spark):
    df = spark.createDataFrame([("Ada", None), (None, "Lovelace"), ("Ada", "Lovelace")],
                               "a string, b string")
    got = [r[0] for r in df.select(fmt.full_name("a", "b")).collect()]
    assert got == ["Ada ", " Lovelace", "Ada Lovelace"]


def test_text_length_ignores_trailing_spaces_only(spark):
    assert one(spark, fmt.text_length("x"), "x string", "ab  ", "  ab", "å🙂") == [2, 4, 2]


def test_year_diff_counts_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31), dt.date(2001, 1, 1))], "a date, b date")
    assert df.select(fmt.year_diff("a", "b")).first()[0] == 1


def test_format_money(spark):
    values = [Decimal(v) if v is not None else None
              for v in ("0", "5", "0.125", "1234567.5", "-5", "-1234.5", None)]
    got = one(spark, fmt.format_money("x"), "x decimal(20,4)", *values)
    assert got == ["00.00:-", "05.00:-", "00.13:-", "1,234,567.50:-", "-05.00:-",
                   "-1,234.50:-", None]


def test_format_units(spark):
    assert one(spark, fmt.format_units("x"), "x bigint", 0, 5, 1234, -3, None) == [
        "00 st", "05 st", "1,234 st", "-03 st", None]


def test_format_rating_rounds_exact_mean_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(17, 4), (25_000 * 5 + 75_001 * 4, 100_001), (None, 0), (-1, 4), (9, 2)],
        "s bigint, n bigint")
    got = [r[0] for r in df.select(fmt.format_rating("s", "n")).collect()]
    assert got == ["4.3", "4.2", "-", "-0.3", "4.5"]


def test_format_weight(spark):
    assert one(spark, fmt.format_weight("x"), "x double", 55.0, 1234.5, 12345.0, None) == [
        "55g", "1235g", "12345g", None]


def test_format_datetime_sv(spark):
    got = one(spark, fmt.format_datetime_sv("x"), "x timestamp_ntz",
              dt.datetime(2024, 5, 3, 7, 5), dt.datetime(2021, 12, 24, 23, 59), None)
    assert got == ["07:05 - 3 maj 2024", "23:59 - 24 december 2021", None]


def test_age_label(spark):
    df = spark.createDataFrame([(94, True), (52, False)], "a int, d boolean")
    got = [r[0] for r in df.select(fmt.age_label("a", "d")).collect()]
    assert got == ["94 år (Död)", "52 år"]


def test_price_is_exact_before_arithmetic(spark):
    df = spark.createDataFrame([(0.1, 3)], "p double, q int")
    assert str(df.select(fmt.line_value("q", "p")).first()[0]) == "0.3000"
    assert df.select(F.lit(1)).count() == 1
