"""The five reports and their typed cores: reference SQL at sf0.01 and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom import jobs
from stockroom.sources import schema as S


def test_report_view_has_swedish_headers(spark, small_dir):
    jobs.titles_per_author(spark, small_dir)
    assert spark.table("titles_per_author").columns == ["Namn", "Ålder", "Titlar",
                                                        "Lagervärde (SEK)"]
    jobs.review_listing(spark, small_dir)
    assert spark.table("review_listing").columns == ["Bok", "Betyg", "Recension", "Användare",
                                                     "Datum"]


def _tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), S.spec(name).schema)
            for name in S.SPECS}


def test_pre_gregorian_birth_dates_survive(spark, data_dir, duck):
    got = {r["id"]: r["date_of_birth"] for r in
           jobs.Tables(spark, data_dir)["authors"].where("date_of_birth < date'1582-10-15'")
           .collect()}
    want = dict(duck.execute(
        "SELECT id, date_of_birth FROM authors WHERE date_of_birth < DATE '1582-10-15'").fetchall())
    assert got == want and got


def test_a_report_view_shows_stock_appended_later(spark, tmp_path):
    # Made-up rows: one store and one book; its stock arrives in two parts.
    book = ("9780000000001", "A", None, 2.5, dt.date(2001, 1, 1), 1, None, None, None, None)
    parts = _tables(spark, stores=[(1, "Bok", "Gatan 1", None, None)], books=[book],
                    stores_inventory=[(1, "9780000000001", 4)])
    for name in ("stores", "books", "stores_inventory"):
        parts[name].write.parquet(f"{tmp_path}/{name}.parquet")
    jobs.store_inventory_summary(spark, str(tmp_path))
    assert [tuple(r)[1:3] for r in spark.table("store_inventory_summary").collect()] == [(1, "04 st")]
    parts["stores_inventory"].write.mode("append").parquet(f"{tmp_path}/stores_inventory.parquet")
    assert [tuple(r)[1:3] for r in spark.table("store_inventory_summary").collect()] == [(2, "08 st")]


def test_a_report_view_reads_a_missing_column_as_null(spark, tmp_path):
    # Made-up rows: stock files without a quantity.
    parts = _tables(spark, stores=[(1, "Bok", "Gatan 1", None, None)], stores_inventory=[(1, "9780000000001", 4)])
    for name in ("stores", "books"):
        parts[name].write.parquet(f"{tmp_path}/{name}.parquet")
    parts["stores_inventory"].drop("quantity").write.parquet(f"{tmp_path}/stores_inventory.parquet")
    assert [tuple(r) for r in jobs.store_inventory_summary(spark, str(tmp_path)).collect()] == [("Bok", 1, None, None)]
