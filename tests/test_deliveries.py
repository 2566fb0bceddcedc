"""Deliveries: reference SQL, the merge against row-by-row additions, and hand-made lines."""

from __future__ import annotations

import random

from stockroom import jobs
from stockroom.operators import deliveries
from stockroom.sources import schema as S
from stockroom.sources.published import Published
from tests.conftest import assert_same_rows, duck_over

BOOK, NEW = "9780000000002", "9780000000019"


def test_matches_reference_sql(spark, data_dir, odd_dir, tmp_path):
    for folder in (data_dir, odd_dir):
        for _ in range(2):  # a rerun adds no line twice
            assert_same_rows(jobs.receive_deliveries(spark, folder, str(tmp_path)), duck_over(folder), deliveries.RECEIVE_DELIVERIES_SQL)


def test_merge_equals_adding_row_by_row(spark):
    # Made-up stock and deltas over few keys, NULL quantities on both sides.
    r = random.Random(4)
    stock = {(s, f"b{i}"): r.choice([None, 0, 5, -2]) for s in range(6) for i in range(6) if r.random() < 0.6}
    deltas = [(r.randrange(6), f"b{r.randrange(6)}", r.choice([None, 0, 1, 7])) for _ in range(80)]
    got = deliveries.upsert_add(spark.createDataFrame([(*k, q) for k, q in stock.items()], "store_id long, isbn string, quantity int"),
                                spark.createDataFrame(deltas, "store_id long, isbn string, quantity int"))
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    for store, isbn, n in deltas:
        if n is None:
            continue
        if (store, isbn) not in stock:
            stock[store, isbn] = n
        elif stock[store, isbn] is not None:
            stock[store, isbn] += n
    assert {(x.store_id, x.isbn): x.quantity for x in got.collect()} == stock


def test_reasons_and_repeated_registrations(spark, tmp_path):
    # Made-up lines: one per reason, one registered three times, one of another supplier, one for a new book.
    line = lambda i, note, store, isbn, n: (i, note, None, store, isbn, n)
    rows = [line(1, "AB-1 ", 1, BOOK, 5), line(2, "ab-1", 1, BOOK, 9), line(3, "AB-1", 1, BOOK, 5), line(4, "ÅB-1", 1, BOOK, 2),
            line(5, "X", 1, BOOK, None), line(6, "X", 9, BOOK, 1), line(7, "X", 1, "nothing", 1), line(8, "X", 2, BOOK, 1),
            line(9, "X", 3, BOOK, 1), line(10, "X", 1, NEW, 0)]
    book = lambda isbn: (isbn, "A", None, 1.0, None, 5, None, None, None, None)
    export = [(1, NEW, "B", None, "10.5", "2024-01-01", 9.0, None, None, None, None), (2, "nothing", "C", None, "1,5", "2024-01-01", 9.0, None, None, None, None)]
    tables = {"deliveries": rows, "books": [book(BOOK)], "stores": [(i, "S", "x", None, None) for i in (1, 2, 3)], "books_export": export,
              "stores_inventory": [(1, BOOK, 10), (1, BOOK, 10), (2, BOOK, 1), (2, BOOK, 2), (3, BOOK, None)]}
    tables = {name: spark.createDataFrame(r, S.spec(name).schema) for name, r in tables.items()}
    published = Published(spark, str(tmp_path))
    stock = deliveries.receive_deliveries(spark, tables, published, "one")
    assert {tuple(r) for r in stock.collect()} == {(1, BOOK, 17), (3, BOOK, None), (1, NEW, 0)}
    assert {r.line: r.reason for r in published.read("lines").collect()} == {
        1: None, 4: None, 5: "invalid_quantity", 6: "unknown_store", 7: "unknown_book", 8: "ambiguous_stock", 9: "null_stock_quantity", 10: None}
    assert sorted(r.isbn13 for r in published.read("books").collect()) == [BOOK, NEW]
    assert sorted(r.quantity for r in published.read("quarantine").collect()) == [1, 2]
