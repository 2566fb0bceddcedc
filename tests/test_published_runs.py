"""Published versions, the monthly stock and the nightly run, against a plain replay of the moves."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stockroom import jobs
from stockroom.operators import monthly_stock, nightly, quality, stock_history
from stockroom.sources.published import Published
from stockroom.sources.tables import Tables
from tests.move_replay import replay


def store_figures(stock: dict, stores: list, prices: dict) -> set:
    held = defaultdict(list)
    for (store, isbn), quantity in stock.items():
        held[store].append((quantity, prices.get(isbn)))
    found = set()
    for store in stores:
        copies = [q for q, _ in held[store.id] if q is not None]
        worth = [q * Decimal(p).quantize(Decimal("0.0001"), ROUND_HALF_UP) for q, p in held[store.id] if None not in (q, p)]
        found.add((store.id, store.name, len(held[store.id]), sum(copies) if copies else None, sum(worth) if worth else None))
    return found


def test_readers_see_only_published_versions(spark, tmp_path):
    shop = Published(spark, str(tmp_path))
    assert shop.newest() == (0, None)
    for version, n in (("2026-01-01", 1), ("17", 2)):
        shop.write("a", version, spark.range(n))
        shop.write("b", version, spark.range(10 * n))
        if version == "2026-01-01":
            shop.publish(version)
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW published_a AS SELECT * FROM {shop.relation('a')}")
        assert (spark.table("published_a").count(), shop.read("b").count()) == (1, 10)
    shop.publish("17")
    shop.publish("17")
    assert shop.newest() == (2, "17")
    assert (spark.table("published_a").count(), shop.read("b").count()) == (2, 20)


def test_every_month_matches_a_replay(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    got = defaultdict(set)
    for month, *figures in jobs.monthly_store_stock(spark, small_dir, str(tmp_path)).collect():
        got[month].add(tuple(figures))
    stock, stores = [tuple(r) for r in tables["stores_inventory"].collect()], tables["stores"].collect()
    prices = {r.isbn13: r.price for r in tables["books"].collect()}
    requests = tables["move_requests"].collect()
    months = {r.requested_at.date().replace(day=1) for r in requests}
    assert set(got) == months and len(months) > 6
    for month in sorted(months)[::4] + [max(months)]:
        done = [r for r in requests if r.requested_at.date().replace(day=1) <= month]
        assert got[month] == store_figures(replay(stock, {s.id for s in stores}, done)[1], stores, prices)
    # The view stays at the last month, and a rerun gives the same rows.
    assert {tuple(r) for r in spark.table(monthly_stock.VIEW).collect()} == got[max(months)]
    again = jobs.monthly_store_stock(spark, small_dir, str(tmp_path))
    assert again.count() == sum(map(len, got.values()))


def test_one_pass_finds_the_months_for_which_each_stock_row_holds(spark):
    stock = spark.createDataFrame([(1, "a", 2), (2, "a", 1), (3, "b", None), (3, "c", 1), (3, "c", 2)],
                                  "store_id long, isbn string, quantity int")
    # January moves all copies to store 2, February moves them back, March moves one there and back.
    moves = [(1, 1, 1, 2, 2), (2, 2, 2, 1, 3), (2, 2, 2, 1, 3), (3, 3, 1, 2, 1), (4, 3, 2, 1, 1), (5, 3, 3, 1, 9)]
    requests = spark.createDataFrame([(seq, datetime(2026, m, 5), a, b, "a", n) for seq, m, a, b, n in moves],
                                     "seq long, requested_at timestamp_ntz, from_store_id long, to_store_id long, isbn string, quantity int")
    rows = stock_history.history(stock, requests, spark.createDataFrame([(1,), (2,), (3,)], "id long")).localCheckpoint()
    january = 2026 * 12 + 1
    held = {(r.store_id, r.isbn, r.quantity, r.since, r.until) for r in rows.where("kind = 'stock'").collect()}
    assert held == {(1, "a", 2, 0, january), (2, "a", 1, 0, january), (2, "a", 3, january, january + 1),
                    (1, "a", 3, january + 1, stock_history.OPEN), (3, "b", None, 0, stock_history.OPEN)}
    march = stock_history.at_end_of(rows, january + 2).collect()
    assert {(r.seq, r.status) for r in march if r.kind == "outcome"} == {(3, "moved"), (4, "moved"), (5, "insufficient_stock")}
    assert {(r.store_id, r.isbn, r.quantity) for r in march if r.kind == "quarantine"} == {(3, "c", 1), (3, "c", 2)}


def test_no_requests_no_months(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    none = tables.with_table("move_requests", tables["move_requests"].limit(0))
    assert monthly_stock.monthly_store_stock(spark, none, small_dir, str(tmp_path)).count() == 0


def test_a_stopped_night_is_invisible_and_a_rerun_completes_it(spark, small_dir, tmp_path, monkeypatch):
    def stops(tables):
        raise RuntimeError("stopped")

    out = str(tmp_path)
    with monkeypatch.context() as patched:
        patched.setitem(nightly.REPORTS, "review_listing", stops)
        with pytest.raises(RuntimeError):
            jobs.nightly_bookshop_run(spark, small_dir, out)
    published = Published(spark, f"{out}/stockroom/nightly")
    assert published.newest() == (0, None)
    first = {tuple(r) for r in jobs.nightly_bookshop_run(spark, small_dir, out).collect()}
    second = jobs.nightly_bookshop_run(spark, small_dir, out).collect()
    assert published.newest()[0] == 1 and len(second) == len(first) and {tuple(r) for r in second} == first

    clean = quality.load_clean_tables(spark, small_dir, out)
    stock, stores = [tuple(r) for r in clean["stores_inventory"].collect()], clean["stores"].collect()
    after = replay(stock, {s.id for s in stores}, clean["move_requests"].collect())[1]
    assert first == store_figures(after, stores, {r.isbn13: r.price for r in clean["books"].collect()})
    assert sum(q for *_, q in stock if q is not None) == sum(q for q in after.values() if q is not None)
    assert published.read("titles_per_author").count() > 0 and published.read("moves").where("kind = 'outcome'").count() > 0
