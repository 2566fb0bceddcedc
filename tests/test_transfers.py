"""Stock transfers: the rule table by hand, the batch against a sequential replay, and laws."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators import transfers
from stockroom.sources import schema as S
from tests.conftest import assert_same_rows
from tests.move_replay import replay

ISBN = "9780000000002"
A, B, C, D, UNKNOWN = 1, 2, 3, 4, 99
START = [(A, ISBN, 5), (B, ISBN, 2), (C, ISBN, None)]


def _stock(spark, rows=START):
    return spark.createDataFrame(rows, S.STORES_INVENTORY.schema)


def _stores(spark):
    return spark.createDataFrame([(s, f"S{s}", "x", None, None) for s in (A, B, C, D)],
                                 S.STORES.schema)


def _requests(spark, moves):
    ts = dt.datetime(2026, 1, 1)
    rows = [(i + 1, ts + dt.timedelta(minutes=i), src, dst, ISBN, n)
            for i, (src, dst, n) in enumerate(moves)]
    return spark.createDataFrame(rows, S.MOVE_REQUESTS.schema)


def _as_dict(df):
    return {(r["store_id"], r["isbn"]): r["quantity"] for r in df.collect()}


CASES = [
    ([(A, B, 1)], ["moved"], {A: 4, B: 3, C: None}),
    ([(A, D, 5)], ["moved"], {B: 2, C: None, D: 5}),
    ([(A, A, 5)], ["moved"], {A: 5, B: 2, C: None}),
    ([(A, D, 0)], ["moved"], {A: 5, B: 2, C: None, D: 0}),
    ([(A, B, 6), (C, A, 1), (D, A, 1)], ["insufficient_stock"] * 3, {A: 5, B: 2, C: None}),
    ([(A, B, -1), (A, B, None)], ["invalid_quantity"] * 2, {A: 5, B: 2, C: None}),
    ([(A, UNKNOWN, 1), (A, None, 1)], ["unknown_destination"] * 2, {A: 5, B: 2, C: None}),
    ([(A, C, 1)], ["null_destination_quantity"], {A: 5, B: 2, C: None}),
    ([(B, D, 4), (A, B, 3), (B, D, 4)], ["insufficient_stock", "moved", "moved"],
     {A: 2, B: 1, C: None, D: 4}),
]


@pytest.mark.parametrize("moves,statuses,after", CASES)
def test_transfer_rules(spark, tmp_path, moves, statuses, after):
    run = transfers.run_moves(spark, _stock(spark), _requests(spark, moves), _stores(spark),
                              str(tmp_path / "run"))
    got = {r["seq"]: r["status"] for r in run.outcomes(spark).collect()}
    assert [got[i + 1] for i in range(len(moves))] == statuses
    assert _as_dict(run.stock(spark)) == {(s, ISBN): q for s, q in after.items()}


def test_single_move_follows_the_same_rules(spark, tmp_path):
    for i, (moves, statuses, after) in enumerate(CASES):
        if len(moves) != 1:
            continue
        (src, dst, n), = moves
        res = transfers.move_book(spark, _stock(spark), _stores(spark), src, dst, ISBN, n,
                                  str(tmp_path / f"m{i}"))
        assert res.status == statuses[0]
        assert _as_dict(res.stock(spark)) == {(s, ISBN): q for s, q in after.items()}


def test_ambiguous_keys_are_quarantined_and_block_moves(spark, tmp_path):
    rows = START + [(B, ISBN, 7), (A, ISBN, 5)]  # B now has two quantities; A repeats exactly
    run = transfers.run_moves(spark, _stock(spark, rows), _requests(spark, [(A, B, 1), (A, D, 1)]),
                              _stores(spark), str(tmp_path / "run"))
    got = {r["seq"]: r["status"] for r in run.outcomes(spark).collect()}
    assert got == {1: "ambiguous_stock", 2: "moved"}
    assert _as_dict(run.stock(spark)) == {(A, ISBN): 4, (C, ISBN): None, (D, ISBN): 1}
    assert sorted(r["quantity"] for r in run.quarantine(spark).collect()) == [2, 7]


def test_redelivered_and_shuffled_requests_apply_once_in_seq_order(spark, tmp_path):
    req = _requests(spark, [(A, B, 3), (A, B, 3)])
    twice = req.unionByName(req.where("seq = 1")).orderBy(F.desc("seq"))
    run = transfers.run_moves(spark, _stock(spark), twice, _stores(spark), str(tmp_path / "run"))
    got = {r["seq"]: r["status"] for r in run.outcomes(spark).collect()}
    assert got == {1: "moved", 2: "insufficient_stock"}


def test_every_partition_gets_moves_to_fold(spark, data_dir):
    t = jobs.Tables(spark, data_dir)
    for shard in (F.lit(True), transfers.isbn_shard(4) == 0):
        folded = transfers.move_fold(t["stores_inventory"].where(shard), t["move_requests"].where(shard),
                                     t["stores"], 8)
        assert folded.select(F.spark_partition_id()).distinct().count() == 8


def test_move_balance_leads_to_the_stock_after_the_moves(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        after = {r[0]: r[1] or 0 for r in jobs.move_books_batch_stock(spark, folder)
                 .groupBy("store_id").agg(F.sum("quantity")).collect()}
        rows = jobs.store_move_balance(spark, folder).collect()
        assert sum(r.received for r in rows) > 0
        assert all(r.starting_copies + r.net_change == after.get(r.store_id, 0) for r in rows)


def _replayed(data_dir):
    stock = [tuple(r.values()) for r in pq.read_table(f"{data_dir}/stores_inventory.parquet")
             .select(["store_id", "isbn", "quantity"]).to_pylist()]
    stores = {r["id"] for r in pq.read_table(f"{data_dir}/stores.parquet").to_pylist()}
    reqs = pq.read_table(f"{data_dir}/move_requests.parquet").to_pylist()
    return replay(stock, stores, reqs)


def test_batch_equals_sequential_replay(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        status, stock, _ = _replayed(folder)
        got = {r["seq"]: r["status"] for r in jobs.move_books_batch(spark, folder).collect()}
        assert got == status
        assert _as_dict(jobs.move_books_batch_stock(spark, folder)) == stock


def test_batch_does_not_depend_on_partitioning(spark, small_dir, tmp_path):
    t = jobs.Tables(spark, small_dir)
    results = []
    for parts in (1, 3, 16):
        df = transfers.move_fold(t["stores_inventory"], t["move_requests"], t["stores"], parts)
        results.append(sorted(tuple(r) for r in df.where("kind = 'outcome'")
                              .select("seq", "status").collect()))
    assert results[0] == results[1] == results[2]


def test_incremental_runs_equal_one_run(spark, data_dir):
    one = {r["seq"]: r["status"] for r in jobs.move_books_batch(spark, data_dir).collect()}
    two = [r for r in jobs.move_books_incremental(spark, data_dir).collect()]
    assert len(two) == len(one) and {r["seq"]: r["status"] for r in two} == one


def test_copies_are_conserved_and_keys_unique(spark, data_dir):
    rows = jobs.stock_conservation_check(spark, data_dir).collect()
    assert rows and all(r["copies_before"] == r["copies_after"] for r in rows)
    after = jobs.move_books_batch_stock(spark, data_dir)
    assert after.count() == after.select("store_id", "isbn").distinct().count()


def test_precheck_matches_reference_sql(spark, data_dir, duck):
    assert_same_rows(jobs.request_precheck(spark, data_dir), duck, transfers.REQUEST_PRECHECK_SQL)


def test_outcome_summary_and_diff_agree_with_replay(spark, data_dir):
    status, after, ambiguous = _replayed(data_dir)
    summary = jobs.move_outcome_summary(spark, data_dir).collect()
    assert sum(r["requests"] for r in summary) == len(status)
    diff = {(r["store_id"], r["isbn"]): r["change"]
            for r in jobs.stock_snapshot_diff(spark, data_dir).collect()}
    stock = [tuple(r.values()) for r in pq.read_table(f"{data_dir}/stores_inventory.parquet")
             .select(["store_id", "isbn", "quantity"]).to_pylist()]
    before = {}
    for s, i, q in stock:
        before.setdefault((s, i), set()).add(q)
    before = {k: next(iter(v)) for k, v in before.items() if len(v) == 1}
    want = {}
    for k in set(before) | set(after):
        if k not in after:
            want[k] = "deleted"
        elif k not in before:
            want[k] = "inserted"
        elif before[k] != after[k]:
            want[k] = "updated"
    assert diff == want


def test_reports_after_moves_read_the_new_snapshot(spark, data_dir):
    _, after, _ = _replayed(data_dir)
    rows = jobs.store_inventory_summary_after_moves(spark, data_dir).collect()
    assert sum(r["titlar"] for r in rows) <= len(after)
    assert spark.table("store_inventory_summary_after_moves").columns == [
        "Namn", "Titlar", "Totalt i lager", "Lagervärde (SEK)"]
    details = jobs.store_inventory_details_after_moves(spark, data_dir)
    assert details.count() > 0


def test_single_move_reports_its_status_and_refuses_half_a_request(spark, small_dir):
    with pytest.raises(ValueError):
        jobs.move_book(spark, small_dir, to_store_id=2, isbn="9780000000002")
    jobs.move_book(spark, small_dir, from_store_id=-1, to_store_id=2, isbn="9780000000002")
    outcome = spark.table("move_book_outcome").first()
    assert (outcome.from_store_id, outcome.quantity) == (-1, 1) and outcome.status
