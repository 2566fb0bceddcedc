"""Single moves on the bucketed stock against a plain replay."""

from __future__ import annotations

import random

from stockroom.operators import stock_buckets
from stockroom.sources import schema as S
from tests.move_replay import replay


def as_dict(df) -> dict:
    return {(r.store_id, r.isbn): r.quantity for r in df.collect()}


def test_moves_one_after_another_match_a_replay(spark, tmp_path):
    # Made-up stock of 40 ISBNs in 3 stores, one key of which is ambiguous.
    r = random.Random(6)
    rows = [(s, f"isbn-{i}", r.choice([None, 0, 3, 9])) for i in range(40) for s in (1, 2, 3) if r.random() < 0.7]
    rows += [(1, "isbn-x", 1), (1, "isbn-x", 2)]
    stores = spark.createDataFrame([(i, "S", "x", None, None) for i in (1, 2, 3)], S.STORES.schema)
    stock_buckets.lay_out(spark.createDataFrame(rows, S.STORES_INVENTORY.schema), f"{tmp_path}/layout", bucket_rows=20)
    stock = stock_buckets.BucketedStock(spark, f"{tmp_path}/layout", f"{tmp_path}/moves")
    assert stock.buckets == -(-len(rows) // 20)
    before, start = stock.stock(), as_dict(stock.stock())
    requests = [{"seq": i, "from_store_id": r.choice([1, 2, 3]), "to_store_id": r.choice([1, 2, 3, 9]),
                 "isbn": f"isbn-{r.choice([1, 1, 2, 3, 'x'])}", "quantity": r.choice([0, 1, 3])} for i in range(12)]
    got = [stock.move(stores, q["from_store_id"], q["to_store_id"], q["isbn"], q["quantity"]) for q in requests]
    status, after, _ = replay(rows, {1, 2, 3}, requests)
    assert got == list(status.values()) and "moved" in got
    assert as_dict(stock.stock()) == after
    assert sorted(x.quantity for x in stock.quarantine().collect()) == [1, 2]
    assert as_dict(before) == start  # the stock before the moves stays readable


def test_a_move_reads_one_bucket(spark, tmp_path):
    rows = [(1, f"isbn-{i}", 5) for i in range(60)]
    stock_buckets.lay_out(spark.createDataFrame(rows, S.STORES_INVENTORY.schema), f"{tmp_path}/layout", bucket_rows=10)
    stock = stock_buckets.BucketedStock(spark, f"{tmp_path}/layout", f"{tmp_path}/moves")
    own = stock.bucket(stock.bucket_of("isbn-7"))
    assert "isbn-7" in {x.isbn for x in own.collect()}
    plan = own._jdf.queryExecution().executedPlan().toString()
    assert "(bucket#" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert 0 < own.count() < 30
