"""Streams over tables split into arrival-ordered files, with a restart halfway."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stockroom import jobs
from stockroom.operators import quality
from stockroom.streaming import reviews as stream_reviews
from tests.conftest import bag, duck_over
from tests.move_replay import replay

STATIC = ("authors", "books", "stores", "publishers", "customers", "stores_inventory",
          "book_authors", "book_genres", "book_publishers", "book_reviews", "nation")


def _split(data_dir: str, table: str, dest: str, pieces: int, first: int) -> list[str]:
    """Copy the other tables, and write the first ``first`` of ``pieces`` chunks of ``table``."""
    os.makedirs(dest, exist_ok=True)
    for t in STATIC + ("reviews", "move_requests"):
        if t != table and not os.path.exists(f"{dest}/{t}.parquet"):
            pq.write_table(pq.read_table(f"{data_dir}/{t}.parquet"), f"{dest}/{t}.parquet")
    rows = pq.read_table(f"{data_dir}/{table}.parquet")  # stored (arrival) order
    os.makedirs(f"{dest}/{table}.parquet", exist_ok=True)
    size = -(-rows.num_rows // pieces)
    names = []
    for i in range(pieces):
        names.append(f"{dest}/{table}.parquet/part-{i:04d}.parquet")
    for i in range(first):
        pq.write_table(rows.slice(i * size, size), names[i])
    return names


def _add_rest(data_dir: str, table: str, names: list[str], start: int) -> None:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    size = -(-rows.num_rows // len(names))
    for i in range(start, len(names)):
        pq.write_table(rows.slice(i * size, size), names[i])


def test_move_stream_with_late_requests_and_a_restart(spark, data_dir, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    names = _split(data_dir, "move_requests", src, pieces=8, first=4)
    jobs.move_requests_stream(spark, src, output_dir=out, max_files_per_trigger=1)
    _add_rest(data_dir, "move_requests", names, 4)  # the stream stops and starts again
    got = {r["seq"]: r["status"] for r in
           jobs.move_requests_stream(spark, src, output_dir=out, max_files_per_trigger=1).collect()}
    stock_rows = [tuple(r.values()) for r in pq.read_table(f"{data_dir}/stores_inventory.parquet")
                  .select(["store_id", "isbn", "quantity"]).to_pylist()]
    stores = {r["id"] for r in pq.read_table(f"{data_dir}/stores.parquet").to_pylist()}
    status, stock, _ = replay(stock_rows, stores,
                              pq.read_table(f"{data_dir}/move_requests.parquet").to_pylist())
    assert got == status
    final = spark.read.parquet(f"{out}/move_requests_stream/stock").collect()
    assert {(r["store_id"], r["isbn"]): r["quantity"] for r in final} == stock


def test_check_requests_stream_reports_each_problem_once(spark, data_dir, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    names = _split(data_dir, "move_requests", src, pieces=6, first=3)
    jobs.check_move_requests_stream(spark, src, output_dir=out, max_files_per_trigger=1)
    _add_rest(data_dir, "move_requests", names, 3)
    got = jobs.check_move_requests_stream(spark, src, output_dir=out, max_files_per_trigger=1)
    want = duck_over(data_dir).execute(quality.CHECK_MOVE_REQUESTS_SQL).fetchall()
    assert bag(got.collect()) == bag(want)


@pytest.mark.parametrize("name,sql", [
    ("book_ratings_stream", stream_reviews.BOOK_RATINGS_STREAM_SQL),
    ("review_ingest_stream", stream_reviews.REVIEW_INGEST_STREAM_SQL),
])
def test_review_streams_end_with_the_batch_result(spark, data_dir, tmp_path, name, sql):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    names = _split(data_dir, "reviews", src, pieces=6, first=3)
    getattr(jobs, name)(spark, src, output_dir=out, max_files_per_trigger=2)
    _add_rest(data_dir, "reviews", names, 3)
    got = getattr(jobs, name)(spark, src, output_dir=out, max_files_per_trigger=2)
    assert bag(got.collect()) == bag(duck_over(data_dir).execute(sql).fetchall())


def test_review_report_stream_ends_with_the_batch_report(spark, data_dir, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    names = _split(data_dir, "reviews", src, pieces=6, first=3)
    jobs.review_listing_stream(spark, src, output_dir=out, max_files_per_trigger=2)
    _add_rest(data_dir, "reviews", names, 3)
    got = jobs.review_listing_stream(spark, src, output_dir=out, max_files_per_trigger=2)
    assert bag(got.collect()) == bag(jobs.review_listing(spark, data_dir).collect())


def test_ingest_quarantines_ids_repeated_in_later_files(spark, data_dir, tmp_path):
    import pyarrow as pa
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    names = _split(data_dir, "reviews", src, pieces=2, first=1)
    first = pq.read_table(names[0]).slice(0, 1)
    jobs.review_ingest_stream(spark, src, output_dir=out)
    # Made-up redelivery: the first review's id arrives again, in a later file.
    pq.write_table(pa.concat_tables([first]), names[1])
    clean = jobs.review_ingest_stream(spark, src, output_dir=out)
    rid = first.column("id")[0].as_py()
    assert clean.where(f"id = {rid}").count() == 0
    rules = spark.read.parquet(f"{out}/review_ingest_stream/quarantine").where(f"id = {rid}")
    assert rules.count() == 2 and all("primary_key" in r["rules"] for r in rules.collect())
    assert Counter(r["id"] for r in clean.collect()).most_common(1)[0][1] == 1


def test_move_stream_with_arrival_order_shuffled(spark, small_dir, tmp_path):
    """Requests arriving in a random order, so many come after later seqs of their ISBN."""
    import random

    import pyarrow as pa

    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    names = _split(small_dir, "move_requests", src, pieces=6, first=0)
    rows = pq.read_table(f"{small_dir}/move_requests.parquet")
    order = list(range(rows.num_rows))
    random.Random(7).shuffle(order)
    shuffled = rows.take(pa.array(order))
    size = -(-rows.num_rows // len(names))
    for i in range(3):
        pq.write_table(shuffled.slice(i * size, size), names[i])
    jobs.move_requests_stream(spark, src, output_dir=out, max_files_per_trigger=1)
    for i in range(3, len(names)):
        pq.write_table(shuffled.slice(i * size, size), names[i])
    got = {r["seq"]: r["status"] for r in
           jobs.move_requests_stream(spark, src, output_dir=out, max_files_per_trigger=1).collect()}
    stock_rows = [tuple(r.values()) for r in pq.read_table(f"{small_dir}/stores_inventory.parquet")
                  .select(["store_id", "isbn", "quantity"]).to_pylist()]
    stores = {r["id"] for r in pq.read_table(f"{small_dir}/stores.parquet").to_pylist()}
    status, stock, _ = replay(stock_rows, stores, rows.to_pylist())
    assert got == status
    final = spark.read.parquet(f"{out}/move_requests_stream/stock").collect()
    assert {(r["store_id"], r["isbn"]): r["quantity"] for r in final} == stock
