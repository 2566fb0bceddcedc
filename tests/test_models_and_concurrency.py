"""The rating model on held-out reviews, random stock bounds and concurrent moves."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators import rating_model, transfers
from stockroom.sources.tables import Tables


def test_rating_model_meets_held_out_quality(spark, data_dir, tmp_path):
    reviews = Tables(spark, data_dir)["reviews"]
    path = str(tmp_path / "model")
    model = rating_model.fit_rating_model(reviews, path)
    held = rating_model.held_out_set(reviews)
    pred = rating_model.predict_ratings(PipelineModel.load(path), held)
    j = pred.join(held.select("id", "rating"), "id")
    r = j.agg(F.count(F.lit(1)).alias("n"),
              F.avg((F.col("predicted_rating") == F.col("rating")).cast("double")).alias("exact"),
              F.avg((F.abs(F.col("predicted_rating") - F.col("rating")) <= 1).cast("double"))
              .alias("near")).first()
    assert r["n"] == held.count()
    assert r["exact"] >= 0.40 and r["near"] >= 0.80
    assert pred.where(~F.col("predicted_rating").between(0, 5)).count() == 0
    assert model is not None


def test_seeded_stock_is_uniform_enough(spark, data_dir):
    df = jobs.seed_random_stock(spark, data_dir)
    n = df.count()
    assert n == Tables(spark, data_dir)["stores_inventory"].count()
    slack = 0.01 + 3 / math.sqrt(n)
    shares = {r["b"]: r["c"] / n for r in
              df.groupBy((F.col("quantity") / 100).cast("int").alias("b")).agg(
                  F.count(F.lit(1)).alias("c")).collect()}
    assert set(shares) == set(range(10))
    assert all(abs(s - 0.1) <= slack for s in shares.values())
    mean = df.agg(F.avg("quantity")).first()[0]
    assert abs(mean - 499.5) <= 30 + 3000 / math.sqrt(n)


def test_concurrent_jobs_equal_one_batch(spark, data_dir, tmp_path):
    t = Tables(spark, data_dir)
    runs = transfers.concurrent_moves(spark, t["stores_inventory"], t["move_requests"],
                                      t["stores"], str(tmp_path / "c"), shards=3)
    got = {r["seq"]: r["status"] for r in transfers.union_runs(spark, runs, "outcomes").collect()}
    one = {r["seq"]: r["status"] for r in jobs.move_books_batch(spark, data_dir).collect()}
    assert got == one
    stock = transfers.union_runs(spark, runs, "stock")
    single = jobs.move_books_batch_stock(spark, data_dir)
    assert sorted(map(tuple, stock.collect()), key=repr) == sorted(map(tuple, single.collect()),
                                                                   key=repr)
