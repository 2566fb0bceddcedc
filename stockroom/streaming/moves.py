"""Apply move requests as they arrive on a stream, in seq order, surviving restarts.

Requests arrive in stored order, which is not seq order: some arrive late
and some are delivered twice.  The stream first drops redelivered copies
(``dropDuplicates`` on seq, kept in the checkpointed state store).  Each
micro-batch then runs the batch fold (``stockroom.operators.transfers``) on
the ISBNs it touches only, each restarted from its newest still-valid
snapshot: the latest one when the new requests come after everything
applied, an older one when a request arrives late, so the late request takes
effect before the later ones, as in the batch job.

Everything a batch writes is keyed by its batch id (the request log, the
fold's stock, quarantine and outcome rows), so a batch replayed after a stop
overwrites its own partial output and reads only the state of earlier
batches.  The current stock of an ISBN is the stock of the latest batch that
touched it, or the initial stock if none did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stockroom.operators import transfers
from stockroom.sources.schema import MOVE_REQUESTS
from stockroom.sources.tables import Tables
from stockroom.streaming.common import (latest_per_key, read_batches, run_to_end, table_stream,
                                        write_batch)

_REQUEST_SCHEMA = ("seq bigint, requested_at timestamp_ntz, from_store_id bigint, "
                   "to_store_id bigint, isbn string, quantity int")
_FOLD_SCHEMA = ("kind string, store_id bigint, isbn string, quantity int, seq bigint, "
                "status string")


def _latest_isbn_state(folds: DataFrame) -> DataFrame:
    """Stock and quarantine rows of each ISBN from the latest batch that folded it."""
    last = folds.groupBy(F.col("isbn").alias("_li")).agg(F.max("batch_id").alias("_lb"))
    return (folds.join(last, (F.col("isbn") == F.col("_li")) & (F.col("batch_id") == F.col("_lb")),
                       "left_semi")
            .where(F.col("kind").isin("stock", "quarantine")))


def apply_batch(spark: SparkSession, new: DataFrame, batch_id: int, out_dir: str,
                initial_stock: DataFrame, stores: DataFrame) -> None:
    """Fold one micro-batch of first-seen requests into the stored state.

    For every ISBN the batch touches, the fold restarts from the newest
    earlier snapshot of that ISBN that is still valid: the state after an
    earlier batch ``b`` equals the fold of all requests up to the highest seq
    it applied, as long as no request logged after ``b`` has a lower seq.
    An on-time batch continues from the latest snapshot with its new
    requests; a late request restarts from the last snapshot before it, and
    only when no snapshot qualifies from the initial stock.  So the work of a
    late request is the requests since the snapshot, not the ISBN's history.
    """
    log_dir, fold_dir = f"{out_dir}/log", f"{out_dir}/fold"
    write_batch(new.select(*MOVE_REQUESTS.columns), log_dir, batch_id)
    log_all = read_batches(spark, log_dir, _REQUEST_SCHEMA)
    touched = log_all.where(F.col("batch_id") == batch_id).select("isbn").distinct()
    # Only the history of the touched ISBNs matters: filter by them first (a
    # small semi-join that AQE broadcasts), so the aggregations below shuffle
    # that history only.
    log = log_all.join(touched, "isbn", "left_semi")
    folds = read_batches(spark, fold_dir, _FOLD_SCHEMA, before=batch_id).join(
        touched, "isbn", "left_semi")

    applied = (folds.where(F.col("kind") == "outcome")
               .groupBy("isbn", "batch_id").agg(F.max("seq").alias("max_seq")))
    after = Window.partitionBy("isbn").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    logged_later = (log.groupBy("isbn", "batch_id").agg(F.min("seq").alias("min_seq"))
                    .withColumn("later_min", F.min("min_seq").over(after))
                    .select(F.col("isbn").alias("_li"), F.col("batch_id").alias("_lb"),
                            "later_min"))
    valid = (applied.join(logged_later, (F.col("isbn") == F.col("_li"))
                          & (F.col("batch_id") == F.col("_lb")), "inner")
             .where(F.col("max_seq") < F.col("later_min")))
    base = valid.groupBy("isbn").agg(
        F.max_by("batch_id", "batch_id").alias("base_batch"),
        F.max_by("max_seq", "batch_id").alias("base_seq"))

    from_snapshot = (folds.where(F.col("kind").isin("stock", "quarantine"))
                     .join(base, (folds["isbn"] == base["isbn"])
                           & (folds["batch_id"] == base["base_batch"]), "left_semi"))
    from_initial = initial_stock.join(touched.join(base, "isbn", "left_anti"), "isbn", "left_semi")
    start = (from_snapshot.select("store_id", "isbn", "quantity")
             .unionByName(from_initial.select("store_id", "isbn", "quantity")))
    requests = (log.join(base.select("isbn", "base_seq"), "isbn", "left")
                .where(F.col("base_seq").isNull() | (F.col("seq") > F.col("base_seq")))
                .drop("base_seq", "batch_id"))
    fold = transfers.move_fold(start, requests, stores)
    write_batch(fold, fold_dir, batch_id)


def final_state(spark: SparkSession, out_dir: str, initial_stock: DataFrame
                ) -> tuple[DataFrame, DataFrame]:
    """(outcomes, stock) after every batch processed so far."""
    folds = read_batches(spark, f"{out_dir}/fold", _FOLD_SCHEMA)
    outcomes = latest_per_key(folds.where(F.col("kind") == "outcome").select("seq", "status",
                                                                          "batch_id"), ["seq"])
    latest = _latest_isbn_state(folds)
    touched = folds.select("isbn").distinct()
    untouched = transfers.initial_stock(initial_stock.join(touched, "isbn", "left_anti"))
    stock = (latest.where(F.col("kind") == "stock").select("store_id", "isbn", "quantity")
             .unionByName(untouched))
    return outcomes.select("seq", "status"), stock


def move_requests_stream(spark: SparkSession, source_dir: str, static_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the move stream over everything available; returns one status per seq.

    The final outcomes and stock snapshot are also written to
    ``out_dir/outcomes`` and ``out_dir/stock``.
    """
    static = Tables(spark, static_dir)
    initial = static["stores_inventory"].select("store_id", "isbn", "quantity")
    stores = static["stores"]
    firsts = table_stream(spark, source_dir, "move_requests", max_files_per_trigger) \
        .dropDuplicates(["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, out_dir, initial, stores)

    run_to_end(firsts, f"{out_dir}/checkpoint", handle)
    outcomes, stock = final_state(spark, out_dir, initial)
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    stock.write.mode("overwrite").parquet(f"{out_dir}/stock")
    return spark.read.parquet(f"{out_dir}/outcomes")
