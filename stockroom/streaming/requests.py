"""Streaming validation of arriving move requests, with a quarantine of the bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.sources.tables import Tables
from stockroom.streaming.common import read_batches, run_to_end, table_stream, write_batch


def check_move_requests_stream(spark: SparkSession, source_dir: str, static_dir: str,
                               out_dir: str, max_files_per_trigger: int | None = None
                               ) -> DataFrame:
    """Problems of arriving move requests, one row per (seq, problem), written once.

    Problems a request has on its own (quantity, stores, ISBN) are judged on
    the first copy of each seq: a streaming ``dropDuplicates`` keeps the seen
    seqs in the state store, so a redelivered copy, however late, is not
    judged again.  Redelivery itself comes from a second stream that counts
    copies per seq; a seq is reported the first time its count passes one,
    checked against the seqs already reported in earlier batches (a small
    set: only redelivered requests).  Requests with problems are copied to a
    quarantine as they arrive, redelivered ones to a folder of their own in it.
    """
    static = Tables(spark, static_dir)
    stores = static["stores"].select(F.col("id").alias("_sid")).where("_sid IS NOT NULL").distinct()
    books = static["books"].select(F.col("isbn13").alias("_isbn")).where("_isbn IS NOT NULL") \
        .distinct().withColumn("_isbn_ok", F.lit(True))
    firsts = table_stream(spark, source_dir, "move_requests", max_files_per_trigger) \
        .dropDuplicates(["seq"])
    flagged = (firsts
               .join(stores.withColumn("_src_ok", F.lit(True)),
                     F.col("from_store_id") == F.col("_sid"), "left").drop("_sid")
               .join(stores.withColumn("_dst_ok", F.lit(True)),
                     F.col("to_store_id") == F.col("_sid"), "left").drop("_sid")
               .join(books, F.col("isbn") == F.col("_isbn"), "left").drop("_isbn"))
    problems = F.array_compact(F.array(
        F.when(F.col("quantity").isNull() | (F.col("quantity") < 0), F.lit("invalid_quantity")),
        F.when(F.col("_src_ok").isNull(), F.lit("unknown_source")),
        F.when(F.col("_dst_ok").isNull(), F.lit("unknown_destination")),
        F.when((F.length("isbn") != 13) | F.col("_isbn_ok").isNull(), F.lit("bad_isbn"))))
    judged = flagged.select("seq", "requested_at", "from_store_id", "to_store_id", "isbn",
                            "quantity", problems.alias("problems"))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.size("problems") > 0)
        write_batch(bad, f"{out_dir}/quarantine", batch_id)

    run_to_end(judged, f"{out_dir}/checkpoint_requests", quarantine)

    # Copies of a request are equal, so the greatest is any of them.
    rest = ("requested_at", "from_store_id", "to_store_id", "isbn", "quantity")
    copies = table_stream(spark, source_dir, "move_requests", max_files_per_trigger) \
        .groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct(*rest)).alias("request"))

    def redelivered(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, f"{out_dir}/redelivered", "seq bigint", before=batch_id)
        new = batch.where("copies > 1").select("seq", "request.*") \
            .join(earlier.select("seq"), "seq", "left_anti")
        write_batch(new, f"{out_dir}/redelivered", batch_id)

    run_to_end(copies, f"{out_dir}/checkpoint_copies", redelivered, output_mode="update")

    found = read_batches(spark, f"{out_dir}/quarantine",
                         "seq bigint, requested_at timestamp_ntz, from_store_id bigint, "
                         "to_store_id bigint, isbn string, quantity int, problems array<string>")
    own = found.select("seq", F.explode("problems").alias("problem"))
    again = read_batches(spark, f"{out_dir}/redelivered", "seq bigint") \
        .select("seq", F.lit("redelivered").alias("problem"))
    return own.unionByName(again)
