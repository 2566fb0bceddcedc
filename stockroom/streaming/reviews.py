"""Streaming jobs over arriving reviews: the review report, running ratings and a checked ingest.

Reviews are read as a stream; books, links and customers are static tables
joined to each micro-batch (stream-static joins).  Every job keeps its
progress in a checkpoint folder and can be stopped and started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.plans.reports import review_display, review_rows
from stockroom.sources.schema import REVIEWS
from stockroom.sources.tables import Tables, register_view
from stockroom.streaming.common import (latest_per_key, read_batches, run_to_end, table_stream,
                                        write_batch)

REVIEW_LISTING_LABELS = {"bok": "Bok", "betyg": "Betyg", "recension": "Recension",
                         "anvandare": "Användare", "datum": "Datum"}


def review_listing_stream(spark: SparkSession, source_dir: str, static_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the review report's rows for every arriving review; returns all rows so far.

    The output is a Parquet file sink, whose commit log makes each batch's
    files visible exactly once, so a restart neither loses nor repeats rows.
    """
    static = Tables(spark, static_dir)
    reviews = table_stream(spark, source_dir, "reviews", max_files_per_trigger)
    rows = review_display(review_rows(static["books"], static["book_reviews"], reviews,
                                      static["customers"]))
    query = (rows.writeStream.format("parquet")
             .option("path", f"{out_dir}/rows")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    result = spark.read.parquet(f"{out_dir}/rows")
    register_view(result, "review_listing_stream", REVIEW_LISTING_LABELS)
    return result


def book_ratings_stream(spark: SparkSession, source_dir: str, static_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rating count, sum and mean per linked ISBN as reviews arrive.

    A streaming aggregation keeps (count, sum) per ISBN in the checkpointed
    state store.  Each micro-batch emits only the ISBNs whose totals changed
    (update mode) and appends them to a changelog keyed by batch id; the
    current table is the latest row per ISBN, so a trigger writes what
    changed rather than every rated book again.
    """
    links = Tables(spark, static_dir)["book_reviews"].select("isbn", "review_id")
    reviews = table_stream(spark, source_dir, "reviews", max_files_per_trigger) \
        .select(F.col("id").alias("rid"), "rating")
    agg = (reviews.join(links, F.col("rid") == F.col("review_id"), "inner")
           .groupBy("isbn").agg(F.count("rating").alias("ratings"),
                                F.sum("rating").alias("rating_sum")))

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/changes", batch_id)

    run_to_end(agg, f"{out_dir}/checkpoint", log_changes, output_mode="update")
    changes = read_batches(spark, f"{out_dir}/changes",
                           "isbn string, ratings bigint, rating_sum bigint")
    current = latest_per_key(changes, ["isbn"])
    return current.select(
        "isbn", F.col("ratings").cast("long").alias("ratings"),
        F.when(F.col("ratings") > 0, F.col("rating_sum")).cast("long").alias("rating_sum"),
        F.when(F.col("ratings") > 0, F.col("rating_sum") / F.col("ratings")).alias("rating_mean"))


def review_ingest_stream(spark: SparkSession, source_dir: str, static_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Checked ingest of arriving reviews into a clean table and a quarantine.

    Two resumable streams read the same files.  The first flags each row by
    the rules a row can break on its own (rating, customer reference) and
    appends it to a file sink.  The second counts rows per id in the state
    store and logs every changed count, because an id repeated later, however
    far apart, makes all its rows fail.  The clean table and the quarantine
    are then written from both: clean rows fail nothing and their id was seen
    once.
    """
    customers = Tables(spark, static_dir)["customers"].select(F.col("id").alias("cid")).distinct() \
        .withColumn("customer_known", F.lit(True))
    stream = table_stream(spark, source_dir, "reviews", max_files_per_trigger)
    flagged = (stream.join(customers, F.col("customer_id") == F.col("cid"), "left")
               .select(*REVIEWS.columns,
                       F.array_compact(F.array(
                           F.when(F.col("rating").isNull(), F.lit("not_null")),
                           F.when((F.col("rating") < 0) | (F.col("rating") > 5),
                                  F.lit("rating_range")),
                           F.when(F.col("customer_id").isNotNull()
                                  & F.col("customer_known").isNull(), F.lit("foreign_key"))))
                       .alias("rules")))
    rows_query = (flagged.writeStream.format("parquet").option("path", f"{out_dir}/rows")
                  .option("checkpointLocation", f"{out_dir}/checkpoint_rows")
                  .outputMode("append").trigger(availableNow=True).start())
    rows_query.awaitTermination()

    counts = table_stream(spark, source_dir, "reviews", max_files_per_trigger) \
        .groupBy("id").agg(F.count(F.lit(1)).alias("n"))

    def log_counts(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/id_counts", batch_id)

    run_to_end(counts, f"{out_dir}/checkpoint_ids", log_counts, output_mode="update")

    rows = spark.read.parquet(f"{out_dir}/rows")
    id_counts = latest_per_key(read_batches(spark, f"{out_dir}/id_counts", "id bigint, n bigint"),
                               ["id"]).select(F.col("id").alias("_id"), "n")
    judged = rows.join(id_counts, F.col("id").eqNullSafe(F.col("_id")), "left").select(
        *REVIEWS.columns,
        F.when(F.coalesce(F.col("n"), F.lit(1)) > 1,
               F.concat(F.array(F.lit("primary_key")), F.col("rules")))
        .otherwise(F.col("rules")).alias("rules"))
    judged.write.mode("overwrite").parquet(f"{out_dir}/judged")
    final = spark.read.parquet(f"{out_dir}/judged")
    final.where(F.size("rules") > 0).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    final.where(F.size("rules") == 0).drop("rules").write.mode("overwrite") \
        .parquet(f"{out_dir}/clean")
    return spark.read.schema(REVIEWS.schema).parquet(f"{out_dir}/clean")


REVIEW_INGEST_STREAM_SQL = """
WITH ids AS (SELECT id FROM reviews GROUP BY id HAVING count(*) = 1)
SELECT r.id, r.customer_id, r.text, r.rating, r.date_submitted
FROM reviews r
WHERE r.id IN (SELECT id FROM ids)
  AND r.rating IS NOT NULL AND r.rating BETWEEN 0 AND 5
  AND (r.customer_id IS NULL OR r.customer_id IN (SELECT id FROM customers))
"""

BOOK_RATINGS_STREAM_SQL = """
SELECT br.isbn, CAST(count(r.rating) AS BIGINT) AS ratings, CAST(sum(r.rating) AS BIGINT) AS rating_sum,
       CAST(sum(r.rating) AS DOUBLE) / nullif(count(r.rating), 0) AS rating_mean
FROM reviews r JOIN book_reviews br ON br.review_id = r.id
GROUP BY br.isbn
"""
