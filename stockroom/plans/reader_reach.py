"""How many customers write reviews, from one small sketch per month.

A theta sketch estimates the number of distinct customers it has seen, and two sketches can be
intersected and united.  So the months' sketches are enough to tell how many customers came back and
how many there have ever been, and a new month is added without reading the reviews before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stockroom.sources.tables import path_exists

#: Two to this power values are kept per sketch: a standard error of 0.8%, and at most 128 KB.
SKETCH_BITS = 14
SCHEMA = "month date, readers binary"


def month_sketches(reviews: DataFrame) -> DataFrame:
    """Per month of submission the sketch of its reviewing customers; NULL customers don't count."""
    return (reviews.where("customer_id IS NOT NULL AND date_submitted IS NOT NULL")
            .groupBy(F.trunc("date_submitted", "month").alias("month"))
            .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("readers")))


def add_months(spark: SparkSession, reviews: DataFrame, path: str) -> DataFrame:
    """Append the sketches of months after the last one stored at ``path``; returns all of them.

    A month is added once, so add it when it is over.  The filter on the date reaches the scan, which
    skips the files and row groups of earlier months.
    """
    if path_exists(spark, path):
        last = spark.read.schema(SCHEMA).parquet(path).agg(F.max("month")).first()[0]
        if last is not None:
            reviews = reviews.where(F.col("date_submitted") >= F.add_months(F.lit(last), 1).cast("timestamp_ntz"))
    month_sketches(reviews).write.mode("append").parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)


def reader_reach(sketches: DataFrame) -> DataFrame:
    """Per month: estimated reviewers, those who also reviewed the month before, and all so far.

    There is one row per month, so the windows over all months stay small.
    """
    months = Window.orderBy("month")
    before = F.lag("readers").over(months)
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    so_far = F.theta_union_agg("readers", SKETCH_BITS).over(months.rowsBetween(Window.unboundedPreceding, 0))
    estimates = sketches.select("month", "readers", F.when(follows, before).alias("before"), so_far.alias("so_far"))
    return estimates.select(
        "month", F.theta_sketch_estimate("readers").alias("reviewers"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("readers", "before")), F.lit(0)).cast("long").alias("returning"),
        F.theta_sketch_estimate("so_far").alias("reviewers_so_far"))
