"""Single stock moves that read and write one bucket of ISBNs instead of the whole stock.

The stock is laid out once in folders by a hash of the ISBN.  A move touches one ISBN, so it reads
that ISBN's bucket, writes the bucket's new rows to a folder of their own and notes it in a log.  The
current stock is the layout with the noted buckets in place of the old ones.  Nothing is overwritten,
so a stock that was read before a move stays readable.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.operators import transfers
from stockroom.sources.tables import is_complete, path_exists

#: Stock rows that a bucket holds, about: a few dozen MB.
BUCKET_ROWS = 5_000_000
SCHEMA = "store_id long, isbn string, quantity int, buckets int, bucket int, kind string"
COLUMNS = ["store_id", "isbn", "quantity"]


def lay_out(stock: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Write the stock in buckets to ``path``, ambiguous keys apart, unless a run has completed it."""
    if is_complete(stock.sparkSession, path):
        return
    buckets = F.lit(-(-max(stock.count(), 1) // bucket_rows))
    rows = (transfers.tag_ambiguous(stock).withColumn("buckets", buckets)
            .withColumn("bucket", F.pmod(F.xxhash64("isbn"), buckets).cast("int")))
    rows.repartition("bucket").write.mode("overwrite").partitionBy("buckets", "bucket", "kind").parquet(path)


class BucketedStock:
    """The stock laid out at ``layout`` with the moves noted below ``moves``."""

    def __init__(self, spark: SparkSession, layout: str, moves: str):
        self.spark, self.moves, self.log = spark, moves.rstrip("/"), f"{moves.rstrip('/')}/log"
        self.start = spark.read.schema(SCHEMA).parquet(layout)
        first = self.start.select("buckets").first()
        self.buckets = first.buckets if first else 1

    def _replaced(self) -> dict[int, tuple[int, str]]:
        """Per bucket that a move has changed, the number of its last move and the folder with its rows."""
        if not path_exists(self.spark, self.log):
            return {}
        log = self.spark.read.schema("number long, bucket int, folder string").parquet(self.log)
        last = log.groupBy("bucket").agg(F.max(F.struct("number", "folder")).alias("last"))
        return {r.bucket: tuple(r.last) for r in last.collect()}

    def _moved(self, *folders: str) -> DataFrame:
        return self.spark.read.schema("store_id long, isbn string, quantity int, kind string").parquet(*folders)

    def _rows(self, kind: str) -> DataFrame:
        replaced = self._replaced()
        rows = self.start.where(~F.col("bucket").isin(list(replaced)) & (F.col("kind") == kind)).select(*COLUMNS)
        if not replaced:
            return rows
        return rows.unionAll(self._moved(*[f for _, f in replaced.values()]).where(F.col("kind") == kind).select(*COLUMNS))

    def stock(self) -> DataFrame:
        """The current stock, one row per key."""
        return self._rows("stock")

    def quarantine(self) -> DataFrame:
        """The rows of ambiguous keys, unchanged."""
        return self._rows("quarantine")

    def bucket_of(self, isbn: str) -> int:
        return self.spark.range(1).select(F.pmod(F.xxhash64(F.lit(isbn)), F.lit(self.buckets))).first()[0]

    def bucket(self, number: int) -> DataFrame:
        """All current rows of one bucket, read from its own folder."""
        replaced = self._replaced()
        rows = self._moved(replaced[number][1]) if number in replaced else self.start.where(F.col("bucket") == number)
        return rows.select(*COLUMNS)

    def move(self, stores: DataFrame, from_store_id: int, to_store_id: int | None, isbn: str, quantity: int | None = 1) -> str:
        """Move copies of one ISBN between two stores; returns the status, by the rules of a single move."""
        bucket = self.bucket_of(isbn)
        status, rows = transfers.applied_move(self.spark, self.bucket(bucket), stores, from_store_id, to_store_id, isbn, quantity)
        if status == transfers.MOVED:
            number = 1 + max([n for n, _ in self._replaced().values()], default=0)
            target = f"{self.moves}/move-{number}-{uuid.uuid4().hex[:8]}"
            rows.coalesce(1).write.parquet(target)
            note = self.spark.createDataFrame([(number, bucket, target)], "number long, bucket int, folder string")
            note.coalesce(1).write.mode("append").parquet(self.log)
        return status
