"""Books that the same customers review, to show beside a catalogue entry.

Two books are compared through their readers, so a customer with n books gives n * (n - 1) / 2 pairs.
To keep a very busy reader from giving one task all of them, a reader's books are dealt into blocks,
and the pairs of any two blocks are a join key of their own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, functions as F

#: Books of one reader that meet under one join key: at most about the square of this many pairs.
BLOCK = 200


def readers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct pairs of a known customer and a catalogued book that the customer reviewed."""
    reviews = tables["reviews"].select(F.col("id").alias("review_id"), F.col("customer_id").alias("reader"))
    customers = tables["customers"].select(F.col("id").alias("reader"))
    books = tables["books"].select(F.col("isbn13").alias("isbn"))
    return (tables["book_reviews"].join(reviews, "review_id").join(customers, "reader", "semi")
            .join(books, "isbn", "semi").select("reader", "isbn").distinct())


def common_readers(read: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of books with a reader in common (``a`` before ``b``): the number of such readers."""
    busy = (read.groupBy("reader").count().where(F.col("count") > block)
            .select("reader", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    dealt = (read.join(busy, "reader", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("isbn"), "blocks").cast("int")))
    # Blocks i and j, i <= j, meet once: a book of block i on the left, one of block j on the right.
    left = dealt.select("reader", F.col("isbn").alias("x"), F.col("own").alias("i"),
                        F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = dealt.select("reader", F.col("isbn").alias("y"), F.col("own").alias("j"),
                         F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    pairs = left.join(right, ["reader", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(
        F.count("*").alias("common_readers"))


def co_reviewed_books(tables: Mapping[str, DataFrame], n: int = 10) -> DataFrame:
    """Per book: the ``n`` other books that share the most readers with it, ties by ISBN.

    The filter on the place lets every task keep only its best candidates of a book before the
    shuffle, so a best seller that shares readers with most of the catalogue is no hot key.
    """
    counted = common_readers(readers(tables))
    both = F.array(F.struct(F.col("a").alias("isbn13"), F.col("b").alias("other_isbn13")),
                   F.struct(F.col("b").alias("isbn13"), F.col("a").alias("other_isbn13")))
    best = Window.partitionBy("isbn13").orderBy(F.desc("common_readers"), "other_isbn13")
    return (counted.select(F.inline(both), "common_readers").withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= n).select("isbn13", "place", "other_isbn13", "common_readers"))


CO_REVIEWED_BOOKS_SQL = """
WITH reads AS (
  SELECT DISTINCT c.id AS reader, b.isbn13
  FROM book_reviews l JOIN reviews r ON r.id = l.review_id JOIN customers c ON c.id = r.customer_id
  JOIN books b ON b.isbn13 = l.isbn),
common AS (
  SELECT a.isbn13, b.isbn13 AS other_isbn13, count(*) AS common_readers
  FROM reads a JOIN reads b ON b.reader = a.reader AND b.isbn13 <> a.isbn13 GROUP BY a.isbn13, b.isbn13)
SELECT isbn13, CAST(row_number() OVER (PARTITION BY isbn13 ORDER BY common_readers DESC, other_isbn13) AS INTEGER) AS place,
       other_isbn13, common_readers
FROM common QUALIFY place <= 10
"""
