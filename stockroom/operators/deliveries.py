"""Taking suppliers' deliveries into the stock, and the books they introduce into the catalogue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.operators import conversion, quality
from stockroom.sources import schema as S
from stockroom.sources.published import Published

#: Part of the name of every finished result; raise it with each change to the rules below.
RULES_VERSION = 1
KEY = ["store_id", "isbn"]


def upsert_add(stock: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the stock: raise the row of each store and ISBN, or create it if it's missing.

    ``stock`` has one row per key; ``deltas`` has any number of rows, and those with a NULL quantity
    are left out.  A stock row whose quantity is NULL stays NULL, unlike a missing row, which starts
    at 0.  Both tables share one shuffle, and the deltas of a key are summed before it.
    """
    held = stock.select(*KEY, F.lit(1).alias("row"), F.col("quantity").cast("long").alias("held"), F.lit(None).cast("long").alias("delta"))
    added = deltas.where("quantity IS NOT NULL").select(
        *KEY, F.lit(None).cast("int").alias("row"), F.lit(None).cast("long").alias("held"), F.col("quantity").cast("long").alias("delta"))
    summed = held.unionAll(added).groupBy(*KEY).agg(F.max("row").alias("row"), F.max("held").alias("held"), F.sum("delta").alias("delta"))
    start = F.when(F.col("row").isNull(), 0).otherwise(F.col("held"))
    return summed.select(*KEY, (start + F.coalesce("delta", F.lit(0))).alias("quantity"))


def new_books(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The books of the suppliers' list that convert, break no rule and have an ISBN of their own."""
    listed = tables["books_export"]
    once = listed.groupBy("isbn13").count().where("count = 1").select("isbn13")
    fine = conversion.converted(listed, S.BOOKS.schema).where("bad_columns IS NULL")
    for failed in quality.row_checks("books").values():
        fine = fine.where(~failed)
    return (fine.join(once, "isbn13", "semi").join(tables["books"].select("isbn13"), "isbn13", "anti")
            .select(*S.BOOKS.columns))


def delivered_once(deliveries: DataFrame) -> DataFrame:
    """The lines without those registered again: of equal note, store and ISBN the lowest line counts.

    Notes are equal without regard to case and trailing spaces; accents count.
    """
    rest = [c for c in deliveries.columns if c not in KEY]
    note = F.lower(F.rtrim(F.col("note"))).alias("_note")
    return (deliveries.groupBy(note, *KEY).agg(F.min_by(F.struct(*rest), "line").alias("first"))
            .select("first.*", *KEY))


def judged(lines: DataFrame, stores: DataFrame, catalogue: DataFrame, stock_keys: DataFrame) -> DataFrame:
    """The lines with the first ``reason`` to refuse each, NULL for those that are taken."""
    known = lambda df, column, name: df.select(F.col(column).alias(name)).distinct().withColumn(f"{name}_known", F.lit(True))
    held = stock_keys.select(*KEY, "ambiguous", F.col("quantity").isNull().alias("unknown"))
    reason = (F.when(F.col("quantity").isNull() | (F.col("quantity") < 0), "invalid_quantity")
              .when(F.col("store_id_known").isNull(), "unknown_store")
              .when(F.col("isbn_known").isNull(), "unknown_book")
              .when(F.col("ambiguous"), "ambiguous_stock")
              .when(F.col("unknown"), "null_stock_quantity"))
    return (lines.join(known(stores, "id", "store_id"), "store_id", "left").join(known(catalogue, "isbn13", "isbn"), "isbn", "left")
            .join(held, KEY, "left").select(*lines.columns, reason.alias("reason")))


def stock_by_key(stock: DataFrame) -> DataFrame:
    """One row per store and ISBN: its quantity, and whether its rows disagree on it (``ambiguous``)."""
    q = F.col("quantity")
    keys = stock.groupBy(*KEY).agg(F.min(q).alias("quantity"), F.max(q).alias("most"), F.count(q).alias("given"), F.count("*").alias("rows"))
    differ = (F.col("quantity") != F.col("most")) | (F.col("given") > 0) & (F.col("given") < F.col("rows"))
    return keys.select(*KEY, "quantity", F.coalesce(differ, F.lit(False)).alias("ambiguous"))


def receive_deliveries(spark: SparkSession, tables: Mapping[str, DataFrame], published: Published, version: str) -> DataFrame:
    """Publish the catalogue with the new books and the stock with all deliveries; returns the stock.

    The tables of a version are ``books``, ``lines`` (each delivery line once, with the reason if it
    was refused), ``quarantine`` (stock rows of ambiguous keys, unchanged) and ``stock``.  All are made
    from the stock before the deliveries, so a rerun adds no line twice, and readers see the stock
    before until the new one is complete.
    """
    def written(name: str, df: DataFrame) -> DataFrame:
        published.write(name, version, df)
        return spark.read.schema(df.schema).parquet(published.folder(name, version))

    books = written("books", tables["books"].unionByName(new_books(tables)))
    keys = stock_by_key(tables["stores_inventory"])
    lines = written("lines", judged(delivered_once(tables["deliveries"]), tables["stores"], books, keys))
    ambiguous = keys.where("ambiguous").select(*KEY)
    written("quarantine", tables["stores_inventory"].join(ambiguous, KEY, "semi").select(*KEY, "quantity"))
    stock = written("stock", upsert_add(keys.where("NOT ambiguous"), lines.where("reason IS NULL")))
    published.publish(version)
    return stock


RECEIVE_DELIVERIES_SQL = f"""
WITH typed AS ({conversion.LOAD_BOOKS_EXPORT_SQL}),
fresh AS (
  SELECT isbn13 FROM typed WHERE bad_columns IS NULL AND title IS NOT NULL AND price IS NOT NULL AND release_date IS NOT NULL
    AND pages IS NOT NULL AND length(rtrim(isbn13, ' ')) = 13 AND coalesce(length(rtrim(language, ' ')), 0) <= 100
    AND coalesce(length(rtrim(format, ' ')), 0) <= 50 AND coalesce(length(rtrim(dimensions, ' ')), 0) <= 100
    AND isbn13 NOT IN (SELECT isbn13 FROM books)
    AND isbn13 IN (SELECT isbn13 FROM books_export GROUP BY isbn13 HAVING count(*) = 1)),
lines AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY lower(rtrim(note, ' ')), store_id, isbn ORDER BY line) = 1),
rows AS (SELECT DISTINCT store_id, isbn, quantity FROM stores_inventory),
keys AS (SELECT store_id, isbn, count(*) AS n, min(quantity) AS quantity FROM rows GROUP BY store_id, isbn),
taken AS (
  SELECT l.store_id, l.isbn, sum(l.quantity) AS added FROM lines l LEFT JOIN keys k ON k.store_id = l.store_id AND k.isbn = l.isbn
  WHERE l.quantity >= 0 AND l.store_id IN (SELECT id FROM stores)
    AND (l.isbn IN (SELECT isbn13 FROM books) OR l.isbn IN (SELECT isbn13 FROM fresh))
    AND (k.n IS NULL OR k.n = 1 AND k.quantity IS NOT NULL)
  GROUP BY l.store_id, l.isbn)
SELECT coalesce(k.store_id, t.store_id) AS store_id, coalesce(k.isbn, t.isbn) AS isbn,
       CAST(CASE WHEN k.n IS NULL THEN t.added ELSE k.quantity + coalesce(t.added, 0) END AS BIGINT) AS quantity
FROM keys k FULL JOIN taken t ON t.store_id = k.store_id AND t.isbn = k.isbn WHERE k.n IS NULL OR k.n = 1
"""
