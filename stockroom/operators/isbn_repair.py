"""Finding the book that a badly written ISBN means.

Stock lines, links and move requests name their book by ISBN.  Some are hyphenated, carry spaces or
have lost their last digit, and so match no catalogue key.  Both sides are put in a plain form of
thirteen digits, computed in column expressions, and compared there.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, functions as F

#: The tables that name books by ISBN.
USERS = ("stores_inventory", "book_authors", "book_genres", "book_publishers", "book_reviews", "move_requests")


def check_digit(digits: Column) -> Column:
    """The thirteenth digit for the first twelve: weights 1, 3, 1, 3 ... bring the sum to a multiple of 10."""
    total = reduce(add, [(F.ascii(F.substring(digits, i + 1, 1)) - 48) * (1 + 2 * (i % 2)) for i in range(12)])
    return F.pmod(-total, F.lit(10)).cast("string")


def plain_isbn(isbn: Column) -> Column:
    """The ISBN as thirteen digits, or NULL if it has no such form; a digit already there isn't tested."""
    bare = F.translate(isbn, "- ", "")
    return (F.when(bare.rlike(r"\A[0-9]{13}\z"), bare)
            .when(bare.rlike(r"\A[0-9]{12}\z"), F.concat(bare, check_digit(bare))))


def match_broken_isbns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per ISBN text that equals no catalogue key: the key it means if exactly one book fits, the
    number of books that fit, and the rows that use the text.

    The uses are counted before anything is joined, so a popular ISBN is one row by then.
    """
    used = reduce(DataFrame.unionAll, [tables[t].select("isbn") for t in USERS])
    counts = used.where("isbn IS NOT NULL").groupBy("isbn").agg(F.count("*").alias("uses"))
    books = tables["books"].select("isbn13")
    broken = counts.join(books, counts["isbn"] == books["isbn13"], "left_anti")
    by_form = (books.select(plain_isbn(F.col("isbn13")).alias("form"), "isbn13").where("form IS NOT NULL")
               .groupBy("form").agg(F.count_distinct("isbn13").alias("n"), F.min("isbn13").alias("key")))
    return broken.join(by_form, plain_isbn(broken["isbn"]) == by_form["form"], "left").select(
        "isbn", F.when(F.col("n") == 1, F.col("key")).alias("isbn13"),
        F.coalesce("n", F.lit(0)).cast("long").alias("matches"), "uses")


MATCH_BROKEN_ISBNS_SQL = """
WITH used AS (
  SELECT isbn FROM stores_inventory UNION ALL SELECT isbn FROM book_authors UNION ALL SELECT isbn FROM book_genres
  UNION ALL SELECT isbn FROM book_publishers UNION ALL SELECT isbn FROM book_reviews UNION ALL SELECT isbn FROM move_requests),
texts AS (SELECT isbn, count(*) AS uses FROM used WHERE isbn IS NOT NULL GROUP BY isbn
          UNION ALL SELECT DISTINCT isbn13, NULL FROM books),
bare AS (SELECT isbn AS t, uses, replace(replace(isbn, '-', ''), ' ', '') AS b FROM texts),
forms AS (
  SELECT t, uses, CASE WHEN regexp_full_match(b, '[0-9]{13}') THEN b
    WHEN regexp_full_match(b, '[0-9]{12}') THEN b || CAST((10 - list_sum(list_transform(range(1, 13),
         lambda i: CAST(b[i] AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)) % 10) % 10 AS INTEGER) END AS form
  FROM bare)
SELECT u.t AS isbn, CASE WHEN count(k.t) = 1 THEN min(k.t) END AS isbn13, count(k.t) AS matches, any_value(u.uses) AS uses
FROM forms u LEFT JOIN forms k ON k.uses IS NULL AND k.form = u.form
WHERE u.uses IS NOT NULL AND u.t NOT IN (SELECT isbn13 FROM books)
GROUP BY u.t
"""
