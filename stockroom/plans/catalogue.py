"""Catalogue and stock queries around the reports.

Per-book totals, name lists, review statistics, publisher and genre
summaries, gaps in the catalogue (unstocked books, empty stores, unreviewed
books) and the groups that the reports merge (namesake authors, look-alike
books).  Each function takes a mapping from table name to DataFrame.

Large tables are reduced before they are joined: stock to one row per ISBN,
reviews to (links, ratings, sum) per ISBN, so a join never multiplies stock
or review rows by the rows of a junction table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, functions as F

from stockroom.functions import format as fmt
from stockroom.plans import reports
from stockroom.plans import sql_text as q
from stockroom.plans.reports import (AUTHOR_GROUP, DEFAULT_AS_OF, genre_lists, publisher_lists,
                                     ratings_per_isbn, stock_per_isbn)

Tables = Mapping[str, DataFrame]


def book_stock_totals(tables: Tables) -> DataFrame:
    """Per ISBN held in stock: stock lines, stores, copies and exact stock value."""
    per_isbn = stock_per_isbn(tables["stores_inventory"])
    books = tables["books"].select("isbn13", "price")
    return per_isbn.join(books, per_isbn["isbn"] == books["isbn13"], "left").select(
        "isbn", "stock_lines", "stores", "copies",
        fmt.line_value("copies", "price").cast("decimal(38,4)").alias("stock_value"))


BOOK_STOCK_TOTALS_SQL = f"""
SELECT si.isbn, CAST(count(*) AS BIGINT) AS stock_lines,
       CAST(count(DISTINCT si.store_id) AS BIGINT) AS stores,
       CAST(sum(si.quantity) AS BIGINT) AS copies,
       CAST(sum(si.quantity * {q.price4('b.price')}) AS DECIMAL(38,4)) AS stock_value
FROM stores_inventory si LEFT JOIN books b ON b.isbn13 = si.isbn
GROUP BY si.isbn
"""


def book_genre_lists(tables: Tables) -> DataFrame:
    """Per ISBN with a known genre: its genre names, ordered by code point."""
    return genre_lists(tables)


BOOK_GENRE_LISTS_SQL = """
SELECT bg.isbn, string_agg(n.n_name, ', ' ORDER BY n.n_name) AS genres
FROM book_genres bg JOIN nation n ON n.n_nationkey = bg.genre_id
GROUP BY bg.isbn
"""


def book_publisher_lists(tables: Tables) -> DataFrame:
    """Per ISBN with a known publisher: its publisher names, ordered by code point."""
    return publisher_lists(tables)


BOOK_PUBLISHER_LISTS_SQL = """
SELECT bp.isbn, string_agg(p.name, ', ' ORDER BY p.name) AS publishers
FROM book_publishers bp JOIN publishers p ON p.id = bp.publisher_id
GROUP BY bp.isbn
"""


def book_rating_stats(tables: Tables) -> DataFrame:
    """Per book: links, ratings, rating sum, exact mean and display rating."""
    books = tables["books"].select("isbn13")
    r = ratings_per_isbn(tables)
    j = books.join(r, books["isbn13"] == r["isbn"], "left")
    return j.select(
        "isbn13",
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
        F.col("rating_sum").cast("long").alias("rating_sum"),
        F.when(F.col("ratings") > 0, F.col("rating_sum") / F.col("ratings")).alias("rating_mean"),
        fmt.format_rating("rating_sum", "ratings").alias("display"))


BOOK_RATING_STATS_SQL = f"""
WITH r AS (
  SELECT br.isbn, count(*) AS links, count(rv.rating) AS ratings, sum(rv.rating) AS rating_sum
  FROM book_reviews br JOIN reviews rv ON rv.id = br.review_id GROUP BY br.isbn)
SELECT b.isbn13, CAST(coalesce(r.links, 0) AS BIGINT) AS links,
       CAST(coalesce(r.ratings, 0) AS BIGINT) AS ratings,
       CAST(r.rating_sum AS BIGINT) AS rating_sum,
       CAST(r.rating_sum AS DOUBLE) / nullif(r.ratings, 0) AS rating_mean,
       {q.rating_display('r.rating_sum', 'r.ratings')} AS display
FROM books b LEFT JOIN r ON r.isbn = b.isbn13
"""


def _owner_stock_summary(links: DataFrame, owner_col: str, tables: Tables) -> DataFrame:
    """Per owner (publisher or genre): titles, stocked titles, copies and exact value.

    ``links`` holds (owner, isbn) pairs; repeated pairs count once, and only
    ISBNs naming a book count as titles.
    """
    books = tables["books"].select("isbn13", "price")
    stock = tables["stores_inventory"].groupBy("isbn").agg(
        F.count(F.lit(1)).alias("stock_lines"), F.sum("quantity").alias("copies"))
    owned = (links.distinct()
             .join(books, links["isbn"] == books["isbn13"], "inner")
             .join(stock.withColumnRenamed("isbn", "stock_isbn"),
                   F.col("isbn13") == F.col("stock_isbn"), "left"))
    return owned.groupBy(owner_col).agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("stock_lines").alias("stocked_titles"),
        F.sum("copies").alias("copies"),
        F.sum(fmt.line_value("copies", "price")).cast("decimal(38,4)").alias("stock_value"))


def publisher_stock_summary(tables: Tables) -> DataFrame:
    """Per publisher: catalogued titles, stocked titles, copies and stock value."""
    links = tables["book_publishers"].select(F.col("publisher_id").alias("owner"), "isbn")
    agg = _owner_stock_summary(links, "owner", tables)
    pubs = tables["publishers"].select(F.col("id").alias("publisher_id"), "name")
    return pubs.join(agg, pubs["publisher_id"] == agg["owner"], "left").select(
        "publisher_id", "name",
        F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
        F.coalesce("stocked_titles", F.lit(0)).cast("long").alias("stocked_titles"),
        "copies", "stock_value")


_OWNER_SQL = """
WITH own AS (SELECT DISTINCT l.{owner} AS owner, b.isbn13, b.price
             FROM {links} l JOIN books b ON b.isbn13 = l.isbn),
st AS (SELECT isbn, sum(quantity) AS copies FROM stores_inventory GROUP BY isbn),
agg AS (SELECT own.owner, count(*) AS titles, count(st.isbn) AS stocked_titles,
               sum(st.copies) AS copies,
               sum(CAST(own.price AS DECIMAL(18,4)) * st.copies) AS stock_value
        FROM own LEFT JOIN st ON st.isbn = own.isbn13 GROUP BY own.owner)
"""

PUBLISHER_STOCK_SUMMARY_SQL = _OWNER_SQL.format(owner="publisher_id", links="book_publishers") + """
SELECT p.id AS publisher_id, p.name, CAST(coalesce(agg.titles, 0) AS BIGINT) AS titles,
       CAST(coalesce(agg.stocked_titles, 0) AS BIGINT) AS stocked_titles,
       CAST(agg.copies AS BIGINT) AS copies, CAST(agg.stock_value AS DECIMAL(38,4)) AS stock_value
FROM publishers p LEFT JOIN agg ON agg.owner = p.id
"""


def genre_stock_summary(tables: Tables) -> DataFrame:
    """Per genre (the nation catalogue): catalogued titles, copies and stock value."""
    links = tables["book_genres"].select(F.col("genre_id").alias("owner"), "isbn")
    agg = _owner_stock_summary(links, "owner", tables)
    genres = tables["nation"].select(F.col("n_nationkey").cast("long").alias("genre_id"),
                                     F.col("n_name").alias("name"))
    return genres.join(agg, genres["genre_id"] == agg["owner"], "left").select(
        "genre_id", "name", F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
        "copies", "stock_value")


GENRE_STOCK_SUMMARY_SQL = _OWNER_SQL.format(owner="genre_id", links="book_genres") + """
SELECT CAST(n.n_nationkey AS BIGINT) AS genre_id, n.n_name AS name,
       CAST(coalesce(agg.titles, 0) AS BIGINT) AS titles,
       CAST(agg.copies AS BIGINT) AS copies, CAST(agg.stock_value AS DECIMAL(38,4)) AS stock_value
FROM nation n LEFT JOIN agg ON agg.owner = n.n_nationkey
"""


def unstocked_books(tables: Tables) -> DataFrame:
    """Books with no stock row at all (a row with 0 or NULL copies counts as held)."""
    books = tables["books"].select("isbn13", "title")
    stock = tables["stores_inventory"].select("isbn")
    return books.join(stock, books["isbn13"] == stock["isbn"], "left_anti")


UNSTOCKED_BOOKS_SQL = """
SELECT b.isbn13, b.title FROM books b
WHERE NOT EXISTS (SELECT 1 FROM stores_inventory si WHERE si.isbn = b.isbn13)
"""


def empty_stores(tables: Tables) -> DataFrame:
    """Stores without any stock row."""
    stores = tables["stores"].select("id", "name", "city")
    stock = tables["stores_inventory"].select("store_id")
    return stores.join(stock, stores["id"] == stock["store_id"], "left_anti")


EMPTY_STORES_SQL = """
SELECT s.id, s.name, s.city FROM stores s
WHERE NOT EXISTS (SELECT 1 FROM stores_inventory si WHERE si.store_id = s.id)
"""


def books_without_reviews(tables: Tables) -> DataFrame:
    """Books with no link to an existing review (their book-summary rating is '-')."""
    books = tables["books"].select("isbn13", "title")
    reviews = tables["reviews"].select(F.col("id").alias("rid"))
    linked = tables["book_reviews"].select("isbn", "review_id").join(
        reviews, F.col("review_id") == F.col("rid"), "left_semi")
    return books.join(linked, books["isbn13"] == linked["isbn"], "left_anti")


BOOKS_WITHOUT_REVIEWS_SQL = """
SELECT b.isbn13, b.title FROM books b
WHERE NOT EXISTS (SELECT 1 FROM book_reviews br JOIN reviews r ON r.id = br.review_id
                  WHERE br.isbn = b.isbn13)
"""


def namesake_authors(tables: Tables) -> DataFrame:
    """Groups of two or more author ids with equal names and dates."""
    a = tables["authors"].select("id", *AUTHOR_GROUP).distinct()
    g = a.groupBy(*AUTHOR_GROUP).agg(F.sort_array(F.collect_list("id")).alias("author_ids"),
                                     F.count(F.lit(1)).alias("ids"))
    return g.where(F.col("ids") >= 2)


NAMESAKE_AUTHORS_SQL = """
SELECT first_name, last_name, date_of_birth, date_of_death,
       list_sort(list(DISTINCT id)) AS author_ids, CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM authors
GROUP BY first_name, last_name, date_of_birth, date_of_death
HAVING count(DISTINCT id) >= 2
"""

LOOKALIKE_GROUP = ["title", "format", "dimensions", "weight", "price", "release_date"]


def lookalike_books(tables: Tables) -> DataFrame:
    """Groups of two or more books with equal catalogue fields, ISBNs in code-point order."""
    g = tables["books"].groupBy(*LOOKALIKE_GROUP).agg(
        F.sort_array(F.collect_list("isbn13")).alias("isbns"), F.count(F.lit(1)).alias("books"))
    return g.where(F.col("books") >= 2)


LOOKALIKE_BOOKS_SQL = """
SELECT title, format, dimensions, weight, price, release_date,
       list_sort(list(isbn13)) AS isbns, CAST(count(*) AS BIGINT) AS books
FROM books
GROUP BY title, format, dimensions, weight, price, release_date
HAVING count(*) >= 2
"""


def customer_review_summary(tables: Tables) -> DataFrame:
    """Per reviewing customer: reviews, mean rating, books reviewed, first and last review."""
    reviews = tables["reviews"].select(F.col("id").alias("rid"), "customer_id", "rating",
                                       "date_submitted")
    per_customer = reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
        F.min("date_submitted").alias("first_review"),
        F.max("date_submitted").alias("last_review"))
    links = tables["book_reviews"].select("isbn", "review_id")
    books = (reviews.select("rid", F.col("customer_id").alias("bc"))
             .join(links, F.col("rid") == F.col("review_id"), "inner")
             .select("bc", "isbn").distinct()
             .groupBy("bc").agg(F.count(F.lit(1)).alias("books_reviewed")))
    customers = tables["customers"].select(F.col("id").alias("cid"), "first_name", "last_name")
    return (customers.join(per_customer, F.col("cid") == F.col("customer_id"), "inner")
            .join(books, F.col("cid") == F.col("bc"), "left")
            .select(F.col("cid").alias("customer_id"),
                    fmt.full_name("first_name", "last_name").alias("full_name"),
                    "reviews", "mean_rating",
                    F.coalesce("books_reviewed", F.lit(0)).cast("long").alias("books_reviewed"),
                    "first_review", "last_review"))


CUSTOMER_REVIEW_SUMMARY_SQL = f"""
WITH rv AS (SELECT r.customer_id, count(*) AS reviews, avg(r.rating) AS mean_rating,
                   min(r.date_submitted) AS first_review, max(r.date_submitted) AS last_review
            FROM reviews r GROUP BY r.customer_id),
bk AS (SELECT r.customer_id, count(DISTINCT br.isbn) AS books_reviewed
       FROM reviews r JOIN book_reviews br ON br.review_id = r.id GROUP BY r.customer_id)
SELECT c.id AS customer_id, {q.full_name('c.first_name', 'c.last_name')} AS full_name,
       CAST(rv.reviews AS BIGINT) AS reviews, rv.mean_rating,
       CAST(coalesce(bk.books_reviewed, 0) AS BIGINT) AS books_reviewed,
       rv.first_review, rv.last_review
FROM customers c JOIN rv ON rv.customer_id = c.id LEFT JOIN bk ON bk.customer_id = c.id
"""


def author_title_counts(tables: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per author id: all linked titles, stocked titles and copies (namesakes stay apart)."""
    books = tables["books"].select("isbn13")
    stock = tables["stores_inventory"].groupBy("isbn").agg(
        F.count(F.lit(1)).alias("stock_lines"), F.sum("quantity").alias("copies"))
    links = tables["book_authors"].select("author_id", "isbn").distinct()
    owned = (links.join(books, links["isbn"] == books["isbn13"], "inner")
             .join(stock.withColumnRenamed("isbn", "stock_isbn"),
                   F.col("isbn13") == F.col("stock_isbn"), "left"))
    agg = owned.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("titles"), F.count("stock_lines").alias("stocked_titles"),
        F.sum("copies").alias("copies"))
    authors = tables["authors"]
    return authors.join(agg, authors["id"] == agg["author_id"], "left").select(
        authors["id"].alias("author_id"),
        fmt.full_name("first_name", "last_name").alias("full_name"),
        fmt.age_years("date_of_birth", "date_of_death", as_of).cast("int").alias("age"),
        F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
        F.coalesce("stocked_titles", F.lit(0)).cast("long").alias("stocked_titles"),
        "copies")


AUTHOR_TITLE_COUNTS_SQL = f"""
WITH own AS (SELECT DISTINCT ba.author_id, b.isbn13
             FROM book_authors ba JOIN books b ON b.isbn13 = ba.isbn),
st AS (SELECT isbn, sum(quantity) AS copies FROM stores_inventory GROUP BY isbn),
agg AS (SELECT own.author_id, count(*) AS titles, count(st.isbn) AS stocked_titles,
               sum(st.copies) AS copies
        FROM own LEFT JOIN st ON st.isbn = own.isbn13 GROUP BY own.author_id)
SELECT a.id AS author_id, {q.full_name('a.first_name', 'a.last_name')} AS full_name,
       CAST(year(coalesce(a.date_of_death, DATE '{DEFAULT_AS_OF}')) - year(a.date_of_birth) AS INTEGER) AS age,
       CAST(coalesce(agg.titles, 0) AS BIGINT) AS titles,
       CAST(coalesce(agg.stocked_titles, 0) AS BIGINT) AS stocked_titles,
       CAST(agg.copies AS BIGINT) AS copies
FROM authors a LEFT JOIN agg ON agg.author_id = a.id
"""


def top_authors_by_stock_value(tables: Tables, n: int = 10,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The first ``n`` rows of the author report by stock value, with their rank.

    ``orderBy(...).limit(n)`` plans as a top-k (each task keeps its best n
    rows), so only n rows per task reach the final merge; the rank is then
    numbered over those n rows alone.
    """
    order = [F.col("stock_value").desc_nulls_last()] + [F.col(c).asc_nulls_first()
                                                       for c in AUTHOR_GROUP]
    top = reports.titles_per_author_values(tables, as_of).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "full_name", *AUTHOR_GROUP, "age", "titles", "stock_value")


def approx_titles_per_author(tables: Tables, lg_config_k: int = 14) -> DataFrame:
    """The author report's stocked-title counts, estimated with mergeable HLL sketches.

    Sketches are built map-side per group and merged after one shuffle of
    sketches rather than of (group, ISBN) pairs.  Below a few thousand
    distinct values the sketch keeps exact hash coupons, so small groups
    count exactly (barring a 26-bit hash collision); with ``lg_config_k`` 14
    the relative standard error of larger groups is about 0.8%.
    """
    authors = tables["authors"].select(F.col("id").alias("author_key"), *AUTHOR_GROUP)
    ba = tables["book_authors"].select("isbn", "author_id")
    books = tables["books"].select("isbn13")
    stocked = tables["stores_inventory"].select(F.col("isbn").alias("stock_isbn"))
    stocked_books = books.join(stocked, books["isbn13"] == stocked["stock_isbn"], "left_semi")
    joined = (authors.join(ba, authors["author_key"] == ba["author_id"], "inner")
              .join(stocked_books, ba["isbn"] == stocked_books["isbn13"], "inner"))
    g = joined.groupBy(*AUTHOR_GROUP).agg(F.hll_sketch_agg("isbn13", lg_config_k).alias("sk"))
    return g.select(*AUTHOR_GROUP,
                    F.round(F.hll_sketch_estimate("sk")).cast("long").alias("titles_estimate"))


# ---------------------------------------------------------------------------
# Regional, author and language summaries
# ---------------------------------------------------------------------------

def stock_value_by_city(tables: Tables) -> DataFrame:
    """Per store city (NULL city as a group of its own): stores, stores holding stock,
    stock lines, copies and exact stock value.

    Stock rows are reduced to one row per store before they meet the store
    table, so the city grouping shuffles one row per store.  A stock row whose
    ISBN names no book adds its copies but no value; one whose store is
    unknown counts nowhere.
    """
    books = tables["books"].select("isbn13", "price")
    stock = tables["stores_inventory"].select("store_id", "isbn", "quantity")
    per_store = (stock.join(books, stock["isbn"] == books["isbn13"], "left")
                 .groupBy("store_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("copies"),
                      F.sum(fmt.line_value("quantity", "price")).alias("value")))
    stores = tables["stores"].select(F.col("id").alias("sid"), "city")
    j = stores.join(per_store, stores["sid"] == per_store["store_id"], "left")
    return j.groupBy("city").agg(
        F.count(F.lit(1)).alias("stores"),
        F.count("store_id").alias("stocked_stores"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("stock_lines"),
        F.sum("copies").cast("long").alias("copies"),
        F.sum("value").cast("decimal(38,4)").alias("stock_value"))


STOCK_VALUE_BY_CITY_SQL = f"""
WITH v AS (SELECT s.store_id, count(*) AS lines, sum(s.quantity) AS copies,
                  sum({q.price4('b.price')} * s.quantity) AS value
           FROM stores_inventory s LEFT JOIN books b ON b.isbn13 = s.isbn GROUP BY s.store_id)
SELECT st.city, CAST(count(*) AS BIGINT) AS stores, CAST(count(v.store_id) AS BIGINT) AS stocked_stores,
       CAST(coalesce(sum(v.lines), 0) AS BIGINT) AS stock_lines, CAST(sum(v.copies) AS BIGINT) AS copies,
       CAST(sum(v.value) AS DECIMAL(38,4)) AS stock_value
FROM stores st LEFT JOIN v ON v.store_id = st.id GROUP BY st.city
"""


def author_review_summary(tables: Tables) -> DataFrame:
    """Per author id: linked books, review links of those books, rated links and mean rating.

    Reviews are reduced to (links, ratings, sum) per ISBN first, so the join
    with the author links never multiplies review rows.  Repeated author
    links count once; a review linked to two books of one author counts for
    each.  Authors without books are kept with zeros and a NULL mean.
    """
    per_isbn = ratings_per_isbn(tables).withColumnRenamed("isbn", "risbn")
    books = tables["books"].select(F.col("isbn13").alias("isbn"))
    links = tables["book_authors"].select("author_id", "isbn").distinct().join(books, "isbn", "semi")
    agg = (links.join(per_isbn, links["isbn"] == per_isbn["risbn"], "left")
           .groupBy(F.col("author_id").alias("aid"))
           .agg(F.count(F.lit(1)).alias("books"), F.sum("links").alias("links"),
                F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum")))
    authors = tables["authors"].select("id", "first_name", "last_name")
    j = authors.join(agg, authors["id"] == agg["aid"], "left")
    return j.select(
        F.col("id").alias("author_id"), fmt.full_name("first_name", "last_name").alias("full_name"),
        F.coalesce("books", F.lit(0)).cast("long").alias("books"),
        F.coalesce("links", F.lit(0)).cast("long").alias("reviews"),
        F.coalesce("ratings", F.lit(0)).cast("long").alias("rated_reviews"),
        F.try_divide(F.col("rating_sum").cast("double"), F.col("ratings")).alias("mean_rating"))


AUTHOR_REVIEW_SUMMARY_SQL = f"""
WITH r AS (SELECT br.isbn, count(*) AS links, count(rv.rating) AS ratings, sum(rv.rating) AS rating_sum
           FROM book_reviews br JOIN reviews rv ON rv.id = br.review_id GROUP BY br.isbn),
ba AS (SELECT DISTINCT author_id, isbn FROM book_authors WHERE isbn IN (SELECT isbn13 FROM books)),
agg AS (SELECT ba.author_id, count(*) AS books, sum(r.links) AS links, sum(r.ratings) AS ratings,
               sum(r.rating_sum) AS rating_sum
        FROM ba LEFT JOIN r ON r.isbn = ba.isbn GROUP BY ba.author_id)
SELECT a.id AS author_id, {q.full_name('a.first_name', 'a.last_name')} AS full_name,
       CAST(coalesce(agg.books, 0) AS BIGINT) AS books,
       CAST(coalesce(agg.links, 0) AS BIGINT) AS reviews,
       CAST(coalesce(agg.ratings, 0) AS BIGINT) AS rated_reviews,
       CASE WHEN coalesce(agg.ratings, 0) = 0 THEN NULL
            ELSE CAST(agg.rating_sum AS DOUBLE) / agg.ratings END AS mean_rating
FROM authors a LEFT JOIN agg ON agg.author_id = a.id
"""


def language_stock_summary(tables: Tables) -> DataFrame:
    """Per catalogue language, trimmed of spaces and in lower case (NULL as its own group):
    titles, stocked titles, copies and exact stock value.

    The raw language column mixes case and spacing ('svenska', ' Engelska');
    the key folds those spellings together.  Stock is reduced to one row per
    ISBN before it meets the books.
    """
    books = tables["books"].select(
        "isbn13", "price", F.lower(F.trim(F.col("language"))).alias("language"))
    stock = tables["stores_inventory"].groupBy(F.col("isbn").alias("sisbn")).agg(
        F.sum("quantity").alias("copies"))
    j = books.join(stock, books["isbn13"] == stock["sisbn"], "left")
    return j.groupBy("language").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("sisbn").alias("stocked_titles"),
        F.sum("copies").cast("long").alias("copies"),
        F.sum(fmt.line_value("copies", "price")).cast("decimal(38,4)").alias("stock_value"))


LANGUAGE_STOCK_SUMMARY_SQL = f"""
WITH st AS (SELECT isbn, sum(quantity) AS copies FROM stores_inventory GROUP BY isbn)
SELECT lower(trim(b.language, ' ')) AS language, CAST(count(*) AS BIGINT) AS titles,
       CAST(count(st.isbn) AS BIGINT) AS stocked_titles, CAST(sum(st.copies) AS BIGINT) AS copies,
       CAST(sum({q.price4('b.price')} * st.copies) AS DECIMAL(38,4)) AS stock_value
FROM books b LEFT JOIN st ON st.isbn = b.isbn13 GROUP BY lower(trim(b.language, ' '))
"""


def monthly_review_trend(tables: Tables) -> DataFrame:
    """Per calendar month of submission (NULL date as a group of its own): reviews, rated
    reviews, reviews rated outside 0..5, and the mean of the in-range ratings.

    One aggregation over the reviews, partial on the map side; the result has
    one row per month, however many reviews there are.
    """
    r = tables["reviews"]
    in_range = F.col("rating").between(0, 5)
    return (r.groupBy(F.date_trunc("month", F.col("date_submitted")).cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("rating").alias("rated_reviews"),
                 F.count(F.when(~in_range, F.lit(1))).alias("out_of_range"),
                 F.avg(F.when(in_range, F.col("rating"))).alias("mean_rating")))


MONTHLY_REVIEW_TREND_SQL = """
SELECT CAST(date_trunc('month', date_submitted) AS DATE) AS month, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(rating) AS BIGINT) AS rated_reviews,
       CAST(count(CASE WHEN NOT (rating BETWEEN 0 AND 5) THEN 1 END) AS BIGINT) AS out_of_range,
       avg(CASE WHEN rating BETWEEN 0 AND 5 THEN rating END) AS mean_rating
FROM reviews GROUP BY CAST(date_trunc('month', date_submitted) AS DATE)
"""


def rebalance_opportunities(tables: Tables, threshold: int = 20) -> DataFrame:
    """Per city and ISBN: stores holding more than ``threshold`` copies, their surplus above it,
    and stores of the same city with no stock line for the ISBN, where both exist.

    These are the places where a move inside one city could fill an empty shelf.  Counts
    only, never store pairs: stock is reduced to one row per (city, ISBN, store), then to one
    row per (city, ISBN), and joined to the number of stores per city (NULL city as a city of
    its own).  Stock rows count as stored; rows of unknown stores are left out.
    """
    stores = tables["stores"].select(F.col("id").alias("sid"), "city")
    stock = tables["stores_inventory"].select("store_id", "isbn", "quantity")
    over = F.greatest(F.col("quantity") - F.lit(threshold), F.lit(0))
    per_store = (stock.join(stores, stock["store_id"] == stores["sid"], "inner")
                 .groupBy("city", "isbn", "store_id")
                 .agg(F.sum(over).alias("_surplus"),
                      F.max((F.col("quantity") > threshold).cast("int")).alias("_over")))
    per_isbn = per_store.groupBy("city", "isbn").agg(
        F.count(F.lit(1)).alias("stocking_stores"),
        F.coalesce(F.sum("_over"), F.lit(0)).cast("long").alias("overstocked_stores"),
        F.coalesce(F.sum("_surplus"), F.lit(0)).cast("long").alias("surplus"))
    per_city = stores.groupBy(F.col("city").alias("_city")).agg(F.count(F.lit(1)).alias("_stores"))
    j = per_isbn.join(per_city, per_isbn["city"].eqNullSafe(per_city["_city"]), "inner")
    return (j.select("city", "isbn", "overstocked_stores", "surplus",
                     (F.col("_stores") - F.col("stocking_stores")).alias("stores_without"))
            .where((F.col("surplus") > 0) & (F.col("stores_without") > 0)))


REBALANCE_OPPORTUNITIES_SQL = """
WITH held AS (
  SELECT s.city, si.isbn, count(DISTINCT si.store_id) AS stocking_stores,
         count(DISTINCT CASE WHEN si.quantity > 20 THEN si.store_id END) AS overstocked_stores,
         coalesce(sum(greatest(si.quantity - 20, 0)), 0) AS surplus
  FROM stores_inventory si JOIN stores s ON s.id = si.store_id
  GROUP BY s.city, si.isbn),
per_city AS (SELECT city, count(*) AS stores FROM stores GROUP BY city)
SELECT h.city, h.isbn, CAST(h.overstocked_stores AS BIGINT) AS overstocked_stores,
       CAST(h.surplus AS BIGINT) AS surplus, CAST(pc.stores - h.stocking_stores AS BIGINT) AS stores_without
FROM held h JOIN per_city pc ON pc.city IS NOT DISTINCT FROM h.city
WHERE h.surplus > 0 AND pc.stores - h.stocking_stores > 0
"""
