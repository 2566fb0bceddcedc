"""The five reports as views that read the current table files.

A view made from a DataFrame keeps the list of files it was planned with.  These views are SQL text
over the tables' folders, so Spark looks the files up at every read and a view shows rows that were
appended after it was made.  Stock and ratings are reduced to one row per ISBN before the joins, as
in ``stockroom.plans.reports``, whose DataFrame forms serve tables that aren't stored in one folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockroom.functions.format import PRICE_DECIMAL, SWEDISH_MONTHS
from stockroom.plans import reports
from stockroom.sources.schema import spec
from stockroom.sources.tables import table_path

#: The relation that a table's name stands for in a view's text.
Relation = Callable[[str], str]


def _money(value: str) -> str:
    return f"concat(format_number(round(CAST({value} AS decimal(38,4)), 2), '#,#00.00'), ':-')"


def _units(count: str) -> str:
    return f"concat(format_number(CAST({count} AS bigint), '#,#00'), ' st')"


def _price(column: str = "price") -> str:
    return f"CAST({column} AS {PRICE_DECIMAL})"


def _full_name() -> str:
    return "concat_ws('', first_name, ' ', last_name)"


def titles_per_author(t: Relation, as_of: str = reports.DEFAULT_AS_OF) -> str:
    until = f"coalesce(date_of_death, DATE'{dt.date.fromisoformat(str(as_of))}')"
    person = ", ".join(reports.AUTHOR_GROUP)
    return f"""
        WITH held AS (SELECT isbn AS held_isbn, sum(quantity) AS copies FROM {t('stores_inventory')} GROUP BY isbn),
        worth AS (SELECT isbn13, {_price()} * copies AS worth FROM {t('books')} JOIN held ON held_isbn = isbn13),
        credited AS (SELECT {person}, count(DISTINCT isbn13) AS titles, sum(worth) AS worth
                     FROM {t('authors')} JOIN {t('book_authors')} ON author_id = id JOIN worth ON isbn = isbn13
                     GROUP BY {person})
        SELECT {_full_name()} AS namn,
               concat(year({until}) - year(date_of_birth), if(date_of_death IS NULL, ' år', ' år (Död)')) AS alder,
               titles AS titlar, {_money('worth')} AS lagervarde_sek
        FROM credited"""


def store_values(t: Relation) -> str:
    """The typed core of the store summary."""
    return f"""
        WITH per_store AS (SELECT store_id, count(*) AS stock_lines, sum(quantity) AS copies,
                                  CAST(sum({_price()} * quantity) AS decimal(38,4)) AS stock_value
                           FROM {t('stores_inventory')} LEFT JOIN {t('books')} ON isbn = isbn13 GROUP BY store_id)
        SELECT id AS store_id, name, coalesce(stock_lines, 0L) AS stock_lines, copies, stock_value
        FROM {t('stores')} LEFT JOIN per_store ON store_id = id"""


def store_inventory_summary(t: Relation) -> str:
    return f"""
        SELECT name AS namn, stock_lines AS titlar, {_units('copies')} AS totalt_i_lager,
               {_money('stock_value')} AS lagervarde_sek
        FROM ({store_values(t)})"""


def store_inventory_details(t: Relation) -> str:
    return f"""
        WITH held AS (SELECT DISTINCT store_id, quantity, title, price
                      FROM {t('stores_inventory')} LEFT JOIN {t('books')} ON isbn = isbn13)
        SELECT CAST(id AS bigint) AS butik_id, name AS butik, title AS titel, {_units('quantity')} AS antal_i_lager,
               {_money(_price())} AS pris_sek, {_money(_price() + ' * quantity')} AS lagervarde_sek
        FROM {t('stores')} LEFT JOIN held ON store_id = id"""


def book_summary(t: Relation) -> str:
    entry = ", ".join(reports.BOOK_GROUP)
    return f"""
        WITH named_genres AS (SELECT isbn AS g_isbn, listagg(n_name, ', ') WITHIN GROUP (ORDER BY n_name) AS genres
                              FROM {t('book_genres')} JOIN {t('nation')} ON n_nationkey = genre_id GROUP BY isbn),
        named_publishers AS (SELECT isbn AS p_isbn, listagg(name, ', ') WITHIN GROUP (ORDER BY name) AS publishers
                             FROM {t('book_publishers')} JOIN {t('publishers')} ON id = publisher_id GROUP BY isbn),
        rated AS (SELECT isbn AS r_isbn, count(rating) AS ratings, sum(rating) AS total
                  FROM {t('book_reviews')} JOIN {t('reviews')} ON id = review_id GROUP BY isbn),
        entries AS (SELECT {entry}, nullif(sum(ratings), 0) AS ratings, sum(total) AS total
                    FROM {t('books')} LEFT JOIN named_genres ON g_isbn = isbn13
                    LEFT JOIN named_publishers ON p_isbn = isbn13 LEFT JOIN rated ON r_isbn = isbn13
                    GROUP BY {entry}),
        tenths AS (SELECT *, (20 * abs(total) + ratings) DIV (2 * ratings) AS tenth FROM entries)
        SELECT title AS titel, genres AS genre,
               coalesce(concat(if(total < 0 AND tenth > 0, '-', ''), tenth DIV 10, '.', tenth % 10), '-') AS betyg,
               format, dimensions AS dimensioner, concat(CAST(round(weight, 0) AS bigint), 'g') AS vikt,
               {_money(_price())} AS pris_sek, publishers AS forlag, release_date AS utgivningsdatum
        FROM tenths"""


def review_listing(t: Relation) -> str:
    months = ", ".join(f"'{m}'" for m in SWEDISH_MONTHS)
    return f"""
        WITH written AS (SELECT id AS written_id, customer_id, text, rating,
                                CAST(date_submitted AS timestamp_ntz) AS at FROM {t('reviews')}),
        readers AS (SELECT id AS reader_id, first_name, last_name FROM {t('customers')})
        SELECT title AS bok, rating AS betyg, text AS recension, {_full_name()} AS anvandare,
               if(at IS NULL, NULL, format_string('%02d:%02d - %d %s %04d', hour(at), minute(at), day(at),
                                                  element_at(array({months}), month(at)), year(at))) AS datum
        FROM written JOIN readers ON reader_id = customer_id
        JOIN {t('book_reviews')} ON review_id = written_id JOIN {t('books')} ON isbn13 = isbn"""


def declared(spark: SparkSession, data_dir: str, table: str) -> str:
    """SQL for a stored table's current rows with its declared columns and types.

    A column that the files don't have reads as NULL, as it does with a declared schema.
    """
    path = f"parquet.`{table_path(data_dir, table).replace('`', '``')}`"
    stored = spark.sql(f"SELECT * FROM {path}").columns
    columns = ", ".join(f"CAST({f.name if f.name in stored else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
                        for f in spec(table).schema)
    return f"(SELECT {columns} FROM {path})"


def register_live_view(spark: SparkSession, data_dir: str, name: str, text: Callable[..., str],
                       labels: dict[str, str], relations: dict[str, str] | None = None, **options) -> DataFrame:
    """Make the temporary view ``name`` over the tables of ``data_dir``, with ``labels`` as its headers.

    ``relations`` gives the SQL of tables that are read from elsewhere.  Returns the view's rows under
    the report's own column names, the keys of ``labels`` among them.
    """
    def relation(table: str) -> str:
        return (relations or {}).get(table) or declared(spark, data_dir, table)

    body = text(relation, **options)
    columns = spark.sql(body).columns
    headers = ", ".join(f"`{labels.get(c, c)}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({headers}) AS {body}")
    return spark.table(name).toDF(*columns)
