"""Loading text and floats into declared column types, with a report of the values that don't fit.

A cast alone is too lenient for an export from another system: it takes ``1e3``, ``NaN`` or
``2024-5-1``, and depending on the session it fails or gives NULL for the rest.  Here each pair of
stored and declared type has one strict grammar.  A value that breaks it becomes NULL and its column
is named, all within column expressions, so a load is one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from stockroom.sources import schema as S
from stockroom.sources.tables import read_table, write_parquet

#: Plain decimals: no comma, unit, exponent or plus sign.  Dates: year, month and day in full.
DECIMAL, DATE = r"\A-?[0-9]+(\.[0-9]+)?\z", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def text_to_double(text: Column) -> Column:
    """A plain decimal, spaces around it ignored; NULL for anything else and beyond the doubles."""
    plain = F.trim(text)
    value = F.when(plain.rlike(DECIMAL), plain.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def text_to_date(text: Column) -> Column:
    """A real day of the Gregorian calendar from year 1, also before 1582; NULL for anything else."""
    plain = F.trim(text)
    return F.when(plain.rlike(DATE) & ~plain.startswith("0000"), plain.try_cast("date"))


def double_to_int(number: Column) -> Column:
    """The number without its fraction; NULL for NaN, infinity and numbers beyond the integers."""
    return number.try_cast("int")


CONVERSIONS = {("string", "double"): text_to_double, ("string", "date"): text_to_date, ("double", "int"): double_to_int}


def converted(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema`` in their declared types and, last, ``bad_columns``.

    Columns that ``schema`` lacks stay in front.  NULL stays NULL; any other value that can't be
    converted becomes NULL, and ``bad_columns`` names its column (in declared order, joined by
    commas; NULL if all values fit).
    """
    stored = dict(df.dtypes)
    typed = {f.name: F.col(f.name) if stored[f.name] == f.dataType.simpleString()
             else CONVERSIONS[stored[f.name], f.dataType.simpleString()](F.col(f.name)) for f in schema}
    bad = F.concat_ws(",", *[F.when(F.col(n).isNotNull() & c.isNull(), n) for n, c in typed.items()])
    return df.select(*[c for c in df.columns if c not in typed], *[c.alias(n) for n, c in typed.items()],
                     F.nullif(bad, F.lit("")).alias("bad_columns"))


def load_books_export(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Convert a supplier's book list to the types of the books table, one row per line of the list.

    Writes the lines without bad values as ``<target>/books``, with the columns of books, and the
    others with their original values and bad columns as ``<target>/quarantine``.
    """
    export = read_table(spark, data_dir, "books_export")
    rows = converted(export, S.BOOKS.schema)
    write_parquet(rows.where("bad_columns IS NULL").select(*S.BOOKS.columns), f"{target}/books")
    original = export.select("*", *[F.col(c).alias(f"_{c}") for c in S.BOOKS.columns])
    refused = converted(original, S.BOOKS.schema).where("bad_columns IS NOT NULL")
    write_parquet(refused.select("line", *[F.col(f"_{c}").alias(c) for c in S.BOOKS.columns], "bad_columns"),
                  f"{target}/quarantine")
    return rows


LOAD_BOOKS_EXPORT_SQL = """
WITH typed AS (
  SELECT line, isbn13, title, language,
         CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]+(\\.[0-9]+)?')
              THEN nullif(abs(TRY_CAST(trim(price, ' ') AS DOUBLE)), 'inf'::DOUBLE) * if(trim(price, ' ') LIKE '-%', -1, 1)
         END AS price,
         CASE WHEN regexp_full_match(trim(release_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND trim(release_date, ' ') NOT LIKE '0000%'
              THEN TRY_CAST(trim(release_date, ' ') AS DATE) END AS release_date,
         CASE WHEN isfinite(pages) THEN TRY_CAST(trunc(pages) AS INTEGER) END AS pages,
         CASE WHEN isfinite(edition) THEN TRY_CAST(trunc(edition) AS INTEGER) END AS edition,
         format, dimensions,
         CASE WHEN regexp_full_match(trim(weight, ' '), '-?[0-9]+(\\.[0-9]+)?')
              THEN nullif(abs(TRY_CAST(trim(weight, ' ') AS DOUBLE)), 'inf'::DOUBLE) * if(trim(weight, ' ') LIKE '-%', -1, 1)
         END AS weight
  FROM books_export)
SELECT t.*, nullif(concat_ws(',', CASE WHEN e.price IS NOT NULL AND t.price IS NULL THEN 'price' END,
                             CASE WHEN e.release_date IS NOT NULL AND t.release_date IS NULL THEN 'release_date' END,
                             CASE WHEN e.pages IS NOT NULL AND t.pages IS NULL THEN 'pages' END,
                             CASE WHEN e.edition IS NOT NULL AND t.edition IS NULL THEN 'edition' END,
                             CASE WHEN e.weight IS NOT NULL AND t.weight IS NULL THEN 'weight' END), '') AS bad_columns
FROM typed t JOIN books_export e USING (line)
"""
