"""Declared schemas and rules of the bookshop tables.

Everything the data-quality jobs enforce is described here as data: column
types, primary keys, required columns, text widths and references.  Parquet
files carry none of these rules (Spark accepts NULL in a column declared
NOT NULL and has no PRIMARY KEY or CHECK for file tables), so the rules live
beside the schema and are evaluated by distributed jobs in
``stockroom.operators.quality``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child refers to ``parent.parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()

AUTHORS = TableSpec(
    "authors",
    _schema(("id", _L), ("first_name", _S), ("last_name", _S),
            ("date_of_birth", _DATE), ("date_of_death", _DATE)),
    key=("id",),
    required=("id", "first_name", "last_name", "date_of_birth"),
    widths={"first_name": 100, "last_name": 100},
)

BOOKS = TableSpec(
    "books",
    _schema(("isbn13", _S), ("title", _S), ("language", _S), ("price", _D),
            ("release_date", _DATE), ("pages", _I), ("edition", _I),
            ("format", _S), ("dimensions", _S), ("weight", _D)),
    key=("isbn13",),
    required=("isbn13", "title", "price", "release_date", "pages"),
    widths={"isbn13": 13, "language": 100, "format": 50, "dimensions": 100},
)

STORES = TableSpec(
    "stores",
    _schema(("id", _L), ("name", _S), ("address", _S), ("postal_code", _S), ("city", _S)),
    key=("id",),
    required=("id", "name", "address"),
    widths={"name": 100, "postal_code": 6, "city": 100},
)

PUBLISHERS = TableSpec(
    "publishers",
    _schema(("id", _L), ("name", _S)),
    key=("id",),
    required=("id", "name"),
    widths={"name": 50},
)

CUSTOMERS = TableSpec(
    "customers",
    _schema(("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
            ("address", _S), ("phone", _S)),
    key=("id",),
    required=("id", "first_name", "last_name", "address"),
    widths={"first_name": 100, "last_name": 100, "email": 100, "phone": 20},
)

REVIEWS = TableSpec(
    "reviews",
    _schema(("id", _L), ("customer_id", _L), ("text", _S), ("rating", _I),
            ("date_submitted", _TS)),
    key=("id",),
    required=("id", "rating"),
    references=(Reference("customer_id", "customers", "id"),),
)

# The genre catalogue: genre_id values are nation keys, n_name is the genre name.
GENRES = TableSpec(
    "nation",
    _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I), ("n_comment", _S)),
    key=("n_nationkey",),
    required=("n_nationkey",),
)

STORES_INVENTORY = TableSpec(
    "stores_inventory",
    _schema(("store_id", _L), ("isbn", _S), ("quantity", _I)),
    key=("store_id", "isbn"),
    required=("store_id", "isbn"),
    widths={"isbn": 13},
    references=(Reference("store_id", "stores", "id"), Reference("isbn", "books", "isbn13")),
    defaults={"quantity": 0},
)

BOOK_AUTHORS = TableSpec(
    "book_authors",
    _schema(("isbn", _S), ("author_id", _L)),
    key=("isbn", "author_id"),
    required=("isbn", "author_id"),
    widths={"isbn": 13},
    references=(Reference("isbn", "books", "isbn13"), Reference("author_id", "authors", "id")),
)

BOOK_GENRES = TableSpec(
    "book_genres",
    _schema(("isbn", _S), ("genre_id", _L)),
    key=("isbn", "genre_id"),
    required=("isbn", "genre_id"),
    widths={"isbn": 13},
    references=(Reference("isbn", "books", "isbn13"), Reference("genre_id", "nation", "n_nationkey")),
)

BOOK_PUBLISHERS = TableSpec(
    "book_publishers",
    _schema(("isbn", _S), ("publisher_id", _L)),
    key=("isbn", "publisher_id"),
    required=("isbn", "publisher_id"),
    widths={"isbn": 13},
    references=(Reference("isbn", "books", "isbn13"), Reference("publisher_id", "publishers", "id")),
)

BOOK_REVIEWS = TableSpec(
    "book_reviews",
    _schema(("isbn", _S), ("review_id", _L)),
    key=("isbn", "review_id"),
    required=("isbn", "review_id"),
    widths={"isbn": 13},
    references=(Reference("isbn", "books", "isbn13"), Reference("review_id", "reviews", "id")),
)

# The log of stock-move requests: one row per request, applied in seq order.
MOVE_REQUESTS = TableSpec(
    "move_requests",
    _schema(("seq", _L), ("requested_at", _TS), ("from_store_id", _L), ("to_store_id", _L),
            ("isbn", _S), ("quantity", _I)),
    key=("seq",),
    required=("seq", "requested_at", "from_store_id", "isbn"),
)

# A supplier's list of new books, as another system exported it: the columns of books behind a line
# number, with dates and decimals as text and whole numbers as floats.
BOOKS_EXPORT = TableSpec(
    "books_export",
    _schema(("line", _L), ("isbn13", _S), ("title", _S), ("language", _S), ("price", _S),
            ("release_date", _S), ("pages", _D), ("edition", _D), ("format", _S),
            ("dimensions", _S), ("weight", _S)),
    key=("line",),
    required=("line",),
)

# One row per line of a supplier's delivery note, as the receiving store registered it.
DELIVERIES = TableSpec(
    "deliveries",
    _schema(("line", _L), ("note", _S), ("delivered_at", _TS), ("store_id", _L), ("isbn", _S), ("quantity", _I)),
    key=("note", "store_id", "isbn"),
    required=("line", "note", "store_id", "isbn"),
    references=(Reference("store_id", "stores", "id"), Reference("isbn", "books", "isbn13")),
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (AUTHORS, BOOKS, STORES, PUBLISHERS, CUSTOMERS, REVIEWS, GENRES, STORES_INVENTORY,
              BOOK_AUTHORS, BOOK_GENRES, BOOK_PUBLISHERS, BOOK_REVIEWS, MOVE_REQUESTS, BOOKS_EXPORT,
              DELIVERIES)
}

# The eleven tables with a declared primary key, in the order reports list them.
KEYED_TABLES = ("authors", "books", "stores", "publishers", "customers", "reviews",
                "stores_inventory", "book_authors", "book_genres", "book_publishers",
                "book_reviews")

# The twelve catalogue tables loaded by the validated load, parents before children.
LOAD_ORDER = ("nation", "authors", "books", "stores", "publishers", "customers", "reviews",
              "stores_inventory", "book_authors", "book_genres", "book_publishers",
              "book_reviews")


def spec(name: str) -> TableSpec:
    return SPECS[name]
