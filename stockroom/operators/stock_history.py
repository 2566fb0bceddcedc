"""The stock at the end of every month, from one pass over the stock and all requests.

Most stock rows stay as they are for months.  So the moves are folded once, and each stock row is
written with the months for which it holds; the stock of a month is then a filter of these rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from stockroom.operators.transfers import MOVED, STOCK_KIND, _as_list, _settle, apply_move, decide, move_fold

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A row holds from the end of month ``since`` until before the end of month ``until``.
SCHEMA = "kind string, store_id long, isbn string, quantity int, seq long, status string, since int, until int"
_ARROW_SCHEMA = pa.schema([("kind", pa.string()), ("store_id", pa.int64()), ("isbn", pa.string()), ("quantity", pa.int32()),
                           ("seq", pa.int64()), ("status", pa.string()), ("since", pa.int32()), ("until", pa.int32())])
START, OPEN = 0, 2**31 - 1
FLUSH_ROWS = 65536
_MISSING = object()


def month_number(time: Column) -> Column:
    """Months are numbered through the years, so that each has the next number."""
    return F.year(time) * 12 + F.month(time)


class _Isbn:
    """The running stock of one ISBN and since when each of its rows holds."""

    def __init__(self, isbn: str | None, rows: list):
        self.isbn, self.rows = isbn, rows
        self.distinct: dict = {}
        self.stock: dict | None = None
        self.ambiguous: set = set()
        self.since: dict = {}
        self.before: dict = {}  # the quantities, at the month's start, of the stores that it has changed
        self.month = self.last_seq = None

    def settle(self) -> None:
        if self.stock is None:
            self.stock, self.ambiguous = _settle(self.distinct)

    def request(self, month: int, seq: int, quantity, source, destination, known: bool) -> None:
        self.settle()
        if month != self.month:
            self.end_month()
            self.month, self.last_seq = month, None
        if seq == self.last_seq:
            return  # a redelivered copy of the request just applied
        self.last_seq = seq
        status = decide(quantity, source, destination, known, self.stock, self.ambiguous)
        if status == MOVED:
            for store in (source, destination):
                self.before.setdefault(store, self.stock.get(store, _MISSING))
            apply_move(self.stock, quantity, source, destination)
        self.rows.append(("outcome", None, self.isbn, None, seq, status, month, month + 1))

    def end_month(self) -> None:
        for store, old in self.before.items():
            if self.stock.get(store, _MISSING) != old:
                if old is not _MISSING:
                    self.rows.append(("stock", store, self.isbn, old, None, None, self.since.get(store, START), self.month))
                self.since[store] = self.month
        self.before = {}

    def finish(self) -> None:
        self.settle()
        self.end_month()
        self.rows.extend(("stock", store, self.isbn, quantity, None, None, self.since.get(store, START), OPEN)
                         for store, quantity in self.stock.items())
        self.rows.extend(("quarantine", store, self.isbn, quantity, None, None, START, OPEN)
                         for store in self.ambiguous for quantity in self.distinct[store])


def _batch(rows: list) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_ARROW_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def fold_months(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold every ISBN of one bucket; rows arrive sorted by (isbn, kind, month, seq)."""
    rows: list = []
    current = None
    names = ("isbn", "kind", "store_id", "quantity", "month", "seq", "from_store_id", "to_store_id", "dest_known")
    for batch in batches:
        for isbn, kind, store, quantity, month, seq, source, destination, known in zip(
                *(_as_list(batch.column(n)) for n in names)):
            if current is None or isbn != current.isbn:
                if current is not None:
                    current.finish()
                current = _Isbn(isbn, rows)
            if kind == STOCK_KIND:
                current.distinct.setdefault(store, set()).add(quantity)
            else:
                current.request(month, seq, quantity, source, destination, bool(known))
            if len(rows) >= FLUSH_ROWS:
                yield _batch(rows)
                rows.clear()
    if current is not None:
        current.finish()
    yield _batch(rows)


def history(stock: DataFrame, requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Stock, quarantine and outcome rows with the months for which they hold."""
    dated = requests.where("requested_at IS NOT NULL").withColumn("month", month_number(F.col("requested_at")))
    return move_fold(stock, dated, stores, fold=fold_months, schema=SCHEMA, period="month")


def at_end_of(rows: DataFrame, month: int) -> DataFrame:
    """The rows of a history that hold at the end of a month, and the outcomes of its requests."""
    return rows.where((F.col("since") <= month) & (F.col("until") > month)).drop("since", "until")
