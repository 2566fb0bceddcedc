"""Stock transfers between stores: one move, or a whole log of moves in seq order.

Rules of a move of ``n`` copies of one ISBN from a source store to a
destination store.  The stock is first reduced to distinct rows; a key
(store_id, isbn) that still has several rows is *ambiguous*, is left out of
the resulting stock and is written unchanged to a quarantine.  The first
matching rule gives the status:

==========================  ===============================================
``invalid_quantity``        ``n`` is NULL or negative
``ambiguous_stock``         the source or destination key is ambiguous
``insufficient_stock``      no source row, its quantity NULL or below ``n``
``unknown_destination``     the destination is NULL or names no store
``null_destination_quantity``  the destination row holds a NULL quantity
``moved``                   otherwise
==========================  ===============================================

Only ``moved`` changes stock: the source loses ``n`` (its row is removed
when it held exactly ``n``) and the destination gains ``n`` (a row with
``n`` is added when missing).  A move to the same store changes nothing.

A batch of requests is applied as if made one by one in ascending seq.
Whether a request succeeds depends on the earlier ones, so the moves cannot
be netted or summed with a window; but a move touches a single ISBN, so
ISBNs are independent.  The batch is therefore one shuffle of the stock
rows and the requests together by a hash bucket of the ISBN, sorted within
partitions by (bucket, isbn, kind, seq), followed by a grouped Arrow function
in iterator form, one call per bucket, that folds each ISBN's requests over
that ISBN's stock, ISBN after ISBN.  The function streams record batches; its
state is one quantity per store holding the current ISBN, so a hot ISBN costs
time in one task but never memory proportional to its requests.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from stockroom.operators.quality import requests_by_seq
from stockroom.sources import schema as S
from stockroom.sources.tables import (input_fingerprint, is_complete, new_run_dir, table_path,
                                      work_dir)

INVALID = "invalid_quantity"
AMBIGUOUS = "ambiguous_stock"
INSUFFICIENT = "insufficient_stock"
UNKNOWN_DESTINATION = "unknown_destination"
NULL_DESTINATION = "null_destination_quantity"
MOVED = "moved"

#: Part of the name of every finished result.  Raise it with each change to the rules of a move, so
#: that results made by the old rules aren't taken for new ones.
RULES_VERSION = 2

STATUSES = (INVALID, AMBIGUOUS, INSUFFICIENT, UNKNOWN_DESTINATION, NULL_DESTINATION, MOVED)

_MISSING = object()

# Rows leaving the fold: final stock, quarantined ambiguous rows and one outcome per request.
FOLD_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("status", T.StringType()),
])

STOCK_KIND, REQUEST_KIND = 0, 1

# The fold runs in Python workers, which need not have this package installed:
# ship the functions of this module with the task instead of by import name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decide(quantity, source, destination, dest_known: bool, stock: Mapping,
           ambiguous: set) -> str:
    """The status of one move against the current stock of its ISBN.

    ``stock`` maps store id to quantity (``None`` for a NULL quantity) for
    the unambiguous keys; ``ambiguous`` holds the store ids whose key is
    ambiguous.
    """
    if quantity is None or quantity < 0:
        return INVALID
    if source in ambiguous or (destination is not None and destination in ambiguous):
        return AMBIGUOUS
    held = stock.get(source, _MISSING)
    if held is _MISSING or held is None or held < quantity:
        return INSUFFICIENT
    if destination is None or not dest_known:
        return UNKNOWN_DESTINATION
    if destination in stock and stock[destination] is None:
        return NULL_DESTINATION
    return MOVED


def apply_move(stock: dict, quantity: int, source, destination) -> None:
    """Apply a move already decided as ``moved`` to ``stock`` in place."""
    if source == destination:
        return
    if stock[source] == quantity:
        del stock[source]
    else:
        stock[source] -= quantity
    stock[destination] = stock.get(destination, 0) + quantity


def _settle(distinct: dict) -> tuple[dict, set]:
    """Split distinct stock rows per store into single quantities and ambiguous stores."""
    stock, ambiguous = {}, set()
    for store, quantities in distinct.items():
        if len(quantities) > 1:
            ambiguous.add(store)
        else:
            stock[store] = next(iter(quantities))
    return stock, ambiguous


class _Output:
    """Fold output, buffered as columns and flushed as Arrow record batches.

    Stock and quarantine rows (kind, store, isbn, quantity) and outcome rows
    (isbn, seq, status) are buffered apart, so the per-request path appends
    three values and the constant or NULL columns are filled at flush time.
    """

    def __init__(self, flush_rows: int = 65536):
        self.flush_rows = flush_rows
        self.state: tuple[list, list, list, list] = ([], [], [], [])
        self.outcomes: tuple[list, list, list] = ([], [], [])

    def add_state(self, kind: str, store, isbn: str, quantity) -> None:
        for col, value in zip(self.state, (kind, store, isbn, quantity)):
            col.append(value)

    def full(self) -> bool:
        return len(self.state[0]) + len(self.outcomes[0]) >= self.flush_rows

    def flush(self) -> Iterator[pa.RecordBatch]:
        kinds, stores, isbns, quantities = self.state
        if kinds:
            n = len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(stores, pa.int64()),
                 pa.array(isbns, pa.string()), pa.array(quantities, pa.int32()),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())],
                schema=_ARROW_FOLD_SCHEMA)
        isbns, seqs, statuses = self.outcomes
        if isbns:
            n = len(isbns)
            yield pa.RecordBatch.from_arrays(
                [pa.array(["outcome"] * n, pa.string()), pa.nulls(n, pa.int64()),
                 pa.array(isbns, pa.string()), pa.nulls(n, pa.int32()),
                 pa.array(seqs, pa.int64()), pa.array(statuses, pa.string())],
                schema=_ARROW_FOLD_SCHEMA)
        self.state = ([], [], [], [])
        self.outcomes = ([], [], [])


class _IsbnFold:
    """The state of one ISBN: distinct stock rows per store, then the running stock."""

    def __init__(self, isbn: str):
        self.isbn = isbn
        self.distinct: dict = {}       # store id -> set of distinct quantities seen
        self.stock: dict | None = None
        self.ambiguous: set = set()
        self.last_seq = None

    def add_stock(self, store, quantity) -> None:
        if self.stock is not None:
            raise RuntimeError("stock row after a request: rows are not sorted by kind")
        self.distinct.setdefault(store, set()).add(quantity)

    def settle(self) -> None:
        if self.stock is None:
            self.stock, self.ambiguous = _settle(self.distinct)

    def finish(self, out: _Output) -> None:
        self.settle()
        for store, quantity in self.stock.items():
            out.add_state("stock", store, self.isbn, quantity)
        for store in self.ambiguous:
            for quantity in self.distinct[store]:
                out.add_state("quarantine", store, self.isbn, quantity)


def _as_list(col: pa.Array) -> list:
    """An Arrow column as a Python list, NULL as None.

    Goes through NumPy, which is many times faster than ``to_pylist`` for
    the fold's integer and boolean columns; text with NULLs takes the plain
    path.
    """
    if col.null_count == 0:
        return col.to_numpy(zero_copy_only=False).tolist()
    if col.null_count == len(col):
        return [None] * len(col)
    if pa.types.is_integer(col.type) or pa.types.is_boolean(col.type):
        filler = False if pa.types.is_boolean(col.type) else 0
        values = col.fill_null(filler).to_numpy(zero_copy_only=False).astype(object)
        values[col.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return col.to_pylist()


def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold every ISBN of one bucket; rows arrive sorted by (isbn, kind, seq).

    Each ISBN's rows are contiguous, so one pass keeps the state of a single
    ISBN at a time and emits its outcomes as it goes and its final stock when
    the next ISBN starts.  The per-request path works on local names only
    (the running stock, the ambiguous stores and the last seq), since a hot
    ISBN sends millions of requests through it.
    """
    out = _Output()
    current: _IsbnFold | None = None
    stock: dict = {}
    ambiguous: set = set()
    last_seq = None
    for batch in batches:
        cols = {name: _as_list(batch.column(i)) for i, name in enumerate(batch.schema.names)}
        out_isbn, out_seq, out_status = out.outcomes
        for isbn, kind, store, qty, seq, src, dst, known in zip(
                cols["isbn"], cols["kind"], cols["store_id"], cols["quantity"], cols["seq"],
                cols["from_store_id"], cols["to_store_id"], cols["dest_known"]):
            if current is None or isbn != current.isbn:
                if current is not None:
                    if isbn < current.isbn:
                        raise RuntimeError("rows are not sorted by isbn within the bucket")
                    current.last_seq = last_seq
                    current.finish(out)
                current = _IsbnFold(isbn)
                last_seq = None
            if kind == STOCK_KIND:
                current.add_stock(store, qty)
                continue
            if current.stock is None:
                current.settle()
                stock, ambiguous = current.stock, current.ambiguous
            if last_seq is not None and seq <= last_seq:
                if seq == last_seq:
                    continue  # a redelivered copy of the request just applied
                raise RuntimeError("requests are not in ascending seq order within an ISBN")
            last_seq = seq
            status = decide(qty, src, dst, bool(known), stock, ambiguous)
            if status == MOVED:
                apply_move(stock, qty, src, dst)
            out_isbn.append(isbn)
            out_seq.append(seq)
            out_status.append(status)
        if out.full():
            yield from out.flush()
    if current is not None:
        current.finish(out)
    yield from out.flush()


_ARROW_FOLD_SCHEMA = pa.schema([
    ("kind", pa.string()), ("store_id", pa.int64()), ("isbn", pa.string()),
    ("quantity", pa.int32()), ("seq", pa.int64()), ("status", pa.string())])


def prepared_requests(requests: DataFrame, stores: DataFrame, dedupe: bool = True) -> DataFrame:
    """Requests with a flag telling whether the destination store exists.

    With ``dedupe`` the result has one row per seq.  The fold does not need
    it: redelivered copies of a seq are equal and arrive next to each other
    in its sorted input, where it skips them, which saves a shuffle.
    """
    req = requests_by_seq(requests) if dedupe else requests
    ids = stores.select(F.col("id").alias("_sid")).where("_sid IS NOT NULL").distinct() \
        .withColumn("dest_known", F.lit(True))
    return (req.join(ids, F.col("to_store_id") == F.col("_sid"), "left").drop("_sid")
            .withColumn("dest_known", F.coalesce("dest_known", F.lit(False))))


def move_fold(stock: DataFrame, requests: DataFrame, stores: DataFrame, partitions: int | None = None,
              fold=fold_partition, schema: T.StructType | str = FOLD_SCHEMA, period: str | None = None) -> DataFrame:
    """The batch of moves as one plan: tagged stock, quarantine and outcome rows.

    Stock rows and requests share one shuffle by a bucket of ISBNs; within
    each partition they are sorted by (bucket, isbn, kind, seq), which also
    satisfies the ordering the grouped function needs, so Spark adds no
    second sort.  Each ISBN's rows are contiguous, and ``fold_partition``
    folds a bucket's ISBNs one after another in a single streaming pass.

    Another ``fold`` with its own ``schema`` can take its place.  With ``period``, a column of the
    requests, an ISBN's requests come period after period, and in seq order within each.
    """
    req = prepared_requests(requests, stores, dedupe=False)
    periods = [period] if period else []
    stock_rows = stock.select(
        "isbn", F.lit(STOCK_KIND).alias("kind"), F.col("store_id").cast("long").alias("store_id"),
        F.col("quantity").cast("int").alias("quantity"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("from_store_id"),
        F.lit(None).cast("long").alias("to_store_id"), F.lit(None).cast("boolean").alias("dest_known"),
        *[F.lit(None).cast("int").alias(p) for p in periods])
    req_rows = req.select(
        "isbn", F.lit(REQUEST_KIND).alias("kind"), F.lit(None).cast("long").alias("store_id"),
        F.col("quantity").cast("int").alias("quantity"), "seq", "from_store_id", "to_store_id",
        "dest_known", *periods)
    both = stock_rows.unionByName(req_rows)
    parts = partitions or int(both.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Group by a bucket of ISBNs rather than by ISBN: the grouped operator makes
    # Spark guarantee that a bucket (hence an ISBN) is never split across
    # partitions, while one Python call folds a whole bucket instead of one
    # call per ISBN.  A plain repartition could be dropped by the planner when
    # the input already looks hash-partitioned on isbn.
    # The bucket is the partition's number: hashing it again would leave some
    # partitions empty and give others several buckets.
    bucket = F.pmod(F.xxhash64("isbn"), F.lit(parts)).cast("int")
    ordered = (both.withColumn("_bucket", bucket)
               .repartitionById(parts, F.col("_bucket"))
               .sortWithinPartitions("_bucket", "isbn", "kind", *periods, "seq", "store_id", "quantity"))
    return ordered.groupBy("_bucket").applyInArrow(fold, schema)


# ---------------------------------------------------------------------------
# Materialised batch runs
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class MoveRun:
    """The written result of applying a batch of move requests.

    ``stock`` is the new snapshot (unambiguous keys only), ``quarantine`` the
    ambiguous stock rows left unchanged and ``outcomes`` one status per seq.
    The folder counts as complete once Spark committed it (``_SUCCESS``).
    """

    path: str

    def stock(self, spark: SparkSession) -> DataFrame:
        return self._kind(spark, "stock").select("store_id", "isbn", "quantity")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._kind(spark, "quarantine").select("store_id", "isbn", "quantity")

    def outcomes(self, spark: SparkSession) -> DataFrame:
        return self._kind(spark, "outcome").select("seq", "status")

    def _kind(self, spark: SparkSession, kind: str) -> DataFrame:
        schema = "store_id bigint, isbn string, quantity int, seq bigint, status string, kind string"
        return spark.read.schema(schema).parquet(self.path).where(F.col("kind") == kind)


def run_moves(spark: SparkSession, stock: DataFrame, requests: DataFrame, stores: DataFrame,
              target: str) -> MoveRun:
    """Apply ``requests`` to ``stock`` and write the result to ``target`` once.

    If ``target`` is already complete (a finished earlier run with the same
    inputs), it is reused unchanged, so a rerun after a stop gives the same
    snapshot and outcomes.  The input stock is never overwritten: the new
    snapshot is a different folder, and callers switch to it only after the
    write committed.
    """
    if not is_complete(spark, target):
        (move_fold(stock, requests, stores)
         .write.mode("overwrite").partitionBy("kind").parquet(target))
    return MoveRun(target)


def _moves_target(spark: SparkSession, data_dir: str, label: str, output_dir: str | None,
                  *params) -> str:
    digest = input_fingerprint(
        spark, [table_path(data_dir, t) for t in ("stores_inventory", "move_requests", "stores")],
        label, RULES_VERSION, *params)
    return f"{work_dir(spark, output_dir)}/stockroom/moves/{label}-{digest}"


def batch_run(spark: SparkSession, tables: Mapping[str, DataFrame], data_dir: str,
              output_dir: str | None = None) -> MoveRun:
    """All move requests applied to the initial stock, written once per input state."""
    target = _moves_target(spark, data_dir, "batch", output_dir)
    return run_moves(spark, tables["stores_inventory"], tables["move_requests"],
                     tables["stores"], target)


def stock_after(spark: SparkSession, path: str) -> DataFrame:
    """All stock rows that a run left, to start the next one from: ambiguous keys stay ambiguous."""
    run = MoveRun(path)
    return run.stock(spark).unionByName(run.quarantine(spark))


def incremental_runs(spark: SparkSession, tables: Mapping[str, DataFrame], data_dir: str,
                     split_at: str = "2026-07-01 00:00:00",
                     output_dir: str | None = None) -> tuple[MoveRun, MoveRun]:
    """The requests in two runs: before ``split_at``, then the rest.

    Run two starts from run one's written stock together with its quarantined
    ambiguous rows (which stay ambiguous), so the outcomes of both runs equal
    one run over all requests, because requested_at order agrees with seq.
    """
    req = tables["move_requests"]
    cut = F.lit(split_at).cast("timestamp_ntz")
    first = run_moves(spark, tables["stores_inventory"], req.where(F.col("requested_at") < cut),
                      tables["stores"],
                      _moves_target(spark, data_dir, "part1", output_dir, split_at))
    second = run_moves(spark, stock_after(spark, first.path), req.where(~(F.col("requested_at") < cut)), tables["stores"],
                       _moves_target(spark, data_dir, "part2", output_dir, split_at))
    return first, second


# ---------------------------------------------------------------------------
# Queries over a batch run
# ---------------------------------------------------------------------------

def stock_keys(stock: DataFrame) -> DataFrame:
    """Per stock key (store_id, isbn): its number of distinct rows and, if one, its quantity.

    A NULL quantity counts as a value of its own.  The distinct aggregate
    combines repeated (key, quantity) rows map-side before its first shuffle,
    and the per-key count needs no join back to the rows.
    """
    q = F.col("quantity")
    per_key = stock.groupBy("store_id", "isbn").agg(
        (F.count_distinct(q) + F.max(q.isNull().cast("int"))).alias("rows"),
        F.min(q).alias("_q"))
    return per_key.select("store_id", "isbn", F.col("rows").cast("long").alias("rows"),
                          F.when(F.col("rows") == 1, F.col("_q")).cast("int").alias("quantity"))


def tag_ambiguous(stock: DataFrame) -> DataFrame:
    """Distinct stock rows, each tagged ``kind`` 'stock' or, for an ambiguous key, 'quarantine'.

    One plan serves both parts: the distinct rows (combined map-side, so
    repeated rows of a hot key are merged before the shuffle) are counted per
    key with a window, so the stock and its quarantine come from one scan.
    """
    d = stock.select("store_id", "isbn", "quantity").distinct()
    rows = F.count(F.lit(1)).over(Window.partitionBy("store_id", "isbn"))
    return d.withColumn("kind", F.when(rows == 1, F.lit("stock")).otherwise(F.lit("quarantine")))


def split_ambiguous(stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stock as one row per unambiguous key, and the distinct rows of ambiguous keys."""
    tagged = tag_ambiguous(stock)
    return (tagged.where(F.col("kind") == "stock").drop("kind"),
            tagged.where(F.col("kind") == "quarantine").drop("kind"))


def initial_stock(stock: DataFrame) -> DataFrame:
    """The stock as the batch starts: distinct rows, ambiguous keys left out."""
    return split_ambiguous(stock)[0]


def request_precheck(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each request's source and destination looked up in the stock before any move."""
    keys = stock_keys(tables["stores_inventory"])
    src = keys.select(F.col("store_id").alias("_ss"), F.col("isbn").alias("_si"),
                      F.col("rows").alias("source_rows"),
                      F.col("quantity").alias("source_quantity"))
    dst = keys.select(F.col("store_id").alias("_ds"), F.col("isbn").alias("_di"),
                      F.col("rows").alias("destination_rows"))
    req = prepared_requests(tables["move_requests"], tables["stores"])
    j = (req.join(src, (F.col("from_store_id") == F.col("_ss")) & (F.col("isbn") == F.col("_si")),
                  "left")
         .join(dst, (F.col("to_store_id") == F.col("_ds")) & (F.col("isbn") == F.col("_di")),
               "left"))
    return j.select(
        "seq", F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
        F.col("source_quantity").cast("int").alias("source_quantity"),
        (F.col("source_quantity") >= F.col("quantity")).alias("source_enough"),
        F.col("dest_known").alias("destination_known"),
        F.coalesce("destination_rows", F.lit(0)).cast("long").alias("destination_rows"))


REQUEST_PRECHECK_SQL = """
WITH d AS (SELECT DISTINCT store_id, isbn, quantity FROM stores_inventory),
k AS (SELECT store_id, isbn, count(*) AS n, min(quantity) AS q FROM d GROUP BY store_id, isbn),
r AS (SELECT seq, any_value(from_store_id) AS from_store_id, any_value(to_store_id) AS to_store_id,
             any_value(isbn) AS isbn, any_value(quantity) AS quantity
      FROM move_requests GROUP BY seq)
SELECT r.seq, CAST(coalesce(s.n, 0) AS BIGINT) AS source_rows,
       CAST(CASE WHEN s.n = 1 THEN s.q END AS INTEGER) AS source_quantity,
       CASE WHEN s.n = 1 THEN s.q END >= r.quantity AS source_enough,
       r.to_store_id IS NOT NULL AND r.to_store_id IN (SELECT id FROM stores WHERE id IS NOT NULL)
         AS destination_known,
       CAST(coalesce(t.n, 0) AS BIGINT) AS destination_rows
FROM r
LEFT JOIN k s ON s.store_id = r.from_store_id AND s.isbn = r.isbn
LEFT JOIN k t ON t.store_id = r.to_store_id AND t.isbn = r.isbn
"""


def move_outcome_summary(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per source store and status: requests and copies that left the store."""
    req = requests_by_seq(requests).select("seq", "from_store_id", "quantity")
    j = outcomes.join(req, "seq", "inner")
    return j.groupBy("from_store_id", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.when(F.col("status") == MOVED, F.col("quantity"))), F.lit(0))
        .cast("long").alias("copies"))


def stock_snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys present on one side only, or with a different quantity (NULL as a value)."""
    b = before.select(F.col("store_id").alias("bs"), F.col("isbn").alias("bi"),
                      F.col("quantity").alias("quantity_before"), F.lit(True).alias("_b"))
    a = after.select(F.col("store_id").alias("as_"), F.col("isbn").alias("ai"),
                     F.col("quantity").alias("quantity_after"), F.lit(True).alias("_a"))
    j = b.join(a, (F.col("bs") == F.col("as_")) & (F.col("bi") == F.col("ai")), "full_outer")
    change = (F.when(F.col("_b").isNull(), F.lit("inserted"))
              .when(F.col("_a").isNull(), F.lit("deleted"))
              .when(~F.col("quantity_before").eqNullSafe(F.col("quantity_after")),
                    F.lit("updated")))
    return j.select(F.coalesce("bs", "as_").alias("store_id"), F.coalesce("bi", "ai").alias("isbn"),
                    "quantity_before", "quantity_after", change.alias("change")) \
        .where(F.col("change").isNotNull())


def stock_conservation_check(before: DataFrame, after: DataFrame, outcomes: DataFrame,
                             requests: DataFrame) -> DataFrame:
    """Per ISBN named by a request: copies before and after the batch and its moves."""
    isbns = requests.select("isbn").distinct()
    cb = before.groupBy(F.col("isbn").alias("cbi")).agg(F.sum("quantity").alias("copies_before"))
    ca = after.groupBy(F.col("isbn").alias("cai")).agg(F.sum("quantity").alias("copies_after"))
    moved = (outcomes.where(F.col("status") == MOVED)
             .join(requests_by_seq(requests).select("seq", F.col("isbn").alias("mi")), "seq")
             .groupBy("mi").agg(F.count(F.lit(1)).alias("moves")))
    j = (isbns.join(cb, F.col("isbn") == F.col("cbi"), "left")
         .join(ca, F.col("isbn") == F.col("cai"), "left")
         .join(moved, F.col("isbn") == F.col("mi"), "left"))
    return j.select("isbn",
                    F.coalesce("copies_before", F.lit(0)).cast("long").alias("copies_before"),
                    F.coalesce("copies_after", F.lit(0)).cast("long").alias("copies_after"),
                    F.coalesce("moves", F.lit(0)).cast("long").alias("moves"))


def store_move_balance(stores: DataFrame, before: DataFrame, outcomes: DataFrame,
                       requests: DataFrame) -> DataFrame:
    """Per store: copies before the batch, received and sent by its moves, and the net change.

    A move within one store changes nothing and isn't counted.  Stores without stock or moves
    have zeros.
    """
    moved = (outcomes.where(F.col("status") == MOVED).join(requests_by_seq(requests), "seq")
             .where(~F.col("from_store_id").eqNullSafe(F.col("to_store_id"))))
    n, none = F.col("quantity").cast("long"), F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("to_store_id").alias("store"), n.alias("received"), none.alias("sent")),
                    F.struct(F.col("from_store_id").alias("store"), none.alias("received"), n.alias("sent")))
    flows = moved.select(F.inline(sides)).groupBy("store").agg(
        F.sum("received").alias("received"), F.sum("sent").alias("sent"))
    held = before.groupBy("store_id").agg(F.sum("quantity").alias("starting_copies"))
    joined = (stores.select(F.col("id").alias("sid"), "name")
              .join(held, F.col("sid") == F.col("store_id"), "left")
              .join(flows, F.col("sid") == F.col("store"), "left")
              .fillna(0, ["starting_copies", "received", "sent"]))
    return joined.select(F.col("sid").alias("store_id"), "name", "starting_copies", "received", "sent",
                         (F.col("received") - F.col("sent")).alias("net_change"))


# ---------------------------------------------------------------------------
# A single move
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class MoveResult:
    """A single move's status and the folder of the snapshot it wrote.

    The snapshot holds the new stock (``kind=stock``) and the quarantined
    ambiguous rows (``kind=quarantine``), written by one job.
    """

    status: str
    path: str

    def stock(self, spark: SparkSession) -> DataFrame:
        return self._kind(spark, "stock")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._kind(spark, "quarantine")

    def _kind(self, spark: SparkSession, kind: str) -> DataFrame:
        return (spark.read.schema("store_id bigint, isbn string, quantity int, kind string")
                .parquet(f"{self.path}/snapshot").where(F.col("kind") == kind)
                .select("store_id", "isbn", "quantity"))


def applied_move(spark: SparkSession, stock: DataFrame, stores: DataFrame, from_store_id: int,
                 to_store_id: int | None, isbn: str, quantity: int | None = 1) -> tuple[str, DataFrame]:
    """The status of moving copies of one ISBN between two stores, and the tagged stock afterwards.

    The verdict needs only the stock rows of the two keys, which a filter on
    (isbn, store_id) reads with Parquet pushdown; the change is then applied
    to ``stock`` as column expressions in one pass.
    """
    keys = [k for k in (from_store_id, to_store_id) if k is not None]
    local = (stock.where((F.col("isbn") == F.lit(isbn)) & F.col("store_id").isin(keys))
             .select("store_id", "quantity").distinct().collect())
    seen: dict = {}
    for r in local:
        seen.setdefault(r["store_id"], set()).add(r["quantity"])
    current, ambiguous = _settle(seen)
    known = to_store_id is not None and bool(
        stores.where(F.col("id") == F.lit(to_store_id)).limit(1).count())
    status = decide(quantity, from_store_id, to_store_id, known, current, ambiguous)

    # A moved request never touches an ambiguous key, so the change can be
    # applied to the tagged snapshot as a whole.
    snapshot = tag_ambiguous(stock)
    if status == MOVED and from_store_id != to_store_id:
        q = F.col("quantity")
        is_src = (F.col("store_id") == F.lit(from_store_id)) & (F.col("isbn") == F.lit(isbn))
        is_dst = (F.col("store_id") == F.lit(to_store_id)) & (F.col("isbn") == F.lit(isbn))
        snapshot = (snapshot.where(~(is_src & (q == F.lit(quantity))))
                    .withColumn("quantity", F.when(is_src, q - F.lit(quantity))
                                .when(is_dst, q + F.lit(quantity)).otherwise(q).cast("int")))
        if to_store_id not in current:
            new_row = spark.createDataFrame([(to_store_id, isbn, quantity, "stock")],
                                            "store_id bigint, isbn string, quantity int, "
                                            "kind string")
            snapshot = snapshot.unionByName(new_row)
    return status, snapshot


def move_book(spark: SparkSession, stock: DataFrame, stores: DataFrame, from_store_id: int,
              to_store_id: int | None, isbn: str, quantity: int | None = 1,
              target: str | None = None) -> MoveResult:
    """Move copies of one ISBN between two stores and write the new stock snapshot.

    The result is written beside the old snapshot together with the
    quarantined ambiguous rows.  ``stock_buckets`` makes the same move without
    writing the whole stock.
    """
    target = target or new_run_dir(spark, "move_book")
    status, snapshot = applied_move(spark, stock, stores, from_store_id, to_store_id, isbn, quantity)
    snapshot.write.mode("overwrite").partitionBy("kind").parquet(f"{target}/snapshot")
    spark.createDataFrame([(from_store_id, to_store_id, isbn, quantity, status)],
                          "from_store_id bigint, to_store_id bigint, isbn string, "
                          "quantity int, status string") \
        .write.mode("overwrite").parquet(f"{target}/outcome")
    return MoveResult(status, target)


# ---------------------------------------------------------------------------
# Several jobs moving stock at once
# ---------------------------------------------------------------------------

def isbn_shard(shards: int):
    """The shard that owns an ISBN: a stable hash of its exact text.

    The salt keeps shards independent of the fold's buckets, so each shard fills all of its own.
    """
    return F.pmod(F.xxhash64(F.col("isbn"), F.lit("shard")), F.lit(shards))


def concurrent_moves(spark: SparkSession, stock: DataFrame, requests: DataFrame,
                     stores: DataFrame, target: str, shards: int = 4) -> list[MoveRun]:
    """Apply the requests with ``shards`` independent jobs running at the same time.

    Every move touches one ISBN, so the jobs split the work by owning
    disjoint sets of ISBNs (a hash of the ISBN).  No two jobs ever read or
    write the same stock row, so no copy is lost to a concurrent update, and
    each job applies the overdraw rules to the rows it owns.  Each job writes
    its own folder; the new stock table is the union of the shard folders and
    counts as complete only when every shard has committed (``_SUCCESS``).
    Jobs are submitted from separate threads and run concurrently on the
    cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(j: int) -> MoveRun:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"stock-moves-{j}")
        return run_moves(spark, stock.where(isbn_shard(shards) == j),
                         requests.where(isbn_shard(shards) == j), stores,
                         f"{target}/shard-{j:03d}")

    with ThreadPoolExecutor(max_workers=shards) as pool:
        runs = list(pool.map(one, range(shards)))
    missing = [r.path for r in runs if not is_complete(spark, r.path)]
    if missing:
        raise RuntimeError(f"shards did not commit: {missing}")
    return runs


def union_runs(spark: SparkSession, runs: list[MoveRun], part: str) -> DataFrame:
    frames = [getattr(r, part)(spark) for r in runs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
