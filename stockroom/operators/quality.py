"""Data-quality jobs: the declared table rules evaluated as distributed checks.

Each check returns its violations as rows, so a check on a billion-row table
is a scan, at most one key shuffle and anti joins, and the driver only ever
sees the result.  The rules themselves come from ``stockroom.sources.schema``.

* primary keys: ``groupBy(key)`` with partial aggregation, so a hot key is
  counted map-side and never gathered into one task;
* references: a left anti join against the parent's key column;
* required columns, widths, ISBN length and rating range: one projection per
  table that lists every failing column of a row, exploded into rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stockroom.functions.format import text_length
from stockroom.sources import schema as S
from stockroom.sources.tables import Tables as Tables_
from stockroom.sources.tables import (input_fingerprint, is_complete, table_path, work_dir,
                                      write_parquet)

Tables = Mapping[str, DataFrame]

RULES = ("primary_key", "not_null", "max_length", "isbn_length", "rating_range", "foreign_key")


def row_key(key: tuple[str, ...]) -> Column:
    """A key as text: parts in decimal or as stored, joined by '|', NULL parts empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _explode_failures(df: DataFrame, checks: list[tuple[str, Column]], extra: dict[str, Column],
                      table: str, key: tuple[str, ...]) -> DataFrame:
    """One row per (row, failing column): ``checks`` pairs a column name with its failure test."""
    fields = [F.when(cond, F.struct(F.lit(name).alias("column_name"),
                                    *[v.alias(k) for k, v in extra.items()]))
              for name, cond in checks]
    any_fail = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for _, c in checks])
    return (df.where(any_fail)
            .select(row_key(key).alias("row_key"),
                    F.explode(F.array_compact(F.array(*fields))).alias("f"))
            .select(F.lit(table).alias("table_name"), "f.column_name", "row_key",
                    *[F.col(f"f.{k}") for k in extra]))


# ---------------------------------------------------------------------------
# Single rules
# ---------------------------------------------------------------------------

def primary_key_violations(df: DataFrame, table: str) -> DataFrame:
    """Key values held by two or more rows (rows with a NULL key part are skipped)."""
    key = S.spec(table).key
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), row_key(key).alias("row_key"), "rows"))


def check_primary_key(tables: Tables) -> DataFrame:
    """Repeated key values in all eleven keyed tables."""
    return _union_all([primary_key_violations(tables[t], t) for t in S.KEYED_TABLES])


def alike_keys(df: DataFrame, table: str) -> DataFrame:
    """Groups of keys that differ only in letter case or trailing spaces.

    Many databases compare text so by default and refuse such keys as duplicates.  Accents count.
    """
    key = S.spec(table).key
    texts = {c for c, kind in df.select(*key).dtypes if kind == "string"}
    folded = [F.lower(F.rtrim(F.col(k))).alias(k) if k in texts else F.col(k) for k in key]
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    exact = df.where(present).groupBy(*key).agg(F.count("*").alias("_n"))
    return (exact.groupBy(*folded).agg(F.count("*").alias("spellings"), F.sum("_n").alias("rows"))
            .where("spellings > 1").select(F.lit(table).alias("table_name"), row_key(key).alias("row_key"), "spellings", "rows"))


#: The tables with text in their key.
TEXT_KEYED = ("books", "stores_inventory", "book_authors", "book_genres", "book_publishers", "book_reviews", "deliveries")


def check_keys_ignoring_case(tables: Tables) -> DataFrame:
    """Keys of all tables with text in their key that differ only in case or trailing spaces."""
    return _union_all([alike_keys(tables[t], t) for t in TEXT_KEYED])


def _parent_keys(tables: Tables, ref: S.Reference, child_type) -> DataFrame:
    return (tables[ref.parent].select(F.col(ref.parent_column).cast(child_type).alias("_pk"))
            .where(F.col("_pk").isNotNull()))


def foreign_key_violations(tables: Tables, table: str) -> DataFrame:
    """Child rows of ``table`` whose non-NULL reference has no parent, one row per reference."""
    sp = S.spec(table)
    child = tables[table]
    out = []
    for ref in sp.references:
        ctype = child.schema[ref.column].dataType
        parents = _parent_keys(tables, ref, ctype)
        bad = child.where(F.col(ref.column).isNotNull()).join(
            parents, F.col(ref.column) == F.col("_pk"), "left_anti")
        out.append(bad.select(F.lit(table).alias("table_name"),
                              F.lit(ref.column).alias("column_name"),
                              row_key(sp.key).alias("row_key"),
                              F.col(ref.column).cast("string").alias("value")))
    return _union_all(out)


def check_foreign_key(tables: Tables) -> DataFrame:
    """Dangling references across all eleven declared foreign keys."""
    return _union_all([foreign_key_violations(tables, t) for t in S.KEYED_TABLES
                       if S.spec(t).references])


def not_null_violations(df: DataFrame, table: str) -> DataFrame:
    sp = S.spec(table)
    return _explode_failures(df, [(c, F.col(c).isNull()) for c in sp.required], {}, table, sp.key)


def check_not_null(tables: Tables) -> DataFrame:
    """Every NULL in a required column, one row per (row, column)."""
    return _union_all([not_null_violations(tables[t], t) for t in S.KEYED_TABLES])


def max_length_violations(df: DataFrame, table: str) -> DataFrame:
    sp = S.spec(table)
    checks = [(c, text_length(c) > w) for c, w in sp.widths.items()]
    # Each exploded struct carries the length of its own column.
    fields = [F.when(cond, F.struct(F.lit(name).alias("column_name"),
                                    text_length(name).alias("length")))
              for name, cond in checks]
    any_fail = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for _, c in checks])
    return (df.where(any_fail)
            .select(row_key(sp.key).alias("row_key"),
                    F.explode(F.array_compact(F.array(*fields))).alias("f"))
            .select(F.lit(table).alias("table_name"), "f.column_name", "row_key",
                    F.col("f.length").cast("int").alias("length")))


def check_max_length(tables: Tables) -> DataFrame:
    """Text longer than its declared width (trailing spaces ignored, code points)."""
    return _union_all([max_length_violations(tables[t], t) for t in S.KEYED_TABLES
                       if S.spec(t).widths])


def check_isbn_length(tables: Tables) -> DataFrame:
    """Books whose ISBN, trailing spaces ignored, is not 13 characters."""
    books = tables["books"]
    n = text_length("isbn13")
    return books.where(n != 13).select("isbn13", n.cast("int").alias("length"))


def check_rating_range(tables: Tables) -> DataFrame:
    """Reviews rated below 0 or above 5 (a NULL rating passes here)."""
    r = tables["reviews"]
    return r.where((F.col("rating") < 0) | (F.col("rating") > 5)).select("id", "rating")


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add each absent column with its declared default (or NULL), in declared order.

    A present column is kept as it is: an explicit NULL is never replaced by
    the default.
    """
    sp = S.spec(table)
    cols = []
    for f in sp.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(sp.defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# ---------------------------------------------------------------------------
# Move-request log
# ---------------------------------------------------------------------------

def requests_by_seq(requests: DataFrame) -> DataFrame:
    """One row per seq (redelivered copies are equal), with the number of copies."""
    return requests.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in
          ("requested_at", "from_store_id", "to_store_id", "isbn", "quantity")])


def check_move_requests(tables: Tables) -> DataFrame:
    """Problems per request: bad quantity, unknown stores, malformed ISBN, redelivery."""
    req = requests_by_seq(tables["move_requests"])
    store_ids = tables["stores"].select(F.col("id").alias("_sid")).where("_sid IS NOT NULL").distinct()
    isbns = tables["books"].select(F.col("isbn13").alias("_isbn")).where("_isbn IS NOT NULL").distinct()
    flagged = (req
               .join(store_ids.withColumn("_src_ok", F.lit(True)),
                     F.col("from_store_id") == F.col("_sid"), "left").drop("_sid")
               .join(store_ids.withColumn("_dst_ok", F.lit(True)),
                     F.col("to_store_id") == F.col("_sid"), "left").drop("_sid")
               .join(isbns.withColumn("_isbn_ok", F.lit(True)),
                     F.col("isbn") == F.col("_isbn"), "left").drop("_isbn"))
    problems = F.array_compact(F.array(
        F.when(F.col("quantity").isNull() | (F.col("quantity") < 0), F.lit("invalid_quantity")),
        F.when(F.col("_src_ok").isNull(), F.lit("unknown_source")),
        F.when(F.col("_dst_ok").isNull(), F.lit("unknown_destination")),
        F.when((F.length("isbn") != 13) | F.col("_isbn_ok").isNull(), F.lit("bad_isbn")),
        F.when(F.col("copies") > 1, F.lit("redelivered"))))
    return flagged.select("seq", F.explode(problems).alias("problem"))


CHECK_MOVE_REQUESTS_SQL = """
WITH r AS (SELECT seq, count(*) AS copies, any_value(from_store_id) AS from_store_id,
                  any_value(to_store_id) AS to_store_id, any_value(isbn) AS isbn,
                  any_value(quantity) AS quantity
           FROM move_requests GROUP BY seq)
SELECT seq, 'invalid_quantity' AS problem FROM r WHERE quantity IS NULL OR quantity < 0
UNION ALL
SELECT seq, 'unknown_source' FROM r WHERE from_store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
UNION ALL
SELECT seq, 'unknown_destination' FROM r
WHERE to_store_id IS NULL OR to_store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
UNION ALL
SELECT seq, 'bad_isbn' FROM r
WHERE length(isbn) <> 13 OR isbn NOT IN (SELECT isbn13 FROM books WHERE isbn13 IS NOT NULL)
UNION ALL
SELECT seq, 'redelivered' FROM r WHERE copies > 1
"""


# ---------------------------------------------------------------------------
# Per-row flags, shared by the scorecard and the validated load
# ---------------------------------------------------------------------------

def _any(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def row_checks(table: str) -> dict[str, Column]:
    """Per rule that needs nothing but the row itself: whether a row of ``table`` fails it."""
    sp = S.spec(table)
    return {
        "not_null": _any([F.col(c).isNull() for c in sp.required]),
        "max_length": _any([text_length(c) > w for c, w in sp.widths.items()]),
        "isbn_length": (F.coalesce(text_length("isbn13") != 13, F.lit(False))
                        if table == "books" else F.lit(False)),
        "rating_range": (F.coalesce((F.col("rating") < 0) | (F.col("rating") > 5), F.lit(False))
                         if table == "reviews" else F.lit(False)),
    }


def flag_rows(df: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add one boolean column per rule (``_fail_<rule>``) to every row of ``df``.

    Rows with the same key are counted by a window over the key, which needs
    one shuffle, and each reference is a left join against the parent's
    distinct keys, so no row is multiplied and a hot reference is split by the
    skew-join rule of AQE.
    """
    sp = S.spec(table)
    key = list(sp.key)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    out = df.withColumn("_dup", present & (F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1))
    fk_missing = []
    for i, ref in enumerate(sp.references):
        ctype = df.schema[ref.column].dataType
        pk = (parents[ref.parent].select(F.col(ref.parent_column).cast(ctype).alias(f"_pk{i}"))
              .where(F.col(f"_pk{i}").isNotNull()).distinct()
              .withColumn(f"_ok{i}", F.lit(True)))
        out = out.join(pk, F.col(ref.column) == F.col(f"_pk{i}"), "left").drop(f"_pk{i}")
        fk_missing.append(F.col(ref.column).isNotNull() & F.col(f"_ok{i}").isNull())
    checks = {"primary_key": F.col("_dup"), **row_checks(table),
              "foreign_key": _any(fk_missing)}
    out = out.select(*sp.columns, *[c.alias(f"_fail_{r}") for r, c in checks.items()])
    return out


def rules_applying(table: str) -> list[str]:
    sp = S.spec(table)
    rules = ["primary_key", "not_null"]
    if sp.widths:
        rules.append("max_length")
    if table == "books":
        rules.append("isbn_length")
    if table == "reviews":
        rules.append("rating_range")
    if sp.references:
        rules.append("foreign_key")
    return rules


def data_quality_scorecard(tables: Tables) -> DataFrame:
    """Per table and applicable rule: table rows, failing rows and their share."""
    frames = []
    for t in S.KEYED_TABLES:
        flagged = flag_rows(tables[t], t, tables)
        rules = rules_applying(t)
        agg = flagged.agg(F.count(F.lit(1)).alias("table_rows"),
                          *[F.sum(F.col(f"_fail_{r}").cast("long")).alias(r) for r in rules])
        stacked = agg.select(
            F.lit(t).alias("table_name"), "table_rows",
            F.explode(F.array(*[F.struct(F.lit(r).alias("rule"),
                                         F.coalesce(F.col(r), F.lit(0)).alias("failing_rows"))
                                for r in rules])).alias("s"))
        frames.append(stacked.select("table_name", "s.rule", "table_rows",
                                     F.col("s.failing_rows").cast("long").alias("failing_rows")))
    out = _union_all(frames)
    return out.select("table_name", "rule", F.col("table_rows").cast("long").alias("table_rows"),
                      "failing_rows",
                      F.try_divide(F.col("failing_rows"), F.col("table_rows")).alias("share"))


# ---------------------------------------------------------------------------
# Validated load
# ---------------------------------------------------------------------------

#: Part of the name of every finished load.  Raise it with each change to the rules, so that tables
#: cleaned by the old rules aren't taken for new ones.
RULES_VERSION = 2


def load_root(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    digest = input_fingerprint(spark, [table_path(data_dir, t) for t in S.LOAD_ORDER], RULES_VERSION)
    return f"{work_dir(spark, output_dir)}/stockroom/load/{digest}"


def _clean_part(spark: SparkSession, target: str, table: str) -> DataFrame:
    stored = spark.read.parquet(target)
    return stored.where(F.col("outcome") == "clean").select(*S.spec(table).columns)


def load_levels() -> list[list[str]]:
    """The tables grouped by depth in the reference graph: parents come one level earlier."""
    depth: dict[str, int] = {}
    for t in S.LOAD_ORDER:
        parents = [r.parent for r in S.spec(t).references if r.parent != t]
        depth[t] = 1 + max((depth[p] for p in parents), default=-1)
    return [[t for t in S.LOAD_ORDER if depth[t] == d] for d in range(max(depth.values()) + 1)]


def load_bookshop_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         tables: Tables | None = None) -> DataFrame:
    """Validate the twelve raw tables and write clean and quarantined rows per table.

    Tables are processed parents first; each child's references are checked
    against the *clean* parent just written.  Tables of one level of the
    reference graph do not depend on each other, so their jobs are submitted
    together from separate threads and share the cluster.  Exact repeated rows
    are kept once.  Every table is written once, partitioned into
    ``outcome=clean`` and ``outcome=quarantine`` (with the list of failed
    rules), under a folder named after a digest of the input files, so a rerun
    finds the completed tables and gives the same result.  Returns
    (table_name, rule, rows) for every rule with failing rows.
    """
    from concurrent.futures import ThreadPoolExecutor

    raw = tables if tables is not None else Tables_(spark, data_dir)
    root = load_root(spark, data_dir, output_dir)
    clean: dict[str, DataFrame] = {}
    rules = F.array_compact(F.array(*[F.when(F.col(f"_fail_{r}"), F.lit(r)) for r in RULES]))

    def validate(t: str) -> None:
        target = f"{root}/{t}"
        if is_complete(spark, target):
            return
        # Rows placed by their key serve both the search for repeated rows and the count per key.
        flagged = flag_rows(raw[t].repartition(*S.spec(t).key).distinct(), t, clean)
        staged = flagged.select(
            *S.spec(t).columns, rules.alias("rules"),
            F.when(F.size(rules) > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
            .alias("outcome"))
        staged.write.mode("overwrite").partitionBy("outcome").parquet(target)

    for level in load_levels():
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            list(pool.map(validate, level))
        for t in level:
            clean[t] = _clean_part(spark, f"{root}/{t}", t)
    summaries = [spark.read.parquet(f"{root}/{t}").where(F.col("outcome") == "quarantine")
                 .select(F.lit(t).alias("table_name"), F.explode("rules").alias("rule"))
                 .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows"))
                 for t in S.LOAD_ORDER]
    return _union_all(summaries)


def load_clean_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None):
    """The clean tables of a completed validated load, as a table mapping."""
    root = load_root(spark, data_dir, output_dir)
    return Tables_(spark, data_dir,
                   {t: _clean_part(spark, f"{root}/{t}", t) for t in S.LOAD_ORDER})


# ---------------------------------------------------------------------------
# Checked insert
# ---------------------------------------------------------------------------

def batch_failures(batch: DataFrame, stored: DataFrame, tables: Tables) -> DataFrame:
    """Rows of a stock batch that break a key, reference, required-value or width rule."""
    key_counts = batch.groupBy("store_id", "isbn").agg(F.count(F.lit(1)).alias("_n"))
    stored_keys = stored.select(F.col("store_id").alias("_ss"), F.col("isbn").alias("_si")) \
        .distinct().withColumn("_in_store", F.lit(True))
    store_ids = tables["stores"].select(F.col("id").alias("_sid")).distinct() \
        .withColumn("_store_ok", F.lit(True))
    isbns = tables["books"].select(F.col("isbn13").alias("_bi")).distinct() \
        .withColumn("_book_ok", F.lit(True))
    j = (batch
         .join(key_counts.withColumnRenamed("store_id", "_ks").withColumnRenamed("isbn", "_ki"),
               (F.col("store_id") == F.col("_ks")) & (F.col("isbn") == F.col("_ki")), "left")
         .join(stored_keys, (F.col("store_id") == F.col("_ss")) & (F.col("isbn") == F.col("_si")),
               "left")
         .join(store_ids, F.col("store_id") == F.col("_sid"), "left")
         .join(isbns, F.col("isbn") == F.col("_bi"), "left"))
    fails = (F.col("store_id").isNull() | F.col("isbn").isNull()
             | F.coalesce(text_length("isbn") > 13, F.lit(False))
             | F.col("_store_ok").isNull() | F.col("_book_ok").isNull()
             | F.coalesce(F.col("_n") > 1, F.lit(False)) | F.col("_in_store").isNotNull())
    return j.where(fails).select("store_id", "isbn", "quantity")


def checked_insert(spark: SparkSession, batch: DataFrame, table_dir: str, tables: Tables,
                   staging_dir: str) -> tuple[bool, int]:
    """Append ``batch`` to the stock table at ``table_dir`` only if no row fails.

    The batch is materialised once (written to ``staging_dir``) before it is
    validated, so random or clock-based columns are not drawn again for the
    append, and the append copies exactly the rows that were checked.
    """
    write_parquet(batch, staging_dir)
    staged = spark.read.schema(S.STORES_INVENTORY.schema).parquet(staging_dir)
    stored = spark.read.schema(S.STORES_INVENTORY.schema).parquet(table_dir)
    failing = batch_failures(staged, stored, tables).count()
    if failing == 0:
        staged.write.mode("append").parquet(table_dir)
    return failing == 0, failing




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), spelled out per table from the declared rules
# ---------------------------------------------------------------------------

def _sql_row_key(key: tuple[str, ...]) -> str:
    return " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key)


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEY_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, {_sql_row_key(S.spec(t).key)} AS row_key, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {t} "
    f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in S.spec(t).key)} "
    f"GROUP BY {', '.join(S.spec(t).key)} HAVING count(*) > 1"
    for t in S.KEYED_TABLES])

def _sql_folded(column: str) -> str:
    return f"lower(rtrim({column}, ' '))" if column in ("isbn", "isbn13", "note") else f"CAST({column} AS VARCHAR)"


CHECK_KEYS_IGNORING_CASE_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, {" || '|' || ".join(map(_sql_folded, S.spec(t).key))} AS row_key, "
    f"count(DISTINCT ({', '.join(S.spec(t).key)}, 0)) AS spellings, count(*) AS rows FROM {t} "
    f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in S.spec(t).key)} "
    f"GROUP BY 2 HAVING count(DISTINCT ({', '.join(S.spec(t).key)}, 0)) > 1"
    for t in TEXT_KEYED])

CHECK_FOREIGN_KEY_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{r.column}' AS column_name, "
    f"{_sql_row_key(S.spec(t).key)} AS row_key, CAST({r.column} AS VARCHAR) AS value "
    f"FROM {t} c WHERE {r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column})"
    for t in S.KEYED_TABLES for r in S.spec(t).references])

CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_row_key(S.spec(t).key)} AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t in S.KEYED_TABLES for c in S.spec(t).required])

CHECK_MAX_LENGTH_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_row_key(S.spec(t).key)} AS row_key, "
    f"CAST(length(rtrim({c})) AS INTEGER) AS length FROM {t} WHERE length(rtrim({c})) > {w}"
    for t in S.KEYED_TABLES for c, w in S.spec(t).widths.items()])

CHECK_ISBN_LENGTH_SQL = """
SELECT isbn13, CAST(length(rtrim(isbn13)) AS INTEGER) AS length
FROM books WHERE length(rtrim(isbn13)) <> 13
"""

CHECK_RATING_RANGE_SQL = "SELECT id, rating FROM reviews WHERE rating < 0 OR rating > 5"



def _sql_scorecard_table(t: str) -> str:
    sp = S.spec(t)
    key_join = " AND ".join(f"d.{k} = x.{k}" for k in sp.key)
    present = " AND ".join(f"{k} IS NOT NULL" for k in sp.key)
    fails = {
        "primary_key": f"EXISTS (SELECT 1 FROM (SELECT {', '.join(sp.key)} FROM {t} WHERE {present} "
                       f"GROUP BY {', '.join(sp.key)} HAVING count(*) > 1) d WHERE {key_join})",
        "not_null": " OR ".join(f"x.{c} IS NULL" for c in sp.required),
        "max_length": " OR ".join(f"coalesce(length(rtrim(x.{c})) > {w}, false)"
                                  for c, w in sp.widths.items()),
        "isbn_length": "coalesce(length(rtrim(x.isbn13)) <> 13, false)",
        "rating_range": "coalesce(x.rating < 0 OR x.rating > 5, false)",
        "foreign_key": " OR ".join(
            f"(x.{r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p "
            f"WHERE p.{r.parent_column} = x.{r.column}))" for r in sp.references),
    }
    parts = []
    for rule in rules_applying(t):
        parts.append(
            f"SELECT '{t}' AS table_name, '{rule}' AS rule, CAST(count(*) AS BIGINT) AS table_rows, "
            f"CAST(count(*) FILTER (WHERE {fails[rule]}) AS BIGINT) AS failing_rows, "
            f"count(*) FILTER (WHERE {fails[rule]}) / count(*) AS share FROM {t} x")
    return _sql_union(parts)


DATA_QUALITY_SCORECARD_SQL = _sql_union([_sql_scorecard_table(t) for t in S.KEYED_TABLES])
