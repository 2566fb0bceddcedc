"""Runnable jobs: each reads the bookshop tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword options.  Jobs that the
bookshop defines as reports register a named temporary view (with the
Swedish column headers) over the current tables and write their result as a
new table below the work folder (``output_dir``, or the cluster's
``spark.checkpoint.dir``); they return the table read back, so what a caller
sees is exactly what was written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import conversion, deliveries, isbn_repair, monthly_stock, nightly, quality, stock_buckets, transfers
from stockroom.plans import catalogue, reader_reach, recommendations, report_views, reports
from stockroom.sources.published import Published
from stockroom.sources.tables import (Tables, input_fingerprint, new_run_dir, register_view, table_path, work_dir,
                                      write_parquet)


def write_report(spark: SparkSession, df: DataFrame, name: str,
                 output_dir: str | None = None) -> DataFrame:
    """Write a report as a new table and return it read back from storage."""
    path = new_run_dir(spark, f"reports/{name}", output_dir)
    write_parquet(df, path)
    return spark.read.parquet(path)


def _report(spark: SparkSession, data_dir: str, name: str,
            build: Callable[[Mapping[str, DataFrame]], DataFrame],
            labels: Mapping[str, str] | None, output_dir: str | None) -> DataFrame:
    tables = Tables(spark, data_dir)
    df = build(tables)
    register_view(df, name, labels)
    return write_report(spark, df, name, output_dir)


def _live_report(spark: SparkSession, data_dir: str, name: str, text: Callable[..., str],
                 labels: Mapping[str, str], output_dir: str | None, **options) -> DataFrame:
    """Register a report's view, which follows the table files, and write what it shows now."""
    df = report_views.register_live_view(spark, data_dir, name, text, labels, **options)
    return write_report(spark, df, name, output_dir)


# ---------------------------------------------------------------------------
# The bookshop's five reports and their typed cores
# ---------------------------------------------------------------------------

def titles_per_author(spark: SparkSession, data_dir: str, as_of: str = reports.DEFAULT_AS_OF,
                      output_dir: str | None = None) -> DataFrame:
    """Author report: name, age label, stocked titles and stock value per author."""
    return _live_report(spark, data_dir, "titles_per_author", report_views.titles_per_author,
                        reports.TITLES_PER_AUTHOR_LABELS, output_dir, as_of=as_of)


def titles_per_author_values(spark: SparkSession, data_dir: str,
                             as_of: str = reports.DEFAULT_AS_OF,
                             output_dir: str | None = None) -> DataFrame:
    """Typed core of the author report."""
    return _report(spark, data_dir, "titles_per_author_values",
                   lambda t: reports.titles_per_author_values(t, as_of), None, output_dir)


def store_inventory_summary(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Store summary: stock lines, copies and stock value per store, empty stores kept."""
    return _live_report(spark, data_dir, "store_inventory_summary", report_views.store_inventory_summary,
                        reports.STORE_INVENTORY_SUMMARY_LABELS, output_dir)


def store_inventory_values(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Typed core of the store summary."""
    return _report(spark, data_dir, "store_inventory_values", reports.store_inventory_values,
                   None, output_dir)


def store_inventory_details(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Store detail report: distinct stock lines per store with formatted values."""
    return _live_report(spark, data_dir, "store_inventory_details", report_views.store_inventory_details,
                        reports.STORE_INVENTORY_DETAILS_LABELS, output_dir)


def store_inventory_detail_values(spark: SparkSession, data_dir: str,
                                  output_dir: str | None = None) -> DataFrame:
    """Typed core of the store detail report."""
    return _report(spark, data_dir, "store_inventory_detail_values",
                   reports.store_inventory_detail_values, None, output_dir)


def book_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Book summary: one catalogue entry per look-alike group with rating and lists."""
    return _live_report(spark, data_dir, "book_summary", report_views.book_summary,
                        reports.BOOK_SUMMARY_LABELS, output_dir)


def book_summary_values(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Typed core of the book summary."""
    return _report(spark, data_dir, "book_summary_values", reports.book_summary_values, None,
                   output_dir)


def review_listing(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Review report: every review of a book by a known customer."""
    return _live_report(spark, data_dir, "review_listing", report_views.review_listing,
                        reports.REVIEW_LISTING_LABELS, output_dir)


# ---------------------------------------------------------------------------
# Catalogue and stock queries
# ---------------------------------------------------------------------------

def book_stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISBN held in stock: stock lines, stores, copies and stock value."""
    return catalogue.book_stock_totals(Tables(spark, data_dir))


def book_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISBN: its genre names as one ordered list."""
    return catalogue.book_genre_lists(Tables(spark, data_dir))


def book_publisher_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISBN: its publisher names as one ordered list."""
    return catalogue.book_publisher_lists(Tables(spark, data_dir))


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: linked reviews, ratings, sum, exact mean and display rating."""
    return catalogue.book_rating_stats(Tables(spark, data_dir))


def publisher_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: titles, stocked titles, copies and stock value."""
    return catalogue.publisher_stock_summary(Tables(spark, data_dir))


def genre_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: titles, copies and stock value."""
    return catalogue.genre_stock_summary(Tables(spark, data_dir))


def unstocked_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books that no store has a stock row for."""
    return catalogue.unstocked_books(Tables(spark, data_dir))


def empty_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores without any stock row."""
    return catalogue.empty_stores(Tables(spark, data_dir))


def books_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with no linked review."""
    return catalogue.books_without_reviews(Tables(spark, data_dir))


def namesake_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author ids sharing names and dates, which the author report merges."""
    return catalogue.namesake_authors(Tables(spark, data_dir))


def lookalike_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISBNs sharing all catalogue fields, which the book summary merges."""
    return catalogue.lookalike_books(Tables(spark, data_dir))


def customer_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewing customer: reviews, mean rating, books reviewed, first and last review."""
    return catalogue.customer_review_summary(Tables(spark, data_dir))


def author_title_counts(spark: SparkSession, data_dir: str,
                        as_of: str = reports.DEFAULT_AS_OF) -> DataFrame:
    """Per author id: all linked titles, stocked titles and copies."""
    return catalogue.author_title_counts(Tables(spark, data_dir), as_of)


def top_authors_by_stock_value(spark: SparkSession, data_dir: str, n: int = 10,
                               as_of: str = reports.DEFAULT_AS_OF) -> DataFrame:
    """The n most valuable rows of the author report, ranked."""
    return catalogue.top_authors_by_stock_value(Tables(spark, data_dir), n, as_of)


def approx_titles_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author report's title counts from mergeable distinct-count sketches."""
    return catalogue.approx_titles_per_author(Tables(spark, data_dir))


def stock_value_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store city: stores, stores holding stock, stock lines, copies and stock value."""
    return catalogue.stock_value_by_city(Tables(spark, data_dir))


def author_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author id: linked books, their review links, rated links and mean rating."""
    return catalogue.author_review_summary(Tables(spark, data_dir))


def language_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised catalogue language: titles, stocked titles, copies and stock value."""
    return catalogue.language_stock_summary(Tables(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of submission: reviews, rated reviews, out-of-range ratings and mean rating."""
    return catalogue.monthly_review_trend(Tables(spark, data_dir))


def rebalance_opportunities(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Per city and ISBN: overstocked stores, their surplus and stores without the ISBN."""
    return catalogue.rebalance_opportunities(Tables(spark, data_dir), threshold)


def monthly_reader_reach(spark: SparkSession, data_dir: str, sketches: str | None = None) -> DataFrame:
    """Estimated reviewers of each month, how many of them returned and how many there have been.

    ``sketches`` is the folder of an earlier run's monthly sketches; only later months are then read.
    """
    path = sketches or new_run_dir(spark, "reader_sketches")
    return reader_reach.reader_reach(reader_reach.add_months(spark, Tables(spark, data_dir)["reviews"], path))


def co_reviewed_books(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per book: the n other books that share the most reviewers with it."""
    return recommendations.co_reviewed_books(Tables(spark, data_dir), n)


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, in every keyed table."""
    return quality.check_primary_key(Tables(spark, data_dir))


def check_keys_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that differ only in letter case or trailing spaces."""
    return quality.check_keys_ignoring_case(Tables(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference names no parent, across all declared references."""
    return quality.check_foreign_key(Tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in required columns."""
    return quality.check_not_null(Tables(spark, data_dir))


def check_isbn_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose ISBN is not 13 characters (trailing spaces ignored)."""
    return quality.check_isbn_length(Tables(spark, data_dir))


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews rated outside 0..5."""
    return quality.check_rating_range(Tables(spark, data_dir))


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared width."""
    return quality.check_max_length(Tables(spark, data_dir))


def check_move_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the raw move-request log, one row per (request, problem)."""
    return quality.check_move_requests(Tables(spark, data_dir))


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows and their share per table and rule."""
    return quality.data_quality_scorecard(Tables(spark, data_dir))


def load_bookshop_tables(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Validated load: clean and quarantined rows per table; returns failing rows per rule."""
    return quality.load_bookshop_tables(spark, data_dir, output_dir)


def load_books_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A supplier's book list in the types of the books table, with the columns that don't convert."""
    return conversion.load_books_export(spark, data_dir, new_run_dir(spark, "books_export", output_dir))


def match_broken_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book meant by each ISBN that equals no catalogue key as written."""
    return isbn_repair.match_broken_isbns(Tables(spark, data_dir))


def checked_insert_stock(spark: SparkSession, data_dir: str, batch: DataFrame, table_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Append ``batch`` to the stock table stored at ``table_dir`` only if every row passes.

    The batch is written once to the work folder and validated from there
    against the stored table and the stores and books in ``data_dir``; it is
    appended only when no batch row fails.  Returns one row: whether the batch
    was accepted and how many of its rows fail.
    """
    tables = Tables(spark, data_dir)
    staging = new_run_dir(spark, "checked_insert", output_dir)
    accepted, failing = quality.checked_insert(spark, batch, table_dir, tables, staging)
    return spark.createDataFrame([(accepted, failing)], "accepted boolean, failing_rows bigint")


def load_stock_with_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Read stock rows from Parquet, giving a missing quantity column its default 0.

    A quantity column that is present keeps its values, NULLs included.
    """
    return quality.apply_defaults(spark.read.parquet(path), "stores_inventory")


# ---------------------------------------------------------------------------
# Stock transfers
# ---------------------------------------------------------------------------

def move_book(spark: SparkSession, data_dir: str, from_store_id: int | None = None,
              to_store_id: int | None = None, isbn: str | None = None,
              quantity: int | None = None, output_dir: str | None = None) -> DataFrame:
    """Move copies of one ISBN between two stores; returns the new stock snapshot.

    The stock is laid out in buckets once; this and later moves rewrite one bucket only.
    Without any parameters, the earliest logged move request (lowest seq) supplies all four of
    them; otherwise both stores and the ISBN are required, and the quantity is 1 unless given.
    The temporary view ``move_book_outcome`` holds the move and its status.
    """
    from pyspark.sql import functions as F

    tables = Tables(spark, data_dir)
    given = (from_store_id, to_store_id, isbn, quantity)
    if any(x is not None for x in given):
        if None in given[:3]:
            raise ValueError("a move needs from_store_id, to_store_id and isbn")
        quantity = 1 if quantity is None else quantity
    else:
        first = tables["move_requests"].orderBy(F.col("seq").asc()).limit(1).collect()
        if not first:
            raise ValueError("no move request to take parameters from")
        r = first[0]
        from_store_id, to_store_id, isbn, quantity = (
            r["from_store_id"], r["to_store_id"], r["isbn"], r["quantity"])
    digest = input_fingerprint(spark, [table_path(data_dir, "stores_inventory")], transfers.RULES_VERSION)
    layout = f"{work_dir(spark, output_dir)}/stockroom/stock_buckets/{digest}"
    stock_buckets.lay_out(tables["stores_inventory"], layout)
    stock = stock_buckets.BucketedStock(spark, layout, new_run_dir(spark, "move_book", output_dir))
    status = stock.move(tables["stores"], from_store_id, to_store_id, isbn, quantity)
    spark.createDataFrame([(from_store_id, to_store_id, isbn, quantity, status)],
                          "from_store_id long, to_store_id long, isbn string, quantity long, status string"
                          ).createOrReplaceTempView("move_book_outcome")
    return stock.stock()


def move_books_batch(spark: SparkSession, data_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Apply all move requests in seq order; returns one status per request."""
    run = transfers.batch_run(spark, Tables(spark, data_dir), data_dir, output_dir)
    return run.outcomes(spark)


def move_books_batch_stock(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """The stock snapshot after all move requests."""
    run = transfers.batch_run(spark, Tables(spark, data_dir), data_dir, output_dir)
    return run.stock(spark)


def request_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's source and destination looked up in the stock before any move."""
    return transfers.request_precheck(Tables(spark, data_dir))


def move_outcome_summary(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Requests and copies moved per source store and status."""
    tables = Tables(spark, data_dir)
    run = transfers.batch_run(spark, tables, data_dir, output_dir)
    return transfers.move_outcome_summary(run.outcomes(spark), tables["move_requests"])


def stock_snapshot_diff(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Stock lines inserted, deleted or updated by the batch of moves."""
    tables = Tables(spark, data_dir)
    run = transfers.batch_run(spark, tables, data_dir, output_dir)
    return transfers.stock_snapshot_diff(transfers.initial_stock(tables["stores_inventory"]),
                                         run.stock(spark))


def stock_conservation_check(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Copies per requested ISBN before and after the batch, with its moves."""
    tables = Tables(spark, data_dir)
    run = transfers.batch_run(spark, tables, data_dir, output_dir)
    return transfers.stock_conservation_check(
        transfers.initial_stock(tables["stores_inventory"]), run.stock(spark),
        run.outcomes(spark), tables["move_requests"])


def store_move_balance(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per store: starting copies, copies received and sent by moves, and the net change."""
    tables = Tables(spark, data_dir)
    run = transfers.batch_run(spark, tables, data_dir, output_dir)
    return transfers.store_move_balance(tables["stores"], transfers.initial_stock(tables["stores_inventory"]),
                                        run.outcomes(spark), tables["move_requests"])


def _after_moves_report(spark: SparkSession, data_dir: str, name: str, build, labels,
                        output_dir: str | None) -> DataFrame:
    tables = Tables(spark, data_dir)
    run = transfers.batch_run(spark, tables, data_dir, output_dir)
    after = tables.with_table("stores_inventory", run.stock(spark))
    df = build(after)
    register_view(df, name, labels)
    return write_report(spark, df, name, output_dir)


def store_inventory_details_after_moves(spark: SparkSession, data_dir: str,
                                        output_dir: str | None = None) -> DataFrame:
    """The store detail report read from the stock snapshot written after the moves."""
    return _after_moves_report(spark, data_dir, "store_inventory_details_after_moves",
                               reports.store_inventory_details,
                               reports.STORE_INVENTORY_DETAILS_LABELS, output_dir)


def store_inventory_summary_after_moves(spark: SparkSession, data_dir: str,
                                        output_dir: str | None = None) -> DataFrame:
    """The store summary read from the stock snapshot written after the moves."""
    return _after_moves_report(spark, data_dir, "store_inventory_summary_after_moves",
                               reports.store_inventory_summary,
                               reports.STORE_INVENTORY_SUMMARY_LABELS, output_dir)


def move_books_incremental(spark: SparkSession, data_dir: str,
                           split_at: str = "2026-07-01 00:00:00",
                           output_dir: str | None = None) -> DataFrame:
    """The requests applied in two runs (first half-year, then the rest); all outcomes."""
    first, second = transfers.incremental_runs(spark, Tables(spark, data_dir), data_dir,
                                               split_at, output_dir)
    return first.outcomes(spark).unionByName(second.outcomes(spark))


def monthly_store_stock(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per month and store: stock lines, copies and stock value once that month's moves are done."""
    read = [table_path(data_dir, t) for t in ("move_requests", "stores_inventory", "stores", "books")]
    digest = input_fingerprint(spark, read, transfers.RULES_VERSION)
    target = f"{work_dir(spark, output_dir)}/stockroom/monthly_stock/{digest}"
    return monthly_stock.monthly_store_stock(spark, Tables(spark, data_dir), data_dir, target)


def nightly_bookshop_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the raw tables, apply the moves and publish all reports; returns the typed store report."""
    return nightly.nightly_run(spark, data_dir, output_dir).read("store_inventory_values")


def receive_deliveries(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take in the suppliers' deliveries and their new books; returns the stock afterwards."""
    read = [table_path(data_dir, t) for t in ("deliveries", "books_export", "books", "stores", "stores_inventory")]
    version = input_fingerprint(spark, read, deliveries.RULES_VERSION)
    published = Published(spark, f"{work_dir(spark, output_dir)}/stockroom/deliveries")
    return deliveries.receive_deliveries(spark, Tables(spark, data_dir), published, version)


def seed_random_stock(spark: SparkSession, data_dir: str, seed: int | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Every stock row with a random quantity 0..999, written once and read back.

    Writing before returning fixes the draw: every later read of the result
    sees the same quantities.
    """
    from stockroom.operators.seeding import seed_random_stock as seed_stock

    df = seed_stock(Tables(spark, data_dir)["stores_inventory"], seed)
    return write_report(spark, df, "seed_random_stock", output_dir)


# ---------------------------------------------------------------------------
# Streams: each job reads a table's files as a stream and returns the final result
# ---------------------------------------------------------------------------

def _stream_dir(spark: SparkSession, name: str, output_dir: str | None) -> str:
    # A caller that wants to resume passes the same output_dir (which holds the checkpoint).
    return f"{output_dir.rstrip('/')}/{name}" if output_dir else new_run_dir(spark, f"streams/{name}")


def move_requests_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Move requests applied as they arrive, in seq order; one status per request."""
    from stockroom.streaming.moves import move_requests_stream as run

    return run(spark, data_dir, data_dir, _stream_dir(spark, "move_requests_stream", output_dir),
               max_files_per_trigger)


def check_move_requests_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Problems of arriving move requests, with a quarantine of the bad ones."""
    from stockroom.streaming.requests import check_move_requests_stream as run

    return run(spark, data_dir, data_dir,
               _stream_dir(spark, "check_move_requests_stream", output_dir), max_files_per_trigger)


def book_ratings_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rating count, sum and mean per book as reviews arrive."""
    from stockroom.streaming.reviews import book_ratings_stream as run

    return run(spark, data_dir, data_dir, _stream_dir(spark, "book_ratings_stream", output_dir),
               max_files_per_trigger)


def review_listing_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Review report rows appended as reviews arrive."""
    from stockroom.streaming.reviews import review_listing_stream as run

    return run(spark, data_dir, data_dir, _stream_dir(spark, "review_listing_stream", output_dir),
               max_files_per_trigger)


def review_ingest_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving reviews checked into a clean table and a quarantine; returns the clean rows."""
    from stockroom.streaming.reviews import review_ingest_stream as run

    return run(spark, data_dir, data_dir, _stream_dir(spark, "review_ingest_stream", output_dir),
               max_files_per_trigger)


def review_rating_model(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Fit the rating model on the training reviews, save it, and score the held-out reviews."""
    from stockroom.operators import rating_model

    reviews = Tables(spark, data_dir)["reviews"]
    run = new_run_dir(spark, "review_rating_model", output_dir)
    model = rating_model.fit_rating_model(reviews, f"{run}/model")
    scored = rating_model.predict_ratings(model, rating_model.held_out_set(reviews))
    return write_report(spark, scored, "review_rating_model", output_dir)


def concurrent_stock_moves(spark: SparkSession, data_dir: str, shards: int = 4,
                           output_dir: str | None = None) -> DataFrame:
    """All move requests applied by several concurrent jobs owning disjoint ISBNs.

    Returns one status per request (equal to the single batch job); the new
    stock is the union of the shards' snapshots below the run folder.
    """
    tables = Tables(spark, data_dir)
    target = new_run_dir(spark, "concurrent_moves", output_dir)
    runs = transfers.concurrent_moves(spark, tables["stores_inventory"], tables["move_requests"],
                                      tables["stores"], target, shards)
    return transfers.union_runs(spark, runs, "outcomes")
