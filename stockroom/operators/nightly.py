"""The nightly run: clean tables, stock after all moves, and the reports, published together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from stockroom.operators import quality, transfers
from stockroom.plans import reports
from stockroom.sources import schema as S
from stockroom.sources.published import Published
from stockroom.sources.tables import input_fingerprint, table_path, work_dir

#: The published tables and how each is made from the clean tables and the new stock.
REPORTS = {
    "titles_per_author": reports.titles_per_author,
    "store_inventory_summary": reports.store_inventory_summary,
    "store_inventory_details": reports.store_inventory_details,
    "book_summary": reports.book_summary,
    "review_listing": reports.review_listing,
    "store_inventory_values": reports.store_inventory_values,
}


def nightly_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> Published:
    """Clean the raw tables, apply the move requests to the clean stock and publish all reports.

    1. The validated load writes every table's clean rows, and its other rows with their rules.
    2. All requests are applied to the clean stock; only clean stores are known as destinations.
       The new stock, and each request's outcome, are the published table ``moves``.
    3. The reports are made from the clean tables and the new stock, at the same time.
    4. One entry in the log of versions makes the new tables visible, all at once.

    Each stage keeps what an earlier run with the same raw tables has completed, so a run that was
    stopped goes on where it was, and readers see the tables of the night before until it is done.
    """
    published = Published(spark, f"{work_dir(spark, output_dir)}/stockroom/nightly")
    quality.load_bookshop_tables(spark, data_dir, output_dir)
    clean = quality.load_clean_tables(spark, data_dir, output_dir)
    version = input_fingerprint(spark, [table_path(data_dir, t) for t in (*S.LOAD_ORDER, "move_requests")],
                                quality.RULES_VERSION, transfers.RULES_VERSION)
    run = transfers.run_moves(spark, clean["stores_inventory"], clean["move_requests"], clean["stores"],
                              published.folder("moves", version))
    after = clean.with_table("stores_inventory", run.stock(spark))
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda name: published.write(name, version, REPORTS[name](after)), REPORTS))
    published.publish(version)
    return published
