"""The stock of every store at the end of each month, read through one live view.

Each month's requests are applied to the stock that the month before left, and the result is a new
version of the stock table.  One pass over all requests finds the months for which each stock row
holds; every version is written from that.  The view is made once, before the first month; it follows the newest
published version, so the same query gives the figures of month after month.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.operators import stock_history, transfers
from stockroom.plans import report_views
from stockroom.sources.published import Published
from stockroom.sources.tables import is_complete

VIEW = "store_stock_now"


def monthly_store_stock(spark: SparkSession, tables: Mapping[str, DataFrame], data_dir: str, target: str) -> DataFrame:
    """Per month with requests and per store: stock lines, copies and stock value at the month's end.

    ``tables`` gives the starting stock, the requests and the known stores; the view reads ``stores``
    and ``books`` from ``data_dir``.  Everything is written below ``target``.  A rerun goes on after the last
    month whose figures are complete.
    """
    stock, requests = Published(spark, f"{target}/stock"), tables["move_requests"]
    stock.write("lines", "start", transfers.tag_ambiguous(tables["stores_inventory"]), "kind")
    if stock.newest()[1] is None:
        stock.publish("start")
    lines = f"(SELECT store_id, isbn, quantity FROM {stock.relation('lines')} WHERE kind = 'stock')"
    report_views.register_live_view(spark, data_dir, VIEW, report_views.store_values, {}, {"stores_inventory": lines})
    if not is_complete(spark, f"{target}/history"):
        start = transfers.stock_after(spark, stock.folder("lines", "start"))
        stock_history.history(start, requests, tables["stores"]).write.mode("overwrite").parquet(f"{target}/history")
    held = spark.read.schema(stock_history.SCHEMA).parquet(f"{target}/history")
    month = F.trunc("requested_at", "month")
    # One row per month comes to the driver, not one per request.
    months = requests.select(month.alias("month")).distinct().orderBy("month").collect()
    for (first_day,) in months:
        figures = f"{target}/figures/month={first_day}"
        if not is_complete(spark, figures):
            number = first_day.year * 12 + first_day.month if first_day else stock_history.START
            stock.write("lines", str(first_day), stock_history.at_end_of(held, number), "kind")
            stock.publish(str(first_day))
            spark.table(VIEW).write.mode("overwrite").parquet(figures)
    schema = "store_id long, name string, stock_lines long, copies long, stock_value decimal(38,4), month date"
    if not months:
        return spark.createDataFrame([], schema).select("month", "store_id", "name", "stock_lines", "copies", "stock_value")
    return spark.read.schema(schema).parquet(f"{target}/figures").select(
        "month", "store_id", "name", "stock_lines", "copies", "stock_value")
