"""Demo stock: a random whole quantity from 0 to 999 for every stock row."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def seed_random_stock(stock: DataFrame, seed: int | None = None) -> DataFrame:
    """Replace each row's quantity by an independent uniform draw from 0..999.

    ``rand`` runs inside the scan's codegen stage, one draw per row; repeated
    rows stay repeated and get separate draws.  A fixed ``seed`` makes the
    draw repeat for the same input partitioning.
    """
    draw = F.rand(seed) if seed is not None else F.rand()
    return stock.select("store_id", "isbn", F.floor(draw * 1000).cast("int").alias("quantity"))
