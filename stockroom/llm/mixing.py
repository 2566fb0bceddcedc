"""Mixing sources to target weights by capped water-filling.

Each source is to give words in proportion to its weight, but no document may be repeated more
than a set number of times.  Sources too small for their share are clamped, and what they cannot
give is shared among the others by weight.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.text import stored, word_count

#: Documents of a source are dealt into so many slices of a seeded order, so that the place
#: where the last, partial pass over the source ends is found from sums, not from a full sort.
SLICES = 4096


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, in code-point order with NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)),
                                                 (place % len(weights) + 1).cast("int")).alias("weight"))


def fill_targets(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the words each source is to give.

    ``sources`` has one row per source with ``source``, ``source_size`` and a positive
    ``weight``.  The targets are ``min(max_epochs * source_size, level * weight)``, with the
    level at which they sum to the budget: clamping sources and sharing the excess by weight
    until no source is above its limit ends there.  With sources in the order in which they
    clamp, the level is the highest of those that result from clamping the first 0, 1, 2 ...
    """
    limit = max_epochs * F.col("source_size")
    everything = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    onward = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = budget_share * F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / F.sum("weight").over(onward))
    return levels.withColumn("target", F.least(limit, F.max("level").over(whole) * F.col("weight"))).drop("level")


def _ordered(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), budget_share: float = 1.5,
        max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """Decide how many times the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns one
    row per document: ``doc_id``, ``size`` (its words; 0 for NULL), ``source_size``, ``target``
    (words its source is to give) and ``repeats``, from 0 to ``max_epochs``.  Every document of
    a source is taken as often as the target holds the whole source.  For the rest, documents
    are taken in a seeded order until the next one doesn't fit; one more then fills the gap as
    well as possible.  The choice depends on ids and sizes only, so reruns agree.  Rows without
    a source form a source of their own; rows with equal ids share their place in the order.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.pmod(_ordered(seed), F.lit(SLICES)).alias("slice")), "sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    weighted = totals.join(cyclic_weights(totals, weights).withColumnRenamed("source", "_source"),
                           F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = (fill_targets(weighted, budget_share, max_epochs)
               .withColumn("passes", whole.cast("long"))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))))
    # The slice of each source in which the rest runs out, and the words of the slices before it.
    so_far = Window.partitionBy("source").orderBy("slice")
    slices = (sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
              .withColumn("until", F.sum("words").over(so_far)))
    plan = _join_source(slices, targets).where(F.col("until") > F.col("rest")).groupBy("source").agg(
        F.min_by(F.struct("slice", (F.col("until") - F.col("words")).alias("before")), "slice").alias("cut"))
    plan = stored(_join_source(targets, plan, "left"), "mix-plan")
    placed = _join_source(sized, plan)
    # Only the cut slice is ordered document by document.
    order = Window.partitionBy("source").orderBy(_ordered(seed), "doc_id", "size")
    in_cut = (placed.where(F.col("slice") == F.col("cut.slice"))
              .withColumn("extra", (F.col("rest") > 0) & (F.col("cut.before") + F.sum("size").over(order) <= F.col("rest"))))
    others = (placed.where(F.col("cut").isNull() | (F.col("slice") != F.col("cut.slice")))
              .withColumn("extra", (F.col("rest") > 0)
                          & (F.col("cut").isNull() | (F.col("slice") < F.col("cut.slice")))))
    taken = stored(others.unionByName(in_cut).select(
        "doc_id", "source", "size", "source_size", "target", "passes", "rest", "extra"), "mix-taken")
    gaps = taken.groupBy("source").agg(
        (F.first("rest") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("gap"))
    miss = F.abs(F.col("gap") - F.col("size"))
    filler = (_join_source(taken.where(~F.col("extra") & (F.col("size") > 0)), gaps).where(miss < F.col("gap"))
              .groupBy("source").agg(F.min(F.struct(miss, "doc_id")).getField("doc_id").alias("filler")))
    chosen = F.col("extra") | F.coalesce(F.col("doc_id") == F.col("filler"), F.lit(False))
    return _join_source(taken, filler, "left").select(
        "doc_id", "size", "source_size", "target", (F.col("passes") + chosen.cast("long")).alias("repeats"))


def _join_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, with NULL equal to NULL."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")
