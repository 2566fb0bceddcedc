"""Text quality by the perplexity of a character model of trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing over every character
that the trusted text holds.  Its counts and probabilities are tables, grouped by the characters
before the last one, so the model may grow with the corpus.  Every task holds the probabilities of
the n-grams that documents use most; the others are joined with the documents that have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.arrays import ranges, slices, strings
from stockroom.llm.text import documents_of, stored

ORDER = 4
#: Bits of a character's number; three of them fit into one long, which is an n-gram's ``context``.
BITS = 21
#: The n-grams whose probabilities every task holds, at most; 24 bytes each.
FREQUENT = 1 << 20
#: A document passes if its perplexity is at most this factor times the quantile that holds this
#: share of its language's trusted documents.
TRUSTED_SHARE, ALLOWANCE = 0.99, 1.25


def _numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, which are below ``size``, and which of them stands at each place."""
    if size > 8 * len(values) + (1 << BITS):
        return np.unique(values, return_inverse=True)
    # A table of all possible values takes a tenth of the time that sorting takes.
    number = np.zeros(size, np.int32)
    number[values] = 1
    found = np.flatnonzero(number)
    number[found] = np.arange(len(found))
    return found, number[values].astype(np.int64)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts as ``context`` and ``last`` character, which of them stands
    at each place, and the number of places in each text.

    Each text is read as if it stood between line ends.
    """
    before = "\n" * (ORDER - 1)
    codes = np.frombuffer("".join(f"{before}{t}\n" for t in texts).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    at = ranges(np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1, sizes)
    letters, letter = _numbered(codes, 1 << BITS)
    context, which = letters, letter[at]
    for i in range(1, ORDER):
        found, which = _numbered(which * len(letters) + letter[at + i], len(context) * len(letters))
        start, last = context[found // len(letters)], letters[found % len(letters)]
        context = start << BITS | last if i < ORDER - 1 else start
    return context, last, which, sizes


def count_grams(docs: DataFrame) -> DataFrame:
    """``context``, ``last`` and ``n``, how often the n-gram occurs; one row per group of texts that has it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(strings(batch["text"])):
                context, last, which, _ = grams(part)
                yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(last, pa.int32()), pa.array(np.bincount(which))],
                                                 ["context", "last", "n"])

    return docs.where("text != ''").select("text").mapInArrow(counted, "context long, last int, n long")


def _discounts(level: DataFrame) -> list[float]:
    """What n-grams lose that were seen once, twice, and more often."""
    ones, twos, threes, fours = (max(1, n) for n in level.agg(*[F.count_if(F.col("seen") == k) for k in (1, 2, 3, 4)]).first())
    base = ones / (ones + 2 * twos)
    steps = [1 - 2 * base * twos / ones, 2 - 3 * base * threes / twos, 3 - 4 * base * fours / threes]
    return [min(max(step, 0.1), k + 0.9) for k, step in enumerate(steps)]


def log_probabilities(counts: DataFrame) -> DataFrame:
    """The logarithm ``value`` of each n-gram's last character's probability after its context.

    ``counts`` has ``context``, ``last``, ``seen``, how often trusted text has the n-gram, which may be 0, and ``used``.

    Orders build on one another: seen counts lose a discount that depends on whether they are 1,
    2 or more, and what a context loses goes to the next lower order.  Lower orders count in how
    many contexts an n-gram was seen, not how often.  All characters that trusted text lacks
    count as one.
    """
    levels = [counts]
    for size in range(ORDER - 2, -1, -1):
        shorter = F.col("context").bitwiseAND(F.lit((1 << BITS * size) - 1)).alias("context")
        levels.append(stored(levels[-1].groupBy(shorter, "last").agg(F.count_if(F.col("seen") > 0).alias("seen")), "gram-contexts"))
    context, seen = Window.partitionBy("context"), F.col("seen")
    lower = levels[-1].select("last", F.lit(1 / (1 + levels[-1].where("seen > 0").count())).alias("below"))
    for size, level in enumerate(reversed(levels)):
        steps = _discounts(level)
        lost = F.when(seen == 0, 0.0).when(seen == 1, steps[0]).when(seen == 2, steps[1]).otherwise(steps[2])
        free = sum(step * F.count_if(rule).over(context) for step, rule in zip(steps, (seen == 1, seen == 2, seen > 2)))
        shares = level.select("*", lost.alias("lost"), free.alias("free"), F.sum("seen").over(context).alias("total"))
        if size:
            shares = shares.withColumn("shorter", F.col("context").bitwiseAND(F.lit((1 << BITS * (size - 1)) - 1)))
        mixed = F.when(F.col("total") > 0, (seen - F.col("lost") + F.col("free") * F.col("below")) / F.col("total"))
        found = shares.join(lower, ["shorter", "last"] if size else "last").withColumn("p", F.coalesce(mixed, "below"))
        lower = found.select(F.col("context").alias("shorter"), "last", F.col("p").alias("below"))
    return found.select("context", "last", F.log("p").alias("value"), "used")


def _most_used(model: DataFrame, most: int) -> Broadcast:
    """For all tasks, the n-grams that documents use most, up to ``most`` of them, and their values."""
    power = F.floor(F.log2("used")).alias("power")
    total, least = 0, None
    for row in model.where("used > 0").groupBy(power).agg(F.count("*").alias("n")).orderBy(F.desc("power")).collect():
        total += row.n
        if total > most:
            break
        least = 2**row.power
    table = model.where(F.col("used") >= F.lit(least)).select("context", "last", "value").toArrow()
    contexts, number = np.unique(table["context"].to_numpy(), return_inverse=True)
    keys = number.astype(np.int64) << BITS | table["last"].to_numpy()
    order, end = np.argsort(keys), np.iinfo(np.int64).max
    return model.sparkSession.sparkContext.broadcast(
        (np.r_[contexts, end], np.r_[keys[order], end], np.r_[table["value"].to_numpy()[order], 0.0]))


def perplexities(docs: DataFrame, model: DataFrame, most: int = FREQUENT) -> DataFrame:
    """``docs`` with their text's ``perplexity`` instead of the text; NULL if that is NULL or empty."""
    held = _most_used(model, most)

    @F.arrow_udf("places int, total double, rare array<struct<context: long, last: int, n: long>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        contexts, keys, values = held.value
        for batch in batches:
            for part in slices(strings(batch)):
                context, last, which, sizes = grams(part)
                number = np.searchsorted(contexts, context)
                key = number << BITS | last
                place = np.searchsorted(keys, key)
                known = (contexts[number] == context) & (keys[place] == key)
                total = np.add.reduceat(np.where(known, values[place], 0)[which], np.cumsum(sizes) - sizes)
                rare = np.flatnonzero(~known[which])
                text = np.searchsorted(np.cumsum(sizes), rare, "right")
                pairs, n = np.unique(text << 32 | which[rare], return_counts=True)
                gram = pairs & 0xFFFFFFFF
                rows = pa.StructArray.from_arrays([pa.array(context[gram]), pa.array(last[gram], pa.int32()), pa.array(n)],
                                                  ["context", "last", "n"])
                offsets = np.searchsorted(pairs >> 32, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(total), pa.ListArray.from_arrays(offsets, rows)],
                                                 ["places", "total", "rare"])

    others = [c for c in docs.columns if c != "text"]
    rows = stored(docs.select(*others, F.monotonically_increasing_id().alias("_row"), scored("text").alias("_s")), "gram-totals")
    rest = (rows.where("_s.places > 1").select("_row", F.inline("_s.rare")).join(model.select("context", "last", "value"), ["context", "last"])
            .groupBy("_row").agg(F.sum(F.col("n") * F.col("value")).alias("_rest")))
    mean = (F.col("_s.total") + F.coalesce("_rest", F.lit(0.0))) / F.col("_s.places")
    return rows.join(rest, "_row", "left").select(*others, F.when(F.col("_s.places") > 1, F.exp(-mean)).alias("perplexity"))


def judge_by_perplexity(docs: DataFrame, labels: DataFrame, trusted_share: float = TRUSTED_SHARE,
                        allowance: float = ALLOWANCE) -> DataFrame:
    """Per document: ``doc_id``, ``lang``, ``perplexity``, its language's ``threshold`` and ``kept``.

    Trusted are all texts that ``labels`` gives quality 1 and doesn't call toxic.  A fifth of
    them, told by a hash, sets the thresholds and the model counts the others, since a text it
    has counted looks more fluent than it is.  A language without trusted documents, and NULL, has the threshold of all of
    them.  A text that is NULL or empty has no perplexity and doesn't stay.  With no trusted
    text at all every character is equally likely and nothing stands out, so all others stay.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    trusted = stored(documents_of(docs.where("text != ''").select("doc_id", "text"), good), "trusted")
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    # N-grams that only other texts have are in the tables too, with a count of 0.
    counts = (count_grams(trusted.where(~aside)).withColumn("used", F.lit(0).cast("long"))
              .unionByName(count_grams(docs).select("context", "last", F.lit(0).cast("long").alias("n"), F.col("n").alias("used")))
              .groupBy("context", "last").agg(F.sum("n").alias("seen"), F.sum("used").alias("used")))
    model = stored(log_probabilities(stored(counts, "gram-counts")), "gram-values")
    scored = stored(perplexities(docs.select("doc_id", "lang", "text"), model), "perplexity")
    known = scored.join(trusted.where(aside).select("doc_id"), "doc_id", "semi")
    quantile = allowance * F.percentile_approx("perplexity", trusted_share, 10_000)
    own = known.groupBy("lang").agg(quantile.alias("own")).withColumnRenamed("lang", "_lang")
    common = known.agg(quantile.alias("common")).first()["common"]
    threshold = F.coalesce("own", F.lit(common), F.lit(float("inf")))
    return (scored.join(own, F.col("lang") == F.col("_lang"), "left")
            .select("doc_id", "lang", "perplexity", threshold.alias("threshold"))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))))
