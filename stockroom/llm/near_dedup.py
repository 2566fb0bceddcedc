"""Near-duplicate documents by weighted minwise hashing with darts.

A text is a set of five-word shingles weighted by how often they occur.  Hashed darts are thrown
into every shingle's region; the first dart in each of the signature's coordinates is kept, and
two texts agree in a coordinate with a probability equal to their weighted Jaccard similarity.
A text throws only as many darts as it needs to fill its coordinates.  Texts that agree in a
whole band of coordinates share a bucket.  Two texts of a bucket are compared exactly, unless other
links connect them already or their signatures differ too much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrays import lists, ranges, strings
from stockroom.llm.text import documents_of, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share at least one of 28 bands of 6 coordinates with probability
#: 0.9998; at 0.5 they do with 0.36.
BANDS, BAND_SIZE = 28, 6
#: Texts of similarity 0.8 agree in 134 of the 168 coordinates on average, and in fewer than this
#: many with a probability below 1e-10.
LEAST_AGREEMENT = 96
#: Bytes of signatures and of texts on each side of a block of comparisons.
SIGNATURE_BLOCK, TEXT_BLOCK = 256 * BANDS * BAND_SIZE, 1 << 19
_STEP = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; every bit of the input moves every bit of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    letters = _mixed(data.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1))
    return _mixed(np.add.reduceat(letters, starts)) if len(words) else np.empty(0, np.uint64)


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of the shingles with the number of earlier equal ones mixed in, so that a shingle of
    weight w gives w distinct elements; a shorter text is one shingle."""
    hashes = word_hashes(words)
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes
    found = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        found = _mixed(found + hashes[i:i + len(found)] + np.uint64(size))
    found.sort()
    first = np.r_[True, found[1:] != found[:-1]]
    at = np.arange(len(found))
    earlier = at - np.maximum.accumulate(np.where(first, at, 0))
    return _mixed(found + earlier.astype(np.uint64) * np.uint64(_STEP))


def signature(elements: np.ndarray, coordinates: int = BANDS * BAND_SIZE) -> np.ndarray:
    """The first dart in every coordinate.

    Each element's darts arrive at random times, ``coordinates`` of them per unit of time, and
    land in random coordinates, all told by hashes.  Only darts up to a time by which every
    coordinate has probably been hit are thrown; if one is still empty, the time is doubled.
    """
    until = (np.log(coordinates) + 2) / len(elements)
    while True:
        first, seeds, times, number = np.zeros(coordinates, np.uint64), elements, np.zeros(len(elements)), 0
        darts, arrivals = [], []
        expected = coordinates * until
        step = int(expected + 3 * np.sqrt(expected)) + 1  # enough throws at once for most elements
        while len(seeds):
            numbers = np.arange(number + 1, number + step + 1, dtype=np.uint64)[:, None]
            dart = _mixed(seeds + numbers * np.uint64(_STEP))
            waits = np.log1p((dart >> np.uint64(11)) * -(2.0**-53)) / -coordinates
            waits[0] += times
            thrown = np.cumsum(waits, axis=0)
            inside = thrown < until
            darts.append(dart[inside])
            arrivals.append(thrown[inside])
            seeds, times, number = seeds[inside[-1]], thrown[-1][inside[-1]], number + step
        dart = np.concatenate(darts)[np.argsort(-np.concatenate(arrivals))]
        first[(_mixed(dart) % np.uint64(coordinates)).astype(np.int64)] = dart  # the earliest is written last
        if first.all():
            return first
        until *= 2


def sketch(text: str | Column) -> Column:
    """``words_key``, a digest of the text's words, and ``signature``, a byte of each coordinate.

    A text without words has no signature.
    """

    @F.arrow_udf("words_key binary, signature binary")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            keys, signatures = [], []
            for value in strings(batch):
                words = (value or "").encode().split()
                keys.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                signatures.append(signature(shingles(words)).astype(np.uint8).tobytes() if words else None)
            yield pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                                             ["words_key", "signature"])

    return sketched(text)


def _coordinates(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, BANDS * BAND_SIZE)


def bands(signatures: str | Column, level: int = 0) -> Column:
    """Hashes of a signature's bands; each ``level`` puts other coordinates together."""
    order = np.random.default_rng(level).permutation(BANDS * BAND_SIZE)

    @F.arrow_udf("array<long>")
    def hashed(column: pa.Array) -> pa.Array:
        parts = _coordinates(column)[:, order].reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
        band = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(parts), 1), np.uint64)
        for i in range(BAND_SIZE):
            band = _mixed(band + (parts[:, :, i] + np.uint64(1)) * np.uint64(_STEP))
        return lists(list(band.view(np.int64)), pa.int64())

    return hashed(signatures)


def _equal_bytes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many coordinates each row of ``x`` equals ``y``, added up eight at a time."""
    packed = (x == y).view(np.uint64).sum(1, dtype=np.uint64)
    return (packed * np.uint64(0x0101010101010101)) >> np.uint64(56)


def agreement(a: str | Column, b: str | Column) -> Column:
    """In how many coordinates two signatures agree."""

    @F.arrow_udf("int")
    def agreeing(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(_equal_bytes(_coordinates(left), _coordinates(right)).astype(np.int32))

    return agreeing(a, b)


def similarity(a: str | Column, b: str | Column) -> Column:
    """The weighted Jaccard similarity of two texts' shingles."""

    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        found, last, own = [], None, None
        for x, y in zip(strings(left), strings(right)):
            if y != last:
                last, own = y, shingles(y.encode().split())
            other = shingles(x.encode().split())
            both = len(np.intersect1d(own, other, assume_unique=True))
            found.append(both / (len(own) + len(other) - both))
        return pa.array(found, pa.float64())

    return compared(a, b)


def _central_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """At most one link of each text: to the bucket centre whose signature agrees best with its own.

    A bucket's centre is the text that shares most buckets with most texts, so that the members of
    a large group meet at a few centres.
    """
    weights = members.groupBy("a").agg(F.sum("n").alias("weight"))
    weighed = stored(members.select("bucket", "a").join(weights, "a"), "near-weighed")
    centres = weighed.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("a")).alias("minus_a"))).alias("top"))
    tries = (weighed.select("bucket", "a").join(centres.select("bucket", (-F.col("top.minus_a")).alias("b")), "bucket")
             .where("a != b").select("a", "b").distinct())
    side = lambda x, column: texts.select(F.col("a").alias(x), F.col(column).alias(f"{column}_{x}"))
    judged = (tries.join(side("a", "signature"), "a").join(side("b", "signature"), "b")
              .select("a", "b", agreement("signature_a", "signature_b").alias("equal")))
    best = stored(judged.where(F.col("equal") >= LEAST_AGREEMENT).groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b")),
                  "near-tries")
    compared = best.join(side("a", "text"), "a").join(side("b", "text"), "b")
    return stored(compared.select("a", "b", similarity("text_a", "text_b").alias("s"))
                  .where(F.col("s") >= SIMILARITY).select("a", "b"), "near-central-links")


def _links(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of similar texts that connect every class of them.

    Links to central texts come first.  Then the texts of a bucket that they leave in different
    classes are compared with one another: first their signatures, then those texts whose
    signature agrees with one of another class.
    """
    placed = texts.select(F.col("doc_id").alias("a"), F.explode(bands("signature")).alias("bucket"))
    shared = stored(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "near-buckets")
    members = stored(placed.join(shared, "bucket"), "near-members")
    ids = stored(members.select(F.col("a").alias("doc_id")).distinct(), "near-ids")
    bodies = stored(documents_of(docs, ids).join(texts.select("doc_id", "signature"), "doc_id")
                    .select(F.col("doc_id").alias("a"), "signature", "text"), "near-texts")
    links = _central_links(members, bodies)
    divided = _divided(members, links)
    signed = divided.join(bodies.select("a", F.col("signature").alias("data")), "a")
    close = stored(_blocks(signed, SIGNATURE_BLOCK).mapInArrow(_with_partners, "bucket long, a long").distinct(), "near-close")
    worded = divided.join(close, ["bucket", "a"]).join(bodies.select("a", F.encode("text", "UTF-8").alias("data")), "a")
    found = stored(_blocks(worded, TEXT_BLOCK).mapInArrow(_similar_pairs, "a long, b long"), "near-other-links")
    return links.unionByName(found)


def _divided(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes: ``bucket``, ``a``, ``class_id`` and
    ``apart``, true outside the bucket's largest class."""
    named = stored(members.select("bucket", "a").join(classes(links), "a", "left")
                   .select("bucket", "a", F.coalesce("class_id", "a").alias("class_id")), "near-named-members")
    sizes = named.groupBy("bucket", "class_id").agg(F.count("*").alias("m")).groupBy("bucket").agg(
        F.max_by("class_id", F.struct("m", "class_id")).alias("largest"), F.count("*").alias("k"))
    return stored(named.join(sizes.where("k > 1"), "bucket")
                  .select("bucket", "a", "class_id", (F.col("class_id") != F.col("largest")).alias("apart")), "near-divided")


def _blocks(members: DataFrame, size: int) -> DataFrame:
    """Bring every text that stands apart in its bucket together with all texts of the bucket.

    Both sides are cut into parts of about ``size`` bytes of ``data``, and each pair of parts is a
    block of rows with one ``block`` number, so no bucket is too large for a task.
    """
    length = F.octet_length("data")
    parts = lambda total: F.greatest(F.lit(1), F.ceil(total / size)).cast("int")
    cuts = members.groupBy("bucket").agg(parts(F.sum(length)).alias("rows"),
                                         parts(F.sum(F.when(F.col("apart"), length))).alias("columns"))
    cut = members.join(cuts, "bucket")
    own = lambda count: F.pmod(F.xxhash64("a"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    sides = [cut.withColumn("row", own("rows")).withColumn("column", every("columns")).withColumn("apart", F.lit(False)),
             cut.where("apart").withColumn("column", own("columns")).withColumn("row", every("rows"))]
    block = F.xxhash64("bucket", "row", "column").alias("block")
    rows = sides[0].unionByName(sides[1]).select(block, "bucket", "a", "class_id", "apart", "data")
    return rows.repartition("block").sortWithinPartitions("block")


def _block_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[tuple]]]:
    """The rows of each block: those that stand apart, and those to compare them with."""
    rows = (row for batch in batches for at in range(0, len(batch), 64)
            for row in zip(*(column.to_pylist() for column in batch.slice(at, 64).columns)))
    for _, block in groupby(rows, itemgetter(0)):
        sides = [], []
        for _, bucket, a, class_id, apart, data in block:
            sides[not apart].append((bucket, a, class_id, data))
        if sides[0] and sides[1]:
            yield sides


def _batches(rows: Iterator[tuple[int, int]], names: list[str]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*part)], names)


def _other_class(apart: list[tuple], rest: list[tuple]) -> np.ndarray:
    """Which pairs of the two sides are of different classes."""
    return np.array([r[2] for r in apart])[:, None] != np.array([r[2] for r in rest])


def _with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts whose signatures agree well enough with one of another class in their bucket."""
    def found():
        for apart, rest in _block_sides(batches):
            x, y = (np.frombuffer(b"".join(r[3] for r in side), np.uint8).reshape(len(side), -1) for side in (apart, rest))
            near = _other_class(apart, rest) & (np.array([_equal_bytes(y, one) for one in x]) >= LEAST_AGREEMENT)
            yield from (apart[i][:2] for i in np.flatnonzero(near.any(1)))
            yield from (rest[i][:2] for i in np.flatnonzero(near.any(0)))

    return _batches(found(), ["bucket", "a"])


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar texts of different classes; of several in one class, one."""
    def found():
        for apart, rest in _block_sides(batches):
            parts = [shingles(r[3].split()) for r in apart]
            sizes = np.array([len(p) for p in parts])
            elements = np.concatenate(parts)
            order = np.argsort(elements, kind="stable")
            elements, owners = elements[order], np.repeat(np.arange(len(parts)), sizes)[order]
            other = _other_class(apart, rest)
            for i, (_, b, _, text) in enumerate(rest):
                own = shingles(text.split())
                starts = np.searchsorted(elements, own)
                held = ranges(starts, np.searchsorted(elements, own, "right") - starts)
                both = np.bincount(owners[held], minlength=len(parts))
                similar = (both >= SIMILARITY * (sizes + len(own) - both)) & other[:, i]
                yield from {apart[j][2]: (apart[j][1], b) for j in np.flatnonzero(similar)}.values()

    return _batches(found(), ["a", "b"])


def classes(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected to: ``a`` and ``class_id``.

    Every id takes the smallest class among its neighbours and then that class's own class, so
    long chains shrink by half each round.
    """
    edges = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                   "near-edges")
    found = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("class_id")), "near-classes")
    while True:
        of = found.select(F.col("a").alias("b"), F.col("class_id").alias("next_id"))
        near = edges.join(of, "b").groupBy("a").agg(F.min("next_id").alias("near_id"))
        lower = found.join(near, "a").select("a", "class_id", F.least("class_id", "near_id").alias("b"))
        after = stored(lower.join(of, "b").select("a", F.least("b", "next_id").alias("class_id"),
                                                  (F.least("b", "next_id") < F.col("class_id")).alias("moved")),
                       "near-classes")
        found = after.drop("moved")
        if after.where("moved").isEmpty():
            return found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of documents connected by similarities of 0.8 or more.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document: ``doc_id``, ``class_id`` (the smallest id of its class), ``class_size`` and
    ``kept``, true for that smallest document.  Texts of the same words are one text, compared
    once however many copies there are.  Documents without words, NULL included, resemble
    nothing and form a class each, as do rows without an id.
    """
    docs = docs.select("doc_id", "text")
    sketched = stored(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "near-sketches")
    worded = sketched.where(F.col("signature").isNotNull() & F.col("doc_id").isNotNull())
    texts = stored(worded.groupBy("words_key").agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("doc_id")),
                   "near-distinct")
    of_text = texts.select("words_key", F.col("doc_id").alias("a"))
    named = of_text.join(classes(_links(texts, docs)), "a", "left").select(
        "words_key", F.coalesce("class_id", "a").alias("class_id"))
    classed = stored(worded.select("doc_id", "words_key").join(stored(named, "near-named"), "words_key")
                     .select("doc_id", "class_id"), "near-classed")
    sizes = stored(classed.groupBy("class_id").agg(F.count("*").alias("class_size")), "near-sizes")
    alone = (sketched.where(F.col("signature").isNull() | F.col("doc_id").isNull())
             .select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size")))
    return (classed.join(sizes, "class_id").select("doc_id", "class_id", "class_size").unionByName(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))
