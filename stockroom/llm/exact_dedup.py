"""Exact deduplication with a two-pass Bloom filter.

Pass one hashes every text and marks, in a Bloom filter of fixed size, the bits that two or more
documents hit.  Pass two tests every document against the filter: a document with an unmarked
bit has no equal and passes straight through, and only the others are shuffled by their digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text import SPACES, stored, text_or_empty

#: Bits of the filter: 16 MB, the most that is ever broadcast.  With many more documents than
#: bits the filter fills up and more rows take the shuffle; the result stays the same.
FILTER_BITS = 1 << 27


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text after replacing each run of white space by one space."""
    return F.sha2(F.regexp_replace(text_or_empty(text), SPACES, " ").cast("binary"), 256)


def _filter_bits(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) + 1 for i in range(2)]


def repeated_bits(digests: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The filter: pages of a bitmap in which a bit is set if two or more rows hit it.

    Each row sends two 8-byte bit numbers, combined before the shuffle.
    """
    hit = digests.select(F.explode(F.array(*_filter_bits(F.col("text_sha256"), bits))).alias("bit"))
    return (hit.groupBy("bit").count().where("count > 1")
            .groupBy(F.bitmap_bucket_number("bit").alias("page"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")))


def _with_maybe_repeated(digests: DataFrame, pages: DataFrame, bits: int) -> DataFrame:
    """Add ``maybe_repeated``: true if both of a row's bits are set in the filter."""
    out, flags = digests, []
    for i, bit in enumerate(_filter_bits(F.col("text_sha256"), bits)):
        page = pages.select(F.col("page").alias(f"page{i}"), F.col("bitmap").alias(f"bitmap{i}"))
        out = (out.withColumn(f"bit{i}", bit)
               .join(F.broadcast(page), F.bitmap_bucket_number(f"bit{i}") == F.col(f"page{i}"), "left"))
        at = F.bitmap_bit_position(F.col(f"bit{i}")).cast("int")
        byte = F.conv(F.hex(F.substring(f"bitmap{i}", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
        # bit number at % 8 of the byte
        flags.append(F.coalesce(F.floor(byte.cast("int") / F.pow(F.lit(2), at % 8)) % 2 == 1, F.lit(False)))
    return out.select(*digests.columns, (flags[0] & flags[1]).alias("maybe_repeated"))


def exact_duplicates(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Group documents with equal texts; of each group the smallest ``doc_id`` stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    document: ``doc_id``, ``keep_id`` (the document that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the text with each run of white space as one space.  A NULL text equals
    an empty one.  A NULL ``doc_id`` stays only if its whole group has none.  Rows that repeat
    the smallest id all stay, since nothing tells them apart.  No documents give no rows.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    pages = stored(repeated_bits(digests, filter_bits), "repeated-bits")
    tested = _with_maybe_repeated(digests, pages, filter_bits)
    alone = (tested.where("not maybe_repeated")
             .select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                     F.lit(True).alias("kept"), "text_sha256"))
    candidates = tested.where("maybe_repeated").drop("maybe_repeated")
    groups = stored(candidates.groupBy("text_sha256")
                    .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copies")
    shared = (candidates.join(groups, "text_sha256")
              .select("doc_id", "keep_id", "group_size",
                      F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
    return alone.unionByName(shared)
