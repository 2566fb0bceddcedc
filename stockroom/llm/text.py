"""Text conventions the operators share: what white space and a word are, and stored intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.sources.tables import new_run_dir

#: White space is the space and the control characters from tab to carriage return; a word is
#: any run of other characters.  ``bytes.split()`` splits at exactly these characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the bitmap that finds wanted documents.
MARKS = 1 << 27


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    What follows then starts from files that every executor can read: a lost executor costs no
    recomputation of earlier steps, and Spark knows the table's size, so it broadcasts a small
    one and splits the skewed partitions of a large one.
    """
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``.

    A bitmap of hashed ids, 16 MB at most, goes to all tasks and lets hardly any other document
    through, so only the wanted texts are shuffled to be compared exactly.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    pages = (ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits")))
    at = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = docs.join(F.broadcast(pages), F.bitmap_bucket_number(bit) == F.col("_page")).where(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1)
    # Not a semi join: the optimizer would move that below the bitmap and shuffle every text.
    return marked.select(*docs.columns).join(ids.distinct().hint("merge"), "doc_id").select(*docs.columns)
