"""From raw documents to the token ids of a training mix.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
source tables, and returns a DataFrame.  Every stage's result is written and read again, so a
stage that fails can be run again without those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import bpe, jobs, language_id, line_dedup, mixing, near_dedup
from stockroom.llm.text import stored, text_or_empty


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents for which a language can be told; texts that are NULL or have no letters go."""
    predict = language_id.predictor(language_id.train(docs))
    return docs.where(predict("text")["language"] != language_id.UNDETERMINED)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that too many pages of the same source share."""
    return line_dedup.drop_boilerplate(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows that share an id, or have none, stay or go together.
    """
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(stored(kept, "kept-documents"), F.col("doc_id").eqNullSafe(F.col("_id")), "semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as its source's target asks: not at all, once or twice.

    Rows that share an id, or have none, are each taken as often as the one taken most.
    """
    taken = stored(mixing.mix(docs).where("repeats > 0").groupBy(F.col("doc_id").alias("_id"))
                   .agg(F.max("repeats").alias("_repeats")), "repeats")
    copies = F.explode(F.sequence(F.lit(1), F.col("_repeats"))).alias("_copy")
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
            .select(*[docs[c] for c in docs.columns], copies).drop("_copy"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and whether decoding them gives its text back.

    The ids are written before they are decoded, so that a task never needs the memory of an
    encoding and a decoding Python worker at once.  A digest of the text goes with them instead of
    the text, so that decoding tasks hold only the texts they make.
    """
    tokenizer = jobs.tokenizer_file("byte_bpe_50k.json")
    encoded = stored(docs.select("doc_id", "lang", "source", _digest(text_or_empty(F.col("text"))).alias("digest"),
                                 bpe.encoder(tokenizer)("text").alias("ids")), "encoded")
    restored = _digest(bpe.decoder(tokenizer)("ids")) == F.col("digest")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), restored.alias("restored"))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


STAGES = [
    ("language", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = jobs.read(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
