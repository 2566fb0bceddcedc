"""Runnable corpus jobs: each reads tables from a data folder and returns one row per document.

The operators return texts, ids and flags; where a job's result would be as large as the corpus,
it returns digests of them, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import (alignment, bpe, clustering, decontamination, exact_dedup, language_id, line_dedup,
                           mixing, near_dedup, perplexity, quality_rules, repeat_dedup, token_counts)
from stockroom.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read(spark, data_dir))


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that too many pages of its site share."""
    return line_dedup.drop_boilerplate(read(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from machines that saw three quarters of them."""
    docs = read(spark, data_dir)
    held_out = F.coalesce(language_id.held_out(F.col("doc_id")), F.lit(False))
    model = language_id.train(docs.where(~held_out))
    predicted = language_id.predictor(model)("text")
    return (docs.select("doc_id", held_out.alias("held_out"), predicted.alias("p"))
            .select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), F.col("p.score").alias("score")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = read(spark, data_dir)
    judged = quality_rules.judge_documents(docs, quality_rules.train(docs, read(spark, data_dir, "labels")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def encoded_and_decoded(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    encoded = read(spark, data_dir).select("doc_id", bpe.encoder(tokenizer)("text").alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decoder(tokenizer)("ids").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_dedup.near_duplicates(read(spark, data_dir))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document because earlier ones hold them, and what is left."""
    return repeat_dedup.without_repeats(read(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document and whether it passes its language's threshold."""
    return perplexity.judge_by_perplexity(read(spark, data_dir), read(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes of every document, with its source's size and target."""
    return (mixing.mix(read(spark, data_dir))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("repeats")).alias("taken"), "repeats"))


def token_totals(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.document_token_counts(read(spark, data_dir), model or tokenizer_file("piece_bpe_32k.model"))


def contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, and a digest of the items."""
    found = decontamination.benchmark_passages(read(spark, data_dir), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding vector of 64 components, with a digest of its centroid."""
    found = clustering.centroid_clusters(read(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")


def tokenizers_aligned(spark: SparkSession, data_dir: str, first: str | None = None,
                       second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document, with a digest of their groups."""
    aligned = alignment.aligned_tokens(read(spark, data_dir), first or tokenizer_file("byte_bpe_50k.json"),
                                       second or tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
