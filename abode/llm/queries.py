"""Corpus jobs: each reads the tables of a folder and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.llm import (byte_bpe, context_trees, exact_copies, language, packing, personal_data, quality, repeated_passages,
                       sharding, similar_sets, token_counts)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of 2048."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    docs = table(spark, data_dir, "documents")
    return byte_bpe.encode_documents(docs, tokenizer("byte_bpe_50k.tiktoken"), keep_ids=False)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the row that stays of its group of equal texts."""
    return exact_copies.mark_copies(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, by rules learned from the labels."""
    docs = table(spark, data_dir, "documents")
    rules = quality.fit_rules(docs, table(spark, data_dir, "labels"))
    judged = quality.judge(docs, rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs, ~held_out)
    return language.identify(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "unsure")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    docs = table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), keep_ids=False)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.find_personal_data(table(spark, data_dir, "documents"), redacted=False)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes that keep equal texts together."""
    shards = sharding.shard_documents(table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return similar_sets.similar_documents(table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that repeat anywhere."""
    return repeated_passages.remove_repeats(table(spark, data_dir, "documents"), keep_text=False)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, by a model of six sevenths of them; ``held_out`` marks the others."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return context_trees.score_documents(docs, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte")
