"""The corpus operators applied to the tables of a data folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import (decontaminate, filter_audit, language, licences, line_dedup, mixing, personal_data, quality, simhash,
                            substring_dedup, token_counts, warc, whitening)
from clickscope.session import scratch_path
from clickscope.sources.logs import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality.judge(_table(spark, data_dir, "documents"), spare_copies=False)
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "n_removed_words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weights 1, 2, 3, ... takes of every document."""
    return mixing.mix(_table(spark, data_dir, "documents"), weights=(1, 2, 3), max_epochs=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontaminate.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines that repeat an earlier line, with or without small edits."""
    return line_dedup.repeats(_table(spark, data_dir, "documents")).select("doc_id", "line", "first_doc_id", "first_line", "edits")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier."""
    return substring_dedup.remove_repeats(_table(spark, data_dir, "documents"), window=20).drop("kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of an archive of all pages, read back from its files."""
    records = warc.archived(_table(spark, data_dir, "pages"), min_revisit_bytes=0)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_totals(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer, from a new store.

    ``tokenizers`` is the folder of vocabulary files, by default TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    store = token_counts.TokenStore(spark, scratch_path(spark, "token-counts"))
    store.apply("documents", token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary))
    return store.totals()


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents name or contain."""
    return licences.scan(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    The others are marked ``held_out``: they show how well unseen texts are identified.
    """
    docs = _table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    models = language.learn(docs.where(fold != 0))
    found = language.identify(docs, models)
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score", "rejected")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order they can be applied."""
    return filter_audit.audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in eight uncorrelated components of variance one."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), wanted=8)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data every document holds, and where it stands."""
    found = personal_data.find(_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"),
                        personal_data.written(F.sort_array(F.concat("base", "added"))).alias("spans"), F.size("added").alias("n_added"))
