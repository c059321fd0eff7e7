"""From raw documents to a training mix, in five steps.

Each step takes the documents that the one before it kept. They are written as
Parquet in between, so a lost executor or a failed step costs one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.llm import decontaminate, line_dedup, mixing, quality, simhash
from clickscope.session import scratch_path
from clickscope.sources.logs import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that a host repeats on many pages, and reject poor or emptied documents."""
    return quality.clean(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line of the corpus, up to one edited character."""
    return line_dedup.without_repeats(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each(docs, shingle=4, max_bits=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for; ``copies`` says how often a document is read."""
    return mixing.mixed(docs, weights=(1, 2, 3), max_epochs=3)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the documents table of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, step in STAGES:
        path = scratch_path(spark, "corpus")
        step(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
