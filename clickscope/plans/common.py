"""Loading the logs of a data folder for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.sources.logs import (
    read_impressions,
    read_impressions_test,
    read_score_runs,
    table_path,
)


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_impressions(spark, table_path(data_dir, "impressions"))


def impressions_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_impressions_test(spark, table_path(data_dir, "impressions_test"))


def score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_runs(spark, table_path(data_dir, "score_runs"))
