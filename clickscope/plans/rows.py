"""Per-impression jobs: one output row per row of both logs, keyed by
``instance_id`` and ``is_train`` (labelled repeats once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.timecols import hour_segment, local_day, local_hour, rolled_period
from clickscope.operators import cleaning
from clickscope.operators.logs import stack_logs
from clickscope.plans.common import impressions, impressions_test

KEY = ["instance_id", "is_train"]


def both_logs(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    """Both logs stacked with ``is_train``, labelled repeats removed, ``columns`` kept."""
    return stack_logs(impressions(spark, data_dir), impressions_test(spark, data_dir), columns)


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month and part of day (UTC+08:00) of every impression."""
    df = both_logs(spark, data_dir, ["time"])
    hour = local_hour("time")
    return df.select(*KEY, hour.alias("hour"), local_day("time").alias("day"),
                     hour_segment(hour).alias("hour_seg"))


def period_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month and the period that continues over the month end (27 July = 27, 2 August = 33)."""
    df = both_logs(spark, data_dir, ["time"])
    day = local_day("time")
    return df.select(*KEY, day.alias("day"), rolled_period(day).alias("period"))


def clean_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw OS version and its three-part normal form (rare values counted over both logs)."""
    df = both_logs(spark, data_dir, ["osv"])
    return cleaning.clean_version(df).select(*KEY, "osv", "osv_clean")


def clean_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw make and its canonical brand."""
    df = both_logs(spark, data_dir, ["make"])
    return cleaning.clean_brand(df).select(*KEY, "make", "make_clean")


def clean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model with unified separators."""
    df = both_logs(spark, data_dir, ["model"])
    return cleaning.clean_model(df).select(*KEY, "model", "model_clean")


def clean_device_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """os, osv, make and model cleaned in one job, missing make/model as '-1'."""
    df = both_logs(spark, data_dir, ["os", "osv", "make", "model"])
    return cleaning.clean_device_columns(df).select(*KEY, "os", "osv", "make", "model")


def rare_to_null(spark: SparkSession, data_dir: str, column: str = "model", limit: int = 2) -> DataFrame:
    """``column`` with values held by at most ``limit`` rows of both logs replaced by null."""
    df = both_logs(spark, data_dir, [column])
    return cleaning.rare_to_null(df, column, "value", limit).select(*KEY, "value")


def fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional columns with missing values replaced by the sentinel -1."""
    cols = ["click", "make", "model", "osv", "user_tags", "f_channel", "app_cate_id", "app_id"]
    df = both_logs(spark, data_dir, cols)
    return cleaning.fill_sentinels(df).select(*KEY, *cols)


def flags_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six creative and app flags as 0/1 integers."""
    df = both_logs(spark, data_dir, cleaning.FLAG_COLUMNS)
    return cleaning.flags_to_int(df).select(*KEY, *cleaning.FLAG_COLUMNS)


def narrow_int16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer columns wrapped into 16 bits."""
    df = both_logs(spark, data_dir, cleaning.NARROW_COLUMNS)
    return cleaning.narrow_int16(df).select(*KEY, *cleaning.NARROW_COLUMNS)


def device_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw osv, make and model with its cleaned form and row count."""
    df = both_logs(spark, data_dir, ["osv", "make", "model"])
    return cleaning.device_cleaning_audit(df).select(
        "column", "raw", "cleaned", F.col("rows").cast("bigint"))
