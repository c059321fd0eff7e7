"""Historical click-rate jobs: the rate features, their lookup table, and a
day-by-day incremental build of that table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.timecols import LOCAL_OFFSET_HOURS, SECONDS_PER_DAY, local_date
from clickscope.operators import history
from clickscope.operators.logs import stack_logs
from clickscope.plans.common import impressions, impressions_test
from clickscope.plans.rows import KEY, both_logs
from clickscope.session import scratch_path

RATE_INPUT = [*history.RATE_KEYS, "time", "click"]


def historical_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical click rate of nine keys for every impression; unlabelled rows count as click -1."""
    df = both_logs(spark, data_dir, RATE_INPUT)
    out = history.historical_rates(df, history.RATE_KEYS, "sentinel")
    return out.select(*KEY, *[f"{k}_rate" for k in history.RATE_KEYS])


def historical_rate_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical click rate of nine keys for every impression; unlabelled rows left out of the rates."""
    df = both_logs(spark, data_dir, RATE_INPUT)
    out = history.historical_rates(df, history.RATE_KEYS, "exclude")
    return out.select(*KEY, *[f"{k}_rate" for k in history.RATE_KEYS])


def historical_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate lookup: rows, clicks and rate per key, value and period 27..34."""
    df = history.labelled_clicks(history.with_period(both_logs(spark, data_dir, RATE_INPUT)))
    return history.rate_table(history.period_counts(df, history.RATE_KEYS)).select(
        "key_column", "value", "period", "rows", "clicks", "rate")


def _day_bounds(day: dt.date) -> tuple[int, int]:
    start = (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY - LOCAL_OFFSET_HOURS * 3600
    return start, start + SECONDS_PER_DAY


def merge_day(spark: SparkSession, labelled: DataFrame, unlabelled: DataFrame, day: dt.date,
              store: str) -> None:
    """Replace one calendar day's counts in the store.

    The day's rows are selected by an epoch range (pushed down to the scan),
    counted per key, value and period, and written over that day's partition
    only. Rewriting a day replaces it, so reruns and any order of days give
    the same store.
    """
    start, end = _day_bounds(day)
    in_day = (F.col("time") >= start) & (F.col("time") < end)
    rows = stack_logs(labelled.where(in_day), unlabelled.where(in_day), RATE_INPUT)
    counts = history.period_counts(history.labelled_clicks(history.with_period(rows)), history.RATE_KEYS)
    (counts.withColumn("day", F.lit(day.isoformat()))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(os.path.join(store, "counts")))


def rates_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Rate table recomputed from the stored daily counts (small: values x periods)."""
    counts = spark.read.parquet(os.path.join(store, "counts"))
    summed = counts.groupBy("key_column", "value", "period").agg(
        F.sum("rows").alias("rows"), F.sum("clicks").alias("clicks"))
    return history.rate_table(summed)


def daily_rate_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build the rate lookup one landed day at a time, merging each day into the store.

    After each day the stored lookup is current, and the table of processed
    days names the folder that holds it. A lookup is never written over: a
    write that fails leaves the one before it. Order and reruns of days don't
    change the result.
    """
    store = store or scratch_path(spark, "rate_store")
    labelled = impressions(spark, data_dir)
    unlabelled = impressions_test(spark, data_dir)
    days = sorted({r[0] for r in labelled.select(local_date("time").alias("d"))
                  .unionByName(unlabelled.select(local_date("time").alias("d"))).distinct().collect()})
    for day in days:
        merge_day(spark, labelled, unlabelled, day, store)
        version = f"rates-{uuid.uuid4().hex}"
        rates_from_store(spark, store).write.parquet(os.path.join(store, version))
        # One partition for each day, which a rerun replaces.
        (spark.range(1).select(F.lit(version).alias("rates"), F.current_timestamp().alias("at"), F.lit(day.isoformat()).alias("day"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(os.path.join(store, "processed_days")))
    return current_rates(spark, store)


def current_rates(spark: SparkSession, store: str) -> DataFrame:
    """The rate lookup as of the day processed last."""
    last = spark.read.parquet(os.path.join(store, "processed_days")).orderBy(F.desc("at")).first()
    return spark.read.parquet(os.path.join(store, last["rates"])).select(
        "key_column", "value", F.col("period").cast("int"), F.col("rows").cast("bigint"),
        F.col("clicks").cast("bigint"), "rate")
