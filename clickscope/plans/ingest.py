"""Ingestion jobs: validated combined impression table, and the labelled log
without repeated deliveries. Both write Parquet tables and overwrite them on
rerun, so running a job twice gives the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.logs import dedupe_labelled
from clickscope.plans.common import impressions, impressions_test
from clickscope.session import scratch_path, store
from clickscope.sources.logs import IMPRESSION_COLUMNS, REQUIRED_COLUMNS, checked_types, read_text_log

COMBINED_COLUMNS = ["instance_id", "is_train", *[c for c in IMPRESSION_COLUMNS if c != "instance_id"]]


def invalid_reason(df: DataFrame, labelled: bool):
    """Why a row is invalid (first failing rule), or null for a valid row."""
    checks = [(F.col(c).isNull(), f"missing {c}") for c in REQUIRED_COLUMNS]
    checks.append((F.col("time") <= 0, "time not positive"))
    if labelled:
        checks.append((F.col("click").isNull() | ~F.col("click").isin(0, 1), "click not 0 or 1"))
    reason = None
    for cond, text in checks:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return reason


def ingest_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate both logs and write one combined table split by ``is_train``.

    Labelled repeats are written once; invalid rows go to ``quarantine`` with
    their reason and origin instead of the combined table.
    """
    out_dir = out_dir or scratch_path(spark, "ingest")
    labelled = dedupe_labelled(impressions(spark, data_dir))
    labelled = labelled.withColumns({"is_train": F.lit(True),
                                     "_reason": invalid_reason(labelled, True)})
    unlabelled = impressions_test(spark, data_dir)
    unlabelled = unlabelled.withColumns({"is_train": F.lit(False), "click": F.lit(None).cast("int"),
                                         "_reason": invalid_reason(unlabelled, False)})
    # Stored once, so that both outputs are written without reading the logs and removing repeats again.
    both = store(labelled.unionByName(unlabelled.select(*labelled.columns)), "checked-logs")
    combined = os.path.join(out_dir, "impressions")
    quarantine = os.path.join(out_dir, "quarantine")
    (both.where(F.col("_reason").isNull()).select(*COMBINED_COLUMNS)
     .write.mode("overwrite").partitionBy("is_train").parquet(combined))
    (both.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("overwrite").parquet(quarantine))
    stored = spark.read.parquet(combined).withColumn("is_train", F.col("is_train").cast("boolean"))
    return stored.select(*COMBINED_COLUMNS)


def dedupe_impressions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled log with one row per impression id, written as a table."""
    out_dir = out_dir or scratch_path(spark, "dedupe")
    path = os.path.join(out_dir, "impressions")
    dedupe_labelled(impressions(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*IMPRESSION_COLUMNS)


def load_text_log(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load a raw labelled text log and report each value that doesn't fit its column: (instance_id, column, raw).

    Rows without such values are written with their types to ``impressions``,
    the others unchanged, as text, to ``quarantine``.
    """
    out_dir = out_dir or scratch_path(spark, "text-log")
    checked = store(checked_types(read_text_log(spark, path)), "checked-text")
    readable = F.size("unreadable") == 0
    checked.where(readable).select("typed.*").write.mode("overwrite").parquet(os.path.join(out_dir, "impressions"))
    checked.where(~readable).select("raw.*").write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return checked.select("typed.instance_id", F.inline("unreadable"))
