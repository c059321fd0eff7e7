"""Streaming jobs over the labelled log as it arrives.

Each micro-batch is handled with ``foreachBatch``:

* Repeated deliveries are dropped across batches against a table of ids
  already taken, partitioned by calendar day and batch id. Copies are
  identical, so a copy shares its original's day and a batch only reads the
  day partitions it touches; no unbounded state store is held in memory.
* A batch writes its new rows into its own ``batch=<id>`` partitions, which a
  replay of the same batch overwrites; ids taken by the batch itself are not
  counted as seen. A replay therefore takes exactly the same rows.
* Running counts are versioned snapshots ``v=<batch id>``: a batch adds its
  counts to the newest snapshot older than itself, so a replay rewrites the
  same version and a restart neither loses nor double counts rows. Spark's
  checkpoint records which batches committed.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.timecols import local_date
from clickscope.operators import history
from clickscope.sources.logs import IMPRESSION_COLUMNS, IMPRESSION_SCHEMA


def read_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                name_filter: str | None = None) -> DataFrame:
    """The labelled log read as a file stream with the declared schema.

    ``source`` is the landing folder; ``name_filter`` (a glob such as
    ``impressions*.parquet``) picks the log's files when the folder holds others.
    """
    reader = spark.readStream.schema(IMPRESSION_SCHEMA)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def take_new(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int,
             columns: Sequence[str]) -> DataFrame:
    """Record and return the batch's rows whose id was not taken by an earlier batch."""
    rows = batch.withColumn("day", local_date("time")).dropDuplicates(["instance_id"])
    if _exists(spark, seen_path):
        days = [r[0] for r in rows.select("day").distinct().collect()]
        seen = (spark.read.parquet(seen_path)
                .where(F.col("day").isin(days) & (F.col("batch") != batch_id))
                .select("day", "instance_id"))
        rows = rows.join(seen, ["day", "instance_id"], "left_anti")
    (rows.select(*columns, "day", F.lit(batch_id).alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(seen_path))
    return spark.read.parquet(seen_path).where(F.col("batch") == batch_id)


def snapshot_before(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame | None:
    """The newest committed snapshot below ``root`` older than ``batch_id`` (or the newest)."""
    if not _exists(spark, root):
        return None
    fs, hroot, jvm = _fs(spark, root)
    versions = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            version = int(name[2:])
            if batch_id is None or version < batch_id:
                versions.append(version)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, f"v={max(versions)}"))


def add_to_snapshot(spark: SparkSession, root: str, batch_id: int, delta: DataFrame,
                    keys: Sequence[str], measures: Sequence[str], **derived: Column) -> None:
    """Write version ``batch_id`` = previous version + ``delta`` (summed per key), with columns derived from the sums."""
    previous = snapshot_before(spark, root, batch_id)
    merged = delta if previous is None else previous.select(*keys, *measures).unionByName(delta)
    totals = merged.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    totals.withColumns(derived).write.mode("overwrite").parquet(os.path.join(root, f"v={batch_id}"))


def _run(query_df: DataFrame, handler, checkpoint: str) -> None:
    query = (query_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def dedupe_stream(spark: SparkSession, source: str, out_dir: str,
                  files_per_batch: int | None = None, name_filter: str | None = None) -> DataFrame:
    """Keep each arriving impression once in ``out_dir/table``; return the table."""
    table = os.path.join(out_dir, "table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        take_new(spark, batch, table, batch_id, IMPRESSION_COLUMNS)

    _run(read_stream(spark, source, files_per_batch, name_filter), handle, os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(table).select(*IMPRESSION_COLUMNS)


def ctr_by_ad_stream(spark: SparkSession, source: str, out_dir: str,
                     files_per_batch: int | None = None, name_filter: str | None = None) -> DataFrame:
    """Daily impressions, clicks and click rate per ad, kept current batch by batch."""
    seen = os.path.join(out_dir, "seen")
    counts = os.path.join(out_dir, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = take_new(spark, batch, seen, batch_id, ["instance_id", "adid", "click"])
        delta = fresh.groupBy("adid", "day").agg(F.count(F.lit(1)).alias("impressions"),
                                                 F.sum("click").alias("clicks"))
        add_to_snapshot(spark, counts, batch_id, delta, ["adid", "day"], ["impressions", "clicks"],
                        ctr=F.bround(F.col("clicks") / F.col("impressions"), 5))

    _run(read_stream(spark, source, files_per_batch, name_filter), handle, os.path.join(out_dir, "_checkpoint"))
    return snapshot_before(spark, counts).select(
        "adid", F.col("day").cast("date"), "impressions", "clicks", "ctr")


def historical_rate_stream(spark: SparkSession, source: str, out_dir: str,
                           files_per_batch: int | None = None, name_filter: str | None = None,
                           key: str = "advert_id") -> DataFrame:
    """Historical click rate per value of ``key`` and period 27..34, kept current batch by batch."""
    seen = os.path.join(out_dir, "seen")
    counts = os.path.join(out_dir, "counts")
    rates = os.path.join(out_dir, "rates")
    key_type = IMPRESSION_SCHEMA[key].dataType

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = take_new(spark, batch, seen, batch_id, ["instance_id", key, "click", "time"])
        delta = (history.with_period(fresh).where(F.col(key).isNotNull())
                 .groupBy(key, "period").agg(F.count(F.lit(1)).alias("rows"), F.sum("click").alias("clicks")))
        add_to_snapshot(spark, counts, batch_id, delta, [key, "period"], ["rows", "clicks"])
        stored = spark.read.parquet(os.path.join(counts, f"v={batch_id}")).select(
            F.lit(key).alias("key_column"), F.col(key).cast("string").alias("value"), "period", "rows", "clicks")
        table = history.rate_table(stored).select(F.col("value").cast(key_type).alias(key), "period", "rows", "clicks", "rate")
        table.write.mode("overwrite").parquet(os.path.join(rates, f"v={batch_id}"))

    _run(read_stream(spark, source, files_per_batch, name_filter), handle, os.path.join(out_dir, "_checkpoint"))
    return snapshot_before(spark, rates)
