"""Streaming jobs: repeats dropped across batches, late rows kept, restarts exact."""

import os
import tempfile

from pyspark.sql import functions as F
from clickscope.streaming import incremental


def _land(spark, sf001, folder, parts, which):
    """Write the chosen slices of the labelled log as separate files in a landing folder."""
    imp = spark.read.parquet(f"{sf001}/impressions.parquet")
    sliced = imp.withColumn("_part", F.pmod(F.xxhash64("instance_id", "time", F.rand(7)), F.lit(parts)))
    for p in which:
        (sliced.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{p}")))
    return imp


def _files(folder):
    landing = os.path.join(folder, "landing")
    os.makedirs(landing, exist_ok=True)
    for sub in sorted(os.listdir(folder)):
        if sub.startswith("part"):
            for f in os.listdir(os.path.join(folder, sub)):
                if f.endswith(".parquet"):
                    target = os.path.join(landing, f"{sub}-{f}")
                    if not os.path.exists(target):
                        os.link(os.path.join(folder, sub, f), target)
    return landing


def test_dedupe_and_ctr_streams_survive_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    imp = _land(spark, sf001, work, 4, [0, 1])
    out = os.path.join(work, "out")
    ctr_out = os.path.join(work, "ctr")
    landing = _files(work)
    incremental.dedupe_stream(spark, landing, out, files_per_batch=1)
    incremental.ctr_by_ad_stream(spark, landing, ctr_out, files_per_batch=1)
    _land(spark, sf001, work, 4, [2, 3])
    landing = _files(work)
    table = incremental.dedupe_stream(spark, landing, out, files_per_batch=1)
    assert table.count() == imp.select("instance_id").distinct().count()
    assert table.subtract(imp).count() == 0
    ctr = incremental.ctr_by_ad_stream(spark, landing, ctr_out, files_per_batch=1)
    batch = (imp.dropDuplicates(["instance_id"]).groupBy("adid", incremental.local_date("time").alias("day"))
             .agg(F.count(F.lit(1)).alias("impressions"), F.sum("click").cast("bigint").alias("clicks")))
    got = ctr.select("adid", "day", "impressions", "clicks")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
