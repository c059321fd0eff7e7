"""Ingestion: invalid rows go to quarantine with a reason; reruns give the same table."""

import os
import tempfile

from pyspark.sql import functions as F

from clickscope.plans import ingest


def test_quarantine_and_rerun(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="ingest-test-")
    imp = spark.read.parquet(f"{sf0001}/impressions.parquet")
    test = spark.read.parquet(f"{sf0001}/impressions_test.parquet")
    # Three rows broken on purpose for this test: a missing ad, a zero time, a label of 2.
    broken = (imp.limit(3).withColumn("_i", F.monotonically_increasing_id())
              .withColumn("instance_id", F.col("instance_id") + 7)
              .withColumn("adid", F.when(F.col("_i") == F.lit(0), None).otherwise(F.col("adid")))
              .withColumn("time", F.when(F.col("_i") == F.lit(1), F.lit(0)).otherwise(F.col("time")))
              .withColumn("click", F.when(F.col("_i") == F.lit(2), F.lit(2)).otherwise(F.col("click")))
              .drop("_i"))
    imp.unionByName(broken).write.parquet(os.path.join(folder, "impressions.parquet"))
    test.write.parquet(os.path.join(folder, "impressions_test.parquet"))
    out = os.path.join(folder, "out")
    first = ingest.ingest_logs(spark, folder, out)
    assert first.where(~F.col("is_train") & F.col("click").isNotNull()).count() == 0
    first_rows = sorted(first.collect())
    n_first = len(first_rows)
    labelled_ids = imp.select("instance_id").distinct().count()
    assert n_first == labelled_ids + test.count()
    reasons = sorted(r[0] for r in spark.read.parquet(os.path.join(out, "quarantine")).select("reason").collect())
    assert reasons == ["click not 0 or 1", "missing adid", "time not positive"]
    again = ingest.ingest_logs(spark, folder, out)
    assert sorted(again.collect()) == first_rows


def test_unreadable_values_of_a_text_log_are_reported(spark, sf0001):
    """Made-up values in number columns; tabs, quotes and line breaks in a text column."""
    values = [" 7 ", "+5", "007", "NA", " nan", "NULL", "null", "1.0", "2147483648", "-2147483648", "٣", "x\ty", 'say "7"', "", None, "7\n", "- 1"]
    faults = {"null", "1.0", "2147483648", "٣", "x\ty", 'say "7"', "7\n", "- 1"}
    base = spark.read.parquet(f"{sf0001}/impressions.parquet").limit(1)
    rows = spark.createDataFrame(list(enumerate(values)), "n bigint, given string").crossJoin(base.drop("instance_id"))
    columns = {"instance_id": F.col("n"), "carrier": F.col("given"), "make": F.concat(F.lit('a\t"b"\n '), F.col("n").cast("string"))}
    folder = tempfile.mkdtemp(prefix="text-log-test-")
    (rows.select(*(columns.get(c, F.col(c) if c != "instance_id" else None).cast("string").alias(c) for c in ingest.IMPRESSION_COLUMNS))
     .write.option("sep", "\t").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/log"))
    found = ingest.load_text_log(spark, f"{folder}/log", f"{folder}/out").collect()
    assert {tuple(r) for r in found} == {(k, "carrier", v) for k, v in enumerate(values) if v in faults} and len(found) == len(faults)
    typed = {r["instance_id"]: r for r in spark.read.parquet(f"{folder}/out/impressions").collect()}
    assert {k: r["carrier"] for k, r in typed.items()} == {0: 7, 1: 5, 2: 7, 3: None, 4: None, 5: None, 9: -2147483648, 13: None, 14: None}
    assert typed[0]["make"] == 'a\t"b"\n 0'
    kept = {r["instance_id"]: r["carrier"] for r in spark.read.parquet(f"{folder}/out/quarantine").collect()}
    assert kept == {str(k): v for k, v in enumerate(values) if v in faults}
