"""How many different users a campaign reached over any span of days, kept up to date day by day.

A user counts once in a span, so it is enough to know for each day how many of
its users were last there on which earlier day: those count who were not there
since the span began. These numbers add up over days, and a new day needs only
the last day of every user and not the earlier logs.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_day(rows: DataFrame, day: datetime.date, path: str, first: bool = False) -> None:
    """Store one day's ``rows`` (campaign_id, user) below ``path``; ``first`` begins a new store.

    Days are added in order. One that is stored already is refused.
    """
    spark = rows.sparkSession
    # 256 bits stand for a user, whose text can be long.
    today = rows.groupBy("campaign_id", F.unhex(F.sha2("user", 256)).alias("user")).agg(F.count(F.lit(1)).alias("n"))
    last = F.lit(None).cast("date").alias("last")
    both = today.select("campaign_id", "user", "n", last)
    if not first:
        seen = spark.read.parquet(os.path.join(path, "seen"))
        both = both.union(seen.select("campaign_id", "user", F.lit(0), F.col("day").cast("date")))
    met = both.groupBy("campaign_id", "user").agg(F.sum("n").alias("n"), F.max("last").alias("last")).where("n > 0")
    returns = met.groupBy("campaign_id", "last").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("impressions"))
    returns.write.parquet(os.path.join(path, "returns", f"day={day}"))
    today.select("campaign_id", "user").write.parquet(os.path.join(path, "seen", f"day={day}"))


def reach(spark: SparkSession, path: str) -> DataFrame:
    """``campaign_id, first_day, last_day, impressions, users`` of every campaign and span of stored days in which it has rows."""
    returns = spark.read.parquet(os.path.join(path, "returns")).withColumn("day", F.col("day").cast("date"))
    days = F.array(*(F.lit(r["day"]) for r in returns.select("day").distinct().orderBy("day").collect()))
    begun = returns.withColumn("first_day", F.explode(F.filter(days, lambda d: d <= F.col("day"))))
    fresh = F.when(F.col("last").isNull() | (F.col("last") < F.col("first_day")), F.col("users")).otherwise(0)
    by_day = begun.groupBy("campaign_id", "first_day", "day").agg(F.sum("impressions").alias("impressions"), F.sum(fresh).alias("users"))
    ended = by_day.withColumn("last_day", F.explode(F.filter(days, lambda d: d >= F.col("day"))))
    return ended.groupBy("campaign_id", "first_day", "last_day").agg(F.sum("impressions").alias("impressions"), F.sum("users").alias("users"))


def summarise_users(rows: DataFrame, entries: int = 15) -> DataFrame:
    """``day, users``: one theta sketch of each day's users, of at most 2**``entries`` hashes.

    Sketches of up to so many users are exact; beyond, the standard error is
    about 0.6 % with the default size. Days can be summarised one by one.
    """
    return rows.groupBy("day").agg(F.theta_sketch_agg("user", F.lit(entries)).alias("users"))


def returning(summaries: DataFrame) -> DataFrame:
    """``day, later_day, users_day, users_later, users_both`` of every two days, estimated from their summaries alone."""
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    later = summaries.select(F.col("day").alias("later_day"), F.col("users").alias("later_users"))
    # One row for each day on either side.
    return summaries.join(later, F.col("day") < F.col("later_day")).select(
        "day", "later_day", size("users").alias("users_day"), size("later_users").alias("users_later"),
        size(F.theta_intersection("users", "later_users")).alias("users_both"))
