"""Jobs on who saw the campaigns and on how ad columns depend on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.timecols import local_date
from clickscope.operators import determinants, encoding, reach, users
from clickscope.plans.rows import both_logs
from clickscope.session import scratch_path, store

AD_COLUMNS = ["adid", "advert_id", "orderid", "advert_industry_inner", "advert_name", "campaign_id", "creative_id", "creative_type",
              "creative_tp_dnf", "creative_is_jump", "creative_is_download", "creative_is_js", "creative_is_voicead", "creative_width",
              "creative_height", "creative_has_deeplink"]


def minimal_dependencies(spark: SparkSession, data_dir: str, columns=tuple(AD_COLUMNS)) -> DataFrame:
    """The smallest sets of ad columns that together determine another one, to drop redundant features and crosses."""
    return determinants.minimal_determinants(both_logs(spark, data_dir, list(columns)), columns)


def campaign_reach(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Different users of each campaign over every span of days, from a store to which the logs are added day by day."""
    path = store_dir or scratch_path(spark, "campaign-reach")
    rows = encoding.user_key(both_logs(spark, data_dir, ["campaign_id", "time", "model", "make", "city", "province", "user_tags"]), out="user")
    # Each day is then read alone, as if it had just arrived.
    rows = store(rows.select("campaign_id", "user", local_date("time").alias("day")), "campaign-users")
    for k, day in enumerate(r["day"] for r in rows.select("day").distinct().orderBy("day").collect()):
        reach.add_day(rows.where(F.col("day") == day), day, path, first=k == 0)
    return reach.reach(spark, path)


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of one day come back on another, from one stored summary of bounded size for each day."""
    rows = both_logs(spark, data_dir, ["time", "model", "make", "city", "province", "user_tags"])
    seen = encoding.user_key(rows, out="user").select("user", local_date("time").alias("day"))
    return reach.returning(store(reach.summarise_users(seen), "daily-users"))


def user_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Every user's visits over both logs: how long they stay, how many ads they see and when they click."""
    rows = both_logs(spark, data_dir, ["click", "adid", "time", "model", "make", "city", "province", "user_tags"])
    return users.sessions(encoding.user_key(rows, out="user_key"), gap)
