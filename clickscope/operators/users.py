"""What a user did before each impression, however many impressions one user has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.session import store


def totals_before(df: DataFrame, group: Sequence[str], order: str, sums: dict[str, Column]) -> DataFrame:
    """``group..., order, sums..., last``: sums over the group's rows with a smaller ``order``, and the largest such.

    A running total over a whole group would sort a frequent user in one task.
    Here the steps are cut into ranges; each range is summed on its own and
    starts from the totals of the ranges before it.
    """
    steps = df.groupBy(*group, order).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, since the bounds of the ranges come from a sample.
    steps = store(steps.repartitionByRange(parts, *group, order).withColumn("_range", F.spark_partition_id()), "steps")
    ranges = steps.groupBy(*group, "_range").agg(*[F.sum(n).alias(n) for n in sums], F.max(order).alias("last"))

    def before(partition: Sequence[str], by: str):
        return Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    earlier = before(group, "_range")
    starts = ranges.select(*group, "_range", *[F.sum(n).over(earlier).alias(f"_{n}") for n in sums],
                           F.max("last").over(earlier).alias("_last")).where(F.col("_last").isNotNull())
    inside = before([*group, "_range"], order)
    within = steps.select(*group, order, "_range", *[F.sum(n).over(inside).alias(n) for n in sums],
                          F.max(order).over(inside).alias("last"))
    zero = F.lit(0).cast("bigint")
    return within.join(starts, [*group, "_range"], "left").select(
        *group, order, *[(F.coalesce(n, zero) + F.coalesce(f"_{n}", zero)).alias(n) for n in sums],
        F.coalesce("last", "_last").alias("last"))


def history(rows: DataFrame, user: str = "user_id") -> DataFrame:
    """Add each row's earlier impressions, clicks and views of the same ad by its user,
    and the seconds since the user's last one.

    Rows of the same second don't count for each other. Without earlier rows
    the counts are 0 and the seconds null.
    """
    one = F.lit(1)
    by_user = totals_before(rows, [user], "time", {
        "prior_impressions": one, "prior_clicks": F.when(F.col("click") == 1, 1).otherwise(0)})
    by_ad = totals_before(rows, [user, "adid"], "time", {"prior_same_ad": one}).drop("last")
    return (rows.join(by_user, [user, "time"], "left").join(by_ad, [user, "adid", "time"], "left")
            .fillna(0, ["prior_impressions", "prior_clicks", "prior_same_ad"])
            .withColumn("seconds_since_last", F.col("time") - F.col("last")).drop("last"))


def sessions(rows: DataFrame, gap: int = 1800, user: str = "user_key") -> DataFrame:
    """One row per visit: ``user``, its first and last second, rows, labelled rows, clicks and different ads.

    A user's visit goes on as long as at most ``gap`` seconds lie between one
    row and the next. Rows without a time are one visit without a start.

    Rows of one slot of ``gap`` seconds always belong together, so visits are
    found on slots: however often a user comes, one task sorts no more of them
    than the log's time span holds.
    """
    width = max(gap, 1)
    untimed = F.lit(-(1 << 63))
    slots = store(rows.groupBy(user, F.coalesce(F.floor(F.col("time") / width), untimed).alias("slot"), "adid").agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("impressions"),
        F.count_if("is_train").alias("labelled"), F.count_if(F.col("click") == 1).alias("clicks")), "visit-slots")
    spans = slots.groupBy(user, "slot").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    in_order = Window.partitionBy(user).orderBy("slot")
    begins = F.when(F.col("start") - F.lag("end").over(in_order) <= gap, None).otherwise(F.col("start"))
    begun = spans.select(user, "slot", begins.alias("begins")).select(
        user, "slot", F.last("begins", ignorenulls=True).over(in_order).alias("session_start"))
    # One row for each ad of a visit, then one for the visit: different ads are counted without gathering them.
    by_ad = slots.join(begun, [user, "slot"]).groupBy(user, "session_start", "adid").agg(
        F.max("end").alias("end"), *(F.sum(c).alias(c) for c in ("impressions", "labelled", "clicks")))
    return by_ad.groupBy(user, "session_start").agg(
        F.max("end").alias("session_end"), *(F.sum(c).alias(c) for c in ("impressions", "labelled", "clicks")), F.count("adid").alias("ads"))
