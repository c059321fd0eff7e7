"""Report jobs over the impression logs of a data folder.

Each job takes a session and the folder holding ``impressions``,
``impressions_test`` (and ``score_runs``) and returns a lazy DataFrame.
Labelled repeats are removed by ``instance_id`` after projecting only the
columns the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.device import brand
from clickscope.functions.timecols import hour_segment, local_hour
from clickscope.operators import contingency, groups, profile
from clickscope.operators.cleaning import clean_version
from clickscope.operators.logs import dedupe_labelled, stack_logs
from clickscope.plans.common import impressions, impressions_test
from clickscope.sources.logs import SHARED_COLUMNS


def ctr_by_group(spark: SparkSession, data_dir: str, key: str = "adid") -> DataFrame:
    """Rows, clicks, non-clicks and click rate per value of ``key`` in the labelled log."""
    imp = dedupe_labelled(impressions(spark, data_dir), [key, "click"])
    return groups.group_rate(imp, key).select(key, "n", "clicks", "non_clicks", "ctr")


def ctr_by_pair(spark: SparkSession, data_dir: str, a: str = "app_id", b: str = "adid") -> DataFrame:
    """Click rate per occurring pair of two key columns in the labelled log."""
    imp = dedupe_labelled(impressions(spark, data_dir), [a, b, "click"])
    return groups.pair_rate(imp, a, b).select(a, b, "n", "clicks", "ctr")


def daily_ctr_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate per ad and local calendar day."""
    imp = dedupe_labelled(impressions(spark, data_dir), ["adid", "time", "click"])
    return groups.daily_rate(imp, "adid").select("adid", "day", "n", "clicks", "ctr")


def size_frequency(spark: SparkSession, data_dir: str, key: str = "adid") -> DataFrame:
    """Number of groups of ``key`` having each group size."""
    imp = dedupe_labelled(impressions(spark, data_dir), [key])
    return groups.size_frequency(imp, key).select(F.col("size").cast("bigint"), "n_groups")


def size_summary(spark: SparkSession, data_dir: str, key: str = "adid") -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of rows per group of ``key``."""
    imp = dedupe_labelled(impressions(spark, data_dir), [key])
    return groups.size_summary(imp, key)


def histogram(spark: SparkSession, data_dir: str, key: str = "adid", bins: int = 40) -> DataFrame:
    """Equal-width histogram of rows per group of ``key``."""
    imp = dedupe_labelled(impressions(spark, data_dir), [key])
    return groups.histogram(groups.group_sizes(imp, key), "size", bins)


def box_summary(spark: SparkSession, data_dir: str, key: str = "adid") -> DataFrame:
    """Box-plot figures of rows per group of ``key``."""
    imp = dedupe_labelled(impressions(spark, data_dir), [key])
    return groups.box_summary(groups.group_sizes(imp, key), "size")


def mode_frequency(spark: SparkSession, data_dir: str, key: str = "adid",
                   column: str = "user_tags") -> DataFrame:
    """Per key value: rows, distinct values of ``column`` and the most common value's rows."""
    imp = dedupe_labelled(impressions(spark, data_dir), [key, column])
    return groups.mode_frequency(imp, key, column).select(key, "rows", "n_distinct", "mode_n")


def entity_drilldown(spark: SparkSession, data_dir: str, adid: int | None = None) -> DataFrame:
    """Profile of every column within the rows of one ad (default: the smallest adid)."""
    raw = impressions(spark, data_dir)
    if adid is None:
        adid = raw.agg(F.min("adid")).first()[0]
    rows = dedupe_labelled(raw.where(F.col("adid") == F.lit(adid)))
    columns = [c for c in rows.columns if c != "adid"]
    return groups.column_drilldown(rows, columns).select("column", "rows", "non_null",
                                                         "n_distinct", "mode_n")


def group_nunique_all(spark: SparkSession, data_dir: str, key: str = "advert_id") -> DataFrame:
    """Distinct values of every other column per value of ``key``, over both logs."""
    both = stack_logs(impressions(spark, data_dir), impressions_test(spark, data_dir), SHARED_COLUMNS)
    columns = [c for c in SHARED_COLUMNS if c != key]
    return groups.nunique_long(both, key, columns).select(key, "column", "n_distinct")


DEPENDENCY_KEYS = ["adid", "advert_id", "orderid", "campaign_id", "creative_id", "app_id",
                   "inner_slot_id", "city"]


def dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns each id column determines (at most one value in each of its groups)."""
    columns = [c for c in SHARED_COLUMNS if c not in ("instance_id", "time")]
    both = stack_logs(impressions(spark, data_dir), impressions_test(spark, data_dir), columns)
    return groups.dependencies(both, DEPENDENCY_KEYS, columns).select(
        "key_column", "column", "max_distinct", "determined")


def dependency_violations(spark: SparkSession, data_dir: str, key: str = "advert_name",
                          column: str = "advert_id") -> DataFrame:
    """Key values with two or more values of ``column``, with each pair's rows."""
    both = stack_logs(impressions(spark, data_dir), impressions_test(spark, data_dir), [key, column])
    return groups.dependency_violations(both, key, column).select(key, column, "n")


SIZE_RATE_KEYS = ["adid", "advert_id", "campaign_id", "app_id", "inner_slot_id", "city"]


def size_rate_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between group size and group click rate for several keys."""
    imp = dedupe_labelled(impressions(spark, data_dir), [*SIZE_RATE_KEYS, "click"])
    return groups.size_rate_corr(imp, SIZE_RATE_KEYS)


CHI2_COLUMNS = ["adid", "advert_id", "creative_type", "advert_industry_inner", "app_cate_id",
                "app_id", "inner_slot_id", "city", "province", "carrier", "nnt", "devtype",
                "os", "osv", "make", "model"]


def chi2_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each categorical column against the click label."""
    imp = dedupe_labelled(impressions(spark, data_dir), [*CHI2_COLUMNS, "click"])
    return contingency.chi2_contingency(imp, CHI2_COLUMNS).select(
        "column", "n_values", "statistic", "dof", "p_value")


def hourly_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-clicks and clicks per local hour of day in the labelled log."""
    imp = dedupe_labelled(impressions(spark, data_dir), ["time", "click"])
    return contingency.label_pivot(imp.withColumn("hour", local_hour("time")), "hour")


def hour_segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-clicks and clicks per part of the day; unlabelled rows carry no click."""
    both = stack_logs(impressions(spark, data_dir), impressions_test(spark, data_dir),
                      ["time", "click"])
    with_seg = both.withColumn("hour_seg", hour_segment(local_hour("time")))
    return contingency.label_pivot(with_seg, "hour_seg")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, fill rate and distinct counts of every column of both logs."""
    imp = dedupe_labelled(impressions(spark, data_dir))
    test = impressions_test(spark, data_dir)
    return profile.column_profile(imp, "impressions").unionByName(
        profile.column_profile(test, "impressions_test"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, non-clicks, click share and their ratio in the labelled log."""
    return profile.class_balance(dedupe_labelled(impressions(spark, data_dir), ["click"]))


OPTIONAL_COLUMNS = ["user_tags", "make", "model", "osv", "app_cate_id", "f_channel", "app_id"]


def null_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts of rows with a missing versus present optional column."""
    imp = dedupe_labelled(impressions(spark, data_dir), [*OPTIONAL_COLUMNS, "click"])
    return profile.null_by_label(imp, OPTIONAL_COLUMNS).select("column", "is_null", "click", "n")


TEXT_COLUMNS = ["advert_industry_inner", "advert_name", "inner_slot_id", "f_channel", "city",
                "province", "os_name", "osv", "make", "model"]


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and click rate of every value of the main text columns over both logs."""
    both = stack_logs(impressions(spark, data_dir), impressions_test(spark, data_dir),
                      [*TEXT_COLUMNS, "click"])
    return profile.value_frequencies(both, TEXT_COLUMNS).select(
        "column", "value", "n", "n_labelled", "clicks", "ctr")


def id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression ids present in both logs, with the labelled rows of each."""
    return profile.id_overlap(impressions(spark, data_dir), impressions_test(spark, data_dir))


LOG_SPANS = {"impressions": ("2026-07-27", "2026-08-02"),
             "impressions_test": ("2026-08-03", "2026-08-03")}


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per log and local day, flagging days outside the log's span."""
    tables = {"impressions": impressions(spark, data_dir),
              "impressions_test": impressions_test(spark, data_dir)}
    return profile.daily_row_counts(tables, LOG_SPANS)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions delivered more than once, with copies and whether they agree."""
    return profile.duplicate_deliveries(impressions(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str, column: str = "city") -> DataFrame:
    """Distinct values of one column over both logs, null kept as one value."""
    return profile.distinct_values(
        [impressions(spark, data_dir), impressions_test(spark, data_dir)], column)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every column over both logs."""
    both = stack_logs(impressions(spark, data_dir), impressions_test(spark, data_dir),
                      SHARED_COLUMNS, dedupe=False)
    return profile.approx_distinct_counts(both, SHARED_COLUMNS)


QUANTILE_KEYS = ["adid", "app_id", "inner_slot_id", "city", "model", "user_tags"]


def approx_group_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of rows per group for several keys."""
    both = stack_logs(impressions(spark, data_dir), impressions_test(spark, data_dir), QUANTILE_KEYS)
    return profile.approx_size_quantiles(both, QUANTILE_KEYS)


UNSEEN_COLUMNS = ["adid", "advert_id", "orderid", "campaign_id", "creative_id", "app_id",
                  "inner_slot_id", "city", "province", "osv", "make", "model", "user_tags"]


def unseen_in_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled rows and values per column never seen in the labelled log."""
    return profile.unseen_in_labelled(impressions(spark, data_dir).select(*UNSEEN_COLUMNS),
                                      impressions_test(spark, data_dir).select(*UNSEEN_COLUMNS),
                                      UNSEEN_COLUMNS)


def ctr_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate per cleaned brand in the labelled log (missing make as null)."""
    imp = dedupe_labelled(impressions(spark, data_dir), ["make", "click"])
    branded = imp.select(brand("make").alias("brand"), "click")
    return (branded.groupBy("brand").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum(F.when(F.col("click") == 1, 1).otherwise(0))
                                         .cast("bigint").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("n")))


def ctr_by_hour_and_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate per ad and local hour of day, for delivery-time reports."""
    imp = dedupe_labelled(impressions(spark, data_dir), ["adid", "time", "click"])
    hourly = imp.select("adid", local_hour("time").alias("hour"), "click")
    return groups.pair_rate(hourly, "adid", "hour").select("adid", "hour", "n", "clicks", "ctr")


def ctr_by_os_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate per cleaned OS version in the labelled log.

    The version rule suppresses values held by at most two rows of both logs,
    so the rare-value counts come from the stacked logs; only the labelled
    rows are then grouped.
    """
    both = stack_logs(impressions(spark, data_dir), impressions_test(spark, data_dir), ["osv", "click"])
    cleaned = clean_version(both, "osv", "osv_clean").where(F.col("is_train"))
    rates = cleaned.groupBy(F.col("osv_clean").alias("osv")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("click") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"))
    return rates.withColumn("ctr", F.col("clicks") / F.col("n"))
