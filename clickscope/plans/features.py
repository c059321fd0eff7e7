"""Feature jobs over both logs: crosses, label codes, count encodings and
distinct-partner counts, one row per impression (labelled repeats once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators import encoding, users
from clickscope.plans.rows import KEY, both_logs
from clickscope.session import scratch_path, store


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42 crossed app-side x device/ad/place features of every impression."""
    cols = sorted({*encoding.CROSS_LEFT, *encoding.CROSS_RIGHT})
    df = both_logs(spark, data_dir, cols)
    names = [encoding.cross_name(a, b) for a in encoding.CROSS_LEFT for b in encoding.CROSS_RIGHT]
    return encoding.cross_features(df).select(*KEY, *names)


def cross_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each crossed feature and whether it gets a count feature."""
    cols = sorted({*encoding.CROSS_LEFT, *encoding.CROSS_RIGHT})
    return encoding.cross_cardinality(both_logs(spark, data_dir, cols))


def count_encode_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form counts of every crossed feature with more than five distinct values."""
    cols = sorted({*encoding.CROSS_LEFT, *encoding.CROSS_RIGHT})
    return encoding.count_encode_gated(both_logs(spark, data_dir, cols))


def filled_for_codes(df: DataFrame, columns) -> DataFrame:
    """Missing values filled before label encoding: strings '-1', numbers -1."""
    fills = {}
    for c in columns:
        dtype = df.schema[c].dataType
        fill = F.lit("-1") if isinstance(dtype, T.StringType) else F.lit(-1).cast(dtype)
        fills[c] = F.coalesce(F.col(c), fill)
    return df.withColumns(fills)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical value replaced by its 0-based rank among both logs' sorted values."""
    cols = encoding.LABEL_COLUMNS
    df = filled_for_codes(both_logs(spark, data_dir, cols), cols)
    dictionary = encoding.label_dictionary(df, cols)
    coded = encoding.apply_dictionary(df, dictionary, cols)
    return coded.select(*KEY, *[f"{c}_code" for c in cols])


def encoding_dictionary(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The value-to-code mapping of the label encoding, written as a Parquet table."""
    cols = encoding.LABEL_COLUMNS
    df = filled_for_codes(both_logs(spark, data_dir, cols), cols)
    path = out_path or scratch_path(spark, "encoding_dictionary")
    encoding.label_dictionary(df, cols).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


COUNT_COLUMNS = ["adid", "app_id", "inner_slot_id", "model", "user_tags", "city"]


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both logs sharing each impression's value, for several columns."""
    df = both_logs(spark, data_dir, COUNT_COLUMNS)
    out = encoding.count_encode(df, [[c] for c in COUNT_COLUMNS])
    return out.select(*KEY, *[f"count_{c}" for c in COUNT_COLUMNS])


COUNT_PAIRS = [("adid", "app_id"), ("adid", "inner_slot_id"), ("adid", "city"), ("advert_id", "model")]


def count_encode_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both logs sharing each impression's combination of two columns."""
    cols = sorted({c for p in COUNT_PAIRS for c in p})
    df = both_logs(spark, data_dir, cols)
    out = encoding.count_encode(df, COUNT_PAIRS)
    return out.select(*KEY, *[encoding.count_name(p) for p in COUNT_PAIRS])


TWO_WAY_PARTNERS = ["model", "make", "os", "city", "province", "user_tags", "app_id", "carrier",
                    "nnt", "devtype", "app_cate_id", "inner_slot_id"]
TWO_WAY_PAIRS = encoding.two_way_pairs(["adid", "advert_name", "app_id"], TWO_WAY_PARTNERS)


def nunique_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct partners in both directions for 35 key/feature pairs, in long form."""
    cols = sorted({c for p in TWO_WAY_PAIRS for c in p})
    return encoding.nunique_two_way(both_logs(spark, data_dir, cols), TWO_WAY_PAIRS)


def user_key_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user keys per ad and distinct ads per user key."""
    df = encoding.user_key(both_logs(spark, data_dir, ["adid", "model", "make", "city", "province",
                                                       "user_tags"]))
    df = df.select(*KEY, "adid", F.md5("user_id").alias("user_id"))
    out = encoding.attach_two_way(df, [("adid", "user_id")])
    return out.select(*KEY, "adid_user_id_nuq_num", "user_id_adid_nuq_num")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier impressions, clicks and views of the same ad by each impression's user, and the time since the last."""
    rows = both_logs(spark, data_dir, ["click", "adid", "time", "model", "make", "city", "province", "user_tags"])
    # The digest of a user's key stands for it: with all tags in it, the key is the longest part of a row.
    rows = store(encoding.user_key(rows).select(*KEY, "click", "adid", "time", F.unhex(F.md5("user_id")).alias("user_id")), "user-rows")
    return users.history(rows).select(*KEY, "prior_impressions", "prior_clicks", "prior_same_ad", "seconds_since_last")
