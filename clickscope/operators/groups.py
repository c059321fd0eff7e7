"""Per-group reports: click rates, group sizes and their distribution, modes,
distinct counts, column dependencies.

Group keys are hot (one ad carries a tenth of all rows), so every report is a
plain ``groupBy`` whose partial aggregate combines a hot key on the map side
before the shuffle; no report gathers a group's rows in one task.
Null keys are left out of every grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.timecols import local_date
from clickscope.operators.reshape import non_null_count, unpivot


def _label_counts(label: str = "click"):
    return [
        F.count(F.lit(1)).alias("n"),
        non_null_count(F.col(label) == 1).alias("clicks"),
        non_null_count(F.col(label) == 0).alias("non_clicks"),
    ]


def group_rate(df: DataFrame, key: str, label: str = "click") -> DataFrame:
    """Rows, clicks, non-clicks and click rate per non-null value of ``key``."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(*_label_counts(label))
            .withColumn("ctr", F.col("clicks") / F.col("n")))


def pair_rate(df: DataFrame, a: str, b: str, label: str = "click") -> DataFrame:
    """Rows, clicks and click rate per occurring pair of non-null ``a`` and ``b``."""
    return (df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b)
            .agg(F.count(F.lit(1)).alias("n"), non_null_count(F.col(label) == 1).alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("n")))


def daily_rate(df: DataFrame, key: str = "adid", time_col: str = "time",
               label: str = "click", offset_hours: int = 8) -> DataFrame:
    """Rows, clicks and click rate per key and local calendar day."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key, local_date(time_col, offset_hours).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), non_null_count(F.col(label) == 1).alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("n")))


def group_sizes(df: DataFrame, key: str) -> DataFrame:
    """``key, size``: rows per non-null value of ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("size"))


def size_frequency(df: DataFrame, key: str) -> DataFrame:
    """How many groups have each size (the frequency of frequencies)."""
    return group_sizes(df, key).groupBy("size").agg(F.count(F.lit(1)).alias("n_groups"))


def describe(values: DataFrame, value_col: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of a column.

    Quartiles interpolate linearly between sorted values at position q (n - 1);
    the deviation is null for fewer than two values.
    """
    q = F.percentile(F.col(value_col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (values.agg(F.count(value_col).alias("n"), F.avg(value_col).alias("mean"),
                       F.stddev_samp(value_col).alias("sd"), F.min(value_col).alias("min"),
                       q.alias("q"), F.max(value_col).alias("max"))
            .select("n", "mean", "sd", "min", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max"))


def size_summary(df: DataFrame, key: str) -> DataFrame:
    """``describe`` of the group sizes of ``key``, with ``groups`` for the count.

    The exact percentile keeps one counter per distinct size, and there are at
    most sqrt(2 x rows) distinct sizes, so its buffer stays small.
    """
    return describe(group_sizes(df, key), "size").withColumnRenamed("n", "groups")


def histogram(values: DataFrame, value_col: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of a numeric column, every bin listed.

    Bin i spans [lo + (i-1) w, lo + i w) with w = (hi - lo) / bins; the last bin
    also holds hi; when lo = hi all values fall in bin 1. The range is one
    small aggregate read back as two numbers.
    """
    spark = values.sparkSession
    stats = values.agg(F.min(value_col).cast("double").alias("lo"),
                       F.max(value_col).cast("double").alias("hi")).first()
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if stats is None or stats["lo"] is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lo"),
                            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("n"))
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / bins
    x = F.col(value_col).cast("double")
    if width == 0:
        bin_of = F.lit(1)
    else:
        # Multiplied first, so that a whole number on an edge stays exact.
        bin_of = F.least(F.floor((x - F.lit(lo)) * bins / F.lit(hi - lo)) + 1, F.lit(bins)).cast("int")
    counts = (values.where(F.col(value_col).isNotNull()).groupBy(bin_of.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (edges.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def box_summary(values: DataFrame, value_col: str) -> DataFrame:
    """Quartiles, inter-quartile range, whiskers (1.5 IQR rule) and outlier count."""
    q = values.agg(F.percentile(F.col(value_col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
                   .alias("q")).first()["q"]
    if q is None:
        q25 = q50 = q75 = None
        low = high = None
    else:
        q25, q50, q75 = (float(v) for v in q)
        iqr = q75 - q25
        low, high = q25 - 1.5 * iqr, q75 + 1.5 * iqr
    x = F.col(value_col)
    inside = (x >= F.lit(low)) & (x <= F.lit(high)) if low is not None else F.lit(False)
    return values.agg(
        F.lit(q25).cast("double").alias("q25"), F.lit(q50).cast("double").alias("q50"),
        F.lit(q75).cast("double").alias("q75"),
        (F.lit(q75).cast("double") - F.lit(q25).cast("double")).alias("iqr"),
        F.min(F.when(inside, x)).cast("bigint").alias("whisker_lo"),
        F.max(F.when(inside, x)).cast("bigint").alias("whisker_hi"),
        non_null_count(x.isNotNull() & ~inside).alias("n_outliers"))


def mode_frequency(df: DataFrame, key: str, column: str) -> DataFrame:
    """Per key value: rows, distinct non-null values of ``column`` and the mode's row count."""
    pairs = (df.where(F.col(key).isNotNull()).groupBy(key, column)
             .agg(F.count(F.lit(1)).alias("cnt")))
    return pairs.groupBy(key).agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.count(column).cast("bigint").alias("n_distinct"),
        F.coalesce(F.max(F.when(F.col(column).isNotNull(), F.col("cnt"))), F.lit(0))
        .cast("bigint").alias("mode_n"))


def nunique_long(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key, column, n_distinct``: distinct non-null values of each column per key value."""
    long = unpivot(df.where(F.col(key).isNotNull()), columns, keep=[key])
    return (long.distinct()
            .groupBy(key, "column").agg(F.count("value").cast("bigint").alias("n_distinct")))


def dependencies(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each key and column: the largest number of distinct non-null values in
    one group of the key, and whether the key determines the column (at most one).

    All key/column combinations share one scan: each row is unpivoted to (key,
    key value, column, value), deduplicated map-side, then counted. Columns go by
    their place, and digests stand for long texts, so that little is shuffled.
    """
    def short(c: str):
        text = F.col(c).cast("string")
        return F.when(F.length(text) > 16, F.unhex(F.md5(text))).otherwise(text.cast("binary")).alias(c)

    texts = df.select(*map(short, dict.fromkeys([*keys, *columns])))
    keyed = texts.select("*", F.posexplode(F.array(*keys)).alias("_key", "_of")).where(F.col("_of").isNotNull())
    long = keyed.select("_key", "_of", F.posexplode(F.array(*columns)).alias("_column", "_value"))
    most = (long.distinct().groupBy("_key", "_of", "_column").agg(F.count("_value").alias("n"))
            .groupBy("_key", "_column").agg(F.max("n").cast("bigint").alias("max_distinct")))
    names = [F.get(F.array(*map(F.lit, known)), F.col(place)).alias(name)
             for known, place, name in ((keys, "_key", "key_column"), (columns, "_column", "column"))]
    return (most.select(*names, "max_distinct").where(F.col("key_column") != F.col("column"))
            .withColumn("determined", F.col("max_distinct") <= 1))


def dependency_violations(df: DataFrame, key: str, column: str) -> DataFrame:
    """Key values mapping to two or more values of ``column``, with each pair's rows."""
    pairs = (df.where(F.col(key).isNotNull() & F.col(column).isNotNull())
             .groupBy(key, column).agg(F.count(F.lit(1)).alias("n")))
    broken = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2).select(key)
    return pairs.join(broken, key, "left_semi")


def column_drilldown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, non-null rows, distinct non-null values and the mode's rows."""
    counts = unpivot(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    has = F.col("value").isNotNull()
    return counts.groupBy("column").agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.sum(F.when(has, F.col("cnt")).otherwise(0)).cast("bigint").alias("non_null"),
        F.count("value").cast("bigint").alias("n_distinct"),
        F.coalesce(F.max(F.when(has, F.col("cnt"))), F.lit(0)).cast("bigint").alias("mode_n"))


def size_rate_corr(df: DataFrame, keys: Sequence[str], label: str = "click") -> DataFrame:
    """Pearson correlation of group size and group click rate, for several keys.

    One scan with grouping sets computes every key's groups; the correlation is
    null with fewer than two groups or a constant series.
    """
    sets = [[k] for k in keys]
    groups = df.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"),
        non_null_count(F.col(label) == 1).alias("clicks"))
    # grouping_id has a 1 bit for every key rolled up; each set keeps one key.
    width = len(keys)
    gid_to_key = F.create_map(*[x for i, k in enumerate(keys)
                                for x in (F.lit(((1 << width) - 1) ^ (1 << (width - 1 - i))), F.lit(k))])
    own_key = F.coalesce(*[F.when(gid_to_key[F.col("gid")] == k, F.col(k).isNotNull()) for k in keys])
    groups = (groups.where(own_key)
              .select(gid_to_key[F.col("gid")].alias("key_column"), "n",
                      (F.col("clicks") / F.col("n")).alias("ctr")))
    r = F.corr("n", "ctr")
    flat = (F.stddev_pop("n") == 0) | (F.stddev_pop("ctr") == 0) | (F.count(F.lit(1)) < 2)
    return groups.groupBy("key_column").agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.when(flat, F.lit(None).cast("double")).otherwise(r).alias("r"))
