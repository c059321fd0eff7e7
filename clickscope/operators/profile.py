"""Whole-table profiles: column types and fill, value frequencies, label balance,
overlaps between the logs, daily volumes, repeated deliveries, distinct counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.timecols import local_date
from clickscope.operators.reshape import non_null_count, unpivot


def column_profile(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: type, rows, non-null count, fill rate, distinct counts without and with null.

    One scan: rows are unpivoted, grouped by (column, value) with a map-side
    partial aggregate, then summed per column.
    """
    columns = list(columns or df.columns)
    types = df.sparkSession.createDataFrame(
        [(c, df.schema[c].dataType.simpleString()) for c in columns], "column string, type string")
    counts = unpivot(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    has = F.col("value").isNotNull()
    per_col = counts.groupBy("column").agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.sum(F.when(has, F.col("cnt")).otherwise(0)).cast("bigint").alias("non_null"),
        F.count("value").cast("bigint").alias("n_distinct"),
        F.max(F.when(has, 0).otherwise(1)).alias("has_null"))
    return (per_col.join(F.broadcast(types), "column")
            .select(F.lit(table).alias("table"), "column", "type", "rows", "non_null",
                    (F.col("non_null") / F.col("rows")).alias("fill_rate"), "n_distinct",
                    (F.col("n_distinct") + F.col("has_null")).cast("bigint").alias("n_distinct_with_null")))


def class_balance(df: DataFrame, label: str = "click") -> DataFrame:
    """Rows, clicks, non-clicks, click share and clicks per non-click."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 non_null_count(F.col(label) == 1).alias("clicks"),
                 non_null_count(F.col(label) == 0).alias("non_clicks"))
    return agg.select(
        "rows", "clicks", "non_clicks",
        F.when(F.col("rows") > 0, F.col("clicks") / F.col("rows")).alias("click_share"),
        F.when(F.col("non_clicks") > 0, F.col("clicks") / F.col("non_clicks")).alias("ratio"))


def null_by_label(df: DataFrame, columns: Sequence[str], label: str = "click") -> DataFrame:
    """Rows per column, missing-or-present and label value."""
    flags = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).isNull().alias("is_null"))
                      for c in columns])
    return (df.select(label, F.inline(flags)).groupBy("column", "is_null", label)
            .agg(F.count(F.lit(1)).alias("n")))


def value_frequencies(stacked: DataFrame, columns: Sequence[str], label: str = "click") -> DataFrame:
    """Per column and non-null value over both logs: rows, labelled rows, clicks, click rate."""
    long = unpivot(stacked, columns, keep=["is_train", label]).where(F.col("value").isNotNull())
    return (long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"),
        non_null_count(F.col("is_train")).alias("n_labelled"),
        F.sum(F.when(F.col("is_train"), F.col(label)).otherwise(0)).cast("bigint").alias("clicks"))
        .withColumn("ctr", F.when(F.col("n_labelled") > 0, F.col("clicks") / F.col("n_labelled"))))


def id_overlap(labelled: DataFrame, unlabelled: DataFrame, id_col: str = "instance_id") -> DataFrame:
    """Ids present in both logs, with the labelled log's row count for each."""
    ids = unlabelled.select(id_col).distinct()
    return (labelled.select(id_col).join(ids, id_col, "left_semi")
            .groupBy(id_col).agg(F.count(F.lit(1)).alias("labelled_rows")))


def daily_row_counts(tables: dict[str, DataFrame], spans: dict[str, tuple[str, str]],
                     time_col: str = "time", id_col: str = "instance_id",
                     offset_hours: int = 8) -> DataFrame:
    """Rows and distinct ids per table and local day, flagging days outside each span."""
    parts = []
    for name, df in tables.items():
        first, last = spans[name]
        day = local_date(time_col, offset_hours)
        parts.append(df.select(F.lit(name).alias("table"), day.alias("day"), id_col,
                               day.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
                               .alias("in_span")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table", "day", "in_span").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(id_col).alias("distinct_ids")
    ).select("table", "day", "rows", "distinct_ids", "in_span")


def row_fingerprint(df: DataFrame, columns: Sequence[str]):
    """Two independent hashes (96 bits) of all values plus the pattern of nulls.

    Equal rows give equal fingerprints; unequal rows collide with negligible
    probability. Grouping fingerprints instead of whole rows keeps the shuffle
    to a few bytes per row.
    """
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    cols = [F.col(c) for c in columns]
    return F.xxhash64(*cols, mask), F.hash(*cols, mask)


def duplicate_deliveries(df: DataFrame, id_col: str = "instance_id") -> DataFrame:
    """Ids with more than one row: number of copies and whether all copies are equal."""
    h1, h2 = row_fingerprint(df, df.columns)
    return (df.select(id_col, h1.alias("h1"), h2.alias("h2")).groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("copies"),
                 ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("identical"))
            .where(F.col("copies") > 1))


def distinct_values(dfs: Sequence[DataFrame], column: str) -> DataFrame:
    """Distinct values of one column over several tables, null kept as one value."""
    parts = [d.select(F.col(column).alias("value")) for d in dfs]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.distinct()


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], lg_k: int = 14,
                           exact_below: int = 1500) -> DataFrame:
    """Estimated distinct non-null values per column, exact for small cardinalities.

    Pass 1 merges fixed-size HyperLogLog sketches (2^lg_k buckets, about
    0.8 % standard error at 14); no values are shuffled. Columns estimated
    below ``exact_below`` are then counted exactly in a second pass, which is
    cheap because their values are few.
    """
    spark = df.sparkSession
    sketchable = (T.IntegerType, T.LongType, T.StringType)

    def sketch_input(c):
        col = F.col(c)
        return col if isinstance(df.schema[c].dataType, sketchable) else col.cast("string")

    est = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(c), lg_k)).alias(c)
                   for c in columns]).first()
    small = [c for c in columns if est[c] <= exact_below]
    exact = {}
    if small:
        counted = (unpivot(df, small).where(F.col("value").isNotNull()).distinct()
                   .groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect())
        exact = {c: 0 for c in small}
        exact.update({r["column"]: r["n"] for r in counted})
    rows = [(c, float(exact.get(c, est[c]))) for c in columns]
    return spark.createDataFrame(rows, "column string, n_distinct_approx double")


def approx_size_quantiles(df: DataFrame, keys: Sequence[str],
                          quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Exact group counts and approximate quantiles of group sizes, for several keys.

    One scan with grouping sets gives every key's group sizes; each key's
    quantiles come from a Greenwald-Khanna sketch with rank error 1/accuracy.
    """
    width = len(keys)
    groups = df.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("size"))
    gid_to_key = F.create_map(*[x for i, k in enumerate(keys)
                                for x in (F.lit(((1 << width) - 1) ^ (1 << (width - 1 - i))), F.lit(k))])
    own_key = F.coalesce(*[F.when(gid_to_key[F.col("gid")] == k, F.col(k).isNotNull()) for k in keys])
    sizes = groups.where(own_key).select(gid_to_key[F.col("gid")].alias("key_column"), "size")
    q = F.percentile_approx("size", list(quantiles), accuracy)
    names = ["q" + str(round(x * 100)) for x in quantiles]
    agg = sizes.groupBy("key_column").agg(F.count(F.lit(1)).alias("groups"), q.alias("q"))
    return agg.select("key_column", "groups",
                      *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def unseen_in_labelled(labelled: DataFrame, unlabelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: unlabelled rows, non-null ones, rows and values never seen labelled."""
    seen = (unpivot(labelled, columns).where(F.col("value").isNotNull())
            .distinct().withColumn("seen", F.lit(True)))
    test = unpivot(unlabelled, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    joined = test.join(seen, ["column", "value"], "left")
    has = F.col("value").isNotNull()
    unseen = has & F.col("seen").isNull()
    return joined.groupBy("column").agg(
        F.sum("cnt").cast("bigint").alias("test_rows"),
        F.sum(F.when(has, F.col("cnt")).otherwise(0)).cast("bigint").alias("test_non_null"),
        F.sum(F.when(unseen, F.col("cnt")).otherwise(0)).cast("bigint").alias("unseen_rows"),
        non_null_count(unseen).alias("unseen_values"))
