"""Cleaning of raw categorical columns: device strings, rare values, sentinel
fills, boolean flags and 16-bit narrowing.

The OS version rule depends on how often a cleaned value occurs over both
logs. The rule is therefore evaluated on the distinct raw values with their
row counts (a table as small as the device universe), and the resulting
raw -> clean mapping is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.device import brand, model_name, version_text, version_three_parts
from clickscope.operators.lookup import attach

# Optional columns and the sentinel that stands for "missing" in each.
SENTINELS = {"make": "-1", "model": "-1", "osv": "-1", "user_tags": "-1", "f_channel": "-1",
             "app_cate_id": -1.0, "app_id": -1.0, "click": -1}

FLAG_COLUMNS = ["creative_is_jump", "creative_is_download", "creative_is_js",
                "creative_is_voicead", "creative_has_deeplink", "app_paid"]

NARROW_COLUMNS = ["adid", "advert_id", "orderid", "campaign_id", "creative_id", "creative_tp_dnf",
                  "creative_width", "creative_height", "carrier", "nnt", "devtype", "os"]


def raw_value_counts(df: DataFrame, column: str) -> DataFrame:
    """``raw, rows``: every distinct raw value (null included) with its row count."""
    return df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))


def version_mapping(raw_counts: DataFrame, rare_limit: int = 2) -> DataFrame:
    """``raw, cleaned`` for OS versions, from distinct raw values and their row counts.

    A first-pass version held by at most ``rare_limit`` rows becomes missing
    before the split into three parts.
    """
    pre = raw_counts.withColumn("pre", version_text("raw"))
    pre_counts = (pre.where(F.col("pre").isNotNull()).groupBy("pre")
                  .agg(F.sum("rows").alias("pre_rows")))
    joined = pre.join(pre_counts, "pre", "left")
    kept = F.when(F.col("pre_rows") > rare_limit, F.col("pre"))
    return joined.select("raw", version_three_parts(kept).alias("cleaned"), "rows")


def clean_version(df: DataFrame, column: str = "osv", out: str = "osv_clean",
                  counts_from: DataFrame | None = None, rare_limit: int = 2) -> DataFrame:
    """Add ``out``: the normalised three-part OS version of ``column``.

    Rare values are counted over ``counts_from`` (default ``df`` itself).
    """
    counts = raw_value_counts(counts_from if counts_from is not None else df, column)
    mapping = version_mapping(counts, rare_limit).select(
        F.col("raw").alias("_raw"), F.col("cleaned").alias(out))
    joined = attach(df, mapping, F.col(column).eqNullSafe(F.col("_raw")), "left")
    return joined.drop("_raw")


def frequent_versions(df: DataFrame, column: str = "osv", rare_limit: int = 2) -> DataFrame:
    """``version``: every first-pass version held by more than ``rare_limit`` rows."""
    return (df.groupBy(version_text(column).alias("version")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("version").isNotNull() & (F.col("n") > rare_limit)).select("version"))


def clean_known_version(df: DataFrame, versions: DataFrame, column: str = "osv") -> DataFrame:
    """``column`` in its three-part form; versions missing from ``versions`` count as rare."""
    known = attach(df.withColumn("_pre", version_text(column)), versions.select(F.col("version").alias("_known")),
                   F.col("_pre") == F.col("_known"))
    return known.withColumn(column, version_three_parts("_known")).drop("_pre", "_known")


def clean_brand(df: DataFrame, column: str = "make", out: str = "make_clean") -> DataFrame:
    return df.withColumn(out, brand(column))


def clean_model(df: DataFrame, column: str = "model", out: str = "model_clean") -> DataFrame:
    return df.withColumn(out, model_name(column))


def rare_to_null(df: DataFrame, column: str, out: str = "value", limit: int = 2,
                 counts_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: ``column``, or null when its exact value is held by at most ``limit`` rows.

    Only the rare values are looked up, so the joined table holds the long
    tail, not the whole vocabulary.
    """
    source = counts_from if counts_from is not None else df
    rare = (source.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_rare"))
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= limit).select("_rare"))
    joined = attach(df, rare.withColumn("_is_rare", F.lit(True)),
                    F.col(column) == F.col("_rare"), "left")
    value = F.when(F.col("_is_rare").isNull(), F.col(column)).cast("string")
    return joined.withColumn(out, value).drop("_rare", "_is_rare")


def fill_sentinels(df: DataFrame, fills: dict | None = None) -> DataFrame:
    """Replace nulls of the optional columns by their sentinel; other values stay."""
    fills = fills or SENTINELS
    present = {c: v for c, v in fills.items() if c in df.columns}
    exprs = {}
    for c, v in present.items():
        dtype = df.schema[c].dataType
        exprs[c] = F.coalesce(F.col(c), F.lit(v).cast(dtype))
    return df.withColumns(exprs)


def flags_to_int(df: DataFrame, columns: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Booleans to 0/1 integers; null stays null."""
    return df.withColumns({c: F.col(c).cast("int") for c in columns})


def wrap_int16(column: str):
    """Two's-complement wrap of an integer into 16 bits (40000 -> -25536)."""
    return (F.pmod(F.col(column).cast("bigint") + F.lit(32768), F.lit(65536)) - F.lit(32768)).cast(T.ShortType())


def narrow_int16(df: DataFrame, columns: Sequence[str] = NARROW_COLUMNS) -> DataFrame:
    """Narrow integer columns to 16 bits, wrapping out-of-range values."""
    return df.withColumns({c: wrap_int16(c) for c in columns})


def clean_device_columns(df: DataFrame, counts_from: DataFrame | None = None) -> DataFrame:
    """Clean osv, make and model in place, map os 0 to 1, then fill missing make/model with '-1'."""
    out = clean_version(df, "osv", "_osv", counts_from)
    return clean_device_names(out.withColumn("osv", F.col("_osv")).drop("_osv"))


def clean_device_names(df: DataFrame) -> DataFrame:
    """Clean make and model in place, missing ones as '-1', and map os 0 to 1."""
    return df.withColumns({
        "os": F.when(F.col("os") == 0, F.lit(1)).otherwise(F.col("os")).cast("int"),
        "make": F.coalesce(brand("make"), F.lit("-1")),
        "model": F.coalesce(model_name("model"), F.lit("-1")),
    })


def device_cleaning_audit(df: DataFrame) -> DataFrame:
    """Every distinct raw osv, make and model with its cleaned form and row count."""
    osv = version_mapping(raw_value_counts(df, "osv")).select(
        F.lit("osv").alias("column"), "raw", "cleaned", "rows")
    make = raw_value_counts(df, "make").select(
        F.lit("make").alias("column"), "raw", brand("raw").alias("cleaned"), "rows")
    model = raw_value_counts(df, "model").select(
        F.lit("model").alias("column"), "raw", model_name("raw").alias("cleaned"), "rows")
    return osv.unionByName(make).unionByName(model)
