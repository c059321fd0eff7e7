"""Readers and writers for the impression logs and stored model scores.

Both impression logs share one declared schema (the unlabelled one lacks
``click``). Reading with a declared schema costs no inference pass and makes a
drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the labelled log, in file order, with their types.
IMPRESSION_FIELDS = [
    ("instance_id", T.LongType()),
    ("click", T.IntegerType()),
    ("adid", T.LongType()),
    ("advert_id", T.LongType()),
    ("orderid", T.LongType()),
    ("advert_industry_inner", T.StringType()),
    ("advert_name", T.StringType()),
    ("campaign_id", T.LongType()),
    ("creative_id", T.LongType()),
    ("creative_type", T.IntegerType()),
    ("creative_tp_dnf", T.IntegerType()),
    ("creative_is_jump", T.BooleanType()),
    ("creative_is_download", T.BooleanType()),
    ("creative_is_js", T.BooleanType()),
    ("creative_is_voicead", T.BooleanType()),
    ("creative_width", T.IntegerType()),
    ("creative_height", T.IntegerType()),
    ("creative_has_deeplink", T.BooleanType()),
    ("app_cate_id", T.DoubleType()),
    ("f_channel", T.StringType()),
    ("app_id", T.DoubleType()),
    ("inner_slot_id", T.StringType()),
    ("app_paid", T.BooleanType()),
    ("user_tags", T.StringType()),
    ("city", T.StringType()),
    ("carrier", T.IntegerType()),
    ("time", T.LongType()),
    ("province", T.StringType()),
    ("nnt", T.IntegerType()),
    ("devtype", T.IntegerType()),
    ("os_name", T.StringType()),
    ("osv", T.StringType()),
    ("os", T.IntegerType()),
    ("make", T.StringType()),
    ("model", T.StringType()),
]

IMPRESSION_COLUMNS = [name for name, _ in IMPRESSION_FIELDS]
# Every column but the label: the columns both logs carry.
SHARED_COLUMNS = [c for c in IMPRESSION_COLUMNS if c != "click"]

# Columns the logs never leave empty; a null there marks a broken row.
REQUIRED_COLUMNS = [
    "instance_id", "adid", "advert_id", "orderid", "advert_industry_inner", "advert_name",
    "campaign_id", "creative_id", "creative_type", "creative_tp_dnf", "creative_is_jump",
    "creative_is_download", "creative_is_js", "creative_is_voicead", "creative_width",
    "creative_height", "creative_has_deeplink", "inner_slot_id", "app_paid", "city",
    "carrier", "time", "province", "nnt", "devtype", "os_name", "os",
]

IMPRESSION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in IMPRESSION_FIELDS])
TEST_SCHEMA = T.StructType([f for f in IMPRESSION_SCHEMA.fields if f.name != "click"])

SCORE_SCHEMA = T.StructType([
    T.StructField("instance_id", T.LongType(), True),
    T.StructField("run_id", T.IntegerType(), True),
    T.StructField("split", T.StringType(), True),
    T.StructField("fold", T.IntegerType(), True),
    T.StructField("prob", T.DoubleType(), True),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_impressions(spark: SparkSession, path: str) -> DataFrame:
    """The labelled log (with ``click``), read with the declared schema."""
    return spark.read.schema(IMPRESSION_SCHEMA).parquet(path)


def read_impressions_test(spark: SparkSession, path: str) -> DataFrame:
    """The unlabelled log (no ``click``), read with the declared schema."""
    return spark.read.schema(TEST_SCHEMA).parquet(path)


def read_score_runs(spark: SparkSession, path: str) -> DataFrame:
    """Stored probabilities of earlier model runs."""
    return spark.read.schema(SCORE_SCHEMA).parquet(path)


def read_tsv_log(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """A raw tab-separated log with a header line, as impression files are exported.

    Empty fields and the usual missing-value words become null.
    """
    schema = IMPRESSION_SCHEMA if labelled else TEST_SCHEMA
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(text_schema).option("sep", "\t").option("header", True)
           .option("mode", "PERMISSIVE").csv(path))
    missing = ["", "NA", "NaN", "nan", "NULL", "null", "N/A"]
    cols = []
    for field in schema.fields:
        value = F.when(F.col(field.name).isin(missing), None).otherwise(F.col(field.name))
        if not isinstance(field.dataType, T.StringType):
            if isinstance(field.dataType, T.IntegralType):
                # Some exports write whole numbers as 1.0.
                value = F.regexp_replace(value, r"\.0+$", "")
            value = value.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


# Words for a missing value in exported logs whose other values are checked.
MISSING_WORDS = ["", "NA", "nan", "NULL"]


def read_text_log(spark: SparkSession, path: str, schema: T.StructType = IMPRESSION_SCHEMA) -> DataFrame:
    """A raw tab-separated log with a header line, every value as the text that stands in the file.

    Values in double quotes may hold tabs, line breaks and doubled quotes, so a
    file is read by one task; large logs come in many files.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    return (spark.read.schema(texts).option("sep", "\t").option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').csv(path))


def checked_types(raw: DataFrame, schema: T.StructType = IMPRESSION_SCHEMA) -> DataFrame:
    """(raw, typed, unreadable): each row as text, with the types of ``schema``, and the values that don't fit them.

    Blanks around numbers and flags are left out and the words for missing values
    are null. A whole number is an optional sign and digits, within the range of its type.
    ``unreadable`` lists (column, raw) in the order of the columns.
    """
    typed, faults = [], []
    for field in schema.fields:
        name, value = F.lit(field.name), F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            typed.append(value.alias(field.name))
            continue
        text = F.btrim(value, F.lit(" "))
        text = F.when(~text.isin(MISSING_WORDS), text)
        read = text.try_cast(field.dataType)
        if isinstance(field.dataType, T.IntegralType):
            read = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), read)
        typed.append(read.alias(field.name))
        faults.append(F.when(text.isNotNull() & read.isNull(), F.struct(name.alias("column"), value.alias("raw"))))
    return raw.select(F.struct(*(F.col(f"`{f.name}`") for f in schema.fields)).alias("raw"), F.struct(*typed).alias("typed"),
                      F.filter(F.array(*faults), lambda fault: fault.isNotNull()).alias("unreadable"))


def write_submission(scores: DataFrame, path: str) -> None:
    """Write ``instance_id,predicted_score`` as CSV with a header and no index."""
    (scores.select("instance_id", "predicted_score")
     .write.mode("overwrite").option("header", True).csv(path))
