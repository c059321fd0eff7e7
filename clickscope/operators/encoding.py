"""Categorical encodings: crossed features, label codes, count encodings and
two-way distinct-partner counts.

All encodings follow one pattern: one scan of both logs builds a long
``(feature, key) -> value`` table with a map-side partial aggregate (so hot
keys are combined before the shuffle), the table is materialised, and it is
joined back to the rows, broadcast when its checked size allows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.text import digest, value_text
from clickscope.operators.lookup import Lookup, PrepareParts, attach_all, prepare_parts
from clickscope.operators.ranking import rank_within
from clickscope.operators.reshape import unpivot

# App-side columns crossed with device, ad and place columns.
CROSS_LEFT = ["app_cate_id", "app_id", "inner_slot_id"]
CROSS_RIGHT = ["make", "model", "osv", "adid", "advert_name", "campaign_id", "creative_id",
               "advert_industry_inner", "carrier", "nnt", "devtype", "os", "city", "province"]

# Columns label-encoded over both logs (missing values filled first).
LABEL_COLUMNS = ["city", "province", "make", "model", "osv", "os", "adid", "advert_id", "orderid",
                 "advert_industry_inner", "campaign_id", "creative_id", "app_cate_id", "app_id",
                 "inner_slot_id", "advert_name"]

log = logging.getLogger(__name__)

# Separator between the parts of a composite key; it does not occur in the data.
KEY_SEP = "\u0001"


def cross_name(a: str, b: str) -> str:
    return f"cross_{a}_and_{b}"


def cross_exprs(df: DataFrame, left: Sequence[str] = CROSS_LEFT,
                right: Sequence[str] = CROSS_RIGHT) -> dict[str, Column]:
    """``cross_{a}_and_{b}`` = text(a) + '_' + text(b) for every pair; never null."""
    text = {c: value_text(c, df.schema[c].dataType) for c in {*left, *right}}
    return {cross_name(a, b): F.concat(text[a], F.lit("_"), text[b]) for a in left for b in right}


def cross_features(df: DataFrame, left: Sequence[str] = CROSS_LEFT,
                   right: Sequence[str] = CROSS_RIGHT) -> DataFrame:
    """Add every crossed feature in one projection."""
    return df.withColumns(cross_exprs(df, left, right))


def cross_lookups(df: DataFrame, min_distinct: int = 5, codes: bool = True, learn: bool = True,
                  prepare: PrepareParts = prepare_parts) -> list[Lookup]:
    """``{cross}_code`` and ``count_{cross}`` of every crossed feature, from one count of all their values.

    The code is the value's 0-based rank. Crosses with at most ``min_distinct``
    values have no count. Unless ``learn``, ``prepare`` knows the table already.
    """
    crosses = cross_exprs(df)
    ranked = None
    if learn:
        text = {c: value_text(c, df.schema[c].dataType) for c in {*CROSS_LEFT, *CROSS_RIGHT}}
        # All crosses as one short expression: code for each of them would be too long to be compiled.
        every = F.flatten(F.transform(F.array(*map(text.get, CROSS_LEFT)), lambda a: F.transform(
            F.array(*map(text.get, CROSS_RIGHT)), lambda b: F.concat(a, F.lit("_"), b))))
        counts = df.select(F.posexplode(every).alias("place", "value")).groupBy("place", "value").agg(F.count(F.lit(1)).alias("count"))
        long = counts.select(F.get(F.array(*map(F.lit, crosses)), F.col("place")).alias("column"), "value", "count")
        ranked = rank_within(long, "column", ["value"], out="code") if codes else long
    table, sizes, _ = prepare(ranked, "column")
    looks = []
    for name, key in crosses.items():
        values = [F.col("code").cast("int").alias(f"{name}_code")] if codes else []
        if sizes.get(name, 0) > min_distinct:
            values.append(F.col("count").cast("bigint").alias(count_name([name])))
        if values:
            looks.append(Lookup(key, table.where(F.col("column") == name).select(F.col("value").alias("key"), *values), sizes.get(name, 0)))
    return looks


def encode_all(df: DataFrame, learn: bool = True, codes: PrepareParts = prepare_parts, crosses: PrepareParts = prepare_parts) -> DataFrame:
    """``df`` with codes in place of the label columns, the code and count of each crossed feature, and the user key."""
    dictionary = label_dictionary(df, LABEL_COLUMNS) if learn else None
    coded = attach_all(df, [*dictionary_lookups(df, dictionary, LABEL_COLUMNS, prepare=codes), *cross_lookups(df, learn=learn, prepare=crosses)])
    return user_key(coded.drop(*LABEL_COLUMNS).withColumnsRenamed({f"{c}_code": c for c in LABEL_COLUMNS}))


def counts_last(df: DataFrame) -> DataFrame:
    """The columns in a fixed order: counts follow all that describes the row itself."""
    return df.select(*sorted(df.columns, key=lambda c: c.startswith("count_")))


def value_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, value, count`` for every non-null value of each (text) column."""
    return (unpivot(df, columns).where(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))


def cross_cardinality(df: DataFrame, left: Sequence[str] = CROSS_LEFT,
                      right: Sequence[str] = CROSS_RIGHT, min_distinct: int = 5) -> DataFrame:
    """Distinct values of each crossed feature and whether it passes the count gate."""
    crossed = df.select(*[e.alias(n) for n, e in cross_exprs(df, left, right).items()])
    names = crossed.columns
    return (unpivot(crossed, names).distinct().groupBy("column")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
            .select(F.col("column").alias("name"), "n_distinct",
                    (F.col("n_distinct") > min_distinct).alias("counted")))


def count_encode_gated(df: DataFrame, keys: Sequence[str] = ("instance_id", "is_train"), min_distinct: int = 5) -> DataFrame:
    """Long-form count encoding of every crossed feature with more than ``min_distinct`` values.

    One row per input row and gated feature: ``keys..., feature, count``. The
    rows carry their plain columns, not the text of every cross.
    """
    looks = cross_lookups(df, min_distinct, codes=False)
    gated = sorted(v for look in looks for v in look.values)
    if not gated:
        return df.select(*keys, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("bigint").alias("count")).limit(0)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("count")) for c in gated])
    return attach_all(df, looks).select(*keys, F.inline(pairs))


def group_text(df: DataFrame, group: Sequence[str]) -> Column:
    """Text key of a group of columns; null when any member is null."""
    parts = [value_text(c, df.schema[c].dataType, null_text=None) for c in group]
    pieces = [parts[0]]
    for p in parts[1:]:
        pieces += [F.lit(KEY_SEP), p]
    return F.concat(*pieces)


def count_name(group: Sequence[str]) -> str:
    """``count_`` + the joined column names, without any ``add_`` marker."""
    return ("count_" + "_".join(group)).replace("add_", "")


def count_lookups(df: DataFrame, groups: Sequence[Sequence[str]], min_distinct: int | None = None,
                  prepare: PrepareParts = prepare_parts) -> list[Lookup]:
    """Rows of ``df`` per value of each column group, all counted in one scan.

    With ``min_distinct``, groups with at most that many distinct values get no lookup.
    """
    keys = {count_name(g): group_text(df, g) for g in groups}
    if not keys:
        return []
    long = value_counts_long(df.select(*[k.alias(n) for n, k in keys.items()]), list(keys))
    counts, sizes, _ = prepare(long, "column")
    looks = []
    for n, key in keys.items():
        if min_distinct is None or sizes.get(n, 0) > min_distinct:
            table = counts.where(F.col("column") == n).select(F.col("value").alias("key"), F.col("count").cast("bigint").alias(n))
            looks.append(Lookup(key, table, sizes.get(n, 0)))
    return looks


def count_encode(df: DataFrame, groups: Sequence[Sequence[str]], min_distinct: int | None = None) -> DataFrame:
    """Add ``count_{group}``: rows of ``df`` sharing the row's value(s); null if any is null."""
    valid = []
    for g in groups:
        if len(set(g)) != len(g):
            log.warning("count encoding skipped: %s names a column twice", list(g))
        else:
            valid.append(list(g))
    return attach_all(df.drop(*map(count_name, valid)), count_lookups(df, valid, min_distinct))


def label_dictionary(df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """``column, value, code``: 0-based rank of each distinct value within its column.

    Strings are ordered by code point, numbers numerically; ``value`` is the
    text form (doubles as '19.0'). Ranks are computed with a range-partitioned
    sort, so a large vocabulary is never ranked in one task.
    """
    structs = []
    for c in columns:
        dtype = df.schema[c].dataType
        numeric = not isinstance(dtype, T.StringType)
        structs.append(F.struct(
            F.lit(c).alias("column"),
            value_text(c, dtype, null_text=None).alias("value"),
            # Whole numbers keep their order beyond 2**53, where doubles don't.
            (F.col(c).cast("bigint") if isinstance(dtype, T.IntegralType) else F.lit(None).cast("bigint")).alias("whole"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            (F.lit(None).cast("string") if numeric else F.col(c)).alias("str")))
    distinct = df.select(F.inline(F.array(*structs))).distinct()
    ranked = rank_within(distinct, "column", ["whole", "num", "str"], out="code")
    return ranked.select("column", "value", F.col("code").cast("int").alias("code"))


def apply_dictionary(df: DataFrame, dictionary: DataFrame | None, columns: Sequence[str],
                     suffix: str = "_code", prepare: PrepareParts = prepare_parts) -> DataFrame:
    """Add ``{c}{suffix}`` for each column from a (column, value, code) dictionary."""
    return attach_all(df, dictionary_lookups(df, dictionary, columns, suffix, prepare))


def dictionary_lookups(df: DataFrame, dictionary: DataFrame | None, columns: Sequence[str],
                       suffix: str = "_code", prepare: PrepareParts = prepare_parts) -> list[Lookup]:
    dictionary, sizes, _ = prepare(dictionary, "column")
    looks = []
    for c in columns:
        table = dictionary.where(F.col("column") == c).select(F.col("value").alias("key"), F.col("code").alias(f"{c}{suffix}"))
        looks.append(Lookup(value_text(c, df.schema[c].dataType, null_text=None), table, sizes.get(c, 0)))
    return looks


def two_way_pairs(a_keys: Sequence[str], b_cols: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for a in a_keys for b in b_cols if a != b]


def two_way_lookup(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``feature, key, value`` for both directions of every (a, b) pair.

    ``{a}_{b}_nuq_num`` keyed by a's text: distinct non-null b among rows with
    that a; ``{b}_{a}_nuq_num`` keyed by b's text: distinct non-null a. One
    distinct (pair, a, b) set serves both directions.
    """
    columns = sorted({c for p in pairs for c in p})
    texts = df.select(*[partner_key(df, c).alias(c) for c in columns])
    structs = [F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for i, (a, b) in enumerate(pairs)]
    distinct = (texts.select(F.inline(F.array(*structs)))
                .where(F.col("a").isNotNull() | F.col("b").isNotNull()).distinct())
    forward = F.array(*[F.lit(f"{a}_{b}_nuq_num") for a, b in pairs])
    backward = F.array(*[F.lit(f"{b}_{a}_nuq_num") for a, b in pairs])
    both = F.array(F.struct(F.get(forward, "pair").alias("feature"), F.col("a").alias("key"), F.col("b").alias("partner")),
                   F.struct(F.get(backward, "pair").alias("feature"), F.col("b").alias("key"), F.col("a").alias("partner")))
    return (distinct.select(F.inline(both)).where(F.col("key").isNotNull())
            .groupBy("feature", "key").agg(F.count("partner").alias("value")))


def partner_key(df: DataFrame, column: str) -> Column:
    """The text of a value; tag lists and user keys are long and shuffled for each pair, so their digests stand for them."""
    return digest(value_text(column, df.schema[column].dataType, null_text=None))


def _two_way_features(pairs: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    """Feature names grouped by the column whose value keys them."""
    by_key: dict[str, list[str]] = {}
    for a, b in pairs:
        by_key.setdefault(a, []).append(f"{a}_{b}_nuq_num")
        by_key.setdefault(b, []).append(f"{b}_{a}_nuq_num")
    return by_key


def two_way_lookups(df: DataFrame, pairs: Sequence[tuple[str, str]], prepare: PrepareParts = prepare_parts) -> list[Lookup]:
    """Both distinct-partner counts of every pair.

    Features keyed by the same column are pivoted into one lookup row per key
    value, so each key column costs one join however many features it keys.
    """
    lookup, sizes, _ = prepare(two_way_lookup(df, pairs), "feature")
    looks = []
    for key_col, names in _two_way_features(pairs).items():
        wide = lookup.where(F.col("feature").isin(names)).groupBy("key").pivot("feature", names).agg(F.first("value"))
        wide = wide.select("key", *[F.col(n).cast("bigint") for n in names])
        # Every key value with a non-null key has a row for each of its features.
        looks.append(Lookup(partner_key(df, key_col), wide, max(sizes.get(n, 0) for n in names)))
    return looks


def attach_two_way(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Wide form: add both distinct-partner counts of every pair as columns."""
    return attach_all(df, two_way_lookups(df, pairs))


def nunique_two_way(df: DataFrame, pairs: Sequence[tuple[str, str]],
                    keys: Sequence[str] = ("instance_id", "is_train")) -> DataFrame:
    """Long form: per input row and feature, the two-way distinct-partner count.

    The value is null when the row's own key value is null.
    """
    cols = sorted({c for p in pairs for c in p})
    wide = attach_two_way(df.select(*keys, *[partner_key(df, c).alias(c) for c in cols]), pairs)
    names = [n for group in _two_way_features(pairs).values() for n in group]
    pairs_out = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in names])
    return wide.select(*keys, F.inline(pairs_out))


def user_key(df: DataFrame, parts: Sequence[str] = ("model", "make", "city", "province", "user_tags"),
             out: str = "user_id") -> DataFrame:
    """Composite user key: the parts concatenated without separator, null as '-1'."""
    return df.withColumn(out, F.concat(*[F.coalesce(F.col(p).cast("string"), F.lit("-1")) for p in parts]))
