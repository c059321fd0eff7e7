"""Hand tables for the column rules: odd inputs and their expected outputs."""

import pytest
from pyspark.sql import functions as F
from clickscope.functions.stats import chi2_sf_value
from clickscope.functions.timecols import hour_segment, local_day, local_hour, rolled_period
from clickscope.operators import cleaning

VERSIONS = [
    ("iOS 11.2.1", "11.2.1"), ("iPhone OS 9_3", "9.3.0"), ("iPhoneOS8.1", "8.1.0"),
    ("Android5.1", "..0"), ("Android5.1.1", "..1"), ("android 7.0", "7.0.0"),
    ("Android 8.0.0", "Android8.0.0"), ("Android_5.1", "Android.5.1"),
    ("3.0.4-RS-20160720.1914", "3.0.4"), ("22", "nan.0.0"), ("5", "nan.0.0"), (" 7 ", "nan.0.0"),
    ("+5", "nan.0.0"), ("unknown", "nan.0.0"), ("nan", "nan.0.0"), (None, "nan.0.0"),
    ("11.39999961853027", "nan.0.0"), ("", ".0.0"), ("5.0", "5.0.0"), ("5.0.0", "5.0.0"),
    ("4.4.4.4", "4.4.4"), ("1.", "1..0"),
]


def test_version_rule(spark):
    # Each raw value is repeated three times so the rare-value step keeps it.
    rows = [(i, raw) for i, (raw, _) in enumerate(VERSIONS) for _ in range(3)]
    df = spark.createDataFrame(rows, "i int, osv string")
    got = {r["i"]: r["osv_clean"] for r in cleaning.clean_version(df).collect()}
    for i, (raw, want) in enumerate(VERSIONS):
        assert got[i] == want, (raw, got[i], want)


def test_version_rare_values_become_missing(spark):
    df = spark.createDataFrame([(1, "6.1"), (2, "6.1"), (3, "7.1"), (4, "7.1"), (5, "7.1")],
                               "i int, osv string")
    got = {r["i"]: r["osv_clean"] for r in cleaning.clean_version(df).collect()}
    assert got == {1: "nan.0.0", 2: "nan.0.0", 3: "7.1.0", 4: "7.1.0", 5: "7.1.0"}


BRANDS = [("iPhone8,4", "apple"), ("Redmi Note", "xiaomi"), ("vivo-X9", "vivo"), ("OPPO R9", "oppo"),
          ("LeTV", "leshi"), ("a-b c", "a-b"), ("x y,z", "x y"), ("MI", "xiaomi"), ("MI 5", "xiaomi"),
          ("Meitu", "meizu"), ("HONOR", "huawei"), ("blephone", "leshi"), ("SAMSUNG", "samsung"),
          (None, None), ("NaN", None)]


MODELS = [("iPhone8,4", "iPhone8 4"), ("A+B-C", "A B-C"), ("SM-G9500", "SM G9500"),
          ("a,b+c", "a b+c"), ("MI 5", "MI 5"), (None, None), ("nan", None)]


def test_hour_bands_and_periods(spark):
    df = spark.createDataFrame([(h,) for h in [0, 6, 7, 12, 13, 18, 19, 23, 24, -1]], "h int")
    assert [r[0] for r in df.select(hour_segment("h")).collect()] == [1, 1, 2, 2, 3, 3, 4, 4, None, None]
    days = spark.createDataFrame([(d,) for d in [26, 27, 31, 1, 2]], "d int")
    assert [r[0] for r in days.select(rolled_period("d")).collect()] == [57, 27, 31, 32, 33]


def test_local_time_is_utc_plus_eight(spark):
    # 2026-07-31 16:30:00 UTC is 2026-08-01 00:30 at UTC+08:00.
    df = spark.createDataFrame([(1785515400,)], "t bigint")
    row = df.select(local_hour("t").alias("h"), local_day("t").alias("d")).first()
    assert (row["h"], row["d"]) == (0, 1)


def test_int16_wrap(spark):
    df = spark.createDataFrame([(40000,), (-40000,), (70000,), (5,), (None,)], "v bigint")
    got = [r[0] for r in df.select(cleaning.wrap_int16("v")).collect()]
    assert got == [-25536, 25536, 4464, 5, None]


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.000005,), (0.000015,), (0.123455,)], "x double")
    got = [r[0] for r in df.select(F.bround("x", 5)).collect()]
    assert got == [0.0, 0.00002, 0.12346]


def test_chi2_upper_tail():
    assert chi2_sf_value(8.0357, 1) == pytest.approx(0.004586, abs=2e-6)
    assert chi2_sf_value(8.2338, 2) == pytest.approx(0.016295, abs=2e-6)
    assert chi2_sf_value(0.0, 3) == 1.0
    assert chi2_sf_value(5000.0, 4000) == pytest.approx(2.1e-24, rel=0.5)


def test_count_encoding_guards(spark):
    from clickscope.operators.encoding import count_encode, count_name

    df = spark.createDataFrame([(1, "a", "x"), (2, "a", None), (3, "b", "x"), (4, None, "y")],
                               "id int, k string, add_v string")
    assert count_name(["k", "add_v"]) == "count_k_v"
    assert count_encode(df, [["k", "k"]]).columns == df.columns
    out = count_encode(df.withColumn("count_k", F.lit(-5)), [["k"], ["k", "add_v"]])
    got = {r["id"]: (r["count_k"], r["count_k_v"]) for r in out.collect()}
    assert got == {1: (2, 1), 2: (2, None), 3: (1, 1), 4: (None, None)}
    total = out.agg(F.sum("count_k")).first()[0]
    assert total == 2 * 2 + 1 * 1


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    from clickscope.plans.reports import approx_distinct_counts
    from clickscope.operators.logs import stack_logs
    from clickscope.operators.reshape import unpivot
    from clickscope.sources.logs import SHARED_COLUMNS

    got = {r["column"]: r["n_distinct_approx"] for r in approx_distinct_counts(spark, sf001).collect()}
    imp = spark.read.parquet(f"{sf001}/impressions.parquet")
    test = spark.read.parquet(f"{sf001}/impressions_test.parquet")
    both = stack_logs(imp, test, SHARED_COLUMNS, dedupe=False)
    exact = {r["column"]: r["count"] for r in unpivot(both, SHARED_COLUMNS).where("value is not null")
             .distinct().groupBy("column").count().collect()}
    for c in SHARED_COLUMNS:
        if exact[c] <= 1000:
            assert got[c] == exact[c], c
        else:
            assert abs(got[c] - exact[c]) <= 0.05 * exact[c], c


def test_attach_broadcasts_only_small_lookups(spark):
    from clickscope.operators.lookup import attach

    big = spark.range(1000).withColumnRenamed("id", "k")
    look = spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    hinted = attach(big, look, "k", rows=10)._jdf.queryExecution().analyzed().toString().lower()
    plain = attach(big, look, "k", rows=10, limit_bytes=1)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in hinted and "broadcast" not in plain
    got = {r["k"]: r["v"] for r in attach(big, look, "k", rows=10, limit_bytes=1).collect()}
    assert got[4] == 8 and got[500] is None


def test_attach_measures_long_text_keys(spark):
    from clickscope.operators.lookup import attach, estimated_bytes, measure, prepare_parts

    # Keys of 1000 characters, like long tag lists: the schema guess (48 bytes
    # per text) would broadcast 10 of them under a 5000-byte limit.
    look = spark.range(10).select(F.concat(F.lit("t" * 995), F.lpad(F.col("id").cast("string"), 5, "0")).alias("k"),
                                  F.col("id").alias("v"))
    big = look.select("k").union(spark.range(100).select(F.col("id").cast("string").alias("k")))
    assert estimated_bytes(look, 10) < 5000
    rows, text_bytes = measure(look)
    assert (rows, text_bytes) == (10, 10000)
    assert estimated_bytes(look, rows, text_bytes) > 5000
    plan = attach(big, look, "k", limit_bytes=5000)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plan
    joined = attach(big, look, "k", limit_bytes=5000)
    assert joined.count() == 110 and joined.where(F.col("v").isNotNull()).count() == 10
    long = look.select(F.lit("f").alias("feature"), "k", "v").unionByName(
        spark.range(3).select(F.lit("g").alias("feature"), F.col("id").cast("string").alias("k"), "id")
        .withColumnRenamed("id", "v"))
    _, sizes, part_bytes = prepare_parts(long, "feature")
    assert sizes == {"f": 10, "g": 3} and part_bytes == {"f": 10000, "g": 3}


def test_chi2_contingency_hand_table(spark):
    from clickscope.operators.contingency import chi2_contingency

    def rows(cells):
        return [(v, y) for v, (n0, n1) in cells.items() for y, n in ((0, n0), (1, n1)) for _ in range(n)]

    two = spark.createDataFrame(rows({"a": (10, 20), "b": (30, 15)}), "v string, click int")
    r = chi2_contingency(two, ["v"], yates=False).first()
    assert r["statistic"] == pytest.approx(8.0357, abs=1e-4) and r["dof"] == 1
    assert r["p_value"] == pytest.approx(0.004586, abs=2e-6)
    # With one degree of freedom each |o - e| is first reduced by 0.5.
    corrected = chi2_contingency(two, ["v"]).first()["statistic"]
    expected = {"a": (16.0, 14.0), "b": (24.0, 21.0)}
    observed = {"a": (10, 20), "b": (30, 15)}
    by_hand = sum((abs(o - e) - 0.5) ** 2 / e for k in observed for o, e in zip(observed[k], expected[k]))
    assert corrected == pytest.approx(by_hand, rel=1e-12)
    three = spark.createDataFrame(rows({"a": (10, 20), "b": (30, 15), "c": (8, 9), None: (3, 3)}),
                                  "v string, click int")
    r = chi2_contingency(three, ["v"]).first()
    assert r["n_values"] == 3 and r["dof"] == 2
    assert r["statistic"] == pytest.approx(8.2338, abs=1e-4)
    assert r["p_value"] == pytest.approx(0.016295, abs=2e-6)
    one = spark.createDataFrame(rows({"a": (3, 4)}), "v string, click int")
    r = chi2_contingency(one, ["v"]).first()
    assert r["statistic"] is None and r["p_value"] is None and r["dof"] == 0


def test_group_size_quantiles_within_rank_error(spark, sf001):
    import math

    from clickscope.plans.reports import QUANTILE_KEYS, approx_group_size_quantiles

    got = {r["key_column"]: r for r in approx_group_size_quantiles(spark, sf001).collect()}
    imp = spark.read.parquet(f"{sf001}/impressions.parquet").dropDuplicates(["instance_id"])
    test = spark.read.parquet(f"{sf001}/impressions_test.parquet")
    both = imp.drop("click").unionByName(test)
    for k in QUANTILE_KEYS:
        sizes = sorted(r[1] for r in both.where(F.col(k).isNotNull()).groupBy(k).count().collect())
        g = len(sizes)
        assert got[k]["groups"] == g
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            target = math.ceil(q * g)
            value = got[k][name]
            ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * g + 1e-9, (k, name)


def test_chained_lookups_share_one_broadcast_budget():
    from clickscope.operators.lookup import choose_broadcasts

    sizes = {"a": 60, "b": 10, "c": 30, "d": 10, "e": 200}
    # Smallest first while the total stays within the limit: 10 + 10 + 30 = 50, then 60 would pass 100.
    assert choose_broadcasts(sizes, 100) == {"b", "d", "c"}
    assert choose_broadcasts(sizes, 110) == {"a", "b", "c", "d"}
    assert choose_broadcasts(sizes, 5) == set()
    assert choose_broadcasts({}, 100) == set()


def test_chi2_upper_tail_of_very_many_columns():
    # Near its mean the distribution is close to a normal one.
    for dof in (1e6, 1e9):
        assert chi2_sf_value(dof, dof) == pytest.approx(0.5, abs=1e-3)
        assert chi2_sf_value(dof + 2 * (2 * dof) ** 0.5, dof) == pytest.approx(0.02275, abs=1e-3)
