"""Physical plans: pruned scans, no Python in the row path, no single-task windows."""

import pytest
from pyspark.sql import functions as F

from clickscope.operators import encoding
from clickscope.plans.catalog import JOBS

PLAN_JOBS = ["ctr_by_group", "value_counts", "column_profile", "dependencies", "clean_version",
             "cross_features", "count_encode", "historical_rate", "token_counts", "logloss_from_runs"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_in_the_row_path(spark, sf001, name):
    text = plan_text(JOBS[name](spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_only_the_p_value_runs_in_python(spark, sf001):
    text = plan_text(JOBS["chi2_contingency"](spark, sf001))
    assert text.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(JOBS["ctr_by_group"](spark, sf001))
    assert "ReadSchema: struct<instance_id:bigint,click:int,adid:bigint>" in text


def test_drilldown_filter_reaches_the_scan(spark, sf001):
    df = JOBS["entity_drilldown"](spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(adid), EqualTo(adid," in text


@pytest.mark.parametrize("name", ["label_encode", "stratified_folds", "token_vocabulary"])
def test_no_unpartitioned_window_over_rows(spark, sf001, name):
    text = plan_text(JOBS[name](spark, sf001))
    for line in text.splitlines():
        if "Window" in line and "SinglePartition" in line:
            raise AssertionError(line)


def test_wide_rows_are_shuffled_once_for_all_large_lookups(spark):
    rows = spark.createDataFrame([(k, k % 3, None if k % 5 == 0 else k % 7) for k in range(50)], "id int, a int, b int")
    groups = [["a"], ["b"], ["a", "b"]]
    want = sorted(map(str, encoding.count_encode(rows, groups).collect()))
    for name in ("spark.clickscope.broadcastBytes", "spark.sql.autoBroadcastJoinThreshold"):
        spark.conf.set(name, "-1")
    try:
        shuffled = encoding.count_encode(rows, groups)
        # One join finds the values by key, the other takes them to the wide rows.
        assert plan_text(shuffled).count("SortMergeJoin") == 2
        assert sorted(map(str, shuffled.collect())) == want
    finally:
        for name in ("spark.clickscope.broadcastBytes", "spark.sql.autoBroadcastJoinThreshold"):
            spark.conf.unset(name)


def test_dozens_of_small_lookups_need_no_joins(spark):
    rows = spark.createDataFrame([(k % 3, None if k % 5 == 0 else str(k % 2)) for k in range(20)], "a int, b string")
    rows = rows.select("a", *[F.concat(F.lit(str(k)), "b").alias(f"b{k}") for k in range(15)])
    counted = encoding.count_encode(rows, [["a"], *([f"b{k}"] for k in range(15))])
    assert "Join" not in plan_text(counted)
    few = encoding.count_encode(rows, [["a"], ["b14"]])
    both = ["a", "b14", "count_a", "count_b14"]
    assert sorted(map(str, counted.select(both).collect())) == sorted(map(str, few.select(both).collect()))
    assert few.where("b14 is null and count_b14 is null").count() == 4 and few.where("count_b14 = 8").count() == 16


def test_long_texts_are_shuffled_as_digests(spark, sf0001):
    from clickscope.operators import groups

    assert "md5" in plan_text(JOBS["user_key_nunique"](spark, sf0001))
    # Texts that differ only at their end stay apart.
    long = "tag " * 50
    rows = spark.createDataFrame([(1, long + "a"), (1, long + "b"), (2, long + "a"), (2, None)], "k int, v string")
    found = {(r["key_column"], r["column"]): (r["max_distinct"], r["determined"]) for r in groups.dependencies(rows, ["k", "v"], ["k", "v"]).collect()}
    assert found == {("k", "v"): (2, False), ("v", "k"): (2, False)}
    assert "md5" in plan_text(groups.dependencies(rows, ["k", "v"], ["k", "v"]))
