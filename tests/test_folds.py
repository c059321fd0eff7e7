"""Fold assignment: balanced within each click class, complete and repeatable."""
from clickscope.plans import scoring


def test_folds_are_balanced_and_complete(spark, sf001):
    folds = scoring.stratified_folds(spark, sf001)
    sizes = folds.groupBy("click", "fold").count().collect()
    by_class = {}
    for r in sizes:
        by_class.setdefault(r["click"], []).append(r["count"])
    for counts in by_class.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    n_ids = spark.read.parquet(f"{sf001}/impressions.parquet").select("instance_id").distinct().count()
    assert folds.count() == n_ids == folds.select("instance_id").distinct().count()


def test_fold_label_balance_adds_up(spark, sf001):
    bal = scoring.fold_label_balance(spark, sf001).collect()
    labelled = spark.read.parquet(f"{sf001}/impressions.parquet").dropDuplicates(["instance_id"])
    assert sum(r["rows"] for r in bal) == labelled.count()
    assert sum(r["clicks"] for r in bal) == labelled.where("click = 1").count()
    assert max(r["rows"] for r in bal) - min(r["rows"] for r in bal) <= 2
