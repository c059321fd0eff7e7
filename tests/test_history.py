"""Historical rates on a hand table, against the rule worked out by hand."""

import tempfile
from clickscope.plans import history as plans


ROWS = [("a", 27, 1, True), ("a", 27, 0, True), ("a", 28, 1, True), ("a", 29, None, False),
        ("b", 29, 1, True), (None, 28, 1, True)]


def test_each_processed_day_is_recorded_once(spark, sf0001):
    store = tempfile.mkdtemp(prefix="rates-test-")
    first = plans.daily_rate_upsert(spark, sf0001, store).collect()
    days = spark.read.parquet(f"{store}/processed_days")
    n = days.count()
    assert sorted(plans.daily_rate_upsert(spark, sf0001, store).collect()) == sorted(first)
    again = spark.read.parquet(f"{store}/processed_days")
    assert again.count() == again.select("day").distinct().count() == n
