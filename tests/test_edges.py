"""Hand tables for values at edges: bin borders, very large ids, missing groups, table layouts."""

import os
import tempfile

from clickscope.functions.text import value_text
from clickscope.operators.encoding import label_dictionary
from clickscope.operators.groups import histogram
from clickscope.operators.ranking import rank_within
from clickscope.plans import streams


def test_a_value_on_a_bin_edge_belongs_to_the_upper_bin(spark):
    values = spark.createDataFrame([(0,), (33,), (44,)], "n bigint")
    assert {r["bin"]: r["n"] for r in histogram(values, "n", 40).where("n > 0").collect()} == {1: 1, 31: 1, 40: 1}


def test_codes_of_ids_beyond_doubles_keep_their_order(spark):
    ids = [2**53 + k for k in (5, 1, 0, 3, 2, 4)]
    rows = label_dictionary(spark.createDataFrame([(i,) for i in ids], "adid bigint"), ["adid"]).collect()
    assert {int(r["value"]): r["code"] for r in rows} == {2**53 + k: k for k in range(6)}


def test_rows_without_a_group_are_ranked_too(spark):
    rows = spark.createDataFrame([(1, 0), (1, 1), (None, 2), (None, 3)], "g int, id int")
    assert sorted((r["id"], r["rank"]) for r in rank_within(rows, "g", ["id"]).collect()) == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_streams_read_a_folder_of_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="layout-test-")
    spark.read.parquet(f"{sf0001}/impressions.parquet").repartition(3).write.parquet(os.path.join(folder, "impressions.parquet"))
    for job in (streams.stream_ctr_by_ad, streams.stream_historical_rate, streams.stream_dedupe_impressions):
        one, parts = job(spark, sf0001), job(spark, folder)
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts).count() == 0


def test_doubles_keep_their_value_as_plain_text(spark):
    rows = spark.createDataFrame([(19.0,), (6.5,), (12345678.25,), (0.00012,), (None,)], "app_id double")
    texts = [r[0] for r in rows.select(value_text("app_id", rows.schema["app_id"].dataType)).collect()]
    assert texts == ["19.0", "6.5", "12345678.25", "0.00012", "-1.0"]
