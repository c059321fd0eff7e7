"""Readers and writers: declared schemas, tab-separated logs, the submission file."""

import os
import tempfile

from clickscope.sources.logs import (
    IMPRESSION_COLUMNS,
    IMPRESSION_SCHEMA,
    read_tsv_log,
    write_submission,
)


def _tsv_line(values):
    return "\t".join(values) + "\n"


def test_tsv_log_reads_with_declared_types_and_missing_words(spark):
    folder = tempfile.mkdtemp(prefix="tsv-test-")
    path = os.path.join(folder, "train.txt")
    # Two made-up impressions: the second has empty and 'nan' fields.
    first = {c: "1" for c in IMPRESSION_COLUMNS}
    first.update({"creative_is_jump": "True", "app_paid": "False", "app_cate_id": "19.0",
                  "user_tags": "a,b,", "osv": " 7 ", "make": "OPPO R9"})
    second = dict(first)
    second.update({"instance_id": "2", "click": "0", "app_id": "", "model": "nan", "make": "NA"})
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(_tsv_line(IMPRESSION_COLUMNS))
        fh.write(_tsv_line([first[c] for c in IMPRESSION_COLUMNS]))
        fh.write(_tsv_line([second[c] for c in IMPRESSION_COLUMNS]))
    df = read_tsv_log(spark, path)
    assert df.schema == IMPRESSION_SCHEMA
    rows = {r["instance_id"]: r for r in df.collect()}
    assert rows[1]["creative_is_jump"] is True and rows[1]["app_paid"] is False
    assert rows[1]["app_cate_id"] == 19.0 and rows[1]["osv"] == " 7 " and rows[1]["user_tags"] == "a,b,"
    assert rows[2]["app_id"] is None and rows[2]["model"] is None and rows[2]["make"] is None


def test_submission_is_csv_with_header(spark):
    folder = tempfile.mkdtemp(prefix="submission-test-")
    scores = spark.createDataFrame([(1, 0.25), (2, 0.5)], "instance_id bigint, predicted_score double")
    write_submission(scores, os.path.join(folder, "out"))
    back = spark.read.option("header", True).csv(os.path.join(folder, "out"))
    assert back.columns == ["instance_id", "predicted_score"]
    assert sorted((int(r[0]), float(r[1])) for r in back.collect()) == [(1, 0.25), (2, 0.5)]
