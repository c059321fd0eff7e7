"""Preparing the two logs for analysis: one row per impression, one stacked table.

A repeated delivery repeats the whole row, so keeping one row per
``instance_id`` is exact. Projecting the needed columns *before* removing the
repeats keeps the shuffle narrow: only those columns cross the network, and
the partial aggregate drops repeats on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_labelled(impressions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``instance_id`` of the labelled log, keeping ``columns``.

    Copies are equal in every column, so distinct rows are distinct ids, and
    the rows are hashed instead of sorted.
    """
    cols = list(dict.fromkeys(["instance_id", *(columns or impressions.columns)]))
    return impressions.select(*cols).distinct()


def stack_logs(impressions: DataFrame, impressions_test: DataFrame,
               columns: Sequence[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Both logs as one table with ``is_train`` (true for labelled rows).

    The labelled log loses its repeats (unless ``dedupe`` is false); the
    unlabelled one is kept as is. ``click`` is null for unlabelled rows.
    An id present in both logs gives two rows, told apart by ``is_train``.
    """
    wanted = list(columns or impressions.columns)
    train_cols = [c for c in wanted if c in impressions.columns]
    test_cols = [c for c in wanted if c in impressions_test.columns]
    train = dedupe_labelled(impressions, train_cols) if dedupe else impressions.select(
        *dict.fromkeys(["instance_id", *train_cols]))
    test = impressions_test.select(*dict.fromkeys(["instance_id", *test_cols]))
    train = train.withColumn("is_train", F.lit(True))
    test = test.withColumn("is_train", F.lit(False))
    if "click" in train.columns and "click" not in test.columns:
        test = test.withColumn("click", F.lit(None).cast(train.schema["click"].dataType))
    return train.unionByName(test, allowMissingColumns=True)
