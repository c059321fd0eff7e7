"""Jobs over stored model scores and the fold assignment of the labelled log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import scores
from clickscope.operators.logs import dedupe_labelled
from clickscope.plans.common import impressions, impressions_test, score_runs
from clickscope.session import scratch_path, store
from clickscope.sources.logs import write_submission


def ensemble_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the fold probabilities per run and unlabelled impression."""
    return scores.ensemble(score_runs(spark, data_dir)).select(
        "run_id", "instance_id", "predicted_score", "n_folds")


def logloss_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold log loss of stored runs, per fold and per run."""
    labels = dedupe_labelled(impressions(spark, data_dir), ["click"])
    return scores.out_of_fold_loss(score_runs(spark, data_dir), labels)


def test_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity figures of the test probabilities per run and fold."""
    return scores.test_summary(score_runs(spark, data_dir))


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every unlabelled impression was scored by every fold of each run."""
    return scores.coverage(score_runs(spark, data_dir), impressions_test(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1024) -> DataFrame:
    """Five folds of the labelled log, balanced within each click class and repeatable."""
    labelled = dedupe_labelled(impressions(spark, data_dir), ["click"])
    return scores.stratified_folds(labelled, k, seed)


def fold_label_balance(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1024) -> DataFrame:
    """Rows, clicks and click share per fold, to check the stratified assignment."""
    folds = stratified_folds(spark, data_dir, k, seed)
    return folds.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("click") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"),
        F.avg((F.col("click") == 1).cast("double")).alias("click_share"))


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean predicted score against observed click share per score decile of each run's validation scores."""
    labels = dedupe_labelled(impressions(spark, data_dir), ["click"])
    return scores.calibration(score_runs(spark, data_dir), labels, bins)


def blend_submission(spark: SparkSession, data_dir: str, weights: dict[int, float] | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """All stored runs blended by weight into one score per unlabelled impression.

    Writes ``submission`` (CSV) and ``report`` (JSON: impressions, those
    without a score, mean predicted score) below ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "blend")
    blended = store(scores.blend(score_runs(spark, data_dir), impressions_test(spark, data_dir), weights), "blended")
    write_submission(blended, os.path.join(out_dir, "submission"))
    blended.agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("n_runs") == 0).alias("without_score"),
                F.avg("predicted_score").alias("mean_predicted_score")
                ).write.mode("overwrite").json(os.path.join(out_dir, "report"))
    return blended
