"""Tag jobs over ``user_tags``: vocabulary, per-row counts, chi-square scores,
selection of the best-scoring tags and per-tag click rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import tokens
from clickscope.operators.logs import dedupe_labelled
from clickscope.plans.common import impressions
from clickscope.plans.rows import KEY, both_logs
from clickscope.session import store


def labelled_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_labelled(impressions(spark, data_dir), ["user_tags", "click"])


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags of the labelled log with alphabetical indexes, document and total frequencies."""
    return tokens.vocabulary(labelled_tags(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of vocabulary tags per impression of both logs."""
    vocab = tokens.vocabulary(labelled_tags(spark, data_dir))
    rows = both_logs(spark, data_dir, ["user_tags"])
    return tokens.token_counts(rows, vocab, KEY).select(*KEY, "token", "n")


def token_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square score of every vocabulary tag against the click label."""
    return tokens.token_chi2(labelled_tags(spark, data_dir)).select("token", "n", "o1", "score")


def token_select_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 95 % of tags with the highest chi-square score, ties by code point order."""
    return tokens.select_percentile(tokens.token_chi2(labelled_tags(spark, data_dir)), 95.0)


def tag_token_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate of impressions carrying each tag."""
    return tokens.tag_rates(labelled_tags(spark, data_dir)).select("token", "rows", "clicks", "ctr")


def tag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: rows with tags, rows carrying a tag absent from the labelled vocabulary,
    and tag occurrences outside it — how far the unlabelled day's tags drift."""
    vocab = tokens.vocabulary(labelled_tags(spark, data_dir))
    rows = both_logs(spark, data_dir, ["user_tags"])
    return tokens.vocabulary_drift(rows, vocab, KEY)


def tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense vector for every tag of the labelled log, learned from the tags beside it.

    Also writes the mean tag vector of every impression of both logs.
    """
    # Repeats are removed once for all passes over the tags.
    rows = store(both_logs(spark, data_dir, ["user_tags"]), "impression-tags")
    vectors = store(tokens.token_vectors(rows.where("is_train")), "tag-vectors")
    store(tokens.mean_vectors(rows, vectors, KEY), "impression-tag-vectors")
    return vectors
