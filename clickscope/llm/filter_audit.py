"""What each document filter removes alone, together with others, and in every order.

A document is described by the letters of the filters it fails. What a filter
removes depends on the documents only through the number of rows of each
combination of letters, so the texts are read once to find the letters, and all
orders are worked out on a table that does not grow with the documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.rows import DECISION_BYTES, row_keys
from clickscope.operators.lookup import attach
from clickscope.session import store

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
WORD_GAP = "[ \\t-\\r]+"


def own_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: A short, B repetitive, C capitals, D symbols."""
    words = F.array_remove(F.split(text, WORD_GAP), "")
    n = F.size(words)
    rules = [n < 200, 100 * F.size(F.array_distinct(words)) < 50 * n,
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(rule, 1 << k).otherwise(0) for k, rule in enumerate(rules)), F.lit(0))


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows (id, row, doc_id, text) whose text also stands in a row of smaller doc_id.

    Only texts whose hash occurs at two doc_ids are compared. They meet one row
    for each different text, with its smallest doc_id, so every copy takes one
    comparison however many there are.
    """
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    repeated = hashed.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    suspects = attach(hashed, repeated.select("hash"), "hash", "left_semi", limit_bytes=DECISION_BYTES)
    first = suspects.groupBy(F.col("hash").alias("first_hash"), F.col("text").alias("first_text")).agg(F.min("doc_id").alias("first_id"))
    same = (F.col("hash") == F.col("first_hash")) & (F.col("text") == F.col("first_text")) & (F.col("first_id") < F.col("doc_id"))
    return attach(suspects, first, same, "left_semi", limit_bytes=DECISION_BYTES)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, n, bits``: the filters that the rows of ``docs`` (doc_id, text, source) fail.

    A null text counts as empty, a null source as ''. Rows equal in all three
    columns form one result row that counts ``n``. Rows without doc_id are no
    copies of others, nor are rows with the doc_id of the first.
    """
    rows = docs.select(*row_keys(), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    own = rows.select("id", "row", "doc_id", "part", F.lit(1).alias("n"), own_failures(F.col("text")).alias("bits"))
    copies = later_copies(rows.select("id", "row", "doc_id", "text")).select(
        "id", "row", "doc_id", F.lit(None).cast("string").alias("part"), F.lit(0).alias("n"), F.lit(COPY).alias("bits"))
    return own.union(copies).groupBy("id", "row").agg(
        F.max("doc_id").alias("doc_id"), F.max("part").alias("part"), F.sum("n").alias("n"), F.bit_or("bits").alias("bits"))


def combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, n, good, toxic``: rows of each combination of failed filters, and the labelled ones among them.

    A document is good or toxic if any row of ``labels`` (doc_id, quality, toxic) says so.
    """
    said = lambda column: F.max(F.when(F.col(column) == 1, 1).otherwise(0))
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        said("quality").alias("good"), said("toxic").alias("toxic"))
    marked = attach(failed_filters(docs), marks, "doc_id", "left", limit_bytes=DECISION_BYTES)
    letters = F.concat(*(F.when(F.getbit("bits", F.lit(k)) == 1, f).otherwise("") for k, f in enumerate(FILTERS)))
    return marked.groupBy("part", letters.alias("fails")).agg(
        F.sum("n").alias("n"), *(F.coalesce(F.sum(F.col(c) * F.col("n")), F.lit(0)).alias(c) for c in ("good", "toxic")))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part of the corpus, order of the five filters and step in that order.

    ``kept`` documents are left after the step, ``removed`` go in it, ``redundant``
    ones fail its filter but went before, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are labelled documents among the removed, and
    ``shapley`` sums what the filter removes over all orders. An empty table has no parts.
    """
    orders = F.explode(F.lit(["".join(order) for order in permutations(FILTERS)]))
    each = store(combinations(docs, labels), "filter-combinations").withColumn("filter_order", orders).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    left = F.expr("translate(fails, left(filter_order, step - 1), '')")
    each = each.select("*", letter.alias("filter"), F.contains("fails", letter).alias("failed"), (left != F.col("fails")).alias("gone"))
    total = lambda rule, value="n": F.sum(F.when(rule, F.col(value)).otherwise(0)).cast("bigint")
    failed, gone = F.col("failed"), F.col("gone")
    found = each.groupBy("part", "filter_order", "step", "filter").agg(
        total(~failed & ~gone).alias("kept"), total(failed & ~gone).alias("removed"), total(failed & gone).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(failed & ~gone, "good").alias("good_lost"), total(failed & ~gone, "toxic").alias("toxic_lost"))
    over_orders = found.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return found.join(over_orders, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
