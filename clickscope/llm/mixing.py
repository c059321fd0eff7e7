"""Mixing sources to target weights by capped water-filling and seeded sampling.

Everything here is DataFrame functions. Only sources, digits of a hash and
their sums are ever brought together, never the documents of a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.lookup import attach
from clickscope.operators.ranking import rank_within
from clickscope.session import materialize, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
# The sampling hash is read in digits of 12 bits; three digits tell about
# 7 * 10**10 documents of a source apart.
DIGIT_BITS, DIGITS = 12, 3


def fill(sources: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` to (source, source_size): each source's share of all words.

    Sources in code point order, null last, weigh ``weights`` in turn. Targets
    above ``max_epochs`` times their source are cut to that, and the rest is
    shared out again by weight, until none is above.
    """
    ranked = rank_within(sources.withColumn("none", F.col("source").isNull()), None, ["none", "source"])
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights)).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                       (F.col("source_size") * max_epochs).cast("double").alias("cap")))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        # All words not taken by sources at their cap, for each unit of weight.
        full = F.col("cap") <= F.col("weight") * level
        used, open_weight = ranked.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (raised := (total - (used or 0.0)) / open_weight) <= level:
            break
        level = raised
    return ranked.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _placed(seed: int) -> list[Column]:
    """A row's source, with null as a value of its own, and its place in the sampling order."""
    source = F.col("source").cast("string")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")), 64 - DIGIT_BITS * DIGITS)
    return [F.coalesce(source, F.lit("")).alias("name"), source.isNull().alias("none"), place.alias("hash")]


KEY = ["name", "none"]


def _copies() -> Column:
    return F.col("whole") + (F.col("hash") < F.col("cut")).cast("int")


def _cuts(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """For each source its target, how many times it is taken whole, and up to which hash once more."""
    source = F.when(~F.col("none"), F.col("name"))
    sources = fill(sized.groupBy(source.alias("source")).agg(F.sum("size").alias("source_size")), weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    left = F.col("target") - whole * F.col("source_size")
    state = materialize(sources.select(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("none"),
        "source_size", "target", whole.alias("whole"), left.alias("left"), F.lit(0).cast("bigint").alias("below")))
    for digit in range(DIGITS):
        # ``below`` has the first digits of the hash at which a source's sum
        # passes what is left; each round finds one more from 4,096 sums.
        shift = DIGIT_BITS * (DIGITS - digit - 1)
        near = attach(sized, state.select(*KEY, "below"), KEY, "inner").where(
            F.shiftright("hash", shift + DIGIT_BITS) == F.col("below"))
        sums = near.groupBy(*KEY, F.shiftright("hash", shift).alias("at")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy(*KEY).orderBy("at"))
        passed = attach(sums.withColumn("upto", upto), state.select(*KEY, "left"), KEY, "inner").where("upto > left").groupBy(*KEY).agg(
            F.min(F.struct("at", "words", "upto")).alias("first"))
        # Only a source without words has no sum that passes.
        state = materialize(state.join(passed, KEY, "left").select(
            *KEY, "source_size", "target", "whole",
            (F.col("left") - F.coalesce(F.col("first.upto") - F.col("first.words"), F.lit(0))).alias("left"),
            F.coalesce("first.at", F.shiftleft("below", DIGIT_BITS)).alias("below"),
            F.coalesce("first.words", F.lit(0)).alias("words")))
    # The last one is taken if the sum is then closer to the target.
    last = (2 * F.col("left") > F.col("words")).cast("int")
    return state.select(*KEY, "source_size", "target", "whole", (F.col("below") + last).alias("cut"))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    path = scratch_path(docs.sparkSession, "sizes")
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), size.alias("size"), *_placed(seed)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How much of every document a mix takes, so that each source meets its target.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns
    doc_id, size (words; null text: 0), source_size, target (the source's),
    taken (size times copies) and copies. Every document of a source is taken
    as many whole times as its target holds the source; what is left of the
    target goes to the documents with the lowest seeded hashes, up to the one
    that brings the sum closest. Reruns agree, and rows with one doc_id are
    treated alike. An empty table gives an empty mix; sources without words
    take nothing.
    """
    sized = _sized(docs, seed)
    return attach(sized, _cuts(sized, weights, max_epochs), KEY, "inner").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"), _copies().alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The documents that ``mix`` takes, with all their columns and the number of ``copies`` to read.

    A column already named ``copies`` is replaced.
    """
    cuts = _cuts(_sized(docs, seed), weights, max_epochs)
    columns = [c for c in docs.columns if c.lower() != "copies"]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"), *_placed(seed))
    return attach(packed, cuts, KEY, "inner").where(_copies() > 0).select("doc.*", _copies().alias("copies"))
