"""Connected components of an edge table, without gathering a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import scratch_path


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "edges")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a, b: bigint) the smallest node it is linked to.

    Returns (node, component). Each round re-links every node's larger
    neighbours, then its smaller ones, to its smallest neighbour; the table
    becomes a set of stars after a number of rounds that grows with the
    logarithm of the longest path. Minima are combined before the shuffle, so
    a node with very many links is no hot group. Loops and repeated edges are
    allowed, rows with a null end are ignored, and an empty table gives one.
    """
    current = _stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node smaller than all its neighbours keeps its links to them.
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        current = _stored(small.select("e.*").where("a <> b").distinct())
        found = current.agg(F.count(F.lit(1)), F.sum(F.col("b").cast("decimal(38,0)")),
                            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
