"""Dense 0-based ranks over large inputs without a single-task window.

``row_number()`` over a window without a partition key, or with a hot one,
sorts everything in one task. Here the rows are range-partitioned and sorted
by the ordering, each row gets its position inside its sorted partition, and
a small table of partition sizes turns that into a global position. The rank
within a group is the global position minus the group's first position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.lookup import attach
from clickscope.session import materialize


def rank_within(df: DataFrame, group_col: str | None, order_cols: Sequence[str],
                out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based rank of each row within ``group_col`` by ``order_cols``.

    The ordering must be unique within a group (add an id as the last key).
    ``group_col`` None ranks over the whole input.
    """
    keys = ([group_col] if group_col else []) + list(order_cols)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Position inside the sorted partition: the low 33 bits of the monotonic id.
    placed = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            (F.monotonically_increasing_id()
                             - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"))
    placed = materialize(placed)
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a few thousand rows at most, so one task is fine.
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
                           .alias("_offset"))
    glob = placed.join(F.broadcast(offsets), "_pid").withColumn("_global", F.col("_offset") + F.col("_pos"))
    if group_col:
        # One row per group; broadcast only when its checked size allows.
        firsts = glob.groupBy(F.col(group_col).alias("_group")).agg(F.min("_global").alias("_first"))
        # Rows without a group are a group of their own.
        ranked = attach(glob, firsts, F.col(group_col).eqNullSafe(F.col("_group")), "inner").drop("_group")
    else:
        ranked = glob.withColumn("_first", F.lit(0).cast("bigint"))
    return ranked.withColumn(out, F.col("_global") - F.col("_first")).drop(
        "_pid", "_pos", "_offset", "_global", "_first")
