"""Label contingency tables: chi-square tests of columns against the click label
and pivoted click / non-click counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.stats import chi2_sf
from clickscope.operators.reshape import non_null_count, unpivot


def chi2_contingency(df: DataFrame, columns: Sequence[str], label: str = "click",
                     yates: bool = True) -> DataFrame:
    """Chi-square test of independence of each column against a 0/1 label.

    Per column the value-by-label table is built in one scan for all columns
    (unpivot, partial aggregate). Expected counts need the column's totals,
    a table with one row per tested column that is broadcast to the cells.
    With one degree of freedom each |o - e| is first reduced by up to 0.5.
    The statistic and p-value are null when dof = 0 or a label class is empty.
    """
    cells = (unpivot(df, columns, keep=[label]).where(F.col("value").isNotNull())
             .groupBy("column", "value").agg(non_null_count(F.col(label) == 0).alias("o0"),
                                             non_null_count(F.col(label) == 1).alias("o1")))
    totals = cells.groupBy("column").agg(F.count(F.lit(1)).alias("n_values"),
                                         F.sum("o0").alias("t0"), F.sum("o1").alias("t1"))
    joined = cells.join(F.broadcast(totals), "column")
    total = F.col("t0") + F.col("t1")
    row_total = F.col("o0") + F.col("o1")
    dof = F.col("n_values") - 1

    def term(o, t):
        e = row_total * F.col(t) / total
        diff = F.abs(F.col(o) - e)
        if yates:
            diff = F.when(dof == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
        return F.when(e > 0, diff * diff / e).otherwise(F.lit(0.0))

    stat = joined.groupBy("column", "n_values", "t0", "t1").agg(
        F.sum(term("o0", "t0") + term("o1", "t1")).alias("statistic"))
    valid = (F.col("n_values") > 1) & (F.col("t0") > 0) & (F.col("t1") > 0)
    out = stat.select("column", F.col("n_values").cast("bigint").alias("n_values"),
                      F.when(valid, F.col("statistic")).alias("statistic"),
                      (F.col("n_values") - 1).cast("bigint").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("statistic").isNotNull(),
                                            chi2_sf("statistic", "dof")))


def label_pivot(df: DataFrame, row: str, label: str = "click") -> DataFrame:
    """Rows with label 0 and 1 per value of ``row``; missing cells are 0.

    The label values are given, so the pivot needs no extra job to find them.
    """
    return (df.where(F.col(label).isNotNull() & F.col(row).isNotNull())
            .groupBy(row).agg(non_null_count(F.col(label) == 0).alias("n_click_0"),
                              non_null_count(F.col(label) == 1).alias("n_click_1")))
