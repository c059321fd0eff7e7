"""Long-form helpers: many columns of one row as (column, value) rows.

Profiling dozens of columns with one ``count_distinct`` each makes Spark
expand every row once per distinct aggregate anyway. Unpivoting explicitly to
``(column, value)`` and grouping once does the same work in one scan and one
shuffle, and the partial aggregate removes repeated values on the map side, so
hot values never reach a single reducer in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(df: DataFrame, column: str) -> Column:
    """A column as text, one-to-one for its type (used for grouping in long form)."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return F.col(column)
    return F.col(column).cast("string")


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
            name_col: str = "column", value_col: str = "value",
            value_exprs: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row and listed column: ``keep..., name_col, value_col`` (text)."""
    value_exprs = value_exprs or {}
    pairs = [F.struct(F.lit(c).alias(name_col),
                      value_exprs.get(c, as_text(df, c)).alias(value_col)) for c in columns]
    return df.select(*keep, F.inline(F.array(*pairs)))


def non_null_count(flag_col: str | Column) -> Column:
    """Count of rows where a boolean is true."""
    flag = F.col(flag_col) if isinstance(flag_col, str) else flag_col
    return F.sum(F.when(flag, 1).otherwise(0)).cast("bigint")
