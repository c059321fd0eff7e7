"""Smallest sets of columns that determine another column."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import store


def distinct_counts(rows: DataFrame, sets: Sequence[int]) -> dict[int, int]:
    """Distinct combinations in ``values`` of each set of columns, all counted in one job.

    A set is a number whose bit k stands for the k-th entry of ``values``.
    """
    chosen = F.filter("values", lambda _, k: F.getbit(F.col("columns"), k) == 1)
    each = rows.select("values", F.explode(F.lit(list(sets))).alias("columns")).select("columns", chosen.alias("part"))
    return {r["columns"]: r["n"] for r in each.distinct().groupBy("columns").agg(F.count(F.lit(1)).alias("n")).collect()}


def minimal_determinants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, determinant, size``: every smallest set of ``columns`` that determines another of them.

    A set determines a column if no two rows agree on the set (null with null
    only) and differ in the column: adding the column then makes no more
    distinct combinations. Sets are tried by size. Left out are those that
    contain a found set or one of whose columns the others determine, since no
    such set is a smallest one. A column with one value has the empty set.
    """
    columns = sorted(columns)
    bit = {c: 1 << k for k, c in enumerate(columns)}
    values = F.array(*(F.col(c).cast("string") for c in columns)).alias("values")
    rows = store(df.select(*columns).distinct().select(values), "column-values")
    found: dict[str, list[int]] = {c: [] for c in columns}
    counts = {0: 1}
    determined = lambda c, chosen: any(known & chosen == known for known in found[c])
    for size in range(len(columns)):
        tried = [(sum(bit[c] for c in names), names) for names in combinations(columns, size)]
        # No column of the set follows from the others.
        tried = [chosen for chosen, names in tried if not any(determined(c, chosen - bit[c]) for c in names)]
        open_pairs = [(chosen, c) for chosen in tried for c in columns if not chosen & bit[c] and not determined(c, chosen)]
        if not open_pairs:
            break
        needed = {chosen | bit[c] for chosen, c in open_pairs} | {chosen for chosen, _ in open_pairs}
        missing = sorted(needed - counts.keys())
        if missing:
            counts |= distinct_counts(rows, missing)
        for chosen, c in open_pairs:
            if counts.get(chosen, 0) == counts.get(chosen | bit[c], 0) > 0:
                found[c].append(chosen)
    result = [(c, ",".join(n for n in columns if bit[n] & chosen), bin(chosen).count("1")) for c in columns for chosen in found[c]]
    return df.sparkSession.createDataFrame(result, "column string, determinant string, size int")
