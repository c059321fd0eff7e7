"""Attaching a small per-key table (counts, codes, rates) to every row.

The lookup is materialised once in the shared checkpoint folder, so its
inputs are scanned once and its lineage is cut; a long table holding many
features is written partitioned by feature name, so each join reads only
its own part. Its checked size then decides
the join: when its row count times its row width stays under a byte limit it
is broadcast and the large side is not shuffled at all; above that, a shuffle
join runs and adaptive execution splits skewed partitions of the large side.

Many lookups at once go through ``attach_all``, by hashes of their keys. A few
small ones are joined. With more of them a row finds all values in one step, as
dozens of joins make code too long to be compiled, and that costs far more.
Those too large to broadcast meet narrow rows of (row number, lookup, key), so
a wide table is shuffled once, by row number, and not once for each lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.session import materialize, scratch_path, store

# Session setting that overrides the broadcast limit (bytes).
BROADCAST_BYTES_CONF = "spark.clickscope.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Up to so many small lookups are joined one after the other.
MOST_JOINS = 12
# Width assumed per text value; key texts here are ids, codes and short strings.
TEXT_WIDTH = 48


def prepare(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a lookup table and return it with its row count."""
    stored = materialize(lookup)
    return stored, stored.count()


def _texts(df: DataFrame, skip: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.StringType, T.BinaryType)) and f.name not in skip]


def _text_bytes(df: DataFrame, skip: Sequence[str] = ()) -> Column:
    """Total bytes of the text columns (all rows of the group)."""
    total = F.lit(0).cast("bigint")
    for c in _texts(df, skip):
        total = total + F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("bigint")
    return total


def measure(stored: DataFrame) -> tuple[int, int]:
    """Row count and total text bytes of a materialised table, in one pass."""
    row = stored.agg(F.count(F.lit(1)).alias("n"), _text_bytes(stored).alias("b")).first()
    return row["n"], row["b"]


# A long lookup table stored in parts, with the rows and the text bytes of each part.
Parts = tuple[DataFrame, dict[str, int], dict[str, int]]
PrepareParts = Callable[[DataFrame | None, str], Parts]


def measure_parts(stored: DataFrame, by: str) -> Parts:
    """A stored table with the row count and the text bytes of each part (keys such as tag lists can be far longer than ids)."""
    parts = stored.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                                   _text_bytes(stored, skip=[by]).alias("b")).collect()
    return stored, {r[by]: r["n"] for r in parts}, {r[by]: r["b"] for r in parts}


def prepare_parts(lookup: DataFrame, by: str) -> Parts:
    """Write a long lookup table (many features, one text column ``by`` naming
    the feature) as Parquet partitioned by ``by`` below the shared folder.

    A join that filters on ``by`` reads only its own part (partition pruning), so
    attaching many features from one table does not rescan it per feature.
    """
    spark = lookup.sparkSession
    path = scratch_path(spark, "lookup")
    lookup.write.partitionBy(by).parquet(path)
    return measure_parts(spark.read.schema(lookup.schema).parquet(path), by)


def _width(dtype: T.DataType) -> int:
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return TEXT_WIDTH
    if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, T.ShortType):
        return 2
    if isinstance(dtype, (T.ByteType, T.BooleanType)):
        return 1
    return 16


def row_width(df: DataFrame, texts: bool = True) -> int:
    """Estimated bytes per row from the schema (texts at ``TEXT_WIDTH``, or
    left out with ``texts=False`` when their measured bytes are added apart)."""
    return 8 + sum(_width(f.dataType) for f in df.schema.fields
                   if texts or not isinstance(f.dataType, (T.StringType, T.BinaryType)))


def estimated_bytes(lookup: DataFrame, rows: int, text_bytes: int | None = None) -> int:
    """Size of ``lookup``: fixed-width columns from the schema, texts measured
    when ``text_bytes`` is known and estimated otherwise."""
    if text_bytes is None:
        return rows * row_width(lookup)
    return rows * row_width(lookup, texts=False) + text_bytes


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_BYTES_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def choose_broadcasts(sizes: dict, limit: int) -> set:
    """Names of the lookups to broadcast in one chain of joins.

    Joins chained over the same rows run in one stage, where every broadcast
    table is held in executor memory at once, so their sizes share one
    budget: the smallest lookups are taken first while the running total
    stays within ``limit``; the others are shuffle-joined.
    """
    chosen, used = set(), 0
    for name, size in sorted(sizes.items(), key=lambda kv: (kv[1], kv[0])):
        if used + size > limit:
            break
        chosen.add(name)
        used += size
    return chosen


def attach(df: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column, how: str = "left",
           rows: int | None = None, limit_bytes: int | None = None,
           text_bytes: int | None = None, broadcast: bool | None = None) -> DataFrame:
    """Join ``lookup`` to ``df``, broadcasting it only when its checked size is small.

    Pass ``rows`` (and ``text_bytes``, the total bytes of its text columns)
    when ``lookup`` is already materialised and measured; otherwise it is
    materialised and measured here. ``broadcast`` passes a decision already
    taken for a whole chain of joins (see ``choose_broadcasts``).
    """
    if broadcast is None:
        if rows is None:
            lookup = materialize(lookup)
            rows, text_bytes = measure(lookup)
        limit = limit_bytes if limit_bytes is not None else broadcast_limit(df)
        broadcast = estimated_bytes(lookup, rows, text_bytes) <= limit
    return df.join(F.broadcast(lookup) if broadcast else lookup, on, how)


class Lookup(NamedTuple):
    """Values to attach where a row's ``key`` equals the ``key`` column of ``table``, which has ``rows`` rows."""

    key: Column
    table: DataFrame
    rows: int

    @property
    def values(self) -> list[str]:
        return [c for c in self.table.columns if c != "key"]

    @property
    def bytes(self) -> int:
        """Size in memory: two hashes in place of each key, and its values."""
        return 8 * self.rows * (len(self.table.columns) + 2)


def attach_all(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Add the numeric value columns of every lookup; null where a key is null or unknown.

    Values travel as doubles, which hold counts and codes exactly up to 2**53.
    """
    df = df.drop(*[v for look in lookups for v in look.values])
    chosen = sorted(choose_broadcasts({k: look.bytes for k, look in enumerate(lookups)}, broadcast_limit(df)))
    if len(chosen) <= MOST_JOINS:
        large = [look for k, look in enumerate(lookups) if k not in chosen]
        out = _gather(df, large) if large else df
        for look in (lookups[k] for k in chosen):
            table = look.table.where("key is not null").select(F.xxhash64("key").alias("_hash"), F.hash("key").alias("_check"), *look.values)
            same = (F.xxhash64(look.key) == F.col("_hash")) & (F.hash(look.key) == F.col("_check"))
            out = out.join(F.broadcast(table), same, "left").drop("_hash", "_check")
        return out
    held = {k: table for k, table in zip(chosen, _hold([lookups[k] for k in chosen])) if table}
    small, large = [lookups[k] for k in held], [look for k, look in enumerate(lookups) if k not in held]
    out = _gather(df, large) if large else df
    if not small:
        return out
    found = _finder(df, list(held.values()))(F.array(*[F.xxhash64(look.key) for look in small]))
    places = enumerate((look, v) for look in small for v in look.values)
    return out.withColumn("_found", found).select(
        *out.columns, *[F.col("_found")[k].cast(look.table.schema[v].dataType).alias(v) for k, (look, v) in places])


def _hold(lookups: Sequence[Lookup]) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """Each lookup as sorted hashes of its keys and their values; None if two of its keys share a hash."""
    if not lookups:
        return []
    # All nulls have one hash, so a null key finds nothing as long as no table has one.
    tables = [look.table.where("key is not null").select(
        F.lit(k).alias("part"), F.xxhash64("key").alias("hash"), F.array(*[F.col(v).cast("double") for v in look.values]).alias("found"))
        for k, look in enumerate(lookups)]
    every = reduce(DataFrame.union, tables).toArrow()
    held = []
    for k, look in enumerate(lookups):
        own = every.filter(pc.equal(every["part"], k)).combine_chunks()
        hashes = own["hash"].to_numpy()
        order = np.argsort(hashes)
        values = pc.list_flatten(own["found"]).to_numpy().astype(float).reshape(-1, len(look.values))
        held.append((hashes[order], values[order]) if len(np.unique(hashes)) == len(hashes) else None)
    return held


def _finder(df: DataFrame, held: list[tuple[np.ndarray, np.ndarray]]) -> Callable[[Column], Column]:
    """A function from a row's hashed keys, one for each lookup, to all values found."""
    shared = df.sparkSession.sparkContext.broadcast(held)

    @F.arrow_udf("array<double>")
    def find(keys: pa.Array) -> pa.Array:
        wanted = keys.flatten().to_numpy().reshape(len(keys), -1)
        found = []
        for k, (hashes, values) in enumerate(shared.value):
            own = np.full((len(keys), values.shape[1]), np.nan)
            if len(hashes):
                at = np.minimum(np.searchsorted(hashes, wanted[:, k]), len(hashes) - 1)
                known = hashes[at] == wanted[:, k]
                own[known] = values[at[known]]
            found.append(own)
        row = np.concatenate(found, axis=1)
        ends = np.arange(len(row) + 1, dtype=np.int32) * row.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(row.ravel(), from_pandas=True))

    return find


def _gather(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Attach lookups of any size with one shuffle of the wide rows."""
    # Stored, so that a task that runs again finds the same row numbers.
    numbered = store(df.withColumn("_row", F.monotonically_increasing_id()), "numbered")

    def hashed(part: int, key: Column) -> list[Column]:
        # Keys can be long texts; two hashes tell even billions of them apart.
        return [F.lit(part).alias("part"), F.xxhash64(key).alias("hash"), F.hash(key).alias("check")]

    keys = F.array(*[F.when(look.key.isNotNull(), F.struct(*hashed(k, look.key))) for k, look in enumerate(lookups)])
    narrow = numbered.select("_row", F.inline(F.array_compact(keys)))
    tables = [look.table.select(*hashed(k, F.col("key")), F.array(*[F.col(v).cast("double") for v in look.values]).alias("found"))
              for k, look in enumerate(lookups)]
    found = narrow.join(reduce(DataFrame.union, tables), ["part", "hash", "check"]).groupBy("_row").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "found"))).alias("_found"))
    values = [F.col("_found")[k][j].cast(look.table.schema[v].dataType).alias(v)
              for k, look in enumerate(lookups) for j, v in enumerate(look.values)]
    return numbered.join(found, "_row", "left").select(*df.columns, *values)
