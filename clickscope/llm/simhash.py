"""Near-duplicate documents by 64-bit SimHash fingerprints and anchor points.

The 64 bits are cut into three blocks of 21, 21 and 22. If two fingerprints
differ in at most four (up to five) bits, they differ in at most one bit of
some block. The anchors of a block are the 4,096 words of the binary Golay
code, which covers every 23-bit value within three bits. A fingerprint's home is its
nearest anchor, and it is copied to every anchor within four bits (covering
radius plus the one differing bit); so it meets each near fingerprint at that
one's home. Only there are fingerprints compared, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.components import components
from clickscope.llm.rows import row_keys, with_decisions
from clickscope.llm.words import slices
from clickscope.operators.lookup import attach
from clickscope.session import scratch_path, store

BLOCKS = ((0, 21), (21, 21), (42, 22))
GOLAY_POLYNOMIAL = 0b101011100011
# Fingerprints of one side of a cell: bounds a task's distance table.
CELL_ROWS = 2000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles (XXH64, seed 42); 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stop = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.concatenate([[0], stop[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(start[:n].tolist(), stop[len(words) - n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        part = hashes[k:k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, id, row, fp) of every row; the unsigned fingerprint is kept in a signed bigint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "id", "row")), pa.array(found.view(np.int64))],
                                             ["doc_id", "id", "row", "fp"])

    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *row_keys())
    return read.mapInArrow(run, "doc_id bigint, id bigint, row bigint, fp bigint")


def _golay_remainder(x: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit values by the code's polynomial; 0 for code words only."""
    for k in range(22, 10, -1):
        x = np.where(x >> k & 1, x ^ (GOLAY_POLYNOMIAL << (k - 11)), x)
    return x


# A remainder is the exclusive or of its bytes' remainders, and each of the
# 2,048 remainders belongs to exactly one error of three bits or fewer.
_BYTE_REMAINDERS = [_golay_remainder(np.arange(256) << k & 0x7FFFFF) for k in (0, 8, 16)]
_ERRORS = np.zeros(1 << 11, np.int64)
_BITS = [0, *(1 << k for k in range(23))]
_FEW = np.unique([a | b | c for a in _BITS for b in _BITS for c in _BITS])
_ERRORS[_golay_remainder(_FEW)] = _FEW


def nearest_anchor(value: np.ndarray) -> np.ndarray:
    """The Golay code word within three bits of each 23-bit value."""
    a, b, c = _BYTE_REMAINDERS
    return value ^ _ERRORS[a[value & 255] ^ b[value >> 8 & 255] ^ c[value >> 16]]


def anchors(fp: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Row numbers, anchor numbers and whether they are the rows' homes."""
    rows = np.arange(len(fp))
    for block, (shift, width) in enumerate(BLOCKS):
        value = (fp >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
        home = nearest_anchor(value)
        yield rows, home | block << 23, True
        near = np.sort(np.stack([home, *(nearest_anchor(value ^ (1 << k)) for k in range(width))], axis=1), axis=1)
        fresh = np.ones(near.shape, bool)
        fresh[:, 1:] = near[:, 1:] != near[:, :-1]
        row, k = np.nonzero(fresh)
        yield row, near[row, k] | block << 23, False


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links in a rows x columns table, enough to connect the same nodes."""
    row, col = np.nonzero(near)
    if len(row) <= sum(near.shape):
        return row, col
    rows_left, cols_left = near.any(axis=1), np.ones(near.shape[1], bool)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    for seed in np.flatnonzero(rows_left):
        if not rows_left[seed]:
            continue
        rows_left[seed] = False
        queue = [seed]
        while queue:
            r = queue.pop()
            cols = np.flatnonzero(near[r] & cols_left)
            cols_left[cols] = False
            links.append((np.full(len(cols), r), cols))
            for c in cols:
                more = np.flatnonzero(near[:, c] & rows_left)
                rows_left[more] = False
                links.append((more, np.full(len(more), c)))
                queue.extend(more)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def near_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits.

    ``distinct`` has one row (fp, node) for each different fingerprint. An
    anchor's rows are dealt into cells of about ``CELL_ROWS`` x ``CELL_ROWS``,
    so no task holds a whole group, however many copies meet at one anchor.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("the anchors find pairs of up to five differing bits")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 20_000):
                batch = whole.slice(k, 20_000)
                fp = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
                for rows, anchor, home in anchors(fp):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchor), pa.array(np.full(len(rows), home)),
                        *(batch.column(c).take(pa.array(rows)) for c in ("fp", "node"))], ["anchor", "home", "fp", "node"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchor", "ascending"), ("home", "ascending")])
        anchor, home, fp, node = (table.column(c).to_numpy() for c in ("anchor", "home", "fp", "node"))
        fp = fp.view(np.uint64)
        edges = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
        links = [(node[:0], node[:0])]
        for start, stop in zip(edges[:-1], edges[1:]):
            middle = start + np.searchsorted(home[start:stop], True)
            left, right = slice(middle, stop), slice(start, middle)
            near = np.zeros((stop - middle, middle - start), bool)
            for k in range(0, len(near), 200):
                near[k:k + 200] = np.bitwise_count(fp[left][k:k + 200, None] ^ fp[right]) <= max_bits
            near &= node[left][:, None] != node[right]
            if near.any():
                row, col = spanning_links(near)
                links.append((node[left][row], node[right][col]))
        return pa.table({name: np.concatenate(x) for name, x in zip("ab", zip(*links))})

    path = scratch_path(distinct.sparkSession, "anchors")
    distinct.mapInArrow(place, "anchor bigint, home boolean, fp bigint, node bigint").write.parquet(path)
    placed = distinct.sparkSession.read.parquet(path)
    # At most 3 x 4,096 rows, whatever the input. Small anchors share a group.
    sizes = placed.groupBy("anchor").agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("others"))
    groups = (placed.count() // (4 * CELL_ROWS)) + 1
    large = F.greatest("homes", "others") > CELL_ROWS
    sizes = sizes.select(
        "anchor", F.when(large, F.col("anchor")).otherwise(-1 - F.col("anchor") % groups).alias("group"),
        *(F.ceil(F.col(c) / CELL_ROWS).cast("int").alias(c) for c in ("homes", "others")))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = lambda n: F.array(F.pmod(F.xxhash64("fp"), n).cast("int"))
    cells = (placed.join(F.broadcast(sizes.where("homes > 0 and others > 0")), "anchor")
             .withColumn("i", F.explode(F.when(F.col("home"), own("homes")).otherwise(every("homes"))))
             .withColumn("j", F.explode(F.when(F.col("home"), every("others")).otherwise(own("others")))))
    return cells.groupBy("group", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """(doc_id, id, row, fp, component_id) of every row."""
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    rows = spark.read.parquet(path)
    path = scratch_path(spark, "distinct-fingerprints")
    rows.groupBy("fp").agg(F.min("doc_id").alias("node")).write.parquet(path)
    distinct = spark.read.parquet(path)
    linked = components(near_links(distinct.where("node is not null"), max_bits))
    named = distinct.join(linked, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fp")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` or fewer differing bits.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns one row
    for each input row: doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id reachable over links, itself included). Texts without words (null
    and empty ones too) have fingerprint zero and are linked like any other.
    Repeated rows stay repeated. A row without doc_id makes no links; it gets
    the component of its fingerprint, null if no row there has an id.
    """
    return _grouped(docs, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near copies, with all columns.

    Groups are linked by fingerprint alone, so rows without doc_id belong to
    them too, and different texts that share a doc_id don't. The row with the
    smallest doc_id stays, one without doc_id only if no row has any; of
    repeated rows one stays.
    """
    rows = store(fingerprints(docs, shingle), "fingerprints")
    distinct = store(rows.select("fp", F.col("fp").alias("node")).distinct(), "distinct-fingerprints")
    linked = components(near_links(distinct, max_bits))
    named = distinct.join(linked, "node", "left").select("fp", F.coalesce("component", "node").alias("group"))
    grouped = store(rows.join(named, "fp").select("group", "id", "row", F.struct(F.col("doc_id").isNull(), "id", "row").alias("rank")), "grouped")
    several = grouped.groupBy("group").agg(F.min("rank").alias("least"), F.count(F.lit(1)).alias("rows")).where("rows > 1").select("group", "least")
    decisions = store(attach(grouped, several, "group", "inner").groupBy("id", "row")
                      .agg(F.max(F.col("rank") != F.col("least")).alias("copy"), F.count(F.lit(1)).alias("rows"))
                      .where("copy or rows > 1").select("id", "row", "copy"), "copies")
    kept = with_decisions(docs, decisions).where("copy is null").select("doc.*")
    # Rows to keep that are repeated; only these are shuffled.
    repeated = decisions.where("not copy")
    if not repeated.limit(1).count():
        return kept
    return kept.union(with_decisions(docs, repeated).where("copy is not null").dropDuplicates(["id", "row"]).select("doc.*"))
