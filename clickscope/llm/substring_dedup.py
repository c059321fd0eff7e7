"""Removing word passages that stand earlier in the corpus, found by recompression.

Texts are parsed in rounds. A round replaces runs of one symbol, then pairs
(a, b) with a on the left and b on the right side of a partition of all
symbols, by new symbols. A new symbol's name is a hash of what it replaces,
so every task names alike without a shared dictionary, and equal passages get
equal symbols except near their ends. Three kinds of evidence follow:

* A symbol found once in the corpus shows that every window of words that
  holds it, together with the neighbours that shaped it, is unique. That
  settles most text without looking at its windows.
* A longer symbol found earlier proves that all windows inside it repeat.
* The windows that remain, mostly at the edges of repeats, are compared by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from clickscope.llm.rows import DECISION_BYTES
from clickscope.llm.words import SpanHash, Texts, covered, mix, slices
from clickscope.operators.lookup import attach, measure
from clickscope.session import scratch_path, store

# Rounds and longest pair, in words, of the short symbols that single windows
# out, then of each level of longer ones.
SHORT = (4, 8)
LONG = ((6, 32), (6, 128), (6, 512), (6, 2048), (6, 8192), (6, 32768))
# Shorter symbols stand in so many places that they single out nothing.
LEAST_WORDS = 3
LAST = (1 << 63) - 1


class Symbols(NamedTuple):
    """Symbols in text order: name, first word and end, text, and the words that shaped them.

    ``low`` and ``high`` hold for short symbols only.
    """

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray

    def take(self, rows: np.ndarray) -> Symbols:
        return Symbols(*(x[rows] for x in self))


def _runs(s: Symbols) -> Symbols:
    """Replace every run of one symbol by a symbol named after it and the run's length."""
    same = (s.name[1:] == s.name[:-1]) & (s.text[1:] == s.text[:-1])
    if not same.any():
        return s
    first = np.flatnonzero(np.append(True, ~same))
    last = np.append(first[1:], len(s.name)) - 1
    count, new = last - first + 1, s.take(first)
    name = mix(new.name + count.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return new._replace(name=np.where(count > 1, name, new.name), stop=s.stop[last])


def _pairs(s: Symbols, number: int, longest: int) -> Symbols:
    """Replace the pairs that run from the left to the right side of this round's partition."""
    left = (mix(s.name + np.uint64(number)) & np.uint64(1)).astype(bool)
    beside = s.text[1:] == s.text[:-1]
    pair = np.append(left[:-1] & ~left[1:] & beside & (s.stop[1:] - s.start[:-1] <= longest), False)
    second = np.append(False, pair[:-1])
    # A symbol that stays alone does so because of the neighbour it might have joined.
    next_high = np.append(np.where(beside, s.high[1:], LAST), LAST)
    last_low = np.append(-1, np.where(beside, s.low[:-1], -1))
    high = np.where(left, np.maximum(s.high, next_high), s.high)
    low = np.where(left, s.low, np.minimum(s.low, last_low))
    joined = mix(s.name[:-1] * np.uint64(3) + mix(s.name[1:] ^ np.uint64(0xA0761D6478BD642F)))
    name, stop = s.name.copy(), s.stop.copy()
    name[:-1][pair[:-1]] = joined[pair[:-1]]
    stop[:-1][pair[:-1]] = s.stop[1:][pair[:-1]]
    return Symbols(name, s.start, stop, low, high, s.text).take(~second)


def parse(texts: Texts, words: np.ndarray, window: int) -> Symbols:
    """The useful short symbols of all texts and every longer one, sorted by text."""
    at = np.arange(len(words))
    s = Symbols(words, at, at + 1, at, at + 1, np.repeat(np.arange(len(texts)), np.diff(texts.first)))
    found, number = [], 0
    for rounds, longest in (SHORT, *LONG):
        before = s
        for _ in range(rounds if len(s.name) else 0):
            # A single symbol would depend on both neighbours if runs were
            # joined too, so the short symbols are made of pairs only.
            s, number = _pairs(_runs(s) if found else s, number + 1, longest), number + 1
        # Short symbols serve within a window, with all that shaped them.
        fresh = (s.stop - s.start >= LEAST_WORDS) & (s.high - s.low <= window) & (s.low >= 0)
        if found:
            # Only what this level has made, and only what holds a window.
            was = np.searchsorted(before.start, s.start)
            fresh = (before.stop[was] != s.stop) & (s.stop - s.start >= window)
        found.append(s.take(fresh))
    every = Symbols(*(np.concatenate(x) for x in zip(*found)))
    return every.take(np.lexsort((every.start, every.text)))


def _documents(docs: DataFrame) -> DataFrame:
    """doc_id, text, an id that puts all documents in order, and ``tie`` to tell rows of one id apart.

    Documents without an id come last; ``tie`` is 0 for rows that share theirs with no other.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "repeated-ids")
    ids = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("id"))
    ids.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("shared")).write.parquet(path)
    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("id"),
                       F.col("text").cast("string").alias("text"))
    marked = attach(read, spark.read.schema("id bigint, shared boolean").parquet(path), "id", "left", limit_bytes=DECISION_BYTES)
    return marked.select("doc_id", "id", F.when(F.col("shared"), F.xxhash64("text")).otherwise(0).alias("tie"), "text")


DOCUMENT = ["id", "tie"]


PLACES = "id bigint, tie bigint, at int, n int, hash bigint, settled boolean, anywhere boolean"


def _places(batch: pa.RecordBatch, text: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    at, n, value, settled, anywhere = columns
    keys = [batch.column(c).take(pa.array(text)) for c in DOCUMENT]
    return pa.RecordBatch.from_arrays([
        *keys, pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(value.view(np.int64)), pa.array(settled),
        pa.array(anywhere)], [*DOCUMENT, "at", "n", "hash", "settled", "anywhere"])


def _compared(batch: pa.RecordBatch, text: np.ndarray, at: np.ndarray, n: np.ndarray, value: np.ndarray, anywhere: np.ndarray) -> pa.RecordBatch:
    """Rows for ``_with_marks``: the values of a slice, of which only the first ones meet those of other slices.

    ``value`` belongs to the ``n`` places from ``at`` on. It marks them if it stands
    earlier, or, where ``anywhere`` is set, if it occurs more than once. What the
    slice shows by itself is settled here. A settled row that others need not see
    gets a hash of its own, so a very common value brings one row for each slice.
    """
    ids = batch.column("id").to_numpy()
    rank = np.empty(len(ids), np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    order = np.lexsort((rank[text], value))
    sorted_value, sorted_text, sorted_id = value[order], text[order], ids[text[order]]
    fresh = np.append(True, sorted_value[1:] != sorted_value[:-1])[:len(order)]
    group = np.cumsum(fresh) - 1
    later, several = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order] = (sorted_id > sorted_id[fresh][group]) | ~fresh & (sorted_text == np.roll(sorted_text, 1))
    several[order] = (np.bincount(group) > 1)[group]
    own = mix(value + np.arange(1, len(value) + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return _places(batch, text, at, n, np.where(later, own, value), later | anywhere & several, anywhere)


@F.arrow_udf(BinaryType())
def _bits(runs: pa.Array) -> pa.Array:
    """Each list of runs (at, n) as a bit set, with ones from ``at`` to ``at + n - 1``."""
    ends = np.append(0, np.cumsum(runs.value_lengths().to_numpy(zero_copy_only=False)))
    start, n = (runs.flatten().field(k).to_numpy() for k in range(2))
    sets = []
    for a, b in pairwise(ends.tolist()):
        stop = np.bincount(start[a:b] + n[a:b])
        inside = np.cumsum(np.bincount(start[a:b], minlength=len(stop)) - stop) > 0
        sets.append(np.packbits(inside, bitorder="little").tobytes())
    return pa.array(sets, pa.binary())


def _ones(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and positions of the ones in a column of bit sets; null has none."""
    sets = [x or b"" for x in column.to_pylist()]
    first = np.append(0, np.cumsum([8 * len(x) for x in sets]))
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(b"".join(sets), np.uint8), bitorder="little"))
    row = np.searchsorted(first, ones, "right") - 1
    return row, ones - first[row]


def _with_marks(docs: DataFrame, compared: DataFrame, name: str) -> DataFrame:
    """``docs`` with ``marks``: the bit set of the places that ``compared`` rows mark.

    Every row is shuffled once, to those of the same hash. Bit sets are small, so texts seldom have to be shuffled to meet them.
    """
    alike = Window.partitionBy("hash")
    met = compared.withColumns({"first": F.min("id").over(alike), "rows": F.count(F.lit(1)).over(alike)})
    marked = met.where(F.col("settled") | (F.col("id") > F.col("first")) | (F.col("anywhere") & (F.col("rows") > 1)))
    runs = marked.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    marks = store(runs.select(*DOCUMENT, _bits("runs").alias("marks")), name)
    rows, size = measure(marks)
    return attach(docs, marks, DOCUMENT, "left", rows=rows, text_bytes=size, limit_bytes=DECISION_BYTES)


def _with_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with ``marks``: the first words of all windows that stand earlier."""
    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            s = parse(texts, texts.word_hashes(), window)
            number = np.arange(len(s.text)) - np.searchsorted(s.text, np.arange(len(texts)))[s.text]
            yield _compared(batch, s.text, number, np.ones(len(number)), s.name, s.stop - s.start < window)

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            words = texts.word_hashes()
            s = parse(texts, words, window)
            row, number = _ones(batch.column("marks"))
            marked, short = np.zeros(len(s.text), bool), s.stop - s.start < window
            marked[np.searchsorted(s.text, np.arange(len(texts)))[row] + number] = True
            # A unique symbol settles the windows that hold all that shaped it.
            alone = np.flatnonzero(~marked & short)
            edge = np.zeros(len(words) + 2, np.int64)
            np.add.at(edge, np.maximum(s.high[alone] - window, 0), 1)
            np.add.at(edge, s.low[alone] + 1, -1)
            known = np.flatnonzero(marked & ~short)
            inside = np.zeros(len(words) + 2, np.int64)
            np.add.at(inside, s.start[known], 1)
            np.add.at(inside, s.stop[known] - window + 1, -1)
            open_ = (np.cumsum(edge) == 0) & (np.cumsum(inside) == 0)
            text, first = texts.windows(window)
            text, first = text[open_[first]], first[open_[first]]
            yield _compared(batch, text, first - texts.first[text], np.ones(len(first)), SpanHash(words)(first, first + window),
                            np.zeros(len(first), bool))
            text, yes = s.text[known], np.ones(len(known), bool)
            yield _places(batch, text, s.start[known] - texts.first[text], (s.stop - s.start)[known] - window + 1,
                          mix(s.name[known] + s.start[known].astype(np.uint64)), yes, ~yes)

    once = _with_marks(docs, docs.select(*DOCUMENT, "text").mapInArrow(symbols, PLACES), "repeated-symbols")
    windows = once.select(*DOCUMENT, "text", "marks").mapInArrow(undecided, PLACES)
    return _with_marks(docs, windows, "repeated-windows")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word in a window of ``window`` words that also starts earlier in the corpus.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept (the words that
    stay, joined by single spaces) for every row of ``docs``, which needs
    doc_id and text. Earlier means a smaller doc_id, or an earlier start in
    the same document; windows are judged on the input, not on what is left.
    Null and empty texts have no words. Documents without an id come last.
    Rows that share an id are versions of one document: none of them is
    earlier than the others.
    """
    if window < 16:
        raise ValueError("windows under 16 words are too short for the symbols to tell them apart")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            row, first = _ones(batch.column("marks"))
            gone = covered(first + texts.first[row], window, len(texts.start))
            kept, digests = [], []
            for t, text in enumerate(batch.column("text").to_pylist()):
                words = (text or "").encode().split()
                mask = gone[texts.first[t]:texts.first[t + 1]]
                left = b" ".join(w for w, g in zip(words, mask.tolist()) if not g) if mask.any() else b" ".join(words)
                kept.append(left)
                digests.append(hashlib.sha256(left).hexdigest())
            removed = np.append(0, np.cumsum(gone))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(texts.first)), pa.array(np.diff(removed[texts.first])),
                pa.array(digests, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return _with_repeated_windows(_documents(docs), window).select("doc_id", "text", "marks").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")
