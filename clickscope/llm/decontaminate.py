"""Finding benchmark items inside documents by size-partitioned MinHash containment.

Plain MinHash compares sets of like size, but a test item is short and the
document that leaks it can be thousands of times longer. So only items are
sketched, each by its smallest shingle hashes, and documents are searched for
these. Items are partitioned by size, and the size of a partition sets the
depth of its sketches: one hash more than an item may lack and still count as
contained. Every document that contains an item then holds at least one hash
of its sketch, so no leak is missed. What the sketches find is verified by
counting the item's shingles in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.words import SpanHash, Texts, slices

SHINGLE = 5
CONTAINMENT = 0.8
# Shingles of test items held by a task at a time; more are searched in turns.
BLOCK_SHINGLES = 2_000_000

# Scripts that put no spaces between words: each character counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"

# Words are letters, digits and everything beyond ASCII.
OTHER = np.ones(256, bool)
OTHER[128:] = False
OTHER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False


def shingles(column: pa.Array, size: int, runs: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle, and of every run of as many words as ``runs`` names.

    A text of fewer words than ``size`` is one shingle.
    """
    texts = Texts(column, separators=OTHER)
    span, words = SpanHash(texts.word_hashes()), np.diff(texts.first)
    text, first = texts.windows(size)
    short = np.flatnonzero((words > 0) & (words < size))
    parts = [(text, span(first, first + size)), (short, span(texts.first[short], texts.first[short + 1]))]
    for run in runs:
        text, first = texts.windows(run)
        parts.append((text, span(first, first + run)))
    text, shingle = map(np.concatenate, zip(*parts))
    return text, shingle


class Index:
    """Shingles of a block of test items, and the sketches to search for."""

    def __init__(self, item: np.ndarray, shingle: np.ndarray, containment: float, runs: Sequence[int] = ()):
        self.runs = runs
        order = np.lexsort((shingle, item))
        item, shingle = item[order], shingle[order]
        self.items, begins, sizes = np.unique(item, return_index=True, return_counts=True)
        self.shingles, self.sizes, self.begins = shingle, sizes, begins
        self.containment = containment
        largest = 2 ** np.ceil(np.log2(np.maximum(sizes, 1) + 1)).astype(int) - 1
        depth = np.minimum(np.floor((1 - containment) * largest + 1e-9).astype(int) + 1, sizes)
        number = np.repeat(np.arange(len(sizes)), sizes)
        sketched = np.arange(len(item)) - begins[number] < depth[number]
        by_hash = np.argsort(shingle[sketched], kind="stable")
        self.sketch, self.owner = shingle[sketched][by_hash], number[sketched][by_hash]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.sketch & np.uint64(len(self.maybe) - 1)] = True

    def search(self, text: np.ndarray, shingle: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item number, shared shingles) of all items contained in a text."""
        hits = np.flatnonzero(self.maybe[shingle & np.uint64(len(self.maybe) - 1)])
        low = np.searchsorted(self.sketch, shingle[hits], "left")
        count = np.searchsorted(self.sketch, shingle[hits], "right") - low
        owner = self.owner[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        pairs = np.unique(np.stack([np.repeat(text[hits], count), owner]), axis=1)
        for t in np.unique(pairs[0]):
            whole = np.unique(shingle[text == t])
            for k in pairs[1][pairs[0] == t]:
                own = self.shingles[self.begins[k]:self.begins[k] + self.sizes[k]]
                at = np.minimum(np.searchsorted(whole, own), len(whole) - 1)
                shared = int((whole[at] == own).sum())
                if shared >= self.containment * self.sizes[k] - 1e-9:
                    yield int(t), int(k), shared


def _text() -> Column:
    return F.regexp_replace(F.lower(F.col("text").cast("string")), UNSPACED, " $1 ")


def _read(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).cast("bigint").alias(key), _text().alias("text"))


def indexes(items: DataFrame, size: int, containment: float) -> Iterator[Index]:
    """Indexes of all test items, in blocks of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, shingle = shingles(batch.column("text"), size)
            words = np.minimum(np.diff(Texts(batch.column("text"), separators=OTHER).first), size)[text]
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(text)), pa.array(shingle.view(np.int64)), pa.array(words)],
                                             ["item_id", "shingle", "words"])

    cut = _read(items, "item_id").where("item_id is not null").mapInArrow(run, "item_id bigint, shingle bigint, words bigint").distinct()
    blocks = cut.count() // BLOCK_SHINGLES + 1
    for block in range(blocks):
        part = cut.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            runs = [n for n in np.unique(part.column("words").to_numpy()).tolist() if n < size]
            yield Index(part.column("item_id").to_numpy(), part.column("shingle").to_numpy().view(np.uint64), containment, runs)


def leaks(docs: DataFrame, items: DataFrame, size: int = SHINGLE, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs (doc_id, item_id, shared, n_shingles) of documents and the test items they contain.

    A document contains an item if it holds at least ``containment`` of the
    item's different shingles of ``size`` words, wherever they stand. Words ignore case and
    punctuation, and each character of a script without spaces is one. An item
    of fewer words is one shingle and is found wherever exactly these words
    follow each other; items without words are in none. Null
    and empty documents contain nothing. Repeated documents give repeated
    pairs, and rows of one item_id are one item.
    """
    def search(frame: DataFrame, shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in slices(batches):
                found = np.array([*index.search(*shingles(batch.column("text"), size, index.runs))], np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(found[:, 0])), pa.array(index.items[found[:, 1]]),
                    pa.array(found[:, 2]), pa.array(index.sizes[found[:, 1]])], ["doc_id", "item_id", "shared", "n_shingles"])

        return _read(frame, "doc_id").mapInArrow(run, "doc_id bigint, item_id bigint, shared bigint, n_shingles bigint")

    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, shared bigint, n_shingles bigint")
    for index in indexes(items, size, containment):
        found = found.union(search(docs, docs.sparkSession.sparkContext.broadcast(index)))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, size: int = SHINGLE, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no test item, as ``leaks`` defines it, with all their columns.

    Documents are searched where they lie, so no text is shuffled.
    """
    for index in indexes(items, size, containment):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "lowered"):
                keep = np.ones(batch.num_rows, bool)
                keep[[t for t, _, _ in shared.value.search(*shingles(batch.column("lowered"), size, shared.value.runs))]] = False
                yield pa.RecordBatch.from_struct_array(batch.filter(pa.array(keep)).column("doc"))

        packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), _text().alias("lowered"))
        docs = packed.mapInArrow(run, docs.schema)
    return docs
