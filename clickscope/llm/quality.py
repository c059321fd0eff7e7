"""Quality rules: per-document measures and lines that a host repeats across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.rows import DECISION_BYTES, drop_lines, row_keys, with_decisions
from clickscope.llm.words import SpanHash, Texts, covered, repeats, slices
from clickscope.operators.lookup import attach
from clickscope.session import scratch_path, store

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 8


# Case and digits don't tell boilerplate lines apart.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
FOLD[ord("0"):ord("9") + 1] = 32


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text number of every line-feed separated line, empty ones too."""
    feeds = np.flatnonzero(texts.data == 0x0A)
    begins = np.sort(np.concatenate([texts.offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds, texts.offsets[1:]]))
    return begins, ends, np.repeat(np.arange(len(texts)), 1 + texts.total(texts.data == 0x0A))


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts, folded = Texts(batch.column("text")), Texts(batch.column("text"), fold=FOLD)
    n, words = len(texts), texts.word_hashes()

    begins, ends, owner = _lines(texts)
    line_words = np.searchsorted(texts.start, ends) - np.searchsorted(texts.start, begins)
    full = np.flatnonzero(line_words)
    later, _ = repeats(owner[full], SpanHash(texts.data)(begins[full], ends[full]))
    duplicate_lines = np.bincount(owner[full][later], minlength=n)

    low, high = np.searchsorted(folded.start, begins), np.searchsorted(folded.start, ends)
    keys = pa.array(SpanHash(folded.word_hashes())(low, high).view(np.int64), mask=low == high)
    bounds = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32))

    text, first = texts.windows(REPEAT_WINDOW)
    _, twice = repeats(text, SpanHash(words)(first, first + REPEAT_WINDOW))
    in_repeat = np.append(0, np.cumsum(covered(first[twice], REPEAT_WINDOW, len(words))))

    characters = texts.solid & ((texts.data & 0xC0) != 0x80)
    return pa.RecordBatch.from_arrays([
        *(batch.column(c) for c in ("doc_id", "host", "id", "row")),
        *(pa.array(x.astype(np.int64)) for x in (
            np.diff(texts.first), texts.total(characters), texts.total(SYMBOLS[texts.data]), duplicate_lines,
            np.diff(in_repeat[texts.first]))),
        pa.ListArray.from_arrays(bounds, keys), pa.ListArray.from_arrays(bounds, pa.array(line_words.astype(np.int32)))],
        ["doc_id", "host", "id", "row", *MEASURES, "keys", "line_words"])


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame) -> DataFrame:
    """Measures of every text, with a key and a number of words for each of its lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_measure, slices(batches))

    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
                       F.col("text").cast("string").alias("text"), *row_keys())
    return read.mapInArrow(run, "doc_id bigint, host string, id bigint, row bigint, "
                           + ", ".join(f"{m} bigint" for m in MEASURES) + ", keys array<bigint>, line_words array<int>")


def _widespread(lines: DataFrame, document: str, max_docs: int) -> DataFrame:
    """(host, key) of the lines that a host has with more than ``max_docs`` values of ``document``.

    Rows are reduced to distinct ones before they are counted, so a line that
    a third of all documents carry is only a few partial counts per task.
    """
    return (lines.select("host", "key", document).distinct()
            .groupBy("host", "key").agg(F.count(F.lit(1)).alias("documents"))
            .where(F.col("documents") > max_docs).select("host", "key"))


def _combined(keys: Column) -> Column:
    """One key for a set of lines; combining it with some of them again takes these out."""
    return F.aggregate(F.array_distinct(keys), F.lit(0).cast("bigint"), lambda h, k: h.bitwiseXOR(k))


def boilerplate(measured: DataFrame, max_docs: int, min_words: int, spare_copies: bool) -> DataFrame:
    """(id, row, removed): the lines of each document that its host repeats in more than ``max_docs`` documents.

    With ``spare_copies``, a line must also stand around different texts: it is
    boilerplate if more than ``max_docs`` of these have at least ``min_words``
    words of their own beside all widespread lines. Near copies of one page
    don't: most of their lines are widespread, so little is their own.
    Documents with the same lines count once, and so do those with the same
    lines of their own.
    """
    page = _combined(F.filter("keys", lambda k: k.isNotNull()))
    lines = measured.select("host", "id", "row", "n_words", page.alias("page"), F.posexplode(F.arrays_zip("keys", "line_words")).alias("line", "at"))
    lines = lines.where("at.keys is not null").select(
        "host", "id", "row", "n_words", "page", "line", F.col("at.keys").alias("key"), F.col("at.line_words").alias("words"))
    if not spare_copies:
        return (attach(lines, _widespread(lines, "page", max_docs), ["host", "key"], "inner")
                .groupBy("id", "row").agg(F.collect_set(F.struct("line", "words")).alias("removed")))
    # Equal rows share (id, row): each of their lines counts once.
    shared = store(attach(lines, _widespread(lines, "page", max_docs), ["host", "key"], "inner")
                   .groupBy("host", "id", "row", "n_words", "page").agg(F.collect_set(F.struct("line", "key", "words")).alias("shared")), "shared-lines")
    own_words = F.col("n_words") - F.aggregate("shared", F.lit(0).cast("bigint"), lambda n, x: n + x["words"])
    own = F.col("page").bitwiseXOR(_combined(F.col("shared.key")))
    carriers = shared.where(own_words >= min_words).select("host", own.alias("own"), F.explode("shared.key").alias("key"))
    return (attach(shared.select("host", "id", "row", F.inline("shared")), _widespread(carriers, "own", max_docs), ["host", "key"], "inner")
            .groupBy("id", "row").agg(F.collect_list(F.struct("line", "words")).alias("removed")))


def judge(docs: DataFrame, max_docs: int = 50, min_words: int = 20, max_repeat_pct: int = 30,
          spare_copies: bool = True) -> DataFrame:
    """Measures and verdict of every row: (doc_id, id, row, measures, base_failed, kept, lines).

    ``lines`` numbers the lines to remove (null: none). A document fails at
    once if it has fewer than ``min_words`` words or if more than
    ``max_repeat_pct`` percent of them lie in repeated windows of eight
    words; it is depleted, and not kept either, if fewer than ``min_words``
    are left without the ``boilerplate`` of its host, lines in more than
    ``max_docs`` different documents. ``spare_copies`` leaves near copies of a
    page whole, for a later step to keep one of them; without it pages that
    are little more than their host's common lines are rejected. Null and empty texts have no words and
    fail. A null source is a host of its own. Repeated rows get equal results.
    """
    path = scratch_path(docs.sparkSession, "measures")
    measure(docs).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    removals = boilerplate(measured, max_docs, min_words, spare_copies)
    judged = attach(measured.drop("keys", "line_words", "host"), removals, ["id", "row"], "left", limit_bytes=DECISION_BYTES)
    lost = F.coalesce(F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["words"]), F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    return judged.select("doc_id", "id", "row", *MEASURES, failed.alias("base_failed"),
                         (~failed & (F.col("n_words") - lost >= min_words)).alias("kept"),
                         F.col("removed.line").alias("lines"), lost.alias("n_removed_words"))


def clean(docs: DataFrame, **limits: int) -> DataFrame:
    """The documents that pass ``judge``, without the lines that it removes; all columns stay."""
    verdicts = judge(docs, **limits).where("not kept or lines is not null").select("id", "row", "kept", "lines").distinct()
    judged = with_decisions(docs, verdicts.dropDuplicates(["id", "row"])).where("coalesce(kept, true)")
    return drop_lines(judged, docs.columns)
