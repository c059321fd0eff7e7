"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A store is a folder of three Parquet tables that are only ever added to:

* ``documents``: for each change of a document, the counts it adds, negative to take them back;
* ``totals``: the sums of each batch by source, language and tokenizer;
* ``commits``: the batches that count, each with the attempt that wrote it.

The commit row comes last and is what makes a batch count. A batch that failed
on the way leaves rows of an attempt that no commit names; a batch applied
twice is found among the commits and changes nothing.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.words import slices
from clickscope.operators.lookup import attach

# How byte-level vocabularies of this kind cut a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space or of other characters are cut after so many: the encoder's
# stack and time do not allow for a million blanks in a row.
LONGEST_RUN = 5000
RUN = re.compile(rf"\s{{{LONGEST_RUN}}}|\S{{{LONGEST_RUN}}}")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

DOCUMENTS = "batch string, attempt string, doc_id bigint, source string, lang string, tokenizer string, documents bigint, tokens bigint"
TOTALS = "batch string, attempt string, source string, lang string, tokenizer string, documents bigint, tokens bigint"
COMMITS = "batch string, attempt string, at timestamp"
GROUP = ["source", "lang", "tokenizer"]


def pieces(text: str) -> Iterator[str]:
    """The text, cut within runs longer than ``LONGEST_RUN`` only."""
    start = 0
    for run in RUN.finditer(text):
        yield text[start:run.end()]
        start = run.end()
    yield text[start:]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of every row; null and empty texts have no tokens.

    Texts with runs of 5,000 characters or more may count a few tokens more than
    the plain encoder finds, one or two for each cut.

    ``vocabulary`` is a rank file on the driver; its content (about 1 MB)
    travels with the tasks, and its name is the tokenizer's version.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        for batch in slices(batches):
            counts = np.array([sum(len(encode(part)) for part in pieces(t or "")) for t in batch.column("text").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array(counts)],
                                             ["doc_id", "source", "lang", "tokens"])

    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")))
    counted = read.mapInArrow(run, "doc_id bigint, source string, lang string, tokens bigint")
    return counted.select("doc_id", "source", "lang", F.lit(os.path.basename(vocabulary)).alias("tokenizer"), "tokens")


class TokenStore:
    """The totals below ``path``, changed in batches by one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        for name, schema in (("documents", DOCUMENTS), ("totals", TOTALS), ("commits", COMMITS)):
            # Adds an empty part, so that a new store can be read.
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        table = self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        if name == "commits":
            return table
        # If two writers ever commit one batch, the smaller attempt counts.
        valid = self._read("commits", COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return attach(table, valid, ["batch", "attempt"], "left_semi")

    def current(self) -> DataFrame:
        """(doc_id, source, lang, tokenizer, documents, tokens) of the documents now counted."""
        return (self._read("documents", DOCUMENTS).groupBy("doc_id", *GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0"))

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens), the sum of all batches."""
        return self._read("totals", TOTALS).groupBy(*GROUP).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")

    def apply(self, batch: str, counted: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Count a batch of new or revised documents and take back deleted ones; False if it was applied before.

        ``counted`` is a result of ``count_tokens``. What the store holds for
        one of its documents under the same tokenizer is taken back first, so a
        revised count, source or language replaces the old one. ``deleted`` has the
        doc_id of documents to take back under every tokenizer; ids that the
        store doesn't know are ignored. Rows without doc_id can't be revised
        and are only added. Rows that repeat a doc_id within a batch all count.
        """
        if self._read("commits", COMMITS).where(F.col("batch") == batch).limit(1).count():
            return False
        attempt = uuid.uuid4().hex
        columns = ["doc_id", *GROUP, "documents", "tokens"]
        changes = self.spark.createDataFrame([], DOCUMENTS).select(columns)
        known = self.current()
        back = lambda rows: rows.select("doc_id", *GROUP, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))
        if deleted is not None:
            changes = changes.union(back(known.join(deleted.select("doc_id").distinct(), "doc_id", "left_semi")))
        if counted is not None:
            path = f"{self.path}/counted-{attempt}"
            counted.write.parquet(path)
            counted = self.spark.read.parquet(path)
            old = known.join(counted.select("doc_id", "tokenizer").distinct(), ["doc_id", "tokenizer"], "left_semi")
            if deleted is not None:
                old = old.join(deleted.select("doc_id").distinct(), "doc_id", "left_anti")
            changes = changes.union(back(old)).union(counted.select("doc_id", *GROUP, F.lit(1).cast("bigint").alias("documents"), "tokens"))
        marks = [F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")]
        changes.select(*marks, *columns).write.mode("append").parquet(f"{self.path}/documents")
        written = self.spark.read.schema(DOCUMENTS).parquet(f"{self.path}/documents").where(F.col("attempt") == attempt)
        sums = written.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.select(*marks, *GROUP, "documents", "tokens").write.mode("append").parquet(f"{self.path}/totals")
        self.spark.range(1).select(*marks, F.current_timestamp().alias("at")).write.mode("append").parquet(f"{self.path}/commits")
        return True
