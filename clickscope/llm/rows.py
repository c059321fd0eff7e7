"""Sending decisions about single rows back to the rows themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickscope.operators.lookup import attach
from clickscope.session import materialize

# Decisions on rows are broadcast up to this size and shuffled beyond it.
DECISION_BYTES = 32 << 20


def row_keys() -> list[Column]:
    """Columns (id, row) that tell a table's rows apart without relying on doc_id.

    Rows equal in doc_id, source and text share a key, and so any decision.
    """
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"), F.xxhash64("doc_id", "source", "text").alias("row")]


def array_bytes(stored: DataFrame) -> tuple[int, int]:
    """Rows of a stored table and the bytes of the values in its array columns."""
    arrays = [f.name for f in stored.schema.fields if isinstance(f.dataType, ArrayType)]
    values = sum((F.coalesce(F.sum(F.size(c)), F.lit(0)) for c in arrays), F.lit(0))
    rows, n = stored.agg(F.count(F.lit(1)), values).first()
    return rows, 8 * n


def with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join (id, row, ...) to the rows it was made from, which are packed in ``doc``.

    Packing keeps every column of ``docs`` apart from the joined ones,
    whatever their names.
    """
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), *row_keys())
    decisions = materialize(decisions)
    rows, size = array_bytes(decisions)
    return attach(packed, decisions, ["id", "row"], "left", rows=rows, text_bytes=size, limit_bytes=DECISION_BYTES)


def drop_lines(decided: DataFrame, columns: list[str]) -> DataFrame:
    """Unpack rows packed by ``with_decisions``, without the lines numbered in ``lines`` (null: all stay)."""
    kept = F.filter(F.transform(F.split("doc.text", "\n"), lambda line, k: F.when(~F.array_contains("lines", k), line)),
                    lambda line: line.isNotNull())
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return decided.select(*((text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in columns))
