"""Token counts of texts with very long runs of one kind of character."""

import base64
import os

import pytest

from clickscope.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, token_counts.VOCABULARY)


def test_long_runs_are_counted(spark, vocabulary):
    texts = ["a" + " " * 2_000_000 + "b", "x" * 300_000, "\n" * 400_000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'s' as source", "'en' as lang")
    counts = {r["doc_id"]: r["tokens"] for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert all(0 < counts[k] <= len(texts[k]) for k in range(3)) and counts[3] == counts[4] == 0


def test_ordinary_texts_count_as_the_plain_encoder_does(spark, vocabulary, sf0001):
    import tiktoken

    with open(vocabulary, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = {r["doc_id"]: r["tokens"] for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert counts == {r["doc_id"]: len(plain.encode_ordinary(r["text"] or "")) for r in docs.collect()}
