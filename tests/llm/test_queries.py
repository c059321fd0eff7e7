"""The corpus jobs and the pipeline on a whole data folder."""

import os
import re

import pytest

import corpus_pipeline
from clickscope.llm import queries, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet").collect()


@pytest.mark.parametrize("job", [queries.simhash_groups, queries.quality_verdicts, queries.source_mix, queries.repeated_passages,
                                 queries.languages, queries.personal_data_spans])
def test_one_row_for_each_document(spark, sf0001, docs, job):
    assert sorted(r["doc_id"] for r in job(spark, sf0001).select("doc_id").collect()) == sorted(r["doc_id"] for r in docs)


def test_token_totals_equal_the_plain_encoder(spark, sf0001, docs):
    import base64

    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in file)}
    encoder = tiktoken.Encoding("plain", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for r in docs:
        n, tokens = want.get((r["source"], r["lang"]), (0, 0))
        want[r["source"], r["lang"]] = n + 1, tokens + len(encoder.encode_ordinary(r["text"] or ""))
    assert {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in queries.token_totals(spark, sf0001).collect()} == want


def test_sources_come_near_their_targets(spark, sf0001, docs):
    rows = queries.source_mix(spark, sf0001).collect()
    source = {r["doc_id"]: r["source"] for r in docs}
    for name in set(source.values()):
        own = [r for r in rows if source[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)


def test_benchmark_items_are_found_as_by_a_plain_search(spark, sf0001, docs):
    """Every document that holds a whole item word for word is reported for it."""
    def plain(text):
        return " ".join(re.findall(r"[a-z0-9]+", (text or "").lower()))

    items = [(r["item_id"], plain(r["text"])) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    held = {(d["doc_id"], k) for d in docs for k, item in items if item and f" {item} " in f" {plain(d['text'])} "}
    found = {(r["doc_id"], r["item_id"]) for r in queries.benchmark_leaks(spark, sf0001).collect()}
    assert held <= found


@pytest.mark.parametrize("job", [queries.repeated_lines, queries.licence_notices, queries.filter_interactions, queries.archived_pages,
                                 queries.whitened_embeddings])
def test_jobs_repeat_their_result(spark, sf0001, job):
    first = job(spark, sf0001)
    keys = [c for c, kind in first.dtypes if kind != "double"]
    assert first.select(keys).exceptAll(job(spark, sf0001).select(keys)).count() == 0 and first.count() > 0


def test_pipeline_keeps_documents_without_repeats_and_leaks(spark, sf0001, docs):
    mixed = corpus_pipeline.run(spark, sf0001)
    rows = mixed.collect()
    assert set(mixed.columns) == {*docs[0].asDict(), "copies"}
    assert 0 < len(rows) == len({r["doc_id"] for r in rows}) and {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs}
    assert len({r["text"] for r in rows}) == len(rows)
    assert all(1 <= r["copies"] <= 3 and WORD.search(r["text"]) for r in rows)
