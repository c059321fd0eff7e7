"""Archives and token totals: exact round trips, reruns and revisions."""

import base64
import hashlib
import os
import tempfile

from clickscope.llm import token_counts, warc


def test_archive_round_trip(spark):
    # Made-up pages: empty, null, repeated, very long, and with line breaks in the address.
    html = [None, "", "<p>a</p>", "<p>a</p>", "é" * 200_000, "\r\n\r\n", "<p>b</p>"]
    pages = [(k, f"http://x.example/{k}\n", h, "extra") for k, h in enumerate(html)] + [(None, None, "<p>a</p>", None), (6, "u", "<p>b</p>", None)]
    rows = warc.archived(spark.createDataFrame(pages, "page_id bigint, url string, html string, payload string")).collect()
    assert len(rows) == len(pages)
    first = {}
    for r in sorted((r for r in rows if r["page_id"] is not None), key=lambda r: r["page_id"]):
        payload = (html[r["page_id"]] or "").encode()
        origin = first.setdefault(payload, r["page_id"])
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["refers_to"] == (None if origin == r["page_id"] else origin)
        assert r["payload"] == (payload if r["record_type"] == "response" else None)
    assert [r["refers_to"] for r in rows if r["page_id"] is None] == [2]
    assert warc.archived(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_totals_follow_inserts_revisions_and_deletes(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    docs = lambda rows: token_counts.count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"), vocabulary)
    totals = lambda: {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in store.totals().collect()}
    store = token_counts.TokenStore(spark, tempfile.mkdtemp(prefix="tokens-test-"))
    assert totals() == {}
    one = docs([(1, "a b c", "en", "s"), (2, "a b", "en", "s"), (3, None, None, None), (None, "a", "en", "s"), (4, "", "de", "s")])
    assert store.apply("one", one)
    before = totals()
    assert before == {("s", "en"): (3, 6), (None, None): (1, 0), ("s", "de"): (1, 0)}
    assert not store.apply("one", one)
    assert totals() == before
    assert store.apply("two", docs([(1, "a", "fr", "s")]), deleted=spark.createDataFrame([(2,), (99,)], "doc_id bigint"))
    assert totals() == {("s", "en"): (1, 1), ("s", "fr"): (1, 1), (None, None): (1, 0), ("s", "de"): (1, 0)}


def test_negative_page_ids_keep_their_sign(spark):
    pages = spark.createDataFrame([(-5, "u", "<p>a</p>"), (5, "u", "<p>a</p>")], "page_id bigint, url string, html string")
    assert {(r["page_id"], r["refers_to"]) for r in warc.archived(pages).collect()} == {(-5, None), (5, -5)}
