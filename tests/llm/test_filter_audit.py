"""The audit of filter orders equals a plain count over all documents."""

import re
from itertools import permutations

import pytest

from clickscope.llm import filter_audit, queries
from tests.llm.conftest import prose

LABELS = "doc_id bigint, quality int, toxic int, text string"


def plain_fails(text: str) -> set:
    words = re.findall("[^ \t-\r]+", text)
    rules = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text))}
    return {f for f, failed in rules.items() if failed}


def plain_audit(docs: list, labels: list) -> set:
    """Removes documents step by step in every order; docs are (doc_id, text, source)."""
    docs = [(i, t or "", s or "") for i, t, s in docs]
    first = {}
    for i, t, _ in docs:
        if i is not None:
            first[t] = min(i, first.get(t, i))
    fails = [plain_fails(t) | ({"E"} if i is not None and first[t] < i else set()) for i, t, _ in docs]
    labels = [mark for mark in labels if mark[0] is not None]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, x in labels if x == 1}
    rows, removed_by = [], {}
    for part in {s for _, _, s in docs}:
        for order in permutations("ABCDE"):
            left = [k for k, d in enumerate(docs) if d[2] == part]
            own = list(left)
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in fails[k]]
                redundant = sum(f in fails[k] for k in own) - len(gone)
                left = [k for k in left if f not in fails[k]]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
                ids = [docs[k][0] for k in gone]
                rows.append((part, "".join(order), step, len(left), len(gone), redundant, sum(fails[k] == {f} for k in own),
                             sum(i in good for i in ids), sum(i in toxic for i in ids)))
    return {(*r, removed_by[r[0], r[1][r[2] - 1]]) for r in rows}


def labels_of(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], LABELS)


def test_audit_equals_a_plain_count(spark, odd):
    marks = [(1, 1, 0), (2, 0, 1), (13, 1, 1), (13, 0, 0), (14, 1, None), (None, 1, 1), (99, 1, 1)]
    rows = [(r["doc_id"], r["text"], r["source"]) for r in odd.collect()]
    found = filter_audit.audit(odd, labels_of(spark, marks)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_audit(rows, marks)


@pytest.mark.parametrize("limit", [1, 1 << 25])
def test_many_copies(spark, monkeypatch, limit):
    """Copies are found whether the repeated texts are broadcast or shuffled."""
    monkeypatch.setattr(filter_audit, "DECISION_BYTES", limit)
    docs = [(k, prose(k % 3, 250), "ab"[k % 2]) for k in range(60)] + [(100, "Ａ ß 漢字 🙂", None), (101, "Ａ ß 漢字 🙂", None)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string").repartition(5)
    found = filter_audit.audit(table, labels_of(spark, [(3, 1, 0), (59, 1, 1)]))
    assert {tuple(r) for r in found.collect()} == plain_audit(docs, [(3, 1, 0), (59, 1, 1)])


def test_empty_tables(spark, odd, empty):
    no_labels = labels_of(spark, [])
    assert filter_audit.audit(empty, no_labels).count() == 0
    assert filter_audit.audit(odd, no_labels).where("good_lost + toxic_lost > 0").count() == 0


def test_job_covers_every_source_and_order(spark, sf0001):
    rows = queries.filter_interactions(spark, sf0001).collect()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    want = plain_audit([(r["doc_id"], r["text"], r["source"]) for r in docs.collect()],
                       [(r["doc_id"], r["quality"], r["toxic"]) for r in labels.collect()])
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
