"""Personal data found by form equals a plain search; contexts reveal what has no usual form."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from clickscope.llm import personal_data, queries
from tests.llm.conftest import prose

# All addresses and numbers here are made up for the tests.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_holds(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> list:
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, form) in enumerate(FORMS.items())
             for m in re.finditer(form, text or "") if plain_holds(kind, m.group())]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def base_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    found = personal_data.find(docs).select("doc_id", personal_data.written(F.col("base")))
    return {r[0]: r[1] for r in found.collect()}


def test_forms_in_noise(spark):
    pick = random.Random(2)
    pieces = ["a", "7", ".", "@", "-", " ", "+", "(", ")", "_", "é", "🙂", "12", "255", "4111 1111 1111 1111", "1.2.3.4", "x.y@z.org", "+49 (030) 1234567", "\n"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 60))) for _ in range(600)]
    texts += ["a@b.c_d@e.f.5.6.7.8.9", "1.2.3.4.5.6.7.8", "x@y@z.w", "0004.0255.256.1 0004.0255.25.1", "79927398713000 4111-1111-1111-1111", None, ""]
    got = base_of(spark, texts)
    assert got == {k: ",".join(plain_spans(t)) for k, t in enumerate(texts)}


@pytest.mark.parametrize("start, piece", [("", "a"), ("", "1"), ("", "1."), ("a@b", ".c"), ("+1", "("), ("", "a.b-"), ("", "ab (at) ")])
def test_very_long_runs(spark, start, piece):
    """Long runs end soon and begin with the finds of a shorter one."""
    short, long = (start + piece * n for n in (60, 200_000))
    got = base_of(spark, [long])[0].split(",")[:5]
    same = [s.rsplit(":", 1)[0] for s in got] == [s.rsplit(":", 1)[0] for s in plain_spans(short)[:5] or [""]]
    assert same, got


def test_contexts_reveal_numbers(spark):
    phones = [f"My mobile number: +1 (555) 010-{k:04d} ok" for k in range(12)]
    hidden = ["My mobile number: 555 010 7777 ok", "call 5550107777 or 5550108888", "mobile number 030/1234567"]
    plain = ["order 5550109999 of parts", "we sold 1234567 units", "mobile number of units"]
    docs = spark.createDataFrame(list(enumerate(phones + hidden + plain)), "doc_id int, text string").repartition(3)
    found = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["added"]] for r in personal_data.find(docs).collect()}
    assert [found[k] for k in range(12, 15)] == [[("phone", "555 010 7777")], [("phone", "5550107777")], [("phone", "030/1234567")]]
    assert not any(found[k] for k in [*range(12), *range(15, 18)])


def test_contexts_of_mixed_kinds_say_nothing(spark):
    texts = [f"it is +1 (555) 010-{k:04d}" for k in range(6)] + [f"it is {7654321 + k}" for k in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert personal_data.find(docs).where(F.size("added") > 0).count() == 0


def test_odd_and_empty_tables(spark, odd, empty):
    found = personal_data.find(odd)
    assert found.count() == odd.count() and found.where(F.size("base") > 0).count() == 0
    assert personal_data.find(empty).count() == 0


def test_job_reports_every_document(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = {r["doc_id"]: r for r in queries.personal_data_spans(spark, sf001).collect()}
    assert len(rows) == len(docs)
    for doc_id, text in docs:
        spans, row = plain_spans(text), rows[doc_id]
        assert [row[f"n_{k}"] for k in FORMS] == [sum(s.startswith(k) for s in spans) for k in FORMS]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row["spans"].split(",")) | {""}
