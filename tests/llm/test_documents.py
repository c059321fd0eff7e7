"""Operators on documents against plain versions of the same rules, on rows with every oddity."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from clickscope.llm import decontaminate, language, licences, line_dedup, mixing, quality, simhash, substring_dedup
from tests.llm.conftest import SCHEMA, odd_rows, prose


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_fingerprints_and_components(odd, empty):
    def fingerprint(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(r[0], fingerprint(r[1])) for r in odd_rows()]
    component = {f: f for _, f in prints}
    for _ in prints:
        for f in component:
            component[f] = min((component[g] for g in component if (f ^ g).bit_count() <= 4), default=f)
    least = {c: min(i for i, f in prints if i is not None and component[f] == c) for c in {component[f] for i, f in prints if i is not None}}
    want = Counter((i, f"{f:016x}", least.get(component[f])) for i, f in prints)
    assert Counter(tuple(r) for r in simhash.near_duplicates(odd).collect()) == want
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.one_of_each(odd)
    assert kept.columns == odd.columns and kept.where("doc_id in (2, 13)").count() == 0


def test_one_row_of_each_group_stays(spark):
    base, other, third = prose(1, 300), prose(2, 300), prose(3, 300)
    rows = [(5, base, "a"), (5, base, "a"), (None, base, "b"), (7, base, "a"), (None, other, "a"), (None, other, "a"), (None, other, "b"), (5, third, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = sorted((r["text"], r["doc_id"]) for r in simhash.one_of_each(docs).collect())
    assert kept == sorted([(base, 5), (other, None), (third, 5)])


def test_a_large_group_of_near_fingerprints_is_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    pick = np.random.default_rng(5)
    center = int(pick.integers(1 << 62))
    near = {center ^ sum(1 << int(b) for b in pick.choice(60, 2, replace=False)) for _ in range(300)}
    rows = spark.createDataFrame([(f, k) for k, f in enumerate(sorted(near))], "fp bigint, node bigint")
    links = simhash.near_links(rows).collect()
    group = list(range(len(near)))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        group[root(a)] = root(b)
    assert len({root(k) for k in group}) == 1
    assert len(links) < 100 * len(near)


def test_quality_measures(odd, empty):
    got = {(r["doc_id"], r["n_words"]): r for r in quality.judge(odd).collect()}
    for row in odd_rows():
        w, seen, repeated, covered = words(row[1]), set(), 0, set()
        for line in (row[1] or "").split("\n"):
            if words(line):
                repeated += line in seen
                seen.add(line)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        for k in range(len(w) - 7):
            if windows[tuple(w[k:k + 8])] > 1:
                covered.update(range(k, k + 8))
        r = got[row[0], len(w)]
        assert (r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (sum(map(len, w)), repeated, len(covered))
        assert r["base_failed"] == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
    assert quality.judge(empty).count() == quality.clean(empty).count() == 0


def test_lines_of_many_pages_go_and_copies_count_once(spark):
    notice = "sign up for our weekly letter and never miss another story again dear reader"
    pages = [(k, f"{notice} {k}\n{prose(k, 60)}", "en", "h") for k in range(8)]
    pages += [(20 + k, prose(99, 60), "en", "h") for k in range(8)] + [(40, f"{notice} 1\n{notice} 2", "en", "h")]
    cleaned = {r["doc_id"]: r["text"] for r in quality.clean(spark.createDataFrame([(*p, None, None, None, None) for p in pages], SCHEMA), max_docs=5).collect()}
    assert set(cleaned) == {*range(8), *range(20, 28)}
    assert cleaned[3] == prose(3, 60) and cleaned[21] == prose(99, 60)


def test_pages_that_share_ten_lines_lose_them_all(spark):
    shared = prose(500, 120)
    pages = [(k, f"{shared}\n{prose(k, 60)}", "en", "h", None, None, None, None) for k in range(60)]
    cleaned = {r["doc_id"]: r["text"] for r in quality.clean(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert cleaned == {k: prose(k, 60) for k in range(60)}


def test_near_copies_of_a_page_stay_whole(spark):
    lines = prose(501, 240).split("\n")
    copies = [(k, "\n".join([*lines[:k % 20], prose(1000 + k, 12), *lines[k % 20 + 1:]]), "en", "h", None, None, None, None) for k in range(2000)]
    judged = quality.judge(spark.createDataFrame(copies, SCHEMA))
    assert judged.where("kept and lines is null").count() == 2000


def test_passages_that_stand_earlier_are_removed(odd, empty):
    once = {}
    for row in odd_rows():
        once.setdefault(row[0], []).append(row[1])
    ids = sorted(i for i, texts in once.items() if i is not None and len(set(texts)) == 1)
    chosen = odd.where(f"doc_id in ({','.join(map(str, ids))})")
    seen, want = set(), {}
    for i in ids:
        w = words(once[i][0])
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(tuple(w[k:k + 20]))
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        want[i] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in substring_dedup.remove_repeats(chosen).collect()}
    assert got == want
    assert substring_dedup.remove_repeats(odd).count() == len(odd_rows())
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_a_common_passage_is_compared_once_for_each_slice():
    ids, text = np.array([7, 3, 3, 9]), np.repeat(np.arange(4), 3)
    value = np.array([5, 6, 5, 5, 8, 8, 5, 1, 2, 5, 6, 6], np.uint64)
    batch = pa.RecordBatch.from_pydict({"id": ids, "tie": [0, 1, 2, 0]})
    for anywhere in (False, True):
        rows = substring_dedup._compared(batch, text, np.tile(np.arange(3), 4), np.ones(12), value, np.full(12, anywhere)).to_pydict()
        # Two versions of document 3 hold the value 5, and neither is earlier than the other.
        seen = sorted((h, i) for h, i in zip(rows["hash"], rows["id"]) if 0 < h < 10)
        assert seen == [(1, 3), (2, 3), (5, 3), (5, 3), (6, 7), (8, 3)]
        later = [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 1, 1]
        assert rows["settled"] == [bool(x or anywhere and v not in (1, 2)) for x, v in zip(later, value)]


def test_passages_are_the_same_whether_texts_are_shuffled(odd, monkeypatch):
    want = sorted(map(repr, substring_dedup.remove_repeats(odd).collect()))
    monkeypatch.setattr(substring_dedup, "DECISION_BYTES", 0)
    assert sorted(map(repr, substring_dedup.remove_repeats(odd.repartition(5)).collect())) == want


def distance_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k + 1:] == b[k:] or a[k:] == b[k + 1:]


@pytest.mark.parametrize("group", [2, 12])
def test_lines_within_one_edit(spark, monkeypatch, group):
    monkeypatch.setattr(line_dedup, "PAIR_GROUP", group)
    base = "the quick brown fox jumps over it"
    variants = [base, *(base[:k] + c + base[k + 1:] for k in (0, 5, 20, 32) for c in "xyz"), *(base[:k] + "q" + base[k:] for k in (0, 9, 33)), base[1:], base[:-1], base]
    first, want = {}, set()
    for k, line in enumerate(variants):
        earlier = [(first[x], int(x != line)) for x in first if x == line or distance_one(x, line)]
        # A copy's earliest neighbour may also stand after its first copy's.
        if earlier:
            at, edits = min(earlier)
            want.add((k, at, edits))
        first.setdefault(line, k)
    docs = spark.createDataFrame([(k, line, "en", "a", None, None, None, None) for k, line in enumerate(variants)], SCHEMA)
    assert {(r["doc_id"], r["first_doc_id"], r["edits"]) for r in line_dedup.repeats(docs).collect()} == want


def test_line_dedup_keeps_rows_and_columns(odd, empty):
    cut = line_dedup.without_repeats(odd)
    assert cut.columns == odd.columns and cut.count() == odd.count()
    assert cut.where("doc_id = 1").first()["text"] == prose(1, 300)
    assert cut.where("doc_id = 2").first()["text"] == ""
    assert line_dedup.without_repeats(empty).count() == 0


def test_mix_meets_targets(odd, empty):
    rows = mixing.mix(odd).collect()
    assert len(rows) == len(odd_rows())
    assert all(r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] for r in rows)
    targets = {(r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(odd).collect()))
    mixed = mixing.mixed(odd)
    assert mixed.where("copies < 1").count() == 0 and set(mixed.columns) == set(odd.columns)
    assert mixing.mix(empty).count() == mixing.mixed(empty).count() == 0


def test_contained_items_are_found(spark, odd, empty):
    item = prose(2, 40)
    changed = " ".join("other" if k == 20 else w for k, w in enumerate(item.split()))
    items = spark.createDataFrame([(1, item), (2, changed.upper()), (3, prose(50, 30)), (4, None), (5, ""), (None, item), (6, "word")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(odd, items).collect()}
    assert found == {(11, 1), (11, 2), (12, 1), (12, 2), (7, 6)}
    kept = decontaminate.without_leaks(odd, items)
    assert kept.columns == odd.columns and kept.count() == odd.count() - 3
    assert decontaminate.leaks(empty, items).count() == decontaminate.leaks(odd, items.limit(0)).count() == 0


def test_short_items_are_found_inside_longer_documents(spark):
    # Invented questions and pages.
    items = spark.createDataFrame([(1, "Who was Ada?"), (2, "光合作用"), (3, "水的沸点是多少度"), (4, "was who")], "item_id bigint, text string")
    texts = ["First question: who was Ada? Then a long answer follows here.", "植物通过光合作用生长。", "请问水的沸点是多少度呢", "who is Ada, and was she", "光合的作用"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs, items).collect()} == {(0, 1), (1, 2), (2, 3)}
    assert {r["doc_id"] for r in decontaminate.without_leaks(docs, items).collect()} == {3, 4}


def test_licences(spark, odd, empty):
    texts = [prose(1, 40) + "\nReleased under the MIT licence, no: MIT License.\nall rights RESERVED", "x\n\n" + licences.TEMPLATES["ISC"][0], prose(2, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {(r["doc_id"], r["licence"]) for r in licences.scan(docs).collect()} == {(0, "proprietary"), (1, "ISC")}
    assert licences.scan(odd).count() == licences.scan(empty).count() == 0


def test_licences_are_found_across_and_within_lines(spark):
    mit = " ".join(licences.TEMPLATES["MIT"][1].split())
    for begin in ("The above copyright", "THE SOFTWARE IS"):
        mit = mit.replace(begin, "\n\n" + begin)
    # Made-up source code and a made-up company.
    code = "\n".join(f"value_{k} = compute({k}, other_{k})" for k in range(200))
    texts = [f"import os\n\n{mit}\n\n{code}", "Copyright 2020 Example Ltd. All rights reserved.", f"{code}\nall rights are reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r["doc_id"], r["licence"], r["first_line"], r["last_line"]) for r in licences.scan(docs).collect()}
    assert found == {(0, "MIT", 2, 6), (1, "proprietary", 0, 0)}


def test_best_licence_window_equals_a_plain_search():
    import pyarrow as pa

    pick = np.random.default_rng(3)
    templates = {"a": ["p q r s p q t u"], "b": ["u t s"]}
    for _ in range(200):
        w = [str(x) for x in pick.choice(list("pqrstu"), 30)]
        w[8:16] = "p q r s p q t u".split() if pick.random() < 0.5 else w[8:16]
        want = {}
        for name, (template,) in templates.items():
            t = template.split()
            pairs = set(zip(t, t[1:]))
            for k in range(29):
                own = set(zip(w[k:k + len(t)], w[k + 1:k + len(t)]))
                want[name] = max(want.get(name, 0), 2 * len(own & pairs) / (len(own) + len(pairs)))
        got = {name: dice for _, name, dice, *_ in licences.Templates(templates, 0.8).search(pa.array([" ".join(w)]))}
        assert got == pytest.approx({name: d for name, d in want.items() if d >= 0.8})


def test_languages_of_unseen_texts(spark, odd, empty):
    def text(seed, letters):
        pick = np.random.default_rng(seed)
        return " ".join("".join(pick.choice(list(letters), size=5)) for _ in range(40))

    learned = spark.createDataFrame([(text(k, a), lang) for k in range(30) for a, lang in (("abcde", "aa"), ("defgh", "bb"))] + [(None, "aa"), ("x", None)], "text string, lang string")
    models = language.learn(learned)
    unseen = spark.createDataFrame([(0, text(900, "abcde")), (1, text(901, "defgh")), (2, "123 !"), (3, None)], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in language.identify(unseen, models).collect()}
    assert [found[k]["lang_pred"] for k in range(4)] == ["aa", "bb", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.identify(odd, models).count() == len(odd_rows())
    assert language.learn(empty) is None and language.identify(empty, None).count() == 0


def test_language_models_in_tables_equal_those_in_memory(spark, odd, monkeypatch):
    def text(seed, letters):
        pick = np.random.default_rng(seed)
        return " ".join("".join(pick.choice(list(letters), size=5)) for _ in range(40))

    learned = spark.createDataFrame([(text(k, a), lang) for k in range(30) for a, lang in (("abcde", "aa"), ("defgh", "bb"), ("漢字仮名語", "cc"))], "text string, lang string")
    docs = odd.select("doc_id", "text").union(learned.selectExpr("1000 + crc32(text)", "concat(text, ' zz')"))
    found = []
    for cells in (language.MODEL_CELLS, 0):
        monkeypatch.setattr(language, "MODEL_CELLS", cells)
        models = language.learn(learned)
        assert isinstance(models, language.Models if cells else language.StoredModels)
        rows = language.identify(docs, models).collect()
        found.append(sorted((str(r["doc_id"]), r["lang_pred"], r["rejected"], round(r["score"], 3)) for r in rows))
    assert [f[:3] for f in found[0]] == [f[:3] for f in found[1]]
    assert [f[3] for f in found[0]] == pytest.approx([f[3] for f in found[1]], abs=0.002)


def test_rare_grams_of_a_large_alphabet_are_kept(spark):
    # Invented strings of Chinese characters, nearly all of whose grams occur once.
    pick = np.random.default_rng(7)
    texts = ["".join(map(chr, pick.integers(0x4E00, 0x9000, 5000))) for _ in range(60)]
    models = language.learn(spark.createDataFrame([(t, "zh") for t in texts] + [(texts[0][:50] * 9, "yy")], "text string, lang string"))
    known = spark.createDataFrame([(0, texts[5][:300])], "doc_id bigint, text string")
    assert isinstance(models, language.Models) and len(models.levels[-1][0]) > 290_000
    assert language.identify(known, models).first()["lang_pred"] == "zh"


def test_character_probabilities_add_up():
    import pyarrow as pa

    grams, _ = language._grams(pa.array(["abcab cab abba", "bcaab"]))
    unique, n = np.unique(grams, axis=0, return_counts=True)
    models = language.Models(["xx"], [(unique, n)])
    for context in unique[:, :-1]:
        nexts = np.array([[*context, c] for c in np.unique(unique)])
        assert 0.9 < np.exp(models._score(nexts)).sum() <= 1.0001


def test_like_licences_are_told_apart(spark):
    """Every template, alone and inside other text, names its own licence and no other."""
    rows = [(name, text) for name, texts in licences.TEMPLATES.items() for text in texts]
    texts = [t for _, text in rows for t in (text, f"{prose(3, 90)}\n{text}\n{prose(4, 90)}", f"{prose(5, 30)} {' '.join(text.split())} {prose(6, 30)}")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted((r["doc_id"], r["licence"]) for r in licences.scan(docs).collect()) == [(k, rows[k // 3][0]) for k in range(len(texts))]


def test_unknown_versions_and_two_licences_in_one_line(spark):
    # Made-up notices.
    texts = ["Licensed under CC BY-NC 4.0. Code: Released under the MIT License. All rights reserved.",
             "This work is licensed under a Creative Commons Attribution 3.0 International License.",
             "This work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License."]
    found = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == {(0, "CC-BY-NC-4.0"), (0, "MIT"), (0, "proprietary"), (2, "CC-BY-NC-4.0")}


def test_thin_pages_around_a_common_line_are_rejected(spark):
    notice = " ".join(prose(600, 40).split())
    thin = [(k, f"{notice}\n{' '.join(prose(700 + k, 10).split())}", "en", "h") for k in range(200)]
    full = [(300 + k, f"{notice}\n{prose(1000 + k, 60)}", "en", "h") for k in range(5)]
    copies = [(400 + k, prose(601, 60), "en", "h") for k in range(100)]
    docs = spark.createDataFrame([(*r, None, None, None, None) for r in thin + full + copies + full[:2]], SCHEMA)
    judged = quality.judge(docs, spare_copies=False).collect()
    assert sorted(r["doc_id"] for r in judged if r["kept"]) == sorted([300, 300, 301, 301, 302, 303, 304, *range(400, 500)])
    assert all(r["n_removed_words"] == (0 if r["doc_id"] >= 400 else 40) for r in judged)


def test_language_scores_are_calibrated_on_every_text(spark):
    import numpy as np
    import pyarrow as pa

    # Made-up words, more texts than a sample would take.
    texts = [(("abc " if k % 2 else "xyz ") * (k % 7 + 1) + chr(97 + k % 23) * (k % 11), "one" if k % 2 else "two") for k in range(4400)]
    models = language.learn(spark.createDataFrame(texts, "text string, lang string"))
    best = models.entropies(pa.array([t for t, _ in texts]))[0].min(axis=1)
    assert abs(models.worst - (np.quantile(best, 0.99, method="inverted_cdf") + 4 * best.std() + 0.1)) < 1e-6
