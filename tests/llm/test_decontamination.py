"""Benchmark passages against a brute-force search over a small table."""

from __future__ import annotations

import re
from collections import Counter

from corpus import documents, frame

from shoplens.llm import decontamination as D


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(rows, items, size=10):
    for r in rows:
        words, hit, found = _words(r[1]), set(), set()
        for item, text in items:
            want = _words(text)
            for i in range(max(1, len(want) - size + 1) if want else 0):
                window = want[i : i + size]
                for j in range(len(words) - len(window) + 1):
                    if words[j : j + len(window)] == window:
                        hit.update(range(j, j + len(window)))
                        found.add("" if item is None else str(item))
        yield r[0], len(words), len(hit), tuple(sorted(found))


def _case():
    rows = [r for r in documents() if len(r[1] or "") < 50_000]
    long = [r[1] for r in rows if r[1] and len(r[1].split()) > 60]
    items = [(i, " ".join(t.split()[20 : 20 + n])) for i, (t, n) in enumerate(zip(long, [9, 10, 11, 25, 40] * 3))]
    return rows, [*items, (10, "A, b!"), (11, None), (12, "..."), (None, items[3][1]), items[0], (13, long[0].upper())]


def test_every_window_is_found(spark, monkeypatch):
    rows, items = _case()
    want = Counter(_brute(rows, items))
    assert sum(n for (_, _, hit, _), n in want.items() if hit) > 15
    for words_a_pass in (D.PASS_WORDS, 400):
        monkeypatch.setattr(D, "PASS_WORDS", words_a_pass)
        found = D.label_contamination(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
        found = found.select("doc_id", "n_words", D.covered_words("spans"), "items")
        assert Counter((a, b, c, tuple(d)) for a, b, c, d in found.collect()) == want


def test_drop_contaminated_keeps_the_rest_as_it_was(spark):
    rows, items = _case()
    clean = Counter(r for r, b in zip(rows, _brute(rows, items), strict=True) if not b[2])
    kept = D.drop_contaminated(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == clean


def test_proximity_allows_words_that_stand_off(spark):
    docs = spark.createDataFrame([(1, "one two extra three four"), (2, "four three x x two one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    found = lambda slop: [r.doc_id for r in D.label_contamination(docs, items, slop=slop).filter("size(items) > 0").collect()]
    assert (found(0), found(1)) == ([], [1])


def test_empty_tables(spark):
    rows, items = _case()
    some, none = spark.createDataFrame(items, "item_id long, text string"), frame(spark, [])
    assert D.label_contamination(none, some).count() == 0
    assert D.label_contamination(frame(spark, rows), some.limit(0)).filter("size(items) > 0").count() == 0
