"""The mix against its targets, worked out one source at a time."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from corpus import documents, frame

from shoplens.llm import mixing


def _targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = set(), share * sum(sizes.values())
    while True:
        rate = left / sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and rate * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else rate * weight[s] for s in sizes}
        full |= over
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)


def test_words_taken_meet_each_source_target(spark, monkeypatch):
    rows = [r for i in range(12) for r in documents(seed=i) if len(r[1] or "") < 50_000]
    rows = [(None if r[0] is None else r[0] + 1000 * i, *r[1:3], r[3] and f"{r[3]}{i % 5}", *r[4:]) for i, r in enumerate(rows)]
    sizes, largest = Counter(), defaultdict(int)
    repeats = Counter((r[0], r[1], r[3]) for r in rows)
    for r in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
        sizes[r[3]] += n
        largest[r[3]] = max(largest[r[3]], n * repeats[(r[0], r[1], r[3])])
    want = _targets(sizes)
    for fan_in in (mixing.FAN_IN, 5):
        monkeypatch.setattr(mixing, "FAN_IN", fan_in)
        mixed = mixing.mix(frame(spark, rows)).collect()
        assert sum(r.n_rows for r in mixed) == len(rows)
        taken = Counter()
        for r in mixed:
            assert 0 <= r.copies <= 2 and abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
            taken[r.source] += r.copies * r.size * r.n_rows
        assert all(abs(taken[s] - want[s]) <= largest[s] for s in sizes)
        assert Counter(map(tuple, mixing.mix(frame(spark, rows)).collect())) == Counter(map(tuple, mixed))


def test_mixed_documents_are_whole_rows(spark):
    rows = documents()
    mixed = mixing.mixed_documents(frame(spark, rows).withColumnRenamed("digest", "copy"))
    assert mixed.columns[-2:] == ["score", "copy_"]
    got = Counter((r.doc_id, r.text, r.source) for r in mixed.collect())
    n, of = Counter((r[0], r[1], r[3]) for r in rows), {(r[0], r[1], r[3]) for r in rows}
    assert set(got) <= of and all(got[k] <= 2 * n[k] for k in got)


def test_empty_and_wordless_tables(spark):
    assert mixing.mix(frame(spark, [])).count() == mixing.mixed_documents(frame(spark, [])).count() == 0
    bare = [(i, t, None, s, None, None, None) for i, (t, s) in enumerate([(None, "a"), ("", "b"), (" ", None)])]
    assert [(r.copies, r.target) for r in mixing.mix(frame(spark, bare)).collect()] == [(0, 0.0)] * 3
