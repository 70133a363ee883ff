"""Merged transforms and repeated substrings against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from corpus import documents, frame

from shoplens.llm import substring_dedup, suffix_merge


def test_least_owner_equals_brute_force(monkeypatch):
    rng = random.Random(9)
    for shard in (20, 60, 1 << 20):
        monkeypatch.setattr(suffix_merge, "SHARD_SYMBOLS", shard)
        for _ in range(60):
            alphabet = rng.choice([b"a", b"ab", bytes([0, 1, 255]), b"abcdefgh"])
            strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 25))) for _ in range(rng.randint(1, 12))]
            owners, length = np.array([rng.randint(0, 99) for _ in strings]), rng.randint(1, 7)
            want = [[min(o for t, o in zip(strings, owners) if s[i : i + length] in t) for i in range(len(s) - length + 1)] for s in strings]
            assert [x.tolist() for x in suffix_merge.least_owner(strings, owners, length)] == want


def test_shared_windows_are_those_that_occur_twice():
    rng = random.Random(4)
    for _ in range(200):
        strings = [bytes(rng.choices(b"ab", k=rng.randint(6, 25))) for _ in range(rng.randint(1, 6))]
        length = rng.randint(3, 6)
        every = [(i, a) for i, s in enumerate(strings) for a in range(len(s) - length + 1)]
        count = Counter(strings[i][a : a + length] for i, a in every)
        got = [(i, a) for i, first, end in zip(*substring_dedup.shared_windows(strings, length)) for a in range(first, end)]
        assert got == [(i, a) for i, a in every if count[strings[i][a : a + length]] > 1]


def _brute(rows, length):
    seen = {}
    order = lambda r: float("inf") if r[0] is None else r[0]
    for r in rows:
        data = (r[1] or "").encode()
        for i in range(len(data) - length + 1):
            seen[data[i : i + length]] = min(order(r), seen.get(data[i : i + length], float("inf")))
    for r in rows:
        data = (r[1] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] < order(r):
                gone[i : i + length] = True
        spans = int((gone[1:] > gone[:-1]).sum() + gone[0])
        yield r[0], len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=False) if not g)


def test_without_repeats_equals_brute_force(spark, monkeypatch):
    rng, rows = random.Random(8), [r for r in documents(40) if len(r[1] or "") < 50_000]
    texts = [r[1] for r in rows if r[1] and len(r[1]) > 200]
    for i in range(60):  # passages of other documents, cut anywhere and put side by side
        parts = [t[(a := rng.randrange(len(t) - 60)) : a + rng.randint(40, 120)] for t in rng.choices(texts, k=3)]
        rows.append((500 + i, rng.choice(["", "é", " - "]).join(parts), None, None, None, None, None))
    rows += [(600, "ab" * 200, *rows[0][2:]), (601, "x" + "ab" * 90, *rows[0][2:]), (602, "a" * 300, *rows[0][2:])]
    for merge, bucket in ((substring_dedup.MERGE_BYTES, substring_dedup.BUCKET_BYTES), (500, 4000)):
        monkeypatch.setattr(substring_dedup, "MERGE_BYTES", merge)
        monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket)
        got = substring_dedup.without_repeats(frame(spark, rows)).collect()
        assert Counter((*r[:4], bytes(r[4])) for r in got) == Counter(_brute(rows, 50))
    assert substring_dedup.without_repeats(frame(spark, [])).count() == 0
