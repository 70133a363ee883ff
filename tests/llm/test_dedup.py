"""Exact and SimHash deduplication against brute force over a small table."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from corpus import documents, frame

from shoplens.llm import exact_dedup, fuse_filter, simhash_dedup
from shoplens.llm.components import connected_components


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_filter_holds_its_keys_and_few_others():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 50, 5000, 200_000):
        keys = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        built = fuse_filter.build(np.concatenate([keys, keys[: n // 2]]))
        assert built.contains(keys).all()
        assert built.contains(rng.integers(0, 1 << 63, 10_000, dtype=np.uint64)).mean() < 0.01


def test_label_copies_equals_brute_force(spark):
    rows = documents()
    groups = defaultdict(list)
    for r in rows:
        groups[_plain(r[1])].append((-len(r[1] or ""), r[0] is None, r[0]))
    want = Counter()
    for r in rows:
        members = groups[_plain(r[1])]
        best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(_plain(r[1]).encode()).hexdigest()
        want[(r[0], best[2], len(members), (-len(r[1] or ""), r[0] is None, r[0]) == best, digest)] += 1
    assert Counter(map(tuple, exact_dedup.label_copies(frame(spark, rows)).collect())) == want


def test_drop_copies_keeps_one_whole_row_of_each_text(spark):
    rows = documents()
    kept = exact_dedup.drop_copies(frame(spark, rows)).collect()
    assert Counter(_plain(r.text) for r in kept) == Counter({_plain(r[1]) for r in rows})
    assert {tuple(r) for r in kept} <= set(rows)


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_dedup.label_copies(none).collect() == exact_dedup.drop_copies(none).collect() == []
    assert simhash_dedup.label_near_copies(none).collect() == simhash_dedup.drop_near_copies(none).collect() == []


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, max_bits):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= max_bits:
                root[find(i)] = find(j)
    return [find(i) for i in range(len(prints))]


def test_label_near_copies_equals_brute_force(spark):
    rows = documents()
    prints = [_simhash(r[1]) for r in rows]
    roots = _groups(prints, 2)
    ids = defaultdict(list)
    for r, g in zip(rows, roots, strict=True):
        ids[g] += [] if r[0] is None else [r[0]]
    want = Counter((r[0], f"{p:016x}", min(ids[g], default=None)) for r, p, g in zip(rows, prints, roots, strict=True))
    assert Counter(map(tuple, simhash_dedup.label_near_copies(frame(spark, rows)).collect())) == want
    kept = simhash_dedup.drop_near_copies(frame(spark, rows)).collect()
    assert len(kept) == len(set(roots)) and {tuple(r) for r in kept} <= set(rows)


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "CELL_ROWS", 8)
    rng = np.random.default_rng(5)
    prints = {0}
    for _ in range(400):  # chains of fingerprints that differ by one to three bits
        base = int(rng.choice(np.array(sorted(prints), np.uint64)))
        prints.add(base ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 4)))))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = connected_components(simhash_dedup.links(spark.createDataFrame([(p,) for p in signed], "fp long"))).collect()
    got, roots = {r.node: r.root for r in found}, _groups(prints, 2)
    want = defaultdict(set)
    for p, g in zip(signed, roots, strict=True):
        want[g].add(p)
    parts = defaultdict(set)
    for p in signed:
        parts[got.get(p, p)].add(p)
    assert sorted(map(sorted, parts.values())) == sorted(map(sorted, want.values()))
