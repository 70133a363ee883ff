"""Hard negatives against scoring every row for every anchor."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives as hn

RAW = "vec_id long, embedding array<float>, label int, score double, query_id long"
COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def expected(rows: list[tuple[int, int, list[int]]], is_anchor, count: int = 5) -> set[tuple]:
    out = set()
    for a, la, va in rows:
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, label, v in rows if i != a)
            for p, i, label in [s for s in scored if s[2] == la][:count]:
                fit = [(n, j) for n, j, other in scored if other != la and 80 * -p <= 100 * -n <= 100 * -p]
                out |= {(a, i, r, j, -p, -n) for r, (n, j) in enumerate(fit[:count], 1)}
    return out


@pytest.mark.parametrize("width,spread", [(1, 9), (7, 3), (16, 60)])
def test_equals_brute_force(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hn, "BATCH_ROWS", 10)
    monkeypatch.setattr(hn, "CHUNK_QUERIES", 20)
    rng = random.Random(width)
    rows = [(i, rng.randrange(3) if i % 3 else 0, [rng.randint(-spread, spread) for _ in range(width)]) for i in range(400)]
    rows += [(400 + i, rng.randrange(3), rows[5][2]) for i in range(60)]  # ties
    vectors = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>")
    got = hn.hard_negatives(vectors, F.col("vec_id") % 9 == 0)
    assert {tuple(r[c] for c in COLUMNS) for r in got.collect()} == expected(rows, lambda i: i % 9 == 0)


def test_search_stops_early_and_bounds_hold():
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (12, 8))
    vectors = (centres[rng.integers(0, 12, 20_000)] + rng.integers(-9, 10, (20_000, 8))).astype(float)
    index = hn.CellIndex((hn.codebook(vectors[:500, :4]), hn.codebook(vectors[:500, 4:])), vectors)
    query, seen = vectors[7], 0
    batches = list(index.visit(query))
    assert sorted(np.concatenate([rows for _, rows in batches])) == list(range(20_000))
    for k, (bound, _) in enumerate(batches):
        assert max((vectors[rows] @ query).max() for _, rows in batches[k:]) <= bound

    class Counting(hn.CellIndex):
        def visit(self, query):
            nonlocal seen
            for bound, rows in super().visit(query):
                yield bound, rows
                seen += len(rows)

    ids = np.arange(20_000)
    counting = Counting(index.books, vectors)
    (scores, found), = hn.fill_windows(counting, vectors, ids, ids >= 0, query, [(-hn.ANY_SCORE, hn.ANY_SCORE)], 5)
    assert list(found) == list(np.lexsort((ids, -(vectors @ query)))[:5]) and seen < 10_000


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [0.1 * i, 1.0, -0.5], i % 2, 0.0, 0) for i in range(20)]
    odd = [(None, [1.0, 1.0, 1.0], 0), (30, None, 0), (31, [1.0, None, 1.0], 1), (32, [nan, 1.0, 1.0], 1), (33, [inf, 1.0, 1.0], 0),
           (34, [1.0, 1.0, 1.0], None)]
    rows += [(*r, 0.0, 0) for r in odd] + rows[:4] * 3 + [(40, [9.0], 0, 0.0, 0), (41, [], 1, 0.0, 0)]
    whole = hn.whole_vectors(spark.createDataFrame(rows, RAW))
    plain = [(r.vec_id, r.label, r.vector) for r in whole.collect()]
    assert sorted(i for i, _, _ in plain) == [*range(20), 40, 41]
    assert dict((i, v) for i, _, v in plain)[3] == [76, 256, -128]
    got = hn.hard_negatives(whole, F.col("vec_id") % 2 == 0)
    assert {tuple(r[c] for c in COLUMNS) for r in got.collect()} == expected(plain, lambda i: i % 2 == 0)


def test_no_rows_no_anchors_and_large_numbers(spark):
    empty = hn.whole_vectors(spark.createDataFrame([], RAW))
    assert hn.hard_negatives(empty, F.lit(True)).collect() == []
    rows = [(i, i % 2, [2**30 + i, 3]) for i in range(8)]
    vectors = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>")
    assert hn.hard_negatives(vectors, F.lit(None).cast("boolean")).collect() == []
    got = hn.hard_negatives(vectors, F.col("vec_id") < 2)
    assert {tuple(r[c] for c in COLUMNS) for r in got.collect()} == expected(rows, lambda i: i < 2)
