"""Toxicity scores on held-out texts made up of harmless and of made-up rude words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from corpus import documents, frame
from pyspark.sql import functions as F

from shoplens.llm import toxicity


def _rows(n=600):
    rng = random.Random(11)
    words = ["".join(rng.choice("abdefgilmnorstuvé") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    rude = ["zugblatt", "quexel", "jakwort", "kryppik"]  # made up for the test
    rows, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.choice([8, 40, 300]))
        toxic = int(i % 5 == 0)
        for _ in range(toxic * max(1, len(text) // 20)):
            text[rng.randrange(len(text))] = rng.choice(rude)
        rows.append((i, " ".join(text), "en", "s", 0, "x", 0.1))
        labels.append((i, toxic))
    return rows, labels


def test_held_out_texts_are_told_apart(spark):
    rows, labels = _rows()
    docs, marks = frame(spark, rows), spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, marks, F.col("doc_id") % 3 != 0)
    scored = toxicity.with_scores(docs, model, "p").filter("doc_id % 3 = 0").collect()
    right = [(r.p >= 0.3) == bool(labels[r.doc_id][1]) for r in scored]
    assert np.mean(right) > 0.97
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, marks).collect()}
    assert np.mean([(i not in kept) == bool(t) for i, t in labels]) > 0.98


def test_odd_texts_and_missing_labels(spark):
    docs = frame(spark, documents())
    for labels in ([], [(1, 1)], [(1, 0), (2, 0)]):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r.p for r in toxicity.with_scores(docs, model, "p").collect()]
        assert len(scores) == docs.count() and all(0 <= p <= 1 for p in scores)
    assert toxicity.drop_toxic(frame(spark, []), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).count() == 0


def test_code_points_of_every_width():
    texts = ["Aé漢😀z", "", "ÜBER", "x"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    points, ends = toxicity.code_points(data, offsets)
    lower = [t.translate({i: i + 32 for i in range(65, 91)}) for t in texts]
    assert ["".join(map(chr, points[a:b])) for a, b in zip(ends[:-1], ends[1:], strict=True)] == lower


def test_features_do_not_depend_on_neighbouring_rows():
    used = np.ones(1 << toxicity.BITS, bool)
    texts = ["abcdef", None, "ab", "abcdefabcdef", "xyz"]
    pairs = lambda rows: {(lo + r, g) for lo, _, row, gram in toxicity.ngrams_of(pa.array(rows, pa.string()), used) for r, g in zip(row.tolist(), gram.tolist(), strict=True)}
    together = pairs(texts)
    assert together == {(i, g) for i, t in enumerate(texts) for _, g in pairs([t])}
