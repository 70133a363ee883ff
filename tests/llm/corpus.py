"""Documents made up for the tests: copies, near copies, nulls, odd and long texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, score double"


def documents(n: int = 60, seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeghiklmnoprstuéß") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.choice([5, 30, 80, 200]))) for _ in range(n)]
    texts = [*prose, None, None, "", " \n\t", "a", "A b", "日本語     ok", "word " * 20_000]
    texts += [prose[0], prose[0].replace(" ", "\n"), prose[0] + "  ", prose[1].upper(), prose[2] + " tail"]
    texts += [" ".join(w if i % 40 else "x" for i, w in enumerate(prose[j].split())) for j in range(10)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, i, "own", 0.5) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, prose[4], None, None, None, None, None), (None, None, None, None, None, None, None)]
    rng.shuffle(rows)
    return rows


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA)
