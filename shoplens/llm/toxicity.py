"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

A text's features are the hashed character n-grams it contains. Each counts
with the log ratio of its share among toxic and among other texts, learned
from all labelled rows; a logistic regression on these scaled features gives
the score. N-grams that tell little about the label are left out, so a long
harmless text doesn't gather weight. Some labelled texts take no part in either
step: how sure the score may be is learned from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import add_columns, fresh_name, may_be_in, read_corpus, text_blocks

ORDERS = (3, 4, 5)
BITS = 18
MIN_TEXTS = 3
MIN_RATIO = 1.0
RIDGE = 1e-4
FIT_ROWS = 20_000
THRESHOLD = 0.3
DROP_FROM = 0.5  # documents go only if they are likelier toxic than not
LEFT_OUT = 5  # one labelled text in so many calibrates the score


@dataclass
class ToxicityModel:
    """Weight of each hashed n-gram, zero if it isn't used, and the intercept."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null counts as empty."""
        used, sums = self.weights != 0, np.full(len(texts), self.bias)
        for lo, hi, row, gram in ngrams_of(texts, used):
            sums[lo:hi] += np.bincount(row, weights=self.weights[gram], minlength=hi - lo)
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes as code points with A-Z in lower case, and the offsets in code points."""
    lead = (data & 0xC0) != 0x80
    starts = np.flatnonzero(lead)
    points = data[starts].astype(np.uint32)
    upper = (points >= 65) & (points <= 90)
    points[upper] += 32
    wide = np.flatnonzero(points >= 0xC0)
    if len(wide):
        first = points[wide]
        size = 2 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        value = first & (0x7F >> size).astype(np.uint32)
        for k in range(1, 4):
            more = size > k
            value[more] = (value[more] << np.uint32(6)) | (data[starts[wide[more]] + k] & 0x3F)
        points[wide] = value
    return points, np.concatenate([[0], np.cumsum(lead)])[offsets]


def ngrams_of(texts: pa.Array, used: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of rows, the distinct (row, hashed n-gram) pairs whose n-gram is ``used``."""
    for lo, hi, data, offsets in text_blocks(texts):
        points, ends = code_points(data, offsets)
        rows, grams = [], []
        h = np.zeros(len(points), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            if n > len(points):
                break
            h = (h[: len(points) - n + 1] ^ points[n - 1 :]) * np.uint32(0x01000193)
            if n in ORDERS:
                gram = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
                at = np.flatnonzero(used[gram])
                row = np.searchsorted(ends, at, side="right") - 1
                inside = at + n <= ends[row + 1]
                rows.append(row[inside])
                grams.append(gram[at[inside]])
        if rows:
            pairs = np.unique((np.concatenate(rows) << BITS) | np.concatenate(grams).astype(np.int64))
            yield lo, hi, pairs >> BITS, pairs & ((1 << BITS) - 1)


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Naive Bayes log-count ratio of every hashed n-gram over all of ``labelled`` (text, toxic).

    N-grams in fewer than ``MIN_TEXTS`` texts, or with a ratio below
    ``MIN_RATIO`` in size, get zero. Tasks send sums for at most ``2**BITS``
    n-grams, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, (1 << BITS) + 1), np.int64)
        every = np.ones(1 << BITS, bool)
        for batch in batches:
            toxic = np.asarray(batch.column(1)).astype(np.int64)
            found[:, -1] += np.bincount(toxic, minlength=2)
            for lo, hi, row, gram in ngrams_of(batch.column(0), every):
                for label in (0, 1):
                    found[label, :-1] += np.bincount(gram[toxic[lo:hi][row] == label], minlength=1 << BITS)
        gram = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram, *found[:, gram])], names=["gram", "clean", "toxic"])

    sums = labelled.select("text", "toxic").mapInArrow(count, "gram long, clean long, toxic long")
    sums = sums.groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    texts = np.zeros((2, (1 << BITS) + 1))
    texts[:, sums["gram"]] = sums[["clean", "toxic"]].T
    share = (texts[:, :-1] + 1) / (texts[:, -1:] + 2)
    ratio = np.log(share[1] / share[0])
    return np.where((texts[:, :-1].sum(axis=0) >= MIN_TEXTS) & (np.abs(ratio) >= MIN_RATIO), ratio, 0)


def fit(labelled: DataFrame, sample: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> ToxicityModel:
    """A model of ``labelled`` (text, toxic 0 or 1).

    Four fifths of the texts, told by a hash, give the n-grams' ratios; the
    regression is fitted on those that ``sample`` keeps and calibrated on the
    kept ones of the last fifth. Without toxic texts, without others or without
    n-grams that tell them apart, every text gets the toxic ones' share.
    """
    left_out = F.pmod(F.xxhash64("text"), F.lit(LEFT_OUT)) == 0
    ratios = log_count_ratios(labelled.filter(~left_out))
    used = ratios != 0

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.zeros(0, np.int32)] * len(batch)
            for lo, _, row, gram in ngrams_of(batch.column(0), used):
                for r, part in zip(*_split(row, gram.astype(np.int32)), strict=True):
                    grams[lo + r] = part
            arrays = [batch.column(1).cast(pa.int32()), batch.column(2), pa.array(grams, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["toxic", "left_out", "grams"])

    rows = sample(labelled).select("text", "toxic", left_out.alias("left_out"))
    rows = rows.mapInArrow(features, "toxic int, left_out boolean, grams array<int>").toPandas()
    fitted, aside = rows[~rows["left_out"]], rows[rows["left_out"]]
    toxic = fitted["toxic"].to_numpy(np.float64)
    grams = np.concatenate([np.zeros(0, np.int64), *fitted["grams"]]).astype(np.int64)
    if toxic.sum() in (0, len(toxic)) or not len(grams):
        share = rows["toxic"].mean() if len(rows) else 0.0
        return ToxicityModel(np.zeros(1 << BITS), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    sizes = fitted["grams"].map(len).to_numpy()
    weights, bias = _regress(grams, sizes, toxic, ratios)
    weights = weights * ratios
    sums = np.array([weights[own].sum() + bias for own in aside["grams"]])
    slope, shift = _calibrate(sums, aside["toxic"].to_numpy(np.float64))
    return ToxicityModel((slope * weights).astype(np.float32), slope * bias + shift)


def _calibrate(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make ``sums`` the log odds of ``toxic``; near 1 and 0 where rows are few."""
    x, start = np.stack([sums, np.ones(len(sums))], axis=1), np.array([1.0, 0.0])
    fit = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -500, 500)))
        slope = x.T @ (p - toxic) + fit - start
        fit = fit - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope).clip(-0.5, 0.5)
    return max(float(fit[0]), 0.0), float(fit[1])


def _split(rows: np.ndarray, values: np.ndarray) -> tuple[list, list]:
    """``values`` cut where the sorted ``rows`` change."""
    own, first = np.unique(rows, return_index=True)
    return own.tolist(), np.split(values, first[1:]) if len(own) else []


def _regress(grams: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by accelerated gradient steps; returns weights and intercept."""
    row, x, n = np.repeat(np.arange(len(sizes)), sizes), ratios[grams], len(toxic)
    by_row = lambda v: np.bincount(row, weights=x * v[grams], minlength=n)
    by_gram = lambda r: np.bincount(grams, weights=x * r[row], minlength=len(ratios))
    top = np.ones(len(ratios))
    for _ in range(12):
        top = by_gram(by_row(top))
        norm = np.linalg.norm(top)
        top /= norm
    step = 1 / (0.3 * (norm / n + 1) + RIDGE)
    w = look = np.zeros(len(ratios))
    b = look_b = np.log(toxic.mean() / (1 - toxic.mean()))
    for k in range(300):
        error = (1 / (1 + np.exp(-np.clip(by_row(look) + look_b, -500, 500))) - toxic) / n
        new, new_b = look - step * (by_gram(error) + RIDGE * look), look_b - step * error.sum()
        look, look_b = new + k / (k + 3) * (new - w), new_b + k / (k + 3) * (new_b - b)
        w, b = new, new_b
    return w, float(b)


def learn(docs: DataFrame, labels: DataFrame, use: Column | None = None, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """A model of the documents that ``labels`` (doc_id, toxic) names, or of those where ``use`` holds.

    ``use`` is a condition on doc_id. A document labelled twice counts as
    toxic if either label says so. At most about ``fit_rows`` labelled rows,
    chosen by a hash of doc_id, enter the regression and its calibration.
    """
    marks = labels.filter("doc_id is not null and toxic in (0, 1)")
    marks = marks.filter(use) if use is not None else marks
    marks = marks.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    kept = int(min(1.0, fit_rows / max(1, marks.count())) * 1_000_000)
    some = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < kept
    texts = docs.select("doc_id", "text").filter(may_be_in(marks, "doc_id")("doc_id"))
    return fit(texts.join(marks.hint("merge"), "doc_id"), lambda rows: rows.filter(some))


def with_scores(docs: DataFrame, model: ToxicityModel, column: str) -> DataFrame:
    """``docs`` with the toxicity of ``text`` between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, [T.StructField(column, T.DoubleType())], lambda texts: [pa.array(shared.value.score(texts))])


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = DROP_FROM) -> DataFrame:
    """``docs`` without those whose score reaches ``threshold``.

    Repeated rows are judged alike and all stay or go; null texts count as empty.
    """
    score = fresh_name(docs, "toxicity")
    return with_scores(docs, learn(docs, labels), score).filter(F.col(score) < threshold).drop(score)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every stored document; a quarter of them, by id, is never learned from."""
    docs, labels = read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    scored = with_scores(docs.select("doc_id", "text"), learn(docs, labels, ~held_out), "score")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
