"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to three long, counted over all
its texts. A byte that a context hasn't seen is coded by an escape and the next
shorter context, without the bytes already ruled out. The counts are frozen
after learning, so the code length of every byte in every context is a table,
and a text's language is the one with the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import add_columns, read_corpus, stored, text_blocks

DEPTH = 3
# Every context that occurs; a number keeps only so many.
MAX_CONTEXTS: int | None = None
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Code lengths in bits for each context, byte class and language.

    ``step`` leads from a context of up to two bytes and the next byte to the
    longest known context that ends there.
    """

    names: list[str]
    classes: np.ndarray
    step: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language's model needs for each text."""
        total, size = np.zeros((len(texts), len(self.names))), self.step.shape[1]
        for lo, hi, data, offsets in text_blocks(texts):
            data, own = padded(data, offsets)
            if not len(own):
                continue
            symbols, step = self.classes[data], self.step.ravel()
            context = np.zeros(len(own), np.int64)
            for back in range(DEPTH, 0, -1):
                context = step[context * size + symbols[own - back]]
            cost = self.bits.reshape(-1, len(self.names))[context * size + symbols[own]]
            filled = np.flatnonzero(np.diff(offsets))
            total[lo + filled] = np.add.reduceat(cost, offsets[filled], axis=0, dtype=np.float64)
        return total


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with line ends before each, as many as a context is long, and where their own bytes lie."""
    rows = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    own = np.arange(len(data)) + DEPTH * rows
    out = np.full(len(data) + DEPTH * (len(offsets) - 1), 10, np.uint8)
    out[own] = data
    return out, own


def count_grams(texts: DataFrame, names: list[str]) -> DataFrame:
    """How often each byte follows each context of three: lang (its place in ``names``), gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = pd.Categorical(batch.column(1).to_pylist(), categories=names).codes.astype(np.int64)
            found = []
            for lo, hi, data, offsets in text_blocks(batch.column(0), 4 << 20):
                data, own = padded(data, offsets)
                wide = data.astype(np.int64)
                gram = (wide[own - 3] << 24) | (wide[own - 2] << 16) | (wide[own - 1] << 8) | wide[own]
                gram |= np.repeat(lang[lo:hi], np.diff(offsets)) << 32
                found.append(np.unique(gram, return_counts=True))
            if found:
                gram, n = (np.concatenate(x) for x in zip(*found, strict=True))
                gram, place = np.unique(gram, return_inverse=True)
                n = np.bincount(place, weights=n, minlength=len(gram)).astype(np.int64)
                arrays = [pa.array(gram >> 32), pa.array(gram & 0xFFFFFFFF), pa.array(n)]
                yield pa.RecordBatch.from_arrays(arrays, names=["lang", "gram", "n"])

    found = texts.select("text", "lang").mapInArrow(count, "lang long, gram long, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, max_contexts: int | None = MAX_CONTEXTS) -> LanguageModel:
    """A model of all texts of ``docs`` (text, lang) whose lang is given.

    Counts cover every text, and every three-byte context gets a row of its
    own, so that rare languages keep theirs. With ``max_contexts`` only the most
    frequent ones do; bytes after others are coded by their last two or fewer.
    """
    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    names = sorted(r[0] for r in known.select("lang").distinct().collect())
    grams = stored(count_grams(known, names))
    if max_contexts is None:
        return build_model(grams.withColumn("own", F.lit(True)).toPandas(), names)
    context = F.shiftright("gram", 8)
    top = grams.groupBy(context.alias("context")).agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "context")
    top = top.limit(max_contexts).select("context", F.lit(True).alias("own"))
    marked = grams.join(top, context == F.col("context"), "left")
    kept = F.when(F.col("own"), F.col("gram")).otherwise(F.col("gram").bitwiseAND(F.lit(0xFFFFFF)))
    slim = marked.groupBy("lang", F.coalesce("own", F.lit(False)).alias("own"), kept.alias("gram"))
    return build_model(slim.agg(F.sum("n").alias("n")).toPandas(), names)


def build_model(grams: pd.DataFrame, names: list[str]) -> LanguageModel:
    """The tables of a model from counted grams.

    Rows with ``own`` hold three bytes of context and a byte, the others two.
    """
    gram, lang, n = (grams[c].to_numpy(np.int64) for c in ("gram", "lang", "n"))
    own = grams["own"].to_numpy(bool)
    seen = np.unique(gram & 255)
    classes = np.full(256, len(seen), np.int64)
    classes[seen] = np.arange(len(seen))
    size, symbol = len(seen) + 1, classes[gram & 255]
    others = max(1, 256 - len(seen))
    share = np.full((1, size, len(names)), 1 / 256)
    share[:, -1] = others / 256
    contexts, tables, below = [], [], None
    for depth in range(DEPTH + 1):
        use = own if depth == DEPTH else np.ones(len(gram), bool)
        keys = (gram[use] >> 8) & ((1 << 8 * depth) - 1)
        nodes = np.unique(keys)
        counts = np.zeros((len(nodes), size, len(names)))
        np.add.at(counts, (np.searchsorted(nodes, keys), symbol[use], lang[use]), n[use])
        parent = share if depth == 0 else tables[-1]
        up = np.zeros(len(nodes), np.int64) if depth == 0 else np.searchsorted(below, nodes & ((1 << 8 * (depth - 1)) - 1))
        tables.append(_escaped(counts, parent, up))
        contexts.append(nodes)
        below = nodes
    first = np.cumsum([0, *[len(c) for c in contexts]])
    step = np.zeros((first[DEPTH], size), np.int64)
    for depth in range(DEPTH):
        for byte in seen.tolist():
            longer = (contexts[depth] << 8) | byte
            for shorter in range(depth + 2):  # the longest known context is written last
                want = longer & ((1 << 8 * shorter) - 1)
                nodes = contexts[shorter]
                at = np.minimum(np.searchsorted(nodes, want), max(0, len(nodes) - 1))
                hit = np.flatnonzero(nodes[at] == want) if len(nodes) else []
                step[first[depth] + np.asarray(hit, np.int64), classes[byte]] = first[shorter] + at[hit]
    bits = -np.log2(np.concatenate(tables))
    bits[:, -1] += np.log2(others)
    return LanguageModel(names, classes, step, bits.astype(np.float32))


def _escaped(counts: np.ndarray, parent: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Probability of each byte: its share, or an escape to the shorter context without the bytes seen here."""
    out = np.empty(counts.shape, np.float32)
    for lo in range(0, len(counts), 2000):
        n, shorter = counts[lo : lo + 2000], parent[up[lo : lo + 2000]].astype(np.float64)
        kinds, total = (n > 0).sum(axis=1, keepdims=True), n.sum(axis=1, keepdims=True)
        left = np.where(n > 0, 0, shorter)
        left /= np.maximum(left.sum(axis=1, keepdims=True), 1e-12)
        mixed = np.where(n > 0, n, kinds * left) / np.maximum(total + kinds, 1)
        out[lo : lo + 2000] = np.maximum(np.where(total > 0, mixed, shorter), 1e-12)
    return out


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (text and others) with lang_pred and score.

    ``score`` is the share of the predicted language if all were equally
    likely before. A null text, one without letters and any text for an empty
    model give ``und`` and 0. Equal code lengths go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        if not model.names:
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        bits = model.code_lengths(texts)
        best = bits.argmin(axis=1)
        odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return [pa.array([model.names[i] for i in best], pa.string()), pa.array(1 / odds)]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = add_columns(docs, fields, predict)
    return found.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
        }
    )


def _held_out() -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every stored document; a third of them, by id, is never learned from."""
    docs = read_corpus(spark, base_dir, "documents")
    model = learn(docs.filter(~_held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
