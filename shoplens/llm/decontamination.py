"""Benchmark passages in training documents, found through a positional inverted index.

The index is stored in segments, each a few megabytes of whole documents with
the position list of every term the benchmark uses. A passage is looked up in
each segment by intersecting position lists, shifted by each word's place in
the passage, from the rarest word to the most frequent. With a slop, words may
stand that many places off, which gives proximity matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.frames import read_corpus, remove_rows, stored, text_blocks

WINDOW_WORDS = 10
SEGMENT_BYTES = 4 << 20
GAP = 64
TERM_BITS = 24
PASS_WORDS = 2_000_000
CANDIDATES = 2_000_000

# Bytes as they count for words: A-Z in lower case; digits, letters and all
# bytes of non-ASCII characters kept; everything else separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
INDEX_SCHEMA = (
    "segment string, doc_ids array<long>, text_hashes array<long>, n_words array<int>, starts array<int>, "
    "terms binary, ends binary, positions binary"
)


def term_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text."""
    words = text.translate(_WORD_BYTES).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Runs of consecutive words of each item as term hashes: item, terms.

    An item with fewer words is one window; an item without words has none.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for item, text in zip(batch["item"], batch["text"], strict=True):
                terms = term_hashes((text or "").encode()).view(np.int64)
                last = max(1, len(terms) - window_words + 1) if len(terms) else 0
                found += [(item, terms[i : i + window_words]) for i in range(last)]
            yield pd.DataFrame(found, columns=["item", "terms"])

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return named.mapInPandas(cut, "item string, terms array<long>")


def build_index(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """A stored positional index of ``docs`` (doc_id, text) for the terms of ``windows``.

    Terms are marked in a bit map of fixed size, so some others are indexed
    too; this costs space only.
    """
    place = F.explode(F.array_distinct("terms")).alias("term")
    mark = F.col("term").bitwiseAND(F.lit((1 << TERM_BITS) - 1)).alias("mark")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("mark").bitwiseAND(F.lit(63)).cast("int")))
    marks = windows.select(place).select(mark).groupBy((F.shiftright("mark", 6)).alias("word")).agg(bits.alias("bits"))
    found, used = marks.toPandas(), np.zeros(1 << (TERM_BITS - 6), np.int64)
    used[found["word"]] = found["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(used.view(np.uint64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column("text"), SEGMENT_BYTES):
                part = batch.slice(lo, hi - lo)
                terms = [term_hashes(data[a:b].tobytes()) for a, b in pairwise(offsets.tolist())]
                sizes = np.array([len(t) for t in terms])
                starts = np.concatenate([[0], np.cumsum(sizes + GAP)[:-1]])
                where = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
                every = np.concatenate(terms)
                low = every & np.uint64((1 << TERM_BITS) - 1)
                kept = (shared.value[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)
                every, where = every[kept], where[kept]
                order = np.argsort(every, kind="stable")
                own, first = np.unique(every[order], return_index=True)
                ends = np.append(first[1:], len(order)).astype(np.int32)
                lists = [part.column("doc_id").to_pylist(), part.column("text_hash").to_pylist(), sizes, starts]
                steps = np.diff(where[order], prepend=0).astype(np.int32)
                row = [uuid.uuid4().hex, *lists, own.tobytes(), ends.tobytes(), steps.tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], type=t) for x, t in zip(row, _INDEX_TYPES, strict=True)], names=_INDEX_NAMES
                )

    slim = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return stored(slim.mapInArrow(index, INDEX_SCHEMA))


_INDEX_NAMES = [x.split()[0] for x in INDEX_SCHEMA.split(", ")]
_INDEX_TYPES = [pa.string(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int32())] * 2, *[pa.binary()] * 3]


class Segment:
    """One segment's position lists, ready for look-ups."""

    def __init__(self, row) -> None:
        self.terms = np.frombuffer(row.terms, np.uint64)
        ends = np.frombuffer(row.ends, np.int32).astype(np.int64)
        self.first, self.size = np.append(0, ends[:-1])[: len(ends)], np.diff(ends, prepend=0)
        self.positions = np.cumsum(np.frombuffer(row.positions, np.int32), dtype=np.int64)
        self.keys = (np.repeat(np.arange(len(ends)), self.size) << 32) | self.positions

    def find(self, windows: np.ndarray, sizes: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur and the position of their first word.

        ``windows`` has a term hash for each word, padded to equal length.
        """
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.terms) or not len(windows):
            return none
        pad = np.arange(windows.shape[1]) >= sizes[:, None]
        term = np.minimum(np.searchsorted(self.terms, windows), len(self.terms) - 1)
        alive = np.flatnonzero(((self.terms[term] == windows) | pad).all(axis=1))
        length = np.where(pad[alive], np.iinfo(np.int64).max, self.size[term[alive]])
        order = np.argsort(length, axis=1, kind="stable")
        rarest = self.size[term[alive, order[:, 0]]]
        found = []
        cuts = np.flatnonzero(np.diff(np.cumsum(rarest) // CANDIDATES)) + 1
        for part in np.split(np.arange(len(alive)), cuts):
            w, places = alive[part], order[part]
            n = rarest[part]
            own = np.repeat(np.arange(len(part)), n)
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = self.positions[self.first[term[w, places[:, 0]]][own] + k] - places[own, 0]
            for j in range(1, windows.shape[1]):
                place = places[own, j]
                asked = place < sizes[w[own]]
                key = (term[w[own], place] << 32) + np.maximum(start + place - slop, 0)
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                near = (self.keys[at] >= key) & (self.keys[at] <= key + 2 * slop) | ~asked
                own, start = own[near], start[near]
            found.append((w[own], start))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else none


def find_passages(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Documents of ``index`` with windows in them: segment, place, items, spans.

    ``place`` is the document's place in its segment, ``spans`` are the
    maximal runs of matched words (first, end). A benchmark of more than about
    ``PASS_WORDS`` window words is looked up in several passes over the index.
    """
    if slop > GAP // 2:
        raise ValueError(f"slop must be at most {GAP // 2}")
    passes = -(-windows.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0] // PASS_WORDS)
    found = []
    for number in range(max(1, passes)):
        mine = windows.filter(F.pmod(F.xxhash64("item", "terms"), F.lit(max(1, passes))) == number).toPandas()
        found.append(_one_pass(index, mine, slop))
    return reduce(DataFrame.unionByName, found)


def _one_pass(index: DataFrame, windows: pd.DataFrame, slop: int) -> DataFrame:
    sizes = windows["terms"].map(len).to_numpy(np.int64)
    table = np.zeros((len(windows), sizes.max(initial=1)), np.int64)
    if len(windows):
        table[np.arange(table.shape[1]) < sizes[:, None]] = np.concatenate(windows["terms"].to_list())
    shared = index.sparkSession.sparkContext.broadcast((windows["item"].to_numpy(str), table.view(np.uint64), sizes))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, table, sizes = shared.value
        for batch in batches:
            for row in batch.itertuples():
                window, start = Segment(row).find(table, sizes, slop)
                if not len(window):
                    continue
                starts = np.asarray(row.starts, np.int64)
                place = np.searchsorted(starts, start, side="right") - 1
                order = np.lexsort((start, place))
                window, place = window[order], place[order]
                first = np.maximum(start[order] - starts[place], 0)
                end = np.minimum(first + sizes[window], np.asarray(row.n_words)[place])
                own, at = np.unique(place, return_index=True)
                out = []
                for p, a, b in zip(own, at, np.append(at[1:], len(place)), strict=True):
                    reach = np.maximum.accumulate(end[a:b])
                    new = np.flatnonzero(np.append(True, first[a + 1 : b] > reach[:-1]))
                    spans = [{"first": int(x), "end": int(y)} for x, y in zip(first[a:b][new], np.append(reach[new[1:] - 1], reach[-1]), strict=True)]
                    out.append((row.segment, p, np.unique(items[window[a:b]]).tolist(), spans))
                yield pd.DataFrame(out, columns=["segment", "place", "items", "spans"])

    schema = "segment string, place int, items array<string>, spans array<struct<first:int,end:int>>"
    columns = ["segment", "n_words", "starts", "terms", "ends", "positions"]
    return index.select(*columns).mapInPandas(look_up, schema)


def label_contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Every document with the benchmark items that occur in it.

    Columns: doc_id, text_hash, n_words, items (ids as sorted strings), spans
    (matched runs of words). A null text has no words; an item without an id
    is named by an empty string; repeated items count once.
    """
    windows = stored(benchmark_windows(items, window_words).distinct())
    index = build_index(docs, windows)
    hits = find_passages(index, windows, slop).groupBy("segment", "place").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
    )
    each = F.posexplode(F.arrays_zip("doc_ids", "text_hashes", "n_words")).alias("place", "d")
    rows = index.select("segment", each).select("segment", "place", "d.*")
    none = F.array().cast("array<string>"), F.array().cast("array<struct<first:int,end:int>>")
    return rows.join(hits, ["segment", "place"], "left").select(
        F.col("doc_ids").alias("doc_id"),
        F.col("text_hashes").alias("text_hash"),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("items", none[0]).alias("items"),
        F.coalesce("spans", none[1]).alias("spans"),
    )


def covered_words(spans: str) -> Column:
    """Number of words in sorted runs that may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["first"]))).alias("n"),
    )
    return F.aggregate(spans, start, step, lambda a: a["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    found = label_contamination(docs, items, window_words).filter(F.size("items") > 0)
    return remove_rows(docs, found.select("doc_id", "text_hash", F.lit(False).alias("keep_one")))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items and matched words in every stored document."""
    docs, items = read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark")
    return label_contamination(docs, items).select(
        "doc_id",
        "n_words",
        covered_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
