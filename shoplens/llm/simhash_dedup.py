"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each fingerprint carries its Hamming distances to fixed reference
fingerprints, the pivots. Two fingerprints that differ in ``d`` bits differ by
at most ``d`` in every such distance, so most pairs are discarded by comparing
a few small numbers; survivors are verified bit by bit.

Fingerprints meet in cells: of ``max_bits + 2`` bands of a fingerprint, two
are equal for any pair within ``max_bits``. A cell with very many members is
divided again by overlapping windows of the next pivot distance. Inside a cell
only a spanning forest of links is written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.components import connected_components
from shoplens.llm.frames import add_columns, best_of, read_corpus, remove_rows, stored, string_bytes

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIVOTS = 16
CELL_ROWS = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats counted; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[lo : lo + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed 64-bit number."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = string_bytes(texts)
        view, ends = memoryview(data), offsets.tolist()
        prints = [fingerprint(bytes(view[a:b]), shingle_words) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return [pa.array(np.array(prints, np.uint64).view(np.int64))]

    return add_columns(docs, [T.StructField(column, T.LongType())], compute)


def pivots(n: int = PIVOTS) -> list[int]:
    """Reference fingerprints: hashes of 0, 1, 2, ..., spread evenly over all fingerprints."""
    return [int(np.uint64(xxhash.xxh64_intdigest(str(i), SEED)).astype(np.int64)) for i in range(n)]


def _cells(fp: Column, max_bits: int) -> Column:
    """A key for each pair of bands: two fingerprints within ``max_bits`` share at least one."""
    bands = max_bits + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = [int(np.uint64(masks[i] | masks[j]).astype(np.int64)) for i, j in combinations(range(bands), 2)]
    return F.array(*[F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def _windows(distance: Column, max_bits: int) -> Column:
    """Windows of a pivot distance; values within ``max_bits`` of each other share one."""
    width = 2 * max_bits + 1
    own = F.floor(distance / width)
    return F.when(distance % width < max_bits, F.array(own, own - 1)).otherwise(F.array(own))


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all of the distinct fingerprints ``fp`` within ``max_bits``, through others or directly."""
    references = pivots()
    left = stored(prints.select("fp", F.explode(_cells(F.col("fp"), max_bits)).alias("cell")))
    cells = []
    for pivot in [*references, None]:
        sizes = left.groupBy("cell").count().filter("count > 1")
        sized = left.join(sizes, "cell")
        if pivot is None:
            cells.append(sized.select("cell", "fp"))
            break
        cells.append(sized.filter(F.col("count") <= CELL_ROWS).select("cell", "fp"))
        distance = F.bit_count(F.col("fp").bitwiseXOR(F.lit(pivot)))
        windows = F.explode(_windows(distance, max_bits)).alias("window")
        crowded = sized.filter(F.col("count") > CELL_ROWS).select("cell", "fp", windows)
        left = stored(crowded.select("fp", F.xxhash64("cell", "window").alias("cell")))
        if left.isEmpty():
            break
    members = reduce(DataFrame.unionByName, cells).groupBy("cell").agg(F.collect_list("fp").alias("members"))

    def forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                yield spanning_links(np.asarray(members, np.int64).view(np.uint64), references, max_bits)

    return members.select("members").mapInPandas(forest, "a long, b long").distinct()


def spanning_links(prints: np.ndarray, references: list[int], max_bits: int) -> pd.DataFrame:
    """A spanning forest of the pairs within ``max_bits`` among ``prints``.

    Each fingerprint is compared once with those not reached yet: the range of
    equal first pivot distance, then all pivot distances, then the bits.
    """
    if len(prints) == 2:
        near = np.bitwise_count(prints[:1] ^ prints[1:]) <= max_bits
        return pd.DataFrame({"a": prints[:1].view(np.int64)[near], "b": prints[1:].view(np.int64)[near]})
    table = np.bitwise_count(prints[:, None] ^ np.array(references, np.int64).view(np.uint64)).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    waiting, found = np.arange(len(prints)), []
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            first = table[waiting, 0]
            lo, hi = np.searchsorted(first, [table[at, 0] - max_bits, table[at, 0] + max_bits + 1])
            near = np.arange(lo, hi)
            near = near[(np.abs(table[waiting[near]] - table[at]) <= max_bits).all(axis=1)]
            near = near[np.bitwise_count(prints[waiting[near]] ^ prints[at]) <= max_bits]
            if len(near):
                reached = waiting[near]
                found.append((np.full(len(near), at), reached))
                frontier.extend(reached.tolist())
                waiting = np.delete(waiting, near)
    if not found:
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return pd.DataFrame({"a": prints[a].view(np.int64), "b": prints[b].view(np.int64)})


def near_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of ``rows`` (doc_id, text_hash, fp): fp, best, n_best, n_rows.

    Each fingerprint of a group of several rows has a row with the group's
    first document by id, null last. Rows with equal fingerprints are linked.
    """
    rank = document_order(F.col("text_hash"))
    prints = stored(best_of(rows, "fp", rank))
    roots = connected_components(links(prints, max_bits)).withColumnRenamed("node", "fp")
    linked = prints.join(roots, "fp", "left").filter("root is not null or n_rows > 1")
    placed = stored(linked.withColumn("root", F.coalesce("root", "fp")))
    groups = placed.groupBy("root").agg(
        F.min(F.struct("best", "n_best")).alias("least"), F.sum("n_rows").alias("total")
    )
    joined = placed.select("fp", "root").join(groups.filter("total > 1"), "root")
    return joined.select("fp", "least.best", "least.n_best", F.col("total").alias("n_rows"))


def document_order(text_hash: Column) -> Column:
    return F.struct(F.col("doc_id").isNull().alias("a"), F.col("doc_id").alias("b"), text_hash.alias("c"))


def label_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id reachable through links.

    Columns: doc_id, fingerprint (16 hex digits), component_id. Texts without
    words, null ones too, have fingerprint zero and are linked like any other.
    A group whose ids are all null has a null component_id.
    """
    rows = _prints(docs, shingle_words)
    groups = stored(near_groups(rows, max_bits)).select(F.col("fp").alias("g"), "best")
    joined = rows.join(groups, F.col("fp") == F.col("g"), "left")
    return joined.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("g").isNull(), F.col("doc_id")).otherwise(F.col("best.b")).alias("component_id"),
    )


def _prints(docs: DataFrame, shingle_words: int) -> DataFrame:
    slim = docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    return stored(with_fingerprints(slim, "fp", shingle_words).drop("text"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the smallest id.

    Of rows that repeat the same id and text, one stays.
    """
    rows = _prints(docs, shingle_words)
    groups = near_groups(rows, max_bits).select(F.col("fp").alias("g"), "best", "n_best")
    first = F.col("best") == document_order(F.col("text_hash"))
    listed = rows.join(groups, F.col("fp") == F.col("g")).filter(~first | (F.col("n_best") > 1))
    return remove_rows(docs, listed.select("doc_id", "text_hash", first.alias("keep_one")))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among the stored documents."""
    return label_near_copies(read_corpus(spark, base_dir, "documents"))
