"""Removes byte strings that an earlier document already has.

Every window of ``length`` bytes is known by the least hash among the shorter
strings in it, its seed; equal windows have equal seeds. Only windows whose
seed occurs in several documents can repeat. Their surroundings are brought
together by seed. Among them, windows whose hash occurs once are set aside,
and the merged Burrows-Wheeler transforms of the remaining strings give the
runs of equal windows and the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.frames import read_corpus, remove_rows, stored, string_bytes, text_blocks
from shoplens.llm.suffix_merge import least_owner

LENGTH = 50
SEED_BYTES = 28
BUCKET_BYTES = 12 << 20
MERGE_BYTES = 1 << 20
CACHED_BYTES = 1 << 18  # the arrays for so many bytes of text fit a core's cache
SENT_BYTES = 4 << 20
SENT_PIECES = 1 << 16
U = np.uint64


def seed_runs(data: np.ndarray, offsets: np.ndarray, length: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows of a row that share a seed: row, first, end, bucket, seed."""
    n, reach = len(data), length - SEED_BYTES + 1
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    if n < length:
        return none
    word = data.astype(U)
    for k in (1, 2, 4):
        word = (word[:-k] << U(8 * k)) | word[k:]
    m = n - SEED_BYTES + 1
    h = word[:m] * U(0x9E3779B97F4A7C15) ^ (word[8 : m + 8] + U(0x632BE59BD9B4E019)) * U(0xC4CEB9FE1A85EC53)
    h = (h ^ (h >> U(29)) ^ word[16 : m + 16]) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(31)) ^ word[20 : m + 20]) * U(0xC4CEB9FE1A85EC53)
    h ^= h >> U(32)
    width = 1
    while 2 * width <= reach:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    if width < reach:
        h = np.minimum(h[: n - length + 1], h[reach - width : n - length + 1 + reach - width])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(h)]
    whole = np.arange(len(h)) + length <= offsets[row + 1]
    new = np.append(True, (h[1:] != h[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(h))
    kept = whole[first]
    first, end = first[kept], end[kept]
    seed = h[first] * U(0xD6E8FEB86659FD93)
    bucket = ((seed >> U(40)) % U(buckets)).astype(np.int64)
    return row[first], first, end, bucket, ((seed >> U(8)) & U(0xFFFFFFFF)).astype(np.int64)


def column_runs(texts: pa.Array, length: int, buckets: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``seed_runs`` of an Arrow column, some megabytes of text at a time; first and end count through its bytes."""
    parts, before, sent = [], 0, 0
    for lo, _, data, offsets in text_blocks(texts, CACHED_BYTES):
        row, first, end, bucket, seed = seed_runs(data, offsets, length, buckets)
        parts.append((lo + row, before + first, before + end, bucket, seed))
        before += len(data)
        if before - sent >= SENT_BYTES:
            yield tuple(np.concatenate(x) for x in zip(*parts, strict=True))
            parts, sent = [], before
    if parts:
        yield tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of ``length`` bytes."""
    h, width = data.astype(U) + U(1), 1

    def joined(h: np.ndarray, step: int) -> np.ndarray:
        h = h[:-step] * U(0x9E3779B97F4A7C15) + h[step:] * U(0xC4CEB9FE1A85EC53)
        return h ^ (h >> U(29))

    while 2 * width <= length:
        h, width = joined(h, width), 2 * width
    return joined(h, length - width) if width < length else h


def shared_windows(strings: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows whose hash occurs several times: string, first and end in it.

    Windows outside of the runs certainly occur once.
    """
    sizes = np.array([len(x) for x in strings])
    start = np.cumsum(sizes) - sizes
    h = window_hashes(np.frombuffer(b"".join(strings), np.uint8), length)
    string = np.repeat(np.arange(len(strings)), sizes)[: len(h)]
    whole = np.flatnonzero(np.arange(len(h)) + length <= (start + sizes)[string])
    order = whole[np.argsort(h[whole])]
    same = h[order][1:] == h[order][:-1]
    shared = np.zeros(len(h), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    at = np.flatnonzero(shared)
    new = np.append(True, (np.diff(at) != 1) | (np.diff(string[at]) != 0))[: len(at)]
    first = at[new]
    end = at[np.append(new[1:], True)[: len(at)]] + 1
    return string[first], first - start[string[first]], end - start[string[first]]


def shared_seeds(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Seeds that occur in several documents, with each document that has them: owner, seeds.

    Seeds travel packed by bucket, twelve bytes for every run of windows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = np.asarray(batch.column(0))
            for row, _, _, bucket, seed in column_runs(batch.column(1), length, buckets):
                order = np.argsort((bucket << 32) | seed)
                bucket, seed, owner = bucket[order], seed[order].astype(np.uint32), owners[row[order]]
                own, first = np.unique(bucket, return_index=True)
                cuts = [*zip(first, np.append(first[1:], len(bucket)), strict=True)] if len(own) else []
                arrays = [[x[a:b].tobytes() for a, b in cuts] for x in (seed, owner)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int64()), *[pa.array(x, pa.binary()) for x in arrays]], names=["bucket", "seeds", "owners"]
                )

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        seed = np.frombuffer(b"".join(rows["seeds"]), np.uint32)
        owner = np.frombuffer(b"".join(rows["owners"]), np.int64)
        order = np.lexsort((owner, seed))
        seed, owner = seed[order], owner[order]
        first = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
        last = np.append(first[1:], len(seed)) - 1
        shared = np.repeat(owner[first] != owner[last], last - first + 1)
        shared &= np.append(True, (seed[1:] != seed[:-1]) | (owner[1:] != owner[:-1]))
        return pd.DataFrame({"owner": owner[shared], "seed": (int(rows["bucket"].iloc[0]) << 32) | seed[shared].astype(np.int64)})

    packed = docs.select("owner", "text").mapInArrow(pack, "bucket long, seeds binary, owners binary")
    found = packed.groupBy("bucket").applyInPandas(find, "owner long, seed long")
    return found.groupBy("owner").agg(F.collect_list("seed").alias("seeds"))


def surroundings(docs: DataFrame, seeds: DataFrame, length: int, buckets: int) -> DataFrame:
    """The bytes of every run of windows with a shared seed: bucket, seed, owner, text_hash, first, piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shared = np.unique(np.asarray(batch.column(3).flatten()))
            owners, hashes = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            data, offsets = string_bytes(batch.column(2))
            whole = data.tobytes()  # Arrow never frees the memory views it is given
            for runs in column_runs(batch.column(2), length, buckets):
                key = (runs[3] << 32) | runs[4]
                hot = shared[np.minimum(np.searchsorted(shared, key), len(shared) - 1)] == key
                hot = np.flatnonzero(hot)
                for at in (hot[i : i + SENT_PIECES] for i in range(0, len(hot), SENT_PIECES)):
                    row, first, end, bucket, seed = (x[at] for x in runs)
                    pieces = [whole[a:b] for a, b in zip(first.tolist(), (end + length - 1).tolist(), strict=True)]
                    numbers = [bucket, seed, owners[row], hashes[row], first - offsets[row]]
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.array(x, pa.int64()) for x in numbers], pa.array(pieces, pa.binary())],
                        names=["bucket", "seed", "owner", "text_hash", "first", "piece"],
                    )

    joined = docs.join(seeds.hint("merge"), "owner").select("owner", "text_hash", "text", "seeds")
    return joined.mapInArrow(cut, "bucket long, seed long, owner long, text_hash long, first long, piece binary")


def repeats_in(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of the rows' documents that occur in a document of smaller owner: owner, text_hash, first, end."""
    owner, first = rows["owner"].to_numpy(), rows["first"].to_numpy()
    code, pieces = pd.factorize(rows["piece"])
    least = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(least, code, owner)
    seed = np.empty(len(pieces), np.int64)
    seed[code] = rows["seed"]
    windows = np.array([len(p) for p in pieces], np.int64) - length + 1
    order = np.argsort(seed, kind="stable")
    start = np.flatnonzero(np.append(True, seed[order][1:] != seed[order][:-1]))
    alone = np.repeat(np.diff(np.append(start, len(order))) == 1, np.diff(np.append(start, len(order))))
    # A piece that is the only one of its seed shares windows with no other.
    table, at = [least[order[alone]]], np.zeros(len(pieces), np.int64)
    at[order[alone]] = np.arange(alone.sum())
    used, several = int(alone.sum()), order[~alone]
    size = np.cumsum(windows[several] + length)
    group = np.cumsum(np.append(True, seed[several][1:] != seed[several][:-1])) if len(several) else several
    opened = size[np.searchsorted(group, group)] // MERGE_BYTES if len(several) else several
    for part in np.split(several, np.flatnonzero(np.diff(opened)) + 1) if len(several) else []:
        at[part] = used + np.cumsum(windows[part]) - windows[part]
        table.append(np.repeat(least[part], windows[part]))
        strings = [bytes(pieces[i]) for i in part]
        string, begin, stop = shared_windows(strings, length)
        if len(string):
            cut = [strings[i][a : b + length - 1] for i, a, b in zip(string, begin, stop, strict=True)]
            same, distinct = pd.factorize(np.array(cut, object))
            earliest = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(earliest, same, least[part[string]])
            found = least_owner(list(distinct), earliest, length)
            for k, a, b in zip(same, at[part[string]] - used + begin, at[part[string]] - used + stop, strict=True):
                table[-1][a:b] = found[k]
        used += len(table[-1])
    table, single = np.concatenate(table), np.zeros(len(pieces), bool)
    single[order[alone]] = True
    whole = single[code] & (table[at[code]] < owner)
    spans = [(np.flatnonzero(whole), first[whole], first[whole] + windows[code[whole]] + length - 1)]
    split = np.flatnonzero(~single[code])
    n = windows[code[split]]
    own = np.repeat(split, n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    gone = table[at[code[own]] + offset] < owner[own]
    own, offset = own[gone], offset[gone]
    if len(own):
        new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (offset[1:] != offset[:-1] + 1)))
        last = np.append(new[1:], len(own)) - 1
        spans.append((own[new], first[own[new]] + offset[new], first[own[new]] + offset[last] + length))
    at, first, end = (np.concatenate(x) for x in zip(*spans, strict=True))
    return pd.DataFrame({"owner": owner[at], "text_hash": rows["text_hash"].to_numpy()[at], "first": first, "end": end})


def _set_copies_apart(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Documents whose whole text an earlier one has, without their texts, and the other documents.

    Nothing is left of the former, and nothing that repeats in them is missing
    in their first copy, so their strings need not be compared.
    """
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    rows = stored(docs.select("doc_id", "owner", "text_hash", n_bytes, F.sha2("text", 256).alias("digest")))
    firsts = rows.filter(F.col("n_bytes") >= length).groupBy("digest").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last")
    )
    copies = stored(rows.join(firsts.filter("first < last"), "digest").filter("owner > first"))
    return copies, remove_rows(docs, copies.withColumn("keep_one", F.lit(False)))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document's bytes without those of strings that a smaller doc_id has too.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept (binary, as a cut may
    fall inside a character). A string counts if all its ``length`` bytes also
    occur within one document of smaller id; a null id is larger than all
    others. Strings are judged on the input, not on what is left. Null texts
    are empty.

    Sets the session's ``spark.sql.execution.arrow.maxBytesPerBatch``, so that
    texts reach Python some megabytes at a time however long they are.
    """
    if length < SEED_BYTES:
        raise ValueError(f"length must be at least {SEED_BYTES}")
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SENT_BYTES))
    owner = F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1)).alias("owner")
    slim = docs.select("doc_id", owner, F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    rows, slim = _set_copies_apart(slim, length)
    total = slim.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 + total // BUCKET_BYTES
    pieces = surroundings(slim, stored(shared_seeds(slim, length, buckets)), length, buckets)
    schema = "owner long, text_hash long, first long, end long"
    spans = pieces.groupBy("bucket").applyInPandas(lambda rows: repeats_in(rows, length), schema)
    spans = stored(spans.groupBy("owner", "text_hash").agg(F.collect_set(F.struct("first", "end")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, n_removed, n_spans, kept = [], [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data, at, rest = text.as_py().encode(), 0, []
                runs = 0
                for first, end in sorted((s["first"], s["end"]) for s in found.as_py() or []):
                    if first > at or not runs:
                        runs += 1
                        rest.append(data[at:first])
                    at = max(at, end)
                rest.append(data[at:])
                kept.append(b"".join(rest))
                n_bytes.append(len(data))
                n_removed.append(len(data) - len(kept[-1]))
                n_spans.append(runs)
            arrays = [pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *arrays, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    joined = slim.join(spans.hint("merge"), ["owner", "text_hash"], "left").select("doc_id", "text", "spans")
    kind = dict(docs.dtypes)["doc_id"]
    left = joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.unionByName(
        rows.select(
            "doc_id",
            "n_bytes",
            F.col("n_bytes").alias("n_removed"),
            F.lit(1).cast("long").alias("n_spans"),
            F.lit(b"").alias("kept"),
        )
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every stored document without 50-byte strings that an earlier one has."""
    left = without_repeats(read_corpus(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
