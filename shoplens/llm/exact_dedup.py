"""Exact deduplication of documents against stored snapshots and among themselves.

Texts are equal when they are identical after deleting ASCII white space.
Rows already stored form an immutable snapshot with one binary fuse filter per
range of digests. Digests of an incoming batch are screened by these filters;
only those that pass are joined to the snapshot's exact digests, and their
bytes are compared. The batch's own copies are grouped separately.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm import fuse_filter
from shoplens.llm.frames import (
    add_columns,
    may_be_in,
    merge_best,
    read_corpus,
    remove_rows,
    stored,
    string_bytes,
)

KEYS_PER_FILTER = 1_000_000
SPACES = bytes([0x20, *range(0x09, 0x0E)])


def text_digests(texts: pa.Array) -> list[pa.Array]:
    """SHA-256 of each text without white space, and its length in code points."""
    data, offsets = string_bytes(texts)
    whole = data.tobytes()
    digests, lengths = [], []
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        digests.append(hashlib.sha256(whole[lo:hi].translate(None, SPACES)).digest())
        lengths.append(hi - lo - int(np.count_nonzero((data[lo:hi] & 0xC0) == 0x80)))
    return [pa.array(digests, pa.binary()), pa.array(lengths, pa.int64())]


def with_digests(docs: DataFrame, digest: str, length: str) -> DataFrame:
    fields = [T.StructField(digest, T.BinaryType()), T.StructField(length, T.LongType())]
    return add_columns(docs, fields, text_digests)


def preference(length: str) -> Column:
    """Sorts the row to keep first: longest text, then smallest doc_id, null last."""
    order = {"a": -F.col(length), "b": F.col("doc_id").isNull(), "c": F.col("doc_id"), "d": F.col("text_hash")}
    return F.struct(*[value.alias(name) for name, value in order.items()])


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter for each range of the snapshot's digests: bucket, seed, segment, slots."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        f = fuse_filter.build(_keys(rows["digest"]))
        return pd.DataFrame(
            {"bucket": rows["bucket"].iloc[:1], "seed": f.seed, "segment": f.segment, "slots": [f.slots.tobytes()]}
        )

    keyed = groups.select(_bucket(buckets), "digest")
    return keyed.groupBy("bucket").applyInPandas(build, "bucket int, seed int, segment int, slots binary")


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``groups`` that pass the filter of their range."""

    def passing(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        may = np.zeros(len(rows), bool)
        for f in filters.itertuples():
            may |= fuse_filter.FuseFilter(f.seed, f.segment, np.frombuffer(f.slots, np.uint8)).contains(
                _keys(rows["digest"])
            )
        return rows.loc[may, ["digest"]]

    incoming = groups.select(_bucket(buckets), "digest").groupBy("bucket")
    return incoming.cogroup(filters.groupBy("bucket")).applyInPandas(passing, "digest binary")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(d)[8:16] for d in digests), np.uint64)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.crc32("digest"), F.lit(buckets)).cast("int").alias("bucket")


def equal_bytes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The digests of ``pairs`` whose two chosen documents have the same bytes.

    ``pairs`` has digest and the preferred row of either side (``old``,
    ``new``); only those documents' texts are read into the comparison.
    """
    sides = [pairs.select(F.col("digest").alias("of"), F.col(f"{s}.c").alias("id")) for s in ("old", "new")]
    wanted = sides[0].unionByName(sides[1]).distinct()
    listed = may_be_in(wanted, "id")
    texts = docs.select(F.col("doc_id").alias("text_id"), "text").filter(listed("text_id"))
    found = wanted.hint("merge").join(texts, F.col("id").eqNullSafe(F.col("text_id"))).select("of", "text")
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    checked = found.select("of", plain.alias("plain")).filter(F.sha2("plain", 256) == F.lower(F.hex("of")))
    return (
        checked.groupBy("of")
        .agg(F.min("plain").alias("a"), F.max("plain").alias("b"))
        .filter(F.col("a") == F.col("b"))
        .select(F.col("of").alias("digest"))
    )


def copy_groups(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Groups of equal texts: digest, is_new, best, n_best, n_rows.

    ``rows`` has digest, n_chars, doc_id, text_hash and is_new (true for the incoming
    batch, false for the snapshot); ``docs`` has the texts. Each digest has a
    row for the snapshot and one for the batch, which agree if the text is in
    both.
    """
    ranked = rows.groupBy("digest", "is_new", preference("n_chars").alias("best")).agg(F.count("*").alias("n_best"))
    sides = stored(merge_best(ranked.withColumn("n_rows", F.col("n_best")), "digest", "is_new"))
    old, new = sides.filter(~F.col("is_new")), sides.filter("is_new")
    buckets = max(1, -(-sides.count() // KEYS_PER_FILTER))
    passed = screen(new, snapshot_filters(old, buckets), buckets)
    pairs = stored(
        passed.join(new.select("digest", F.col("best").alias("new")), "digest").join(
            old.select("digest", F.col("best").alias("old")), "digest"
        )
    )
    same = equal_bytes(docs, pairs).withColumn("shared", F.lit(True))
    marked = sides.join(same, "digest", "left").withColumn("apart", F.col("is_new") & F.col("shared").isNull())
    marked = stored(marked.drop("shared"))
    merged = merge_best(marked, "digest", "apart").withColumnRenamed("apart", "in_new")
    own = marked.select("digest", "is_new", "apart")
    joined = own.join(merged.withColumnRenamed("digest", "d"), (F.col("digest") == F.col("d")) & (F.col("apart") == F.col("in_new")))
    return joined.select("digest", "is_new", "best", "n_best", "n_rows")


def incoming(doc_id: str = "doc_id") -> Column:
    """The default batch: every other document by a hash of its id; the rest is stored already."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2)) == 1


def _grouped(docs: DataFrame, is_new: Column | None) -> DataFrame:
    """Rows of ``docs`` without their texts, with the group of each that has copies."""
    slim = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    digests = with_digests(slim, "digest", "n_chars").drop("text")
    rows = stored(digests.withColumn("is_new", is_new if is_new is not None else incoming()))
    groups = stored(copy_groups(slim, rows).filter("n_rows > 1"))
    groups = groups.withColumnsRenamed({"digest": "d", "is_new": "w"})
    return rows.join(groups, (F.col("digest") == F.col("d")) & (F.col("is_new") == F.col("w")), "left")


def label_copies(docs: DataFrame, is_new: Column | None = None) -> DataFrame:
    """Every document with the one that stays for its text.

    Columns: doc_id, keep_id, group_size, kept, text_sha256. A null text
    counts as empty. Rows that repeat the kept row's id and text are all
    marked kept; ``drop_copies`` keeps one of them. An empty table gives none.
    """
    alone = F.col("d").isNull()
    return _grouped(docs, is_new).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.c")).alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best") == preference("n_chars"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, is_new: Column | None = None) -> DataFrame:
    """``docs`` with one row for each text: the longest, then that of the smallest id.

    Of rows that repeat the same id and text, one stays.
    """
    rows = _grouped(docs, is_new).filter("d is not null")
    first = F.col("best") == preference("n_chars")
    verdicts = rows.filter(~first | (F.col("n_best") > 1)).select("doc_id", "text_hash", first.alias("keep_one"))
    return remove_rows(docs, verdicts)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the stored documents are exact copies, and which row of each text stays."""
    return label_copies(read_corpus(spark, base_dir, "documents"))
