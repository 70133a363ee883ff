"""Helpers shared by the text operators.

Text reaches Python as Arrow string columns. ``text_blocks`` views them as one
byte array with row offsets, so that numpy can work on many documents at once
without building a Python string for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import stored

BLOCK_BYTES = 1 << 20
BITMAP_WORDS = 1 << 17


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string column and its row offsets; null is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: first row, end row, bytes, offsets.

    A row longer than ``size`` makes a run of its own.
    """
    data, offsets = string_bytes(column)
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; empty rows give zero."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def best_of(rows: DataFrame, group: str, rank: Column) -> DataFrame:
    """Per value of ``group`` the least ``rank``, the rows that share it and all rows.

    Columns: ``group``, ``best``, ``n_best``, ``n_rows``. Counting equal ranks
    first keeps a group that holds a third of all rows from meeting in a task.
    """
    counted = rows.select(F.col(group), rank.alias("best")).groupBy(group, "best").agg(F.count("*").alias("n"))
    return merge_best(counted.select(group, "best", F.col("n").alias("n_best"), F.col("n").alias("n_rows")), group)


def merge_best(parts: DataFrame, *group: str) -> DataFrame:
    """Partial results of ``best_of`` merged to one row per group."""
    least = F.min(F.struct("best", "n_best"))
    return (
        parts.groupBy(*group)
        .agg(least.alias("least"), F.sum("n_rows").alias("n_rows"))
        .select(*group, "least.best", "least.n_best", "n_rows")
    )


def _word(h: Column) -> Column:
    return F.shiftrightunsigned(h, 6).bitwiseAND(F.lit(BITMAP_WORDS - 1))


def bitmap_of(keys: DataFrame, *columns: str) -> DataFrame:
    """One bit for each of 8 million hash values of ``keys``, in words of 64: word, bits."""
    h = F.xxhash64(*columns)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
    return keys.groupBy(_word(h).alias("word")).agg(F.bit_or(bit).alias("bits"))


def may_be_in(keys: DataFrame, *columns: str) -> Callable[..., Column]:
    """A test for rows whose values may be among those of ``keys``.

    The answer False is certain. The test holds one bit for each of 8 million
    hash values, whatever the size of ``keys``: it keeps most rows with long
    texts out of a shuffle, and an exact join must follow.
    """
    found = bitmap_of(keys, *columns).toPandas()
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[found["word"]] = found["bits"]
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        values = hashes.to_numpy().view(np.uint64)
        words = shared.value.view(np.uint64)[(values >> np.uint64(6)) & np.uint64(BITMAP_WORDS - 1)]
        return pd.Series((words >> (values & np.uint64(63)) & np.uint64(1)).astype(bool))

    return lambda *values: test(F.xxhash64(*values))


def remove_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``verdicts`` lists.

    ``verdicts`` has doc_id, text_hash (``xxhash64`` of the text) and
    keep_one: false removes the document, true keeps one of several rows that
    repeat it. Documents that are certainly not listed are never shuffled: a
    bitmap of at most ``BITMAP_WORDS`` rows is broadcast to tell them.
    """
    verdicts = stored(verdicts.select("doc_id", "text_hash", "keep_one").distinct())
    bitmap = stored(bitmap_of(verdicts, "doc_id", "text_hash"))
    packed = docs.select(
        F.struct(*docs.columns).alias("r"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")
    )
    h = F.xxhash64("id", "hash")
    bit = F.call_function("shiftrightunsigned", F.col("bits"), h.bitwiseAND(F.lit(63)).cast("int"))
    found = packed.join(F.broadcast(bitmap), _word(h) == F.col("word"), "left")
    maybe = found.withColumn("maybe", F.coalesce(bit.bitwiseAND(F.lit(1)) == 1, F.lit(False)))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    judged = maybe.filter("maybe").join(verdicts, same, "left")
    kept = maybe.filter("not maybe").select("r").unionByName(judged.filter("keep_one is null").select("r"))
    if not verdicts.filter("keep_one").isEmpty():
        kept = kept.unionByName(judged.filter("keep_one").dropDuplicates(["id", "hash"]).select("r"))
    return kept.select("r.*")


def add_columns(df: DataFrame, fields: list[T.StructField], compute, source: str = "text") -> DataFrame:
    """``df`` with columns that ``compute`` derives from the Arrow column ``source``.

    ``compute(array)`` returns one Arrow array for each of ``fields``. All
    other columns pass through untouched.
    """
    schema = T.StructType([*df.schema.fields, *fields])
    names, at = [f.name for f in schema.fields], df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch.column(at))], names=names)

    return df.mapInArrow(run, schema)
