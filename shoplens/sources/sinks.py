"""Sinks: report tables, JDBC, the blacklist table and keyed serving views.

Serving views are append-only folders of versions, one per micro-batch id:
``<view>/batch_id=<n>/``. A batch writes absolute values for the keys it
changed; replaying a batch rewrites its own version with the same values, so
replays are harmless. Readers take, per key, the row of the newest version
(merge on read). Nothing is ever overwritten while it is being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

VERSION = "batch_id"


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    name: str | None = None,
    buckets: tuple[int, str] | None = None,
) -> None:
    """Write ``df`` in place of whatever the table at ``path`` held.

    With ``name`` the session's catalog has the table under that name too, and
    keeps it from one run to the next. A named table can have ``buckets``, their
    number and column: grouping it by that column then needs no shuffle.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(*buckets).sortBy(buckets[1])
    if name:
        writer.option("path", path).saveAsTable(name, format="parquet")
    else:
        writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Append a report to a relational table; each partition is one
    transaction of ``batch_size``-row batches. Errors propagate."""
    df.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table, properties=properties or {})


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The parquet table at ``path``, or an empty frame with ``schema``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write job has committed ``path`` (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def write_version(df: DataFrame, view: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write (or rewrite, on replay) the version of ``view`` for ``batch_id``,
    optionally partitioned (by day, so readers can prune old days)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{view}/{VERSION}={batch_id}")


def write_version_once(spark: SparkSession, df: DataFrame, path: str, batch_id: int) -> bool:
    """Write the version for ``batch_id`` unless one was already committed.

    Used where a downstream stream reads the folder: a committed version is
    never rewritten, so no reader can see the same batch twice.
    """
    target = f"{path}/{VERSION}={batch_id}"
    if is_committed(spark, target):
        return False
    df.write.mode("overwrite").parquet(target)
    return True


def _versioned(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(VERSION, T.LongType())])


FULL_VERSIONS = T.StructType([T.StructField(VERSION, T.LongType())])


def _full_versions_path(view: str) -> str:
    return f"{view}.full"


def newest_full_version(spark: SparkSession, view: str, before: int | None = None) -> int | None:
    """The newest version of ``view``, of those before ``before`` if given, that holds every key (a compaction)."""
    full = read_if_exists(spark, _full_versions_path(view), FULL_VERSIONS)
    if before is not None:
        full = full.where(F.col(VERSION) < before)
    return full.select(F.max(VERSION).alias("v")).first().v


def read_latest(
    spark: SparkSession,
    view: str,
    keys: Sequence[str],
    schema: T.StructType,
    where: Column | None = None,
    before: int | None = None,
) -> DataFrame:
    """Merge on read: per key, the row of the newest version.

    Versions older than the newest full version are skipped (partition
    pruning on ``batch_id``), so reads stay bounded however long the view
    lives. ``where`` filters the versions before the merge; on a partition
    column (``day``) it prunes whole folders. With ``before``, the view as it
    was before that version, which a replayed batch needs to add to it.
    """
    versions = read_if_exists(spark, view, _versioned(schema))
    since = newest_full_version(spark, view, before)
    if before is not None:
        versions = versions.where(F.col(VERSION) < before)
    if since is not None:
        versions = versions.where(F.col(VERSION) >= since)
    if where is not None:
        versions = versions.where(where)
    w = Window.partitionBy(*keys).orderBy(F.desc(VERSION))
    latest = versions.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return latest.select(*schema.names)


def read_versions(spark: SparkSession, view: str, schema: T.StructType) -> DataFrame:
    """All versions of a view, with their ``batch_id``."""
    return read_if_exists(spark, view, _versioned(schema))


def read_newest_version(spark: SparkSession, view: str, schema: T.StructType) -> DataFrame:
    """For views replaced whole each refresh: the rows of the newest version."""
    versions = read_versions(spark, view, schema)
    newest = versions.select(F.max(VERSION)).scalar()
    return versions.where(F.col(VERSION) == newest).select(*schema.names)


def keyed_upsert(
    df: DataFrame,
    view: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    keys: Sequence[str] | None = None,
    schema: T.StructType | None = None,
    compact_every: int = 0,
) -> None:
    """Publish the latest values of the changed keys in ``df`` (``HSET``-like).

    With ``compact_every`` (and ``keys``/``schema``), every that many batches
    the version written holds the whole merged view instead of the changed
    keys only; it is then recorded as the newest full version, and later
    reads start from it.
    """
    if not (compact_every and keys and schema is not None and batch_id % compact_every == compact_every - 1):
        write_version(df, view, batch_id, partition_by)
        return
    spark = df.sparkSession
    merged = read_latest(spark, view, keys, schema, before=batch_id).join(df.select(*keys), list(keys), "left_anti")
    full = merged.unionByName(df.select(*schema.names))
    staged = f"{view}.staging/{VERSION}={batch_id}"
    full.write.mode("overwrite").parquet(staged)
    write_version(spark.read.schema(schema).parquet(staged), view, batch_id, partition_by)
    spark.createDataFrame([(batch_id,)], FULL_VERSIONS).write.mode("overwrite").parquet(
        f"{_full_versions_path(view)}/{VERSION}={batch_id}"
    )


def add_to_blacklist(spark: SparkSession, new_users: DataFrame, blacklist_path: str, batch_id: int) -> None:
    """Insert listed users that are not on the blacklist table yet.

    ``new_users`` has ``user_id, listed_at``; rows go in with source
    ``stream``. The insert is one version per batch id, so a replay does not
    add a user twice.
    """
    from shoplens.sources.tables import AD_BLACKLIST

    current = read_if_exists(spark, blacklist_path, AD_BLACKLIST).select("user_id")
    fresh = new_users.join(current, "user_id", "left_anti").select(
        "user_id",
        F.col("listed_at").cast("timestamp").alias("listed_at"),
        F.lit("stream").alias("source"),
        F.lit(None).cast("string").alias("note"),
    )
    write_version_once(spark, fresh, blacklist_path, batch_id)
