"""Spark session set-up shared by the jobs.

All report times are UTC, so every job pins the session time zone before it
builds a plan (time zone aware expressions capture it at analysis time).
Scratch output such as streaming checkpoints and serving views goes under the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Adaptive execution is on so that Spark coalesces small shuffle
    partitions, turns joins with a small runtime side into broadcast joins
    and splits skewed join partitions (one crawler account can hold a large
    share of all actions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; days, hours and minutes are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the session's shared checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (or the one set on the
    SparkContext). It must be on storage that every executor can reach, so no
    machine-local default is invented here. With ``fresh=True`` a unique
    leaf is appended, so that a run never reuses another run's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that keep state or write tables"
        )
    path = "/".join([base.rstrip("/"), "shoplens", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    The files outlive executors, so a lost executor never repeats the work
    before this point.
    """
    path = work_dir(df.sparkSession, "stored", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, rows_per_task: int, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` over tasks of about ``rows_per_task`` rows each.

    More rows make more tasks, not larger ones. ``df`` is counted first, so it
    should be stored or cached. Grouping or windows by these columns and others
    need no further shuffle.
    """
    return df.repartition(max(1, ceil(df.count() / rows_per_task)), *columns)
