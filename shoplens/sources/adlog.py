"""The ad-click log: records ``<epoch ms> <area> <city> <user id> <ad id>``
as consumed from a message topic, one record per ``(kafka_partition,
kafka_offset)``.

Parsing is built-in Spark expressions only, so it runs inside whole-stage
code generation in batch and in streaming alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import AD_LOG

RECORD_KEY = ["kafka_partition", "kafka_offset"]
CLICK_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "click_time",
    "day",
    "area",
    "city",
    "user_id",
    "ad_id",
]
# The click order that every sequential rule (the blacklist) follows.
CLICK_ORDER = ["click_time", "kafka_partition", "kafka_offset"]

_WHOLE = r"\A-?[0-9]+\z"
# Epoch milliseconds Spark can hold as a timestamp (years 0001 to 9999).
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _fields(value: Column) -> Column:
    # Split on each single space; a doubled space yields an empty field.
    return F.split(value, " ", -1)


def _number(field: Column) -> Column:
    return F.when(field.rlike(_WHOLE), field.try_cast("bigint"))


def _parsed(df: DataFrame) -> DataFrame:
    f = _fields(F.col("value"))
    ms = _number(F.get(f, 0))
    user = _number(F.get(f, 3))
    ad = _number(F.get(f, 4))
    ok = (
        (F.size(f) >= 5)
        & ms.isNotNull()
        & ms.between(_MIN_MS, _MAX_MS)
        & user.isNotNull()
        & ad.isNotNull()
    )
    return df.withColumns(
        {
            "_ok": F.coalesce(ok, F.lit(False)),
            "_ms": ms,
            "_area": F.get(f, 1),
            "_city": F.get(f, 2),
            "_user": user,
            "_ad": ad,
        }
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record; redelivered copies are identical, so any copy will do."""
    return raw.dropDuplicates(RECORD_KEY)


def clicks_from_records(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid records as typed clicks (no de-duplication); ``extra`` record
    columns are carried along."""
    p = _parsed(records).where("_ok")
    click_time = F.timestamp_millis(F.col("_ms"))
    return p.select(
        "kafka_partition",
        "kafka_offset",
        click_time.alias("click_time"),
        F.to_date(click_time).alias("day"),
        F.col("_area").alias("area"),
        F.col("_city").alias("city"),
        F.col("_user").alias("user_id"),
        F.col("_ad").alias("ad_id"),
        *extra,
    )


def rejects_from_records(records: DataFrame) -> DataFrame:
    """Records that do not parse, with their raw value."""
    return _parsed(records).where(~F.col("_ok")).select(
        "kafka_partition", "kafka_offset", "topic", "arrival_time", "value"
    )


def parse_ad_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clicks, rejects)``, each record once however often it was delivered."""
    records = distinct_records(raw)
    return clicks_from_records(records), rejects_from_records(records)


def encode_ad_log(clicks: DataFrame) -> DataFrame:
    """Canonical single-space lines ``ms area city user ad`` keyed by record."""
    value = F.concat_ws(
        " ",
        F.unix_millis("click_time").cast("string"),
        F.col("area"),
        F.col("city"),
        F.col("user_id").cast("string"),
        F.col("ad_id").cast("string"),
    )
    return clicks.select("kafka_partition", "kafka_offset", value.alias("value"))


def write_ad_log(lines: DataFrame, sink: str, topic: str | None = None, options: dict | None = None) -> None:
    """Publish encoded lines without a message key.

    ``sink`` is a path for a text directory, or ``kafka`` with
    ``kafka.bootstrap.servers`` in ``options`` (needs the Kafka connector on
    the classpath).
    """
    out = lines.select("value")
    if sink == "kafka":
        out.write.format("kafka").option("topic", topic).options(**(options or {})).save()
    else:
        out.write.mode("overwrite").text(sink)


def read_ad_log_stream(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    options: dict | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The click topic as a stream with the ``ad_log`` record columns.

    ``source="kafka"`` subscribes to ``topic`` (needs the Kafka connector);
    any other value is a folder of parquet record files, read in file order
    with a declared schema.
    """
    if source == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .options(**(options or {}))
            .load()
        )
        return raw.select(
            F.col("offset").alias("kafka_offset"),
            F.col("partition").alias("kafka_partition"),
            "topic",
            F.col("timestamp").alias("arrival_time"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(AD_LOG)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


# Reference SQL (DuckDB): one typed click per distinct valid record.
PARSED_CLICKS_SQL = """
WITH r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM ad_log),
f AS (SELECT kafka_partition, kafka_offset, string_split(value, ' ') AS p FROM r),
v AS (
  SELECT kafka_partition, kafka_offset, p,
    CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS ms,
    CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS a
  FROM f WHERE len(p) >= 5
)
SELECT kafka_partition, kafka_offset, epoch_ms(ms) AS click_time, CAST(epoch_ms(ms) AS DATE) AS day,
       p[2] AS area, p[3] AS city, u AS user_id, a AS ad_id
FROM v
WHERE ms IS NOT NULL AND u IS NOT NULL AND a IS NOT NULL
  AND ms BETWEEN -62135596800000 AND 253402300799999
"""
